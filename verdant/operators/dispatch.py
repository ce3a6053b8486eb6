"""Dispatch trips, driver acknowledgements and presented tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import clean_status, ts_lit

LIVE_TRIP_STATUSES = ("ACCEPTED", "DISPATCHED", "IN_TRANSIT")


def dispatch_manifest(dispatches: DataFrame, dispatch_items: DataFrame, order_items: DataFrame,
                      assignments: DataFrame) -> DataFrame:
    """Each trip with its latest driver and vehicle and each line's dispatched quantity.

    ``dispatches``: ``dispatch_id, order_id, status``; ``dispatch_items``:
    ``dispatch_id, order_item_id, quantity``; ``assignments``: ``dispatch_id,
    driver_id, vehicle_id, assigned_at``.  One row per trip and order line:
    ordered quantity, quantity on this trip, quantity on all trips of the
    line so far, and what remains (null when the ordered quantity is unknown).
    """
    latest = (assignments.groupBy("dispatch_id")
                         .agg(F.max_by(F.struct("driver_id", "vehicle_id"),
                                       F.struct("assigned_at", "driver_id", "vehicle_id")).alias("_a")))
    per_trip = (dispatch_items.groupBy("dispatch_id", "order_item_id")
                              .agg(F.sum("quantity").alias("dispatched")))
    per_line = (dispatch_items.groupBy("order_item_id").agg(F.sum("quantity").alias("dispatched_all")))
    lines = order_items.select("order_item_id", F.col("quantity").alias("ordered"))
    out = (dispatches.select("dispatch_id", "order_id", "status")
           .join(latest, "dispatch_id", "left")
           .join(per_trip, "dispatch_id", "left")
           .join(lines, "order_item_id", "left")
           .join(per_line, "order_item_id", "left"))
    return out.select("dispatch_id", "order_id", "status", F.col("_a.driver_id").alias("driver_id"),
                      F.col("_a.vehicle_id").alias("vehicle_id"), "order_item_id", "ordered", "dispatched",
                      F.when(F.col("ordered").isNotNull(),
                             F.greatest(F.col("ordered") - F.coalesce(F.col("dispatched_all"), F.lit(0)), F.lit(0)))
                       .alias("remaining"))


def pending_driver_ack(snapshots: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Live trips whose delivery address changed and awaits the driver's acknowledgement.

    ``snapshots``: ``dispatch_id, version, requires_ack, acknowledged_at,
    created_at``; the newest version of a trip's address counts.
    """
    newest = (snapshots.groupBy("dispatch_id")
                       .agg(F.max(F.struct("version", "requires_ack", "acknowledged_at", "created_at")).alias("_s")))
    live = dispatches.filter(clean_status("status").isin(*LIVE_TRIP_STATUSES)).select("dispatch_id", "status")
    j = live.join(newest, "dispatch_id")
    waiting = F.coalesce(F.col("_s.requires_ack"), F.lit(False)) & F.col("_s.acknowledged_at").isNull()
    return j.filter(waiting).select("dispatch_id", "status", F.col("_s.version").alias("version"),
                                    F.col("_s.created_at").alias("changed_at"))


def token_status(lookups: DataFrame, tokens: DataFrame, as_of) -> DataFrame:
    """Classify presented tokens as ``active``, ``revoked``, ``expired`` or ``unknown``.

    ``lookups``: ``lookup_id, token``; ``tokens``: ``token, entity_id,
    expires_at, revoked_at``.  Revocation wins over expiry; both count
    from ``as_of`` on.
    """
    at = ts_lit(as_of)
    t = tokens.select("token", "entity_id", "expires_at", "revoked_at", F.lit(True).alias("_known"))
    j = lookups.join(t, "token", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown"))
               .when(F.col("revoked_at").isNotNull() & (F.col("revoked_at") <= at), F.lit("revoked"))
               .when(F.col("expires_at").isNotNull() & (F.col("expires_at") <= at), F.lit("expired"))
               .otherwise(F.lit("active")))
    return j.select("lookup_id", "entity_id", status.alias("status"))
