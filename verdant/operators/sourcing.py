"""Covering what orders were loaded short from other nurseries of the network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.orders import seller_id
from verdant.operators.spatial import radius_match
from verdant.operators.stock import current_stock
from verdant.sources.storage import write_snapshot

QUANTITY = "decimal(12,2)"
STOCK = ["supplier_id", "plant_id", "size_id"]
RINGS = 3
"""Radii within which needs look for stock, each four times the one before."""


def short_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_item_id, seller_id, plant_id, size_id, lacking`` of order lines
    loaded short while their order is still being loaded or partly fulfilled."""
    open_orders = orders.filter(F.col("deleted_at").isNull()
                                & F.col("order_status").isin("LOADING", "PARTIALLY_FULFILLED"))
    return (items.filter(F.col("loaded_quantity") < F.col("quantity"))
                 .join(open_orders.select("order_id", seller_id().alias("seller_id")), "order_id")
                 .select("order_item_id", "seller_id", "plant_id", "size_id",
                         (F.col("quantity") - F.col("loaded_quantity")).cast(QUANTITY).alias("lacking")))


def sourcing_plan(needs: DataFrame, stock: DataFrame, nurseries: DataFrame, radius_km: float) -> DataFrame:
    """``order_item_id, supplier_id, quantity, distance_km`` that covers ``needs``
    (see ``short_lines``) from other nurseries' stock, nearest pairs first.

    Pairs are served by distance, so those within a short radius are settled before
    any that lie farther apart.  The radius grows ring by ring, and only needs still
    lacking and stock still held meet in the next one: a need covered next door is
    never paired with everything in its region.
    """
    placed = nurseries.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "nursery_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "service_radius_km",
        (F.col("deleted_at").isNull() & F.coalesce("network_member", F.lit(False))).alias("_serves"))
    # A small file is read by one task, but each nursery is placed in many cells.
    placed = placed.repartition(placed.sparkSession.sparkContext.defaultParallelism, "nursery_id")
    held = (current_stock(stock).filter(F.col("available_quantity") > 0)
            .select(F.col("nursery_id").alias("supplier_id"), "plant_id", "size_id",
                    F.col("available_quantity").cast(QUANTITY).alias("held"))
            .join(placed.filter("_serves").select(F.col("nursery_id").alias("supplier_id")), "supplier_id", "left_semi"))
    held = write_snapshot(held, "held_stock", area="work")
    needs = write_snapshot(needs.join(held, ["plant_id", "size_id"], "left_semi"), "open_needs", area="work")
    given, inner = [], -1.0
    for outer in [radius_km / 4 ** n for n in reversed(range(RINGS))]:
        near = _nurseries_near(placed, needs, held, outer).filter(F.col("distance_km") > inner)
        pairs = needs.join(near, "seller_id").join(held, STOCK).select(
            "order_item_id", *STOCK, "distance_km", "lacking", "held")
        ring = write_snapshot(_served(pairs), "served_ring", area="work")
        given.append(ring.select("order_item_id", "supplier_id", "quantity", "distance_km"))
        needs = write_snapshot(_less(needs, ring, ["order_item_id"], "lacking"), "open_needs", area="work")
        held = write_snapshot(_less(held, ring, STOCK, "held"), "held_stock", area="work")
        inner = outer
    return reduce(DataFrame.unionByName, given)


def _nurseries_near(placed: DataFrame, needs: DataFrame, held: DataFrame, radius_km: float) -> DataFrame:
    """``seller_id, supplier_id, distance_km`` of nurseries with needs and nurseries
    with stock within ``radius_km`` and the supplier's own radius."""
    seekers = (placed.join(needs.select(F.col("seller_id").alias("nursery_id")), "nursery_id", "left_semi")
                     .select(F.col("nursery_id").alias("requester_id"), "lat", "lon", F.lit(radius_km).alias("radius_km")))
    suppliers = (placed.join(held.select(F.col("supplier_id").alias("nursery_id")), "nursery_id", "left_semi")
                       .select(F.col("nursery_id").alias("supplier_id"), "lat", "lon",
                               F.least(F.col("service_radius_km").cast("double"), F.lit(radius_km)).alias("radius_km"))
                       .filter(F.col("service_radius_km").isNotNull()))
    return radius_match(seekers, suppliers).withColumnRenamed("requester_id", "seller_id")


def _less(rows: DataFrame, given: DataFrame, key: list[str], column: str) -> DataFrame:
    """``rows`` with what was given taken off ``column``; those left with nothing are dropped."""
    taken = given.groupBy(*key).agg(F.sum("quantity").alias("_taken"))
    left = (F.col(column) - F.coalesce(F.col("_taken"), F.lit(0))).cast(QUANTITY)
    return rows.join(taken, key, "left").withColumn(column, left).drop("_taken").filter(F.col(column) > 0)


def served(pairs: DataFrame) -> DataFrame:
    """``order_item_id, supplier_id, quantity, distance_km``: serve the nearest
    pair first, ties by need and then supplier."""
    return _served(pairs).select("order_item_id", "supplier_id", "quantity", "distance_km")


def _served(pairs: DataFrame) -> DataFrame:
    """``served`` with the plant and size.

    A stock can serve the needs at the head of its queue at once, as long as it
    also comes first for each of them: nothing before these pairs touches either
    side.  Each pass serves all such pairs, in order, and the next one leaves out
    the needs and stocks that are used up.
    """
    turn = F.struct("distance_km", "order_item_id", "supplier_id")
    need, stock = Window.partitionBy("order_item_id"), Window.partitionBy(*STOCK)
    queue = stock.orderBy("distance_km", "order_item_id")
    so_far = queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = queue.rowsBetween(Window.unboundedPreceding, -1)
    free = F.col("held") - F.coalesce(F.sum("lacking").over(before), F.lit(0))
    nothing = F.lit(0).cast(QUANTITY)
    pairs = pairs.withColumn("quantity", nothing)
    given = []
    while True:
        waiting = (pairs.withColumn("lacking", (F.col("lacking") - F.sum("quantity").over(need)).cast(QUANTITY))
                        .filter((F.col("lacking") > 0) & (F.col("held") > 0))
                        .withColumn("_first", turn == F.min(turn).over(need)))
        served_now = (waiting.withColumns({"_ready": F.min("_first").over(so_far), "_free": free})
                             .withColumn("quantity", F.when(F.col("_ready"), F.greatest(F.least("lacking", "_free"), nothing))
                                                      .otherwise(nothing).cast(QUANTITY))
                             .withColumn("held", (F.col("held") - F.sum("quantity").over(stock)).cast(QUANTITY))
                             .drop("_first", "_ready", "_free"))
        pairs = write_snapshot(served_now, "waiting_pairs", area="work")
        given.append(pairs.filter(F.col("quantity") > 0).select("order_item_id", *STOCK, "quantity", "distance_km"))
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, given)
