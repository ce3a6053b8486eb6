"""Drivers: their applications, licences and the trips that they had no right to drive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import ts_lit
from verdant.operators.lifecycle import LAPSE_DAYS

ACCOUNT = ("approval_status", "applied_at", "approved_at", "license_expiry_date", "deleted_at")


def _approval(as_of) -> Column:
    """The stored status, or ``LAPSED`` for an application that waited too long."""
    waited = F.col("applied_at") < ts_lit(as_of) - F.make_dt_interval(days=F.lit(LAPSE_DAYS["driver"]))
    return F.when((F.col("approval_status") == "PENDING") & waited, F.lit("LAPSED")).otherwise(F.col("approval_status"))


def lapsed_applications(users: DataFrame, as_of) -> DataFrame:
    """The accounts with applications that lapsed by ``as_of`` marked so."""
    return users.withColumn("approval_status", _approval(as_of))


def driver_roster(users: DataFrame, pings: DataFrame, as_of) -> DataFrame:
    """``driver_id, approval, may_drive, trips, forbidden_trips`` of every driver
    who has an account or sent a position.

    Of several accounts the one with the smallest ``user_id`` counts.  Driving
    takes an open account, an approval and a licence that is still valid.  A
    trip began when its first position was recorded; it was forbidden if the driver
    isn't approved, or the approval came later or the licence had expired by then.
    """
    accounts = (users.filter(F.col("driver_id").isNotNull()).groupBy("driver_id")
                     .agg(F.min(F.struct("user_id", *ACCOUNT)).alias("_a")).select("driver_id", "_a.*"))
    trips = (pings.filter(F.col("driver_id").isNotNull()).groupBy("driver_id", "dispatch_id")
                  .agg(F.min("recorded_at").alias("_began")))
    driven = F.col("dispatch_id").isNotNull() & (F.col("_began") < ts_lit(as_of))
    approved = F.coalesce(F.col("approval_status") == "APPROVED", F.lit(False))
    permitted = (approved & F.coalesce(F.col("approved_at") <= F.col("_began"), F.lit(False))
                 & F.coalesce(F.col("license_expiry_date") >= F.to_date("_began"), F.lit(False)))
    counts = (trips.join(accounts, "driver_id", "left").groupBy("driver_id")
                   .agg(F.count_if(driven).alias("trips"), F.count_if(driven & ~permitted).alias("forbidden_trips")))
    may_drive = (approved & F.col("deleted_at").isNull()
                 & F.coalesce(F.col("license_expiry_date") >= F.to_date(ts_lit(as_of)), F.lit(False)))
    nothing = F.lit(0).cast("bigint")
    return accounts.join(counts, "driver_id", "full").select(
        "driver_id", _approval(as_of).alias("approval"), may_drive.alias("may_drive"),
        F.coalesce("trips", nothing).alias("trips"), F.coalesce("forbidden_trips", nothing).alias("forbidden_trips"))
