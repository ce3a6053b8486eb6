"""Jobs over deliveries and driver position pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.core import ts_lit
from verdant.operators import delivery as ops
from verdant.operators import trip_times
from verdant.sources import publish_version, read_table, write_snapshot, write_version


def latest_location_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_location(read_table(spark, root, "driver_pings"))


def trip_trace_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.trip_trace(read_table(spark, root, "driver_pings"))


def driver_daily_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.driver_daily_distance(read_table(spark, root, "driver_pings"))


def latest_dispatch_location_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each delivery was last seen, for the customer who follows it."""
    return ops.latest_dispatch_location(read_table(spark, root, "driver_pings"))


def driver_utilisation_job(spark: SparkSession, root: str) -> DataFrame:
    """Time on trips against time between trips, per driver and day."""
    return ops.driver_utilisation(read_table(spark, root, "driver_pings"))


def delivery_eta_job(spark: SparkSession, root: str, learn_until: str = "2026-06-01 00:00:00") -> DataFrame:
    """When each delivery that started at or after ``learn_until`` will arrive.

    Learns trip times from the deliveries completed before, publishes the model as
    ``trip_times`` for later runs (``published_version`` finds it), and writes the
    estimates and their error over the trips that have finished since.
    """
    trips = trip_times.described_trips(*[read_table(spark, root, t) for t in ("dispatches", "nurseries", "users")])
    version = write_version(trip_times.learn_trip_times(trips, learn_until), "trip_times")
    publish_version(spark, "trip_times", version)
    under_way = trips.filter((F.col("trip_started_at") >= ts_lit(learn_until)) & F.col("deleted_at").isNull())
    timed = write_snapshot(trip_times.expected_times(under_way, spark.read.parquet(version)), "delivery_eta")
    write_snapshot(trip_times.estimate_error(timed), "delivery_eta_error")
    return timed.select("dispatch_id", "minutes", "expected_at")
