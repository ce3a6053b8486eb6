"""Ingest the views log and the driver pings as streams.

Repeated deliveries are dropped by key with Spark's streaming deduplication,
whose state lives in the checkpoint; the job settings select the RocksDB
state store, since the state holds one entry per key ever seen.  Late rows
are kept: no watermark is applied, because the dedup must be exact whatever
the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.geo import valid_coordinates
from verdant.streaming.common import batch_writer, run_available, stream_home, stream_table

VIEW_COLUMNS = ("view_id", "ad_id", "nursery_id", "viewed_at")
POSITION_COLUMNS = ("location_id", "driver_id", "dispatch_id", "latitude", "longitude", "recorded_at")


def dedup_views(views: DataFrame) -> DataFrame:
    """Each ``view_id`` once across the whole stream."""
    return views.select(*VIEW_COLUMNS).dropDuplicates(["view_id"])


def ingest_views(spark: SparkSession, root: str, home: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct view once to the views table; returns the table.

    Runs the stream over everything available, then stops; running again
    picks up only files that arrived since.
    """
    home = home or stream_home(spark, "ad_view_ingest", root)
    q = (dedup_views(stream_table(spark, root, "market_ad_views", max_files_per_trigger))
         .writeStream.format("parquet")
         .option("path", f"{home}/views")
         .option("checkpointLocation", f"{home}/checkpoint")
         .outputMode("append")
         .trigger(availableNow=True)
         .start())
    run_available(q)
    return spark.read.schema(dedup_views(spark.read.parquet(f"{root}/market_ad_views.parquet")).schema) \
                .parquet(f"{home}/views")


def split_pings(pings: DataFrame) -> DataFrame:
    """Pings once per ``location_id`` with a ``good`` flag for valid coordinates."""
    return (pings.select(*POSITION_COLUMNS).dropDuplicates(["location_id"])
                 .withColumn("good", F.coalesce(valid_coordinates("latitude", "longitude"), F.lit(False))))


def ingest_pings(spark: SparkSession, root: str, home: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append good pings to the positions table and impossible ones to quarantine.

    Returns the positions table (one row per distinct good ``location_id``).
    """
    home = home or stream_home(spark, "ping_ingest", root)
    positions, quarantine = f"{home}/positions", f"{home}/quarantine"

    def route(df: DataFrame, batch_id: int) -> None:
        df.persist()
        batch_writer(positions)(df.filter("good").drop("good"), batch_id)
        batch_writer(quarantine)(df.filter(~F.col("good")).drop("good"), batch_id)
        df.unpersist()

    q = (split_pings(stream_table(spark, root, "driver_pings", max_files_per_trigger))
         .writeStream.foreachBatch(route)
         .option("checkpointLocation", f"{home}/checkpoint")
         .trigger(availableNow=True)
         .start())
    run_available(q)
    return read_batches(spark, positions, POSITION_COLUMNS)


def read_batches(spark: SparkSession, path: str, columns) -> DataFrame:
    """Rows written by ``batch_writer`` (all batches), without the batch id."""
    return spark.read.parquet(path).select(*columns)
