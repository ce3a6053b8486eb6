"""Jobs over stock rows and nursery locations."""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import sourcing
from verdant.operators import stock as ops
from verdant.operators.spatial import nearest_points
from verdant.sources import read_table, update_dataset, write_snapshot, write_version


def inventory_availability_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.inventory_availability(read_table(spark, root, "nursery_inventory"))


def inventory_snapshot_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge stock rows into the current stock table and publish the new version.

    Each source folder has a published table of its own.  Its previous version
    (if any) is upserted by natural key, the newest row winning, so a rerun over
    the same input publishes an identical table, and runs at the same time keep
    each other's changes.  Returns the merged rows of
    this input's keys.
    """
    dataset = f"current_stock/{md5(root.rstrip('/').encode()).hexdigest()}"
    current = ops.current_stock(read_table(spark, root, "nursery_inventory"))

    def merge(versions: list[str]) -> str:
        previous = spark.read.parquet(versions[-1]) if versions else None
        return write_version(ops.merge_current_stock(previous, current), "current_stock")

    merged = spark.read.parquet(update_dataset(spark, dataset, merge)[-1])
    return merged.join(current.select(*ops.STOCK_KEY), list(ops.STOCK_KEY), "left_semi")


def stale_stock_alert_job(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    return ops.stale_stock_alert(read_table(spark, root, "nursery_inventory"), as_of)


def nearest_points_job(spark: SparkSession, root: str, k: int = 3, radius_km: float = 50.0) -> DataFrame:
    """The k nearest live nurseries to each ad's pickup point."""
    ads = read_table(spark, root, "market_ads")
    nurseries = read_table(spark, root, "nurseries")
    origins = (ads.filter(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
                  .select(F.col("ad_id").alias("origin_id"), F.col("pickup_latitude").alias("lat"),
                          F.col("pickup_longitude").alias("lon")))
    points = (nurseries.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                               & F.col("deleted_at").isNull())
                       .select(F.col("nursery_id").alias("point_id"), F.col("latitude").alias("lat"),
                               F.col("longitude").alias("lon")))
    out = nearest_points(origins, points, k, radius_km)
    return out.select(F.col("origin_id").alias("ad_id"), F.col("point_id").alias("nursery_id"),
                      "rank", "distance_km")


def stock_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    """The night's loading plan, written as a new snapshot."""
    return write_snapshot(ops.stock_allocation(read_table(spark, root, "nursery_inventory"),
                                               read_table(spark, root, "nursery_orders"),
                                               read_table(spark, root, "order_items")), "loading_plan")


def network_sourcing_job(spark: SparkSession, root: str, radius_km: float = 200.0) -> DataFrame:
    """The plan that covers short-loaded lines from the nearest network nurseries, written as a new snapshot."""
    needs = sourcing.short_lines(read_table(spark, root, "nursery_orders"), read_table(spark, root, "order_items"))
    plan = sourcing.sourcing_plan(needs, read_table(spark, root, "nursery_inventory"),
                                  read_table(spark, root, "nurseries"), radius_km)
    return write_snapshot(plan, "sourcing_plan")
