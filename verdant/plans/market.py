"""Jobs over ads and the ad views log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import market as ops
from verdant.sources import read_table, write_snapshot


def ad_counters_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.ad_counters(read_table(spark, root, "market_ads"),
                           read_table(spark, root, "market_ad_views"))


def ad_stats_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh stored view counters; writes the refreshed ads table as a new snapshot."""
    ads = read_table(spark, root, "market_ads")
    refresh = write_snapshot(ops.ad_stats_refresh(ads, read_table(spark, root, "market_ad_views")),
                             "ad_counter_refresh")
    write_snapshot(ops.refreshed_ads(ads, refresh), "market_ads")
    return refresh


def ad_expiry_job(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    return ops.ad_expiry(read_table(spark, root, "market_ads"), as_of)


def daily_ad_views_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_ad_views(read_table(spark, root, "market_ad_views"))


def approx_ad_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_ad_reach(read_table(spark, root, "market_ad_views"))


def nursery_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.nursery_activity(read_table(spark, root, "nurseries"),
                                read_table(spark, root, "quotations"),
                                read_table(spark, root, "nursery_orders"),
                                read_table(spark, root, "market_ads"),
                                read_table(spark, root, "market_ad_views"))


def ad_digest_job(spark: SparkSession, root: str, as_of: str = "2026-05-29 00:00:00", size: int = 10) -> DataFrame:
    """Each nursery's digest of unseen live ads on the plants it looks at most."""
    return ops.ad_digest(read_table(spark, root, "market_ads"), read_table(spark, root, "market_ad_views"),
                         as_of, size)
