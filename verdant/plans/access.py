"""Jobs that scope, mask and list rows for the people who use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import access as ops
from verdant.sources import read_table


def quotation_search_job(spark: SparkSession, root: str, text: str | None = "nair",
                         status: str | None = "CUSTOMER_SENT", unassigned: bool | None = False,
                         amount_min: str | None = "1000.00", amount_max: str | None = "50000.00",
                         date_from: str | None = "2025-03-01",
                         date_to: str | None = "2025-06-30") -> DataFrame:
    return ops.quotation_search(read_table(spark, root, "quotations"), text, status, unassigned,
                                amount_min, amount_max, date_from, date_to)


def quotation_visibility_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_visibility(read_table(spark, root, "quotations"),
                                    read_table(spark, root, "nurseries"))


def quotation_mask_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_mask(read_table(spark, root, "quotations"),
                              read_table(spark, root, "nurseries"))


def quotation_expiry_job(spark: SparkSession, root: str,
                         as_of: str = "2025-09-01 00:00:00") -> DataFrame:
    return ops.quotation_expiry(read_table(spark, root, "quotations"), as_of)


def quotation_permissions_job(spark: SparkSession, root: str,
                              as_of: str = "2025-09-01 00:00:00") -> DataFrame:
    return ops.quotation_permissions(read_table(spark, root, "quotations"),
                                     read_table(spark, root, "nurseries"), as_of)


def order_visibility_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_visibility(read_table(spark, root, "nursery_orders"),
                                read_table(spark, root, "nurseries"))


def order_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_permissions(read_table(spark, root, "nursery_orders"))


def ad_browse_job(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                  text: str | None = "mango", plant_id: int | None = None) -> DataFrame:
    return ops.ad_browse(read_table(spark, root, "market_ads"), as_of, text, plant_id)


def market_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.market_permissions(read_table(spark, root, "market_ads"))


def subscription_list_job(spark: SparkSession, root: str, status: str | None = "ACTIVE",
                          text: str | None = "sub-00001") -> DataFrame:
    return ops.subscription_list(read_table(spark, root, "user_subscriptions"),
                                 read_table(spark, root, "subscription_plans"), status, text)


def actor_scope_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.actor_scope(read_table(spark, root, "nurseries"),
                           read_table(spark, root, "quotations"),
                           read_table(spark, root, "nursery_orders"))


def paginate_job(spark: SparkSession, root: str, sort_by: str = "total_amount",
                 descending: bool = True, page: int = 3, per_page: int = 50) -> DataFrame:
    """One page of live quotations sorted by ``sort_by``, ties by id."""
    live = read_table(spark, root, "quotations").filter(F.col("deleted_at").isNull())
    return ops.paginate(live, sort_by, "quotation_id", descending, page, per_page)
