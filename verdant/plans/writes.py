"""Jobs that number, count, accumulate and delete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import writes as ops
from verdant.sources import read_table, write_snapshot

ORDER_DELETE_EDGES = [
    ops.Edge("order_items", "order_id", "nursery_orders", "order_id", "cascade"),
    ops.Edge("payments", "order_id", "nursery_orders", "order_id", "restrict"),
    ops.Edge("quotations", "converted_order_id", "nursery_orders", "order_id", "restrict"),
]
TABLE_KEYS = {"nursery_orders": "order_id", "order_items": "order_item_id", "payments": "payment_id",
              "quotations": "quotation_id"}


def public_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Renumber every payment as ``PAY-YYYYMMDD-NNNN`` by creation order within its day."""
    payments = read_table(spark, root, "payments").select("payment_id", "created_at")
    coded = ops.public_codes(payments, "PAY", "created_at", ["created_at", "payment_id"])
    return coded.select("payment_id", "code")


def counter_resync_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the code counters of every coded table from the codes in use."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    specs = [
        ops.CodeColumn(t("nurseries"), "nursery_code", "NUR", False),
        ops.CodeColumn(t("market_ads"), "ad_code", "MKT", False),
        ops.CodeColumn(t("nursery_inventory"), "inventory_code", "INV", False),
        ops.CodeColumn(t("user_subscriptions"), "subscription_code", "SUB", False),
        ops.CodeColumn(t("quotations"), "quotation_code", "QUO", True),
        ops.CodeColumn(t("nursery_orders"), "order_code", "ORD", True),
        ops.CodeColumn(t("payments"), "payment_code", "PAY", True),
    ]
    return ops.counter_resync(specs)


def upsert_accumulate_job(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Add one per logged view to each ad's stored view counter."""
    ads = read_table(spark, root, "market_ads")
    target = ads.select("ad_id", F.col("view_count").alias("value"), "updated_at")
    deltas = read_table(spark, root, "market_ad_views").select("ad_id", F.lit(1).alias("delta"))
    return ops.upsert_accumulate(target, deltas, "ad_id", as_of)


def cascade_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Purge soft-deleted cancelled orders along the declared references.

    Lines cascade with their order; a payment or a converted quotation naming
    the order blocks its purge.  Writes the next versions of orders and lines
    and returns the delete plan.
    """
    tables = {name: read_table(spark, root, name) for name in TABLE_KEYS}
    orders = tables["nursery_orders"]
    doomed = orders.filter((F.col("order_status") == "CANCELLED") & F.col("deleted_at").isNotNull()) \
                   .select("order_id")
    plan = write_snapshot(ops.cascade_delete(tables, TABLE_KEYS, "nursery_orders", doomed, ORDER_DELETE_EDGES),
                          "order_purge_plan")
    write_snapshot(ops.apply_deletes(orders, "nursery_orders", "order_id", plan), "nursery_orders")
    write_snapshot(ops.apply_deletes(tables["order_items"], "order_items", "order_item_id", plan), "order_items")
    return plan
