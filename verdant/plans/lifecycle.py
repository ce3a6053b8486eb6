"""Jobs that move entities through their lifecycles in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import lifecycle as ops
from verdant.functions.core import clean_status, ts_lit
from verdant.operators.fold import MACHINES
from verdant.sources import read_table, write_snapshot


def quotation_convert_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_convert(read_table(spark, root, "quotations"),
                                 ops.order_links(read_table(spark, root, "nursery_orders")))


def notification_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.notification_fanout(ops.quotation_events(read_table(spark, root, "quotations")),
                                   read_table(spark, root, "nurseries"))


def daily_lifecycle_sweep_job(spark: SparkSession, root: str, as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Expire quotations, ads and subscriptions whose deadline passed at ``as_of``.

    Writes the changes and the three updated tables as new snapshots; sweeping
    the written tables again at the same ``as_of`` finds nothing to change.
    """
    quotations = read_table(spark, root, "quotations")
    ads = read_table(spark, root, "market_ads")
    subs = read_table(spark, root, "user_subscriptions")
    changes = write_snapshot(ops.lifecycle_sweep(quotations, ads, subs, as_of), "lifecycle_changes")
    write_snapshot(ops.apply_status_changes(quotations, changes, "quotation", "quotation_id", "status"), "quotations")
    write_snapshot(ops.apply_status_changes(ads, changes, "ad", "ad_id", "status"), "market_ads")
    write_snapshot(ops.apply_status_changes(subs, changes, "subscription", "user_subscription_id",
                                            "subscription_status"), "user_subscriptions")
    return changes


def quotation_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_funnel(read_table(spark, root, "quotations"))


def check_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Status changes, read from each row's timestamps, that no legal path explains."""
    history = ops.status_history(read_table(spark, root, "nursery_orders"),
                                 read_table(spark, root, "quotations"),
                                 read_table(spark, root, "market_ads"),
                                 read_table(spark, root, "user_subscriptions"))
    return ops.check_transitions(history, MACHINES)


def audit_diff_job(spark: SparkSession, root: str, as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Audit rows for the quotation changes a sweep at ``as_of`` makes."""
    quotations = read_table(spark, root, "quotations")
    changes = ops.expired_quotations(quotations, as_of)
    after = ops.apply_status_changes(quotations, changes, "quotation", "quotation_id", "status")
    return ops.audit_diff(quotations, after, "quotation_id",
                          ["status", "converted_order_id", "deleted_at", "total_amount"], "quotation", as_of)


def approval_expiry_job(spark: SparkSession, root: str, as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Nursery and driver applications still pending at ``as_of`` and whether they lapsed.

    Pending means status PENDING (any case, blanks trimmed), not deleted and
    sent in by ``as_of``.  Drivers are named by their account.
    """
    def pending(table: str, entity: str, key: str, status: str, sent_in: str) -> DataFrame:
        return (read_table(spark, root, table)
                .filter((clean_status(status) == "PENDING") & F.col("deleted_at").isNull()
                        & (F.col(sent_in) <= ts_lit(as_of)))
                .select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), F.col(sent_in).alias("submitted_at")))

    nurseries = pending("nurseries", "nursery", "nursery_id", "status", "created_at")
    return ops.approval_expiry(
        nurseries.unionByName(pending("users", "driver", "user_id", "approval_status", "applied_at")), as_of)
