"""Jobs over orders, order lines, quotations and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import orders as ops
from verdant.sources import read_table, write_snapshot


def complete_loading_job(spark: SparkSession, root: str) -> DataFrame:
    """Finish loading: decide LOADED or PARTIALLY_FULFILLED and re-invoice short orders.

    Writes the decisions and the updated orders table as new snapshots and
    returns the decisions (``order_id, new_status, new_total``).
    """
    orders = read_table(spark, root, "nursery_orders")
    items = read_table(spark, root, "order_items")
    result = write_snapshot(ops.complete_loading(orders, items), "loading_decisions")
    write_snapshot(ops.apply_loading_result(orders, result), "nursery_orders")
    return result


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_totals(read_table(spark, root, "nursery_orders"),
                            read_table(spark, root, "order_items"))


def quotation_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_totals(read_table(spark, root, "quotations"),
                                read_table(spark, root, "quotation_items"))


def payment_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_balance(read_table(spark, root, "nursery_orders"),
                               read_table(spark, root, "payments"))


def order_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Nightly reconciliation, written as a new snapshot of the reconciliation table."""
    out = ops.order_reconciliation(read_table(spark, root, "nursery_orders"),
                                   read_table(spark, root, "order_items"),
                                   read_table(spark, root, "payments"))
    return write_snapshot(out, "order_reconciliation")


def order_fees_job(spark: SparkSession, root: str, minimum: str = "100.00",
                   fee_percent: str = "0") -> DataFrame:
    return ops.order_fees(read_table(spark, root, "nursery_orders"), minimum, fee_percent)


def nursery_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.nursery_monthly_sales(read_table(spark, root, "nursery_orders"),
                                     read_table(spark, root, "order_items"))


def order_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_detail(read_table(spark, root, "nursery_orders"),
                            read_table(spark, root, "order_items"))


def quotation_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.quotation_detail(read_table(spark, root, "quotations"),
                                read_table(spark, root, "quotation_items"),
                                read_table(spark, root, "nurseries"),
                                read_table(spark, root, "nursery_orders"))


def nursery_fulfilment_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordered against loaded quantity per seller nursery and month."""
    return ops.nursery_fulfilment(read_table(spark, root, "nursery_orders"), read_table(spark, root, "order_items"))


def nursery_statement_job(spark: SparkSession, root: str, until: str = "2026-06-01") -> DataFrame:
    """Month-end statements of all selling nurseries, written as a new snapshot."""
    return write_snapshot(ops.nursery_statement(read_table(spark, root, "nursery_orders"),
                                                read_table(spark, root, "payments"), until), "nursery_statements")
