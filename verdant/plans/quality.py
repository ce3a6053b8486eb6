"""Jobs that validate the marketplace tables and load them as a versioned dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import quality as ops
from verdant.operators import violations
from verdant.sources import (TABLES, new_version_dir, publish_version, read_declared, read_table,
                             write_snapshot)

DATASET = "marketplace"


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in names}


def check_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_columns(_tables(spark, root, ["quotations", "nursery_orders", "payments",
                                                   "market_ads", "user_subscriptions"]))


def check_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_rows(_tables(spark, root, ["nurseries", "market_ads", "driver_pings",
                                                "nursery_inventory", "payments"]))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return violations.check_unique(_tables(spark, root, [
        "nurseries", "nursery_inventory", "quotations", "nursery_orders", "market_ads",
        "market_ad_views", "driver_pings", "payments", "user_subscriptions"]))


def check_partial_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_partial_unique(read_table(spark, root, "user_subscriptions"))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return violations.check_foreign_keys(_tables(spark, root, [t for t in TABLES if t != "driver_pings"]))


def check_business_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_business_rules(read_table(spark, root, "market_ads"),
                                    read_table(spark, root, "user_subscriptions"),
                                    read_table(spark, root, "quotations"),
                                    read_table(spark, root, "payments"))


def check_conversion_links_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.check_conversion_links(read_table(spark, root, "quotations"),
                                      read_table(spark, root, "nursery_orders"))


def violation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the dataset, written to a quarantine table.

    The source tables stay untouched and loadable; ``ops.valid_rows`` selects
    the rows of a table that carry no row-level violation.
    """
    report = violations.violation_report(violations.violating_rows(_tables(spark, root, TABLES)))
    return write_snapshot(report, "violations", area="quarantine")


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.table_counts(_tables(spark, root, TABLES))


def load_table_job(spark: SparkSession, root: str, table: str = "quotations") -> DataFrame:
    """One table read with its declared types, each row marked accepted or not."""
    return read_declared(spark, root, table)


def dataset_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all twelve tables as one dataset version, all or nothing.

    Reads every table with its declared types (a value that does not convert
    is a violation), runs the column, row, key and reference rules in one pass
    over each table, and writes the violations to a fresh version directory.  If
    there are none, the tables follow and the version is published; otherwise the
    version published before stays as it was.  Returns per-table counts.
    """
    declared = {t: read_declared(spark, root, t) for t in TABLES}
    version = new_version_dir(spark, "datasets", DATASET)
    violations.violating_rows(declared).write.parquet(f"{version}/_violations")
    broken = spark.read.parquet(f"{version}/_violations")
    summary = violations.dataset_summary(declared, broken).collect()  # one row per table
    ok = next(r for r in summary if r["table_name"] == "ALL")["violation_rows"] == 0
    if ok:
        for t, df in declared.items():
            df.drop("accepted", "reason").write.parquet(f"{version}/{t}")
        publish_version(spark, DATASET, version)
    counts = spark.createDataFrame([(*r[:3], ok) for r in summary],
                                   "table_name string, rows_read bigint, violation_rows bigint, published boolean")
    return write_snapshot(counts, "load_summary", area="datasets")
