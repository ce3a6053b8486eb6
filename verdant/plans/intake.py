"""Jobs over what users send and over their accounts."""

from __future__ import annotations

from functools import reduce
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import accounts, customers, drivers, intake
from verdant.sources import new_version_dir, read_table, update_dataset, write_snapshot


def quotation_intake_job(spark: SparkSession, root: str) -> DataFrame:
    """Create a numbered draft for every new request without a fault.

    Each run that finds new requests publishes a version with the quotations and
    lines it created and the faulty requests with their reason; requests of
    earlier versions are left alone.  Of two runs at the same time one publishes
    first, and the other starts again behind it, so no code is given out twice.
    Returns the quotations of all requests in the folder.
    """
    requests = read_table(spark, root, "quotation_requests")
    quotations = read_table(spark, root, "quotations").select("quotation_id", "quotation_code")
    items = read_table(spark, root, "quotation_items")

    def with_earlier(df: DataFrame, versions: list[str], part: str) -> DataFrame:
        earlier = [spark.read.parquet(f"{v}/{part}").select(*df.columns) for v in versions]
        return reduce(DataFrame.unionByName, earlier, df)

    def create(versions: list[str]) -> str | None:
        taken = with_earlier(requests.select("request_id").limit(0), versions, "quotations")
        taken = with_earlier(taken, versions, "faulty")
        fresh = write_snapshot(intake.judged_requests(requests).join(taken, "request_id", "left_anti"),
                               "new_requests", area="work")
        if fresh.isEmpty():
            return None
        version = new_version_dir(spark, "tables", "quotation_intake")
        made = write_snapshot(intake.new_quotations(fresh, with_earlier(quotations, versions, "quotations")),
                              "new_quotations", area="work")
        made.drop("items").write.parquet(f"{version}/quotations")
        intake.new_quotation_lines(made, with_earlier(items, versions, "quotation_items")) \
              .write.parquet(f"{version}/quotation_items")
        fresh.filter(F.col("reason").isNotNull()).write.parquet(f"{version}/faulty")
        return version

    versions = update_dataset(spark, f"quotation_intake/{md5(root.rstrip('/').encode()).hexdigest()}", create)
    columns = "request_id bigint, quotation_id bigint, quotation_code string, status string, lines bigint, " \
              "total_amount decimal(38,2)"
    created = with_earlier(spark.createDataFrame([], columns), versions, "quotations")
    return created.join(requests, "request_id", "left_semi")


def driver_roster_job(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Who may drive on the day of ``as_of``, and trips driven without permission.

    Writes the accounts with the driver applications that have lapsed by then.
    """
    users = read_table(spark, root, "users")
    write_snapshot(drivers.lapsed_applications(users, as_of), "users")
    return drivers.driver_roster(users, read_table(spark, root, "driver_pings"), as_of)


def account_purge_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed accounts that can be deleted for good; writes the accounts without them."""
    names = ["users", *accounts.NAMES_ACCOUNTS, *accounts.NAMES_DRIVERS]
    tables = {t: read_table(spark, root, t) for t in names}
    plan = write_snapshot(accounts.account_purge(tables), "account_purge")
    write_snapshot(tables["users"].join(plan.filter("can_go"), "user_id", "left_anti"), "users")
    return plan


def customer_directory_job(spark: SparkSession, root: str) -> DataFrame:
    """One entry per customer, whatever accounts and numbers the person used.

    Writes the directory, and as ``customer_records`` whose each quotation and order is.
    """
    tables = [read_table(spark, root, t) for t in ("quotations", "nursery_orders", "users")]
    records = write_snapshot(customers.customer_records(*tables), "identified_records", area="work")
    write_snapshot(records.filter("kind != 'account'").select("kind", "record_id", "customer_key"), "customer_records")
    return write_snapshot(customers.customer_directory(records), "customer_directory")
