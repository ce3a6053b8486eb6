"""Accounts: which closed ones can be deleted for good."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.sources.storage import write_snapshot

NAMES_ACCOUNTS = {
    "nurseries": ["owner_user_id"],
    "quotations": ["created_by_user_id", "assigned_manager_user_id", "customer_user_id"],
    "nursery_orders": ["buyer_user_id", "assigned_manager_user_id"],
    "market_ads": ["created_by_user_id"],
    "user_subscriptions": ["user_id"],
    "payments": ["payer_user_id"],
}
"""Columns that hold a ``user_id``."""
NAMES_DRIVERS = ["dispatches", "driver_pings"]
HOPS = 4
"""Links of a chain followed before the accounts reached are stored."""


def _named(table: DataFrame, columns: list[str]) -> DataFrame:
    """Each id in any of the columns once, from one scan."""
    return table.select(F.explode(F.array(*columns)).alias("id")).filter(F.col("id").isNotNull()).distinct()


def account_purge(tables: dict[str, DataFrame]) -> DataFrame:
    """``user_id, can_go, in_use`` of every closed account.

    A closed account stays if a row that stays names it: a row of another table
    (``in_use``), an open account that it made or changed last, or a closed account
    that itself has to stay.  All others can go together, also those that name only
    each other.  Chains of makers are followed from the accounts that stay, each
    account once, so the passes grow with the longest chain and not with its rows.
    """
    users = tables["users"]
    outside = reduce(DataFrame.union, [_named(tables[t], c) for t, c in NAMES_ACCOUNTS.items()])
    drivers = reduce(DataFrame.union, [_named(tables[t], ["driver_id"]) for t in NAMES_DRIVERS]).withColumnRenamed("id", "driver_id")
    used = outside.union(users.join(drivers, "driver_id", "left_semi").select("user_id")).distinct()
    accounts = write_snapshot(
        users.join(used.withColumn("_used", F.lit(True)), users["user_id"] == used["id"], "left").select(
            "user_id", F.col("deleted_at").isNotNull().alias("closed"), F.coalesce("_used", F.lit(False)).alias("in_use"),
            F.array_compact(F.array("created_by", "updated_by")).alias("names")), "accounts", area="work")
    closed = accounts.filter("closed")
    links = closed.select("user_id", F.explode("names").alias("next")).join(
        closed.select(F.col("user_id").alias("next")), "next", "left_semi")

    started = accounts.filter("not closed").select(F.explode("names").alias("user_id"))
    fresh = write_snapshot(closed.filter("in_use").select("user_id").union(started).distinct()
                           .join(closed.select("user_id"), "user_id", "left_semi"), "held_accounts", area="work")
    held = fresh
    while not fresh.isEmpty():
        step, reached = fresh, []
        for _ in range(HOPS):
            step = links.join(step, "user_id", "left_semi").select(F.col("next").alias("user_id")).distinct()
            reached.append(step)
        fresh = write_snapshot(reduce(DataFrame.union, reached).distinct().join(held, "user_id", "left_anti"),
                               "held_accounts", area="work")
        held = held.union(fresh)
    return closed.join(held.withColumn("_held", F.lit(True)), "user_id", "left").select(
        "user_id", F.col("_held").isNull().alias("can_go"), "in_use")
