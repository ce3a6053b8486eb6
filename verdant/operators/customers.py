"""Customers: the people behind quotations, orders and accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.components import connected
from verdant.sources.storage import write_snapshot

MOBILE_DIGITS = 10


def plain_mobile(mobile: str) -> Column:
    """The last ten digits of a number however it is written; null if it has fewer."""
    digits = F.regexp_replace(mobile, "[^0-9]", "")
    return F.when(F.length(digits) >= MOBILE_DIGITS, F.right(digits, F.lit(MOBILE_DIGITS)))


def _records(table: DataFrame, kind: str, record_id: str, user_id: str, mobile: str, spent: Column) -> DataFrame:
    return table.select(F.lit(kind).alias("kind"), F.col(record_id).alias("record_id"), F.col(user_id).alias("user_id"),
                        plain_mobile(mobile).alias("mobile"), spent.cast("decimal(38,2)").alias("spent"))


def customer_records(quotations: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """``kind, record_id, user_id, mobile, spent, customer_key`` of every quotation,
    order and account that names a user or a mobile.

    Records that share either belong to one customer, also through a chain of
    others.  A customer's key is the smallest of its mobiles, or ``U`` and the user
    id if it has none: as digits sort before letters, that is the smallest name
    linked with the record's own.
    """
    nothing = F.lit(0)
    bought = F.when(F.col("order_status") == "COMPLETED", F.coalesce("total_amount", nothing)).otherwise(nothing)
    found = (_records(quotations, "quotation", "quotation_id", "customer_user_id", "recipient_mobile", nothing)
             .union(_records(orders, "order", "order_id", "buyer_user_id", "customer_mobile", bought))
             .union(_records(users, "account", "user_id", "user_id", "mobile", nothing)))
    user = F.concat(F.lit("U"), F.col("user_id"))
    named = write_snapshot(found.withColumn("name", F.coalesce("mobile", user)).filter(F.col("name").isNotNull()),
                           "named_records", area="work")
    links = named.filter(F.col("mobile").isNotNull() & F.col("user_id").isNotNull()).select(user.alias("a"), F.col("mobile").alias("b"))
    roots = connected(links.distinct()).toDF("name", "root")
    return (named.join(roots, "name", "left")
                 .select("kind", "record_id", "user_id", "mobile", "spent", F.coalesce("root", "name").alias("customer_key")))


def customer_directory(records: DataFrame) -> DataFrame:
    """``customer_key, user_ids, mobiles, quotations, orders, spent`` of every
    customer with a quotation or an order, from ``customer_records``.

    Ids and mobiles are those of all the customer's records, accounts included,
    each once and ascending.  Only completed orders count as spent.
    """
    return (records.groupBy("customer_key")
                   .agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"),
                        F.array_sort(F.collect_set("mobile")).alias("mobiles"),
                        F.count_if(F.col("kind") == "quotation").alias("quotations"),
                        F.count_if(F.col("kind") == "order").alias("orders"),
                        F.sum("spent").cast("decimal(38,2)").alias("spent"))
                   .filter("quotations > 0 OR orders > 0"))
