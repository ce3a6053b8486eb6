"""Data-quality rules over the marketplace tables.

The rules are data (``RuleBook``): allowed values, required columns, row
conditions, unique keys (some among certain rows only) and references.  Checks
report every violation as rows instead of rejecting a write, with one pass per
table.  Keys and references are checked in ``operators.violations``.  A null
passes every rule but a required-value rule, and a key containing a null never
collides.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


QUOTATION_STATUSES = ("CUSTOMER_DRAFT", "CUSTOMER_SENT", "CUSTOMER_ACCEPTED", "CUSTOMER_REJECTED",
                      "CONVERTED", "EXPIRED", "INTERNAL_DRAFT")
ORDER_STATUSES = ("PENDING", "CONFIRMED", "LOADING", "LOADED", "PARTIALLY_FULFILLED", "COMPLETED",
                  "CANCELLED")
AD_STATUSES = ("DRAFT", "PUBLISHED", "PAUSED", "EXPIRED", "ARCHIVED")
PAYMENT_STATUSES = ("SUCCESS", "PENDING", "FAILED", "REFUNDED")
BILLING_CYCLES = ("MONTHLY", "SIX_MONTH", "YEARLY")
PAYMENT_METHODS = ("UPI", "CARD", "CASH", "BANK_TRANSFER", "NET_BANKING", "WALLET", "COD",
                   "CHEQUE", "OTHER")


@dataclass(frozen=True)
class RowRule:
    """A named condition rows of ``table`` must meet; a null result passes."""
    table: str
    name: str
    ok: Column
    detail: Column | None = None


@dataclass
class RuleBook:
    enums: list[tuple[str, str, tuple[str, ...]]] = field(default_factory=list)
    required: list[tuple[str, str]] = field(default_factory=list)
    rows: list[RowRule] = field(default_factory=list)
    unique: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    partial: list[tuple[str, tuple[str, ...], Column]] = field(default_factory=list)
    references: list[tuple[str, str, str, str]] = field(default_factory=list)


def marketplace_rules() -> RuleBook:
    """The rule book of the twelve marketplace tables."""
    book = RuleBook()
    book.enums = [
        ("quotations", "status", QUOTATION_STATUSES),
        ("quotations", "quotation_type", ("CUSTOMER", "INTERNAL")),
        ("nursery_orders", "order_status", ORDER_STATUSES),
        ("market_ads", "status", AD_STATUSES),
        ("payments", "payment_status", PAYMENT_STATUSES),
        ("user_subscriptions", "billing_cycle", BILLING_CYCLES),
    ]
    book.required = [("quotations", "nursery_id")]
    for table, lat, lon in (("nurseries", "latitude", "longitude"),
                            ("market_ads", "pickup_latitude", "pickup_longitude"),
                            ("driver_pings", "latitude", "longitude")):
        book.rows.append(RowRule(table, "lat_range", F.col(lat).between(-90, 90), F.col(lat).cast("string")))
        book.rows.append(RowRule(table, "lon_range", F.col(lon).between(-180, 180), F.col(lon).cast("string")))
    book.rows.append(RowRule("nursery_inventory", "quantity_nonneg", F.col("available_quantity") >= 0,
                             F.col("available_quantity").cast("string")))
    book.rows.append(RowRule("payments", "amount_nonneg", F.col("amount") >= 0, F.col("amount").cast("string")))
    first_columns = {
        "nurseries": "nursery_id", "nursery_inventory": "inventory_id", "quotations": "quotation_id",
        "nursery_orders": "order_id", "market_ads": "ad_id", "market_ad_views": "view_id",
        "driver_pings": "location_id", "payments": "payment_id",
        "user_subscriptions": "user_subscription_id",
    }
    book.unique = [(t, (c,)) for t, c in first_columns.items()]
    book.unique += [("nurseries", ("nursery_code",)), ("market_ads", ("ad_code",)),
                    ("quotations", ("quotation_code",)), ("nursery_orders", ("order_code",)),
                    ("payments", ("payment_code",)), ("user_subscriptions", ("subscription_code",)),
                    ("nursery_inventory", ("inventory_code",)),
                    ("nursery_inventory", ("nursery_id", "plant_id", "size_id"))]
    book.partial = [("user_subscriptions", ("user_id",), F.col("subscription_status") == "ACTIVE")]
    nursery_refs = [("nursery_inventory", "nursery_id"), ("quotations", "nursery_id"),
                    ("quotations", "buyer_nursery_id"), ("nursery_orders", "nursery_id"),
                    ("nursery_orders", "seller_nursery_id"), ("nursery_orders", "buyer_nursery_id"),
                    ("market_ads", "nursery_id"), ("market_ad_views", "nursery_id")]
    book.references = [(t, c, "nurseries", "nursery_id") for t, c in nursery_refs]
    book.references += [
        ("quotation_items", "quotation_id", "quotations", "quotation_id"),
        ("nursery_orders", "quotation_id", "quotations", "quotation_id"),
        ("order_items", "order_id", "nursery_orders", "order_id"),
        ("quotations", "converted_order_id", "nursery_orders", "order_id"),
        ("payments", "order_id", "nursery_orders", "order_id"),
        ("market_ad_views", "ad_id", "market_ads", "ad_id"),
        ("user_subscriptions", "plan_id", "subscription_plans", "plan_id"),
        ("payments", "user_subscription_id", "user_subscriptions", "user_subscription_id"),
    ]
    return book


def row_key(df: DataFrame) -> Column:
    """The row's first column as a string: the key violations are reported under."""
    return F.col(df.columns[0]).cast("string")


def _failed_rules(checks: list[tuple[str, Column, Column]]) -> Column:
    """Array of ``(rule, detail)`` for the checks whose condition is false."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(ok, F.lit(True)), F.struct(F.lit(name).alias("rule"), detail.alias("detail")))
        for name, ok, detail in checks]))


def column_checks(book: RuleBook, table: str) -> list[tuple[str, Column, Column]]:
    checks = []
    for t, c, allowed in book.enums:
        if t == table:
            checks.append((f"enum:{c}", F.col(c).isin(*allowed), F.col(c).cast("string")))
    for t, c in book.required:
        if t == table:
            checks.append((f"required:{c}", F.col(c).isNotNull(), F.lit("null")))
    return checks


def row_checks(book: RuleBook, table: str) -> list[tuple[str, Column, Column]]:
    return [(r.name, r.ok, r.detail if r.detail is not None else F.lit(None).cast("string"))
            for r in book.rows if r.table == table]


def _explode_failures(tables: dict[str, DataFrame], checks_of) -> DataFrame | None:
    parts = []
    for table, df in tables.items():
        checks = checks_of(table)
        if not checks:
            continue
        parts.append(df.select(F.lit(table).alias("table_name"), row_key(df).alias("row_key"),
                               F.explode(_failed_rules(checks)).alias("f"))
                       .select("table_name", F.col("f.rule").alias("rule"), "row_key",
                               F.col("f.detail").alias("detail")))
    return reduce(DataFrame.unionByName, parts) if parts else None


def check_columns(tables: dict[str, DataFrame], book: RuleBook | None = None,
                  with_detail: bool = False) -> DataFrame:
    """Values outside their allowed set and missing required values.

    One row per ``(table_name, rule, row_key)``; matching is exact (case and
    blanks count).
    """
    book = book or marketplace_rules()
    out = _explode_failures(tables, lambda t: column_checks(book, t))
    return _distinct_violations(out, with_detail)


def check_rows(tables: dict[str, DataFrame], book: RuleBook | None = None,
               with_detail: bool = False) -> DataFrame:
    """Row conditions (coordinate bounds, non-negative amounts); nulls pass."""
    book = book or marketplace_rules()
    out = _explode_failures(tables, lambda t: row_checks(book, t))
    return _distinct_violations(out, with_detail)


def _distinct_violations(df: DataFrame, with_detail: bool) -> DataFrame:
    if with_detail:
        return df.groupBy("table_name", "rule", "row_key").agg(F.min("detail").alias("detail"))
    return df.select("table_name", "rule", "row_key").distinct()


def check_partial_unique(subscriptions: DataFrame) -> DataFrame:
    """At most one subscription exactly ``ACTIVE`` per user.

    Users are counted first; the ids are gathered only for the users that
    break the rule, so no list is built for the common single-row case.
    """
    active = subscriptions.filter(F.col("subscription_status") == "ACTIVE").select(
        "user_id", "user_subscription_id")
    offenders = (active.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))
                       .filter(F.col("count") > 1))
    ids = (active.join(offenders.select("user_id"), "user_id", "left_semi")
                 .groupBy("user_id")
                 .agg(F.sort_array(F.collect_list("user_subscription_id")).alias("subscription_ids")))
    return offenders.join(ids, "user_id").select("user_id", "count", "subscription_ids")


def check_business_rules(ads: DataFrame, subscriptions: DataFrame, quotations: DataFrame,
                         payments: DataFrame, max_photos: int = 10) -> DataFrame:
    """Rules the schema does not enforce, as ``(rule, row_key)``.

    ``max_photos``: more than ``max_photos`` photos on an ad;
    ``one_active_subscription``: a user with several subscriptions exactly
    ``ACTIVE``; ``customer_recipient``: a customer quotation without a
    recipient name; ``payment_method``: a method outside the documented list.
    """
    photos = F.size(F.from_json("photos", "array<string>"))
    too_many = ads.filter(photos > max_photos).select(F.lit("max_photos").alias("rule"),
                                                      F.col("ad_id").cast("string").alias("row_key"))
    multi = (subscriptions.filter(F.col("subscription_status") == "ACTIVE")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
             .select(F.lit("one_active_subscription").alias("rule"), F.col("user_id").cast("string").alias("row_key")))
    no_recipient = (quotations.filter((F.col("quotation_type") == "CUSTOMER")
                                      & (F.col("recipient_name").isNull() | (F.trim("recipient_name") == "")))
                    .select(F.lit("customer_recipient").alias("rule"),
                            F.col("quotation_id").cast("string").alias("row_key")))
    bad_method = (payments.filter(F.col("payment_method").isNotNull()
                                  & ~F.col("payment_method").isin(*PAYMENT_METHODS))
                  .select(F.lit("payment_method").alias("rule"), F.col("payment_id").cast("string").alias("row_key")))
    return too_many.unionByName(multi).unionByName(no_recipient).unionByName(bad_method).distinct()


def check_conversion_links(quotations: DataFrame, orders: DataFrame) -> DataFrame:
    """Converted quotations without a consistent order link.

    ``no_order``: no order named; ``order_missing``: the order does not
    exist; ``order_points_elsewhere``: the order names another quotation.
    """
    conv = quotations.filter(F.col("status") == "CONVERTED").select("quotation_id", "converted_order_id")
    o = orders.select(F.col("order_id").alias("converted_order_id"),
                      F.col("quotation_id").alias("_order_quotation"), F.lit(True).alias("_found"))
    j = conv.join(o, "converted_order_id", "left")
    reason = (F.when(F.col("converted_order_id").isNull(), F.lit("no_order"))
               .when(F.col("_found").isNull(), F.lit("order_missing"))
               .when(F.col("_order_quotation").isNotNull()
                     & (F.col("_order_quotation") != F.col("quotation_id")), F.lit("order_points_elsewhere")))
    return (j.select("quotation_id", "converted_order_id", reason.alias("reason"))
             .filter(F.col("reason").isNotNull()).distinct())


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with each table's row count (repeated rows counted each time).

    Counts are unioned as ``(table, n)`` rows and pivoted on the known table
    names, which needs no join between the tables.
    """
    names = list(tables)
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n")
        for name, df in tables.items()])
    return counts.groupBy().pivot("table", names).agg(F.first("n")).select(*names)


def valid_rows(table: DataFrame, violations: DataFrame, table_name: str) -> DataFrame:
    """Rows of ``table`` without a violation of their own.

    Violations of key rules name the repeated value, not a row, and drop none.
    """
    of_a_key = F.col("rule").startswith("unique:") | F.col("rule").startswith("partial_unique:")
    bad = (violations.filter((F.col("table_name") == table_name) & ~of_a_key)
                     .select(F.col("row_key").alias("_k")).distinct())
    return table.join(bad, row_key(table) == F.col("_k"), "left_anti")
