"""Order and quotation money: loading completion, totals, payments, fees.

All money stays in exact decimals.  A line amount is rounded half-up to cents
before summing, and sums are widened to ``decimal(38,2)``.  Line tables are
pre-aggregated per header before they meet the header table, so the shuffle
carries one partial row per header and partition instead of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.core import billed_quantity, date_lit, line_amount, money, month_start

LOADING = "LOADING"
LOADED = "LOADED"
PARTIALLY_FULFILLED = "PARTIALLY_FULFILLED"


def order_line_rollup(items: DataFrame) -> DataFrame:
    """Per order: computed total (loaded quantities where short), short flag, line count."""
    billed = billed_quantity("quantity", "loaded_quantity")
    short = F.col("loaded_quantity").isNotNull() & (F.col("loaded_quantity") < F.col("quantity"))
    return (items
            .select("order_id",
                    line_amount(billed, "unit_price").alias("amount"),
                    short.alias("short"))
            .groupBy("order_id")
            .agg(money(F.sum("amount")).alias("line_total"),
                 F.bool_or("short").alias("any_short"),
                 F.count(F.lit(1)).alias("line_count")))


def complete_loading(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Finish loading every order whose status is exactly ``LOADING``.

    An order with a line loaded short (loaded quantity present and below the
    ordered quantity) becomes ``PARTIALLY_FULFILLED`` and is re-invoiced from
    the loaded quantities; otherwise it becomes ``LOADED`` and keeps its stored
    total (a null total stays null).  An order without lines is ``LOADED``.

    Returns ``order_id, new_status, new_total decimal(38,2)``.
    """
    loading = orders.filter(F.col("order_status") == LOADING).select("order_id", "total_amount")
    # Only lines of loading orders are rolled up: the semi-join shuffles (or
    # broadcasts) on order_id, which the rollup's grouping then reuses.
    lines = order_line_rollup(items.join(loading.select("order_id"), "order_id", "left_semi"))
    joined = loading.join(lines, "order_id", "left")
    short = F.coalesce(F.col("any_short"), F.lit(False))
    return joined.select(
        "order_id",
        F.when(short, F.lit(PARTIALLY_FULFILLED)).otherwise(F.lit(LOADED)).alias("new_status"),
        F.when(short, F.col("line_total")).otherwise(money("total_amount")).alias("new_total"))


def apply_loading_result(orders: DataFrame, result: DataFrame) -> DataFrame:
    """The orders table with ``complete_loading`` results written into it."""
    r = result.select("order_id", F.col("new_status").alias("_status"),
                      F.col("new_total").alias("_total"), F.lit(True).alias("_hit"))
    out = orders.join(r, "order_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.select(*[
        F.when(hit, F.col("_status")).otherwise(F.col(c)).alias(c) if c == "order_status"
        else F.when(hit, F.col("_total").cast("decimal(15,2)")).otherwise(F.col(c)).alias(c)
        if c == "total_amount" else F.col(c)
        for c in orders.columns])


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute each order's total from its lines and report drift.

    ``computed_total`` bills loaded quantities where a line was loaded short
    and is 0 for an order without lines; ``drift`` is null when the stored
    total is null.  Lines of unknown orders are ignored.
    """
    lines = order_line_rollup(items)
    out = orders.select("order_id", "total_amount").join(lines, "order_id", "left")
    computed = F.coalesce(F.col("line_total"), money(F.lit(0)))
    return out.select(
        "order_id",
        computed.alias("computed_total"),
        F.col("total_amount").alias("stored_total"),
        money(computed - F.col("total_amount")).alias("drift"))


def quotation_totals(quotations: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute each quotation's total from its lines; unpriced lines add 0."""
    lines = (items.select("quotation_id", line_amount("quantity", "unit_price").alias("amount"))
                  .groupBy("quotation_id").agg(money(F.sum("amount")).alias("line_total")))
    out = quotations.select("quotation_id", "total_amount").join(lines, "quotation_id", "left")
    computed = F.coalesce(F.col("line_total"), money(F.lit(0)))
    return out.select(
        "quotation_id",
        computed.alias("computed_total"),
        F.col("total_amount").alias("stored_total"),
        money(computed - F.col("total_amount")).alias("drift"))


def successful_order_payments(payments: DataFrame) -> DataFrame:
    """Per order: sum and count of payments for an order with status exactly SUCCESS."""
    return (payments
            .filter((F.col("payment_for") == "ORDER") & (F.col("payment_status") == "SUCCESS")
                    & F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(money(F.sum("amount")).alias("paid"), F.count(F.lit(1)).alias("payments")))


def payment_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Successful order payments against each order's stored total.

    Subscription payments and payments naming unknown orders are ignored.
    """
    paid = successful_order_payments(payments)
    out = orders.select("order_id", "total_amount").join(paid, "order_id", "left")
    paid_col = F.coalesce(F.col("paid"), money(F.lit(0)))
    return out.select(
        "order_id",
        F.col("total_amount").alias("total"),
        paid_col.alias("paid"),
        F.coalesce(F.col("payments"), F.lit(0).cast("bigint")).alias("payments"),
        money(F.col("total_amount") - paid_col).alias("outstanding"))


def order_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Nightly reconciliation of every order: lines, stored total and payments.

    ``status_flag`` is ``NO_LINES`` without lines, else ``DRIFT`` when the
    stored total is null or differs, else ``UNPAID`` while a balance remains,
    else ``OK``.
    """
    lines = order_line_rollup(items)
    paid = successful_order_payments(payments).select("order_id", "paid")
    out = (orders.select("order_id", "total_amount")
                 .join(lines, "order_id", "left")
                 .join(paid, "order_id", "left"))
    line_total = F.coalesce(F.col("line_total"), money(F.lit(0)))
    paid_col = F.coalesce(F.col("paid"), money(F.lit(0)))
    drift = money(line_total - F.col("total_amount"))
    balance = money(line_total - paid_col)
    flag = (F.when(F.coalesce(F.col("line_count"), F.lit(0)) == 0, F.lit("NO_LINES"))
             .when(drift.isNull() | (drift != 0), F.lit("DRIFT"))
             .when(balance > 0, F.lit("UNPAID"))
             .otherwise(F.lit("OK")))
    return out.select(
        "order_id",
        line_total.alias("line_total"),
        F.col("total_amount").alias("stored_total"),
        drift.alias("drift"),
        paid_col.alias("paid"),
        balance.alias("balance"),
        flag.alias("status_flag"))


def order_fees(orders: DataFrame, minimum: str = "100.00", fee_percent: str = "0") -> DataFrame:
    """Flag orders below the minimum order value and compute the platform fee.

    Parameters are decimal strings (the configured values are kept exact).
    The fee is rounded half-up to cents; a null total gives nulls.
    """
    total = F.col("total_amount")
    fee = F.round(total * F.lit(fee_percent).cast("decimal(9,4)") / F.lit(100), 2)
    return orders.select(
        "order_id",
        (total < F.lit(minimum).cast("decimal(15,2)")).alias("below_minimum"),
        fee.cast("decimal(15,2)").alias("fee"))


def seller_id(orders_alias: str | None = None):
    p = f"{orders_alias}." if orders_alias else ""
    return F.coalesce(F.col(f"{p}nursery_id"), F.col(f"{p}seller_nursery_id"))


def nursery_monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly completed sales per seller nursery.

    Orders exactly ``COMPLETED`` or ``PARTIALLY_FULFILLED`` and not deleted;
    the seller is ``nursery_id`` else ``seller_nursery_id``.  Revenue is the
    recomputed line total.  Returns ``seller_id, month, orders, revenue, buyers``.
    """
    done = (orders
            .filter(F.col("order_status").isin("COMPLETED", PARTIALLY_FULFILLED)
                    & F.col("deleted_at").isNull())
            .select("order_id", seller_id().alias("seller_id"),
                    month_start("order_date").alias("month"), "buyer_user_id")
            .filter(F.col("seller_id").isNotNull()))
    lines = order_line_rollup(items).select("order_id", "line_total")
    per_order = done.join(lines, "order_id", "left")
    return (per_order
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money(F.sum(F.coalesce(F.col("line_total"), money(F.lit(0))))).alias("revenue"),
                 F.countDistinct("buyer_user_id").alias("buyers")))


def order_detail(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with its lines nested in ascending ``order_item_id``.

    Lines naming a missing order are dropped; an order without lines gets an
    empty list.  Lines are grouped per order before the join, so the nested
    list is built where the lines already are.
    """
    line = F.struct("order_item_id", "plant_id", "quantity", "unit_price", "loaded_quantity")
    nested = items.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    empty = F.array().cast(nested.schema["lines"].dataType)
    return (orders.select("order_id", "order_code", "order_status")
                  .join(nested, "order_id", "left")
                  .select("order_id", "order_code", "order_status",
                          F.coalesce(F.col("lines"), empty).alias("lines")))


def quotation_detail(quotations: DataFrame, items: DataFrame, nurseries: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """Each quotation with its issuing nursery, linked order code and nested lines."""
    line = F.struct("quotation_item_id", "plant_id", "quantity", "unit_price")
    nested = (items.groupBy("quotation_id")
                   .agg(F.array_sort(F.collect_list(line)).alias("lines"),
                        F.count(F.lit(1)).alias("line_count")))
    empty = F.array().cast(nested.schema["lines"].dataType)
    issuer = nurseries.select(F.col("nursery_id"), F.col("nursery_name"))
    linked = orders.select(F.col("order_id").alias("converted_order_id"), "order_code")
    return (quotations.select("quotation_id", "nursery_id", "converted_order_id")
            .join(issuer, "nursery_id", "left")
            .join(linked, "converted_order_id", "left")
            .join(nested, "quotation_id", "left")
            .select("quotation_id", "nursery_name", "order_code",
                    F.coalesce(F.col("line_count"), F.lit(0).cast("bigint")).alias("line_count"),
                    F.coalesce(F.col("lines"), empty).alias("lines")))


# ---- line edits ----------------------------------------------------------------

LINE_ACTIONS = ("add", "change", "remove", "set_loaded")


def order_item_apply(orders: DataFrame, items: DataFrame, edits: DataFrame) -> DataFrame:
    """Judge a batch of order line edits against each order's current status.

    ``edits``: ``edit_id, order_id, order_item_id (null for add), ts, seq,
    action, plant_id, quantity, unit_price, loaded_quantity``.  Lines may be
    added, changed or removed while the order is unlocked (``PENDING``,
    ``CONFIRMED`` or ``LOADING``, exactly); the loaded quantity may be set only
    while it is ``LOADING``.  Refusals: ``unknown_order``, ``unknown_line``
    (the line does not belong to the order), ``bad_quantity`` (a quantity
    that is not positive, a loaded quantity below zero), ``locked``,
    ``not_loading``, ``unknown_action``, ``removed_line`` (an accepted removal
    came before).  Returns every edit with
    ``accepted`` and ``reason``; ``apply_item_edits`` writes the accepted ones.
    """
    status = orders.select("order_id", F.col("order_status").alias("_status")).dropDuplicates(["order_id"])
    lines = items.select("order_item_id", F.col("order_id").alias("_line_order")).dropDuplicates(["order_item_id"])
    j = edits.join(status, "order_id", "left").join(lines, "order_item_id", "left")
    action = F.lower(F.trim("action"))
    unlocked = F.col("_status").isin("PENDING", "CONFIRMED", "LOADING")
    needs_line = action.isin("change", "remove", "set_loaded")
    bad_qty = (((action == "add") | ((action == "change") & F.col("quantity").isNotNull()))
               & ~F.coalesce(F.col("quantity") > 0, F.lit(False))) | \
              ((action == "set_loaded") & ~F.coalesce(F.col("loaded_quantity") >= 0, F.lit(False)))
    reason = (F.when(~action.isin(*LINE_ACTIONS) | action.isNull(), F.lit("unknown_action"))
               .when(F.col("_status").isNull(), F.lit("unknown_order"))
               .when(needs_line & ~F.coalesce(F.col("_line_order") == F.col("order_id"), F.lit(False)),
                     F.lit("unknown_line"))
               .when(bad_qty, F.lit("bad_quantity"))
               .when((action == "set_loaded") & (F.col("_status") != "LOADING"), F.lit("not_loading"))
               .when((action != "set_loaded") & ~unlocked, F.lit("locked")))
    judged = j.select("edit_id", "order_id", "order_item_id", "ts", "seq", action.alias("action"),
                      "plant_id", "quantity", "unit_price", "loaded_quantity", reason.alias("reason"))
    removals = (judged.filter((F.col("action") == "remove") & F.col("reason").isNull())
                      .groupBy("order_item_id").agg(F.min(F.struct("ts", "seq")).alias("_removed")))
    gone = F.col("reason").isNull() & (F.struct("ts", "seq") > F.col("_removed"))
    return (judged.join(removals, "order_item_id", "left")
                  .withColumn("reason", F.when(gone, F.lit("removed_line")).otherwise(F.col("reason")))
                  .select("edit_id", "order_id", "order_item_id", "ts", "seq", "action", "plant_id", "quantity",
                          "unit_price", "loaded_quantity", F.col("reason").isNull().alias("accepted"), "reason"))


def apply_item_edits(items: DataFrame, decisions: DataFrame, new_ids: DataFrame) -> DataFrame:
    """The next order lines table after the accepted edits.

    The latest accepted value of each field wins, and removed lines are left
    out.  All other columns stay as they are; of an added line they are null.
    A line's stored total follows its new quantity and price.  ``new_ids``
    (``edit_id, order_item_id``) numbers the accepted additions.
    """
    ok = decisions.filter("accepted")

    def latest(column: str, action: str):
        given = F.col(column).isNotNull() & (F.col("action") == action)
        return F.max_by(column, F.when(given, F.struct("ts", "seq")))

    per_line = (ok.filter(F.col("action") != "add").groupBy("order_item_id")
                  .agg(latest("quantity", "change").alias("_q"), latest("unit_price", "change").alias("_p"),
                       latest("loaded_quantity", "set_loaded").alias("_l"),
                       F.bool_or(F.col("action") == "remove").alias("_gone")))
    edited = {"quantity": F.coalesce("_q", "quantity"), "unit_price": F.coalesce("_p", "unit_price"),
              "loaded_quantity": F.coalesce("_l", "loaded_quantity")}
    if "total_price" in items.columns:
        changed = F.col("_q").isNotNull() | F.col("_p").isNotNull()
        total = F.round(edited["quantity"] * edited["unit_price"], 2).cast(items.schema["total_price"].dataType)
        edited["total_price"] = F.when(changed, total).otherwise(F.col("total_price"))
    kept = (items.join(per_line, "order_item_id", "left").filter(~F.coalesce("_gone", F.lit(False)))
                 .withColumns(edited).select(*items.columns))
    added = (ok.filter(F.col("action") == "add").drop("order_item_id").join(new_ids, "edit_id")
               .select("order_item_id", "order_id", "plant_id", "quantity", "unit_price"))
    return kept.unionByName(added, allowMissingColumns=True)


def nursery_fulfilment(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller nursery and month: how much of what was ordered was loaded.

    Orders whose loading finished (exactly ``LOADED``, ``PARTIALLY_FULFILLED``
    or ``COMPLETED``) and not deleted, by the month of ``order_date``; the
    seller is ``nursery_id`` else ``seller_nursery_id``.  A line's loaded
    quantity is its loaded quantity when short, else the ordered quantity.
    Returns ``seller_id, month, orders, partial_orders, short_lines,
    ordered_quantity, loaded_quantity, fill_rate`` (loaded over ordered, null
    when nothing was ordered).  Lines are summed per order first.
    """
    short = F.col("loaded_quantity").isNotNull() & (F.col("loaded_quantity") < F.col("quantity"))
    per_order = (items.groupBy("order_id")
                      .agg(F.sum("quantity").alias("_ordered"),
                           F.sum(billed_quantity("quantity", "loaded_quantity")).alias("_loaded"),
                           F.count_if(short).alias("_short")))
    done = (orders.filter(F.col("order_status").isin("LOADED", PARTIALLY_FULFILLED, "COMPLETED")
                          & F.col("deleted_at").isNull())
                  .select("order_id", seller_id().alias("seller_id"), month_start("order_date").alias("month"),
                          "order_status")
                  .filter(F.col("seller_id").isNotNull()))
    ordered = money(F.coalesce(F.sum("_ordered"), F.lit(0)))
    loaded = money(F.coalesce(F.sum("_loaded"), F.lit(0)))
    out = (done.join(per_order, "order_id", "left")
               .groupBy("seller_id", "month")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.count_if(F.col("order_status") == PARTIALLY_FULFILLED).alias("partial_orders"),
                    F.coalesce(F.sum("_short"), F.lit(0)).cast("bigint").alias("short_lines"),
                    ordered.alias("ordered_quantity"), loaded.alias("loaded_quantity")))
    rate = F.when(F.col("ordered_quantity") != 0,
                  F.col("loaded_quantity").cast("double") / F.col("ordered_quantity").cast("double"))
    return out.withColumn("fill_rate", rate)


def nursery_statement(orders: DataFrame, payments: DataFrame, until) -> DataFrame:
    """Monthly statement per selling nursery: billed, received and the balance still owed.

    Billed are live orders whose loading finished, by the month of
    ``order_date``; received are successful order payments for any order of
    the seller, by the month of payment (else of creation).  Every month from
    the seller's first to ``until`` has a row.  The running balance is taken
    over one row per seller and month, never over orders or payments.
    """
    last = date_lit(until)
    sold = orders.withColumn("seller_id", seller_id()).filter(F.col("seller_id").isNotNull())
    billed = (sold.filter(F.col("deleted_at").isNull()
                          & F.col("order_status").isin(LOADED, PARTIALLY_FULFILLED, "COMPLETED"))
                  .groupBy("seller_id", month_start("order_date").alias("month"))
                  .agg(F.sum(F.coalesce("total_amount", F.lit(0))).alias("billed"))
                  .withColumn("received", F.lit(0)))
    per_order = (payments.filter((F.col("payment_for") == "ORDER") & (F.col("payment_status") == "SUCCESS"))
                         .groupBy("order_id", month_start(F.coalesce("payment_date", "created_at")).alias("month"))
                         .agg(F.sum("amount").alias("_paid")))
    received = (per_order.join(sold.select("order_id", "seller_id").distinct(), "order_id")
                         .groupBy("seller_id", "month").agg(F.sum("_paid").alias("received"))
                         .withColumn("billed", F.lit(0)))
    months = (billed.unionByName(received).filter(F.col("month") <= last)
                    .groupBy("seller_id", "month")
                    .agg(money(F.sum("billed")).alias("billed"), money(F.sum("received")).alias("received")))
    w = Window.partitionBy("seller_id").orderBy("month")
    shown_to = F.coalesce(F.date_sub(F.lead("month").over(w), 1), last)
    shown = (months.withColumn("balance", F.sum(F.col("billed") - F.col("received")).over(w))
                   .withColumn("_shown_to", shown_to)
                   .withColumn("_month", F.explode(F.sequence("month", "_shown_to", F.expr("INTERVAL 1 MONTH")))))
    active = F.col("_month") == F.col("month")
    return shown.select("seller_id", F.col("_month").alias("month"),
                        *[money(F.when(active, F.col(c)).otherwise(0)).alias(c) for c in ("billed", "received")],
                        money("balance").alias("balance"))
