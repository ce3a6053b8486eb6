"""Stock: current rows per natural key, availability, stale alerts and loading plans.

Stock rows repeat their natural key ``(nursery_id, plant_id, size_id)``; the
current row is the newest ``last_updated_at``, ties to the greatest
``inventory_id``.  It is picked with a max over a struct, an aggregate that
combines partially, so a hot key never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import ts_lit
from verdant.operators.orders import seller_id
from verdant.operators.sequencing import sum_before

STOCK_KEY = ("nursery_id", "plant_id", "size_id")


def current_stock(stock: DataFrame) -> DataFrame:
    """One row per natural key: the current row's values and ``versions``."""
    newest = F.max(F.struct("last_updated_at", "inventory_id", "available_quantity", "inventory_status"))
    return (stock.groupBy(*STOCK_KEY)
                 .agg(newest.alias("c"), F.count(F.lit(1)).alias("versions"))
                 .select(*STOCK_KEY,
                         F.col("c.inventory_id").alias("inventory_id"),
                         F.col("c.available_quantity").alias("available_quantity"),
                         F.col("c.inventory_status").alias("inventory_status"),
                         F.col("c.last_updated_at").alias("last_updated_at"),
                         "versions"))


def merge_current_stock(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    """Upsert freshly merged current rows into a previous current-stock table.

    The newest row of a key wins, by ``last_updated_at`` and then
    ``inventory_id``, whichever side it comes from; of the same row in both,
    the one in ``current`` stays.  Merging the same input twice gives the same
    table.
    """
    if previous is None:
        return current
    others = [c for c in current.columns if c not in (*STOCK_KEY, "last_updated_at", "inventory_id")]
    both = previous.withColumn("_fresh", F.lit(0)).unionByName(current.withColumn("_fresh", F.lit(1)))
    newest = F.max(F.struct("last_updated_at", "inventory_id", "_fresh", *others)).alias("_row")
    return both.groupBy(*STOCK_KEY).agg(newest).select(
        *[c if c in STOCK_KEY else F.col(f"_row.{c}").alias(c) for c in current.columns])


def inventory_availability(stock: DataFrame) -> DataFrame:
    """Available quantity and stocking nurseries per plant and size, with plant subtotals.

    Negative quantities count as 0; a nursery counts as stocking when its
    current quantity is positive.  Subtotal rows have a null ``size_id``.
    """
    cur = current_stock(stock).select(
        "plant_id", "size_id", "nursery_id",
        F.greatest(F.col("available_quantity"), F.lit(0)).alias("q"))
    rolled = (cur.rollup("plant_id", "size_id")
                 .agg(F.sum("q").cast("bigint").alias("available"),
                      F.countDistinct(F.when(F.col("q") > 0, F.col("nursery_id"))).alias("nurseries"),
                      F.grouping_id().alias("_level")))
    return rolled.filter(F.col("_level") < 3).select("plant_id", "size_id", "available", "nurseries")


def stale_stock_alert(stock: DataFrame, as_of, stale_days: int = 90) -> DataFrame:
    """Current stock rows not updated for ``stale_days`` or with negative quantity."""
    cur = current_stock(stock)
    stale = F.col("last_updated_at") < (ts_lit(as_of) - F.expr(f"INTERVAL {int(stale_days)} DAYS"))
    negative = F.col("available_quantity") < 0
    return (cur.select("inventory_id", stale.alias("stale"), negative.alias("negative"))
               .filter(F.col("stale") | F.col("negative")))


def stock_allocation(stock: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Promise each nursery's current stock to its open order lines, oldest order first.

    Open lines are not loaded yet and belong to a live ``PENDING``,
    ``CONFIRMED`` or ``LOADING`` order.  A line gets its whole quantity or what
    earlier lines of the same seller, plant and size left over; negative stock
    and quantities count as 0.  Lines without stock get 0 and keep apart, line
    by line, so that they never gather under one key.
    """
    nothing = F.lit(0).cast("decimal(12,2)")

    def positive(c: str):
        return F.greatest(F.coalesce(F.col(c).cast("decimal(12,2)"), nothing), nothing)

    current = current_stock(stock).select(F.col("nursery_id").alias("seller_id"), "plant_id", "size_id",
                                          positive("available_quantity").alias("_stock"))
    waiting = (orders.filter(F.col("deleted_at").isNull()
                             & F.col("order_status").isin("PENDING", "CONFIRMED", "LOADING"))
                     .select("order_id", "order_date", seller_id().alias("seller_id")))
    lines = (items.filter(F.col("loaded_quantity").isNull())
                  .select("order_item_id", "order_id", "plant_id", "size_id", positive("quantity").alias("_wanted"))
                  .join(waiting, "order_id")
                  .join(current, ["seller_id", "plant_id", "size_id"], "left")
                  .withColumn("_stock", F.coalesce("_stock", nothing))
                  .withColumn("_apart", F.when(F.col("_stock") == 0, F.col("order_item_id"))))
    queued = sum_before(lines, ["seller_id", "plant_id", "size_id", "_apart"],
                        ["order_date", "order_id", "order_item_id"], "_wanted", F.to_date("order_date"))
    given = F.least(F.col("_wanted"), F.greatest(F.col("_stock") - F.col("before"), F.lit(0)))
    return queued.select("order_item_id", "seller_id", given.cast("decimal(12,2)").alias("allocated"),
                         (F.col("_wanted") - given).cast("decimal(12,2)").alias("short"))
