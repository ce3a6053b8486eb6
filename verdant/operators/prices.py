"""What plants really sold for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.core import month_start
from verdant.operators.orders import seller_id

SOLD = ("LOADED", "PARTIALLY_FULFILLED", "COMPLETED")
SHARES = {"low": 25, "middle": 50, "high": 75}
KEY = ["plant_id", "size_id", "month"]


def price_guide(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``plant_id, size_id, month, sellers, quantity, low, middle, high, change``.

    ``low``, ``middle`` and ``high`` are the smallest prices up to which 25, 50 and
    75 percent of the month's quantity were sold, and ``change`` compares the middle
    with that of the month before.  Quantities are first summed per price, so a
    very common plant is ordered by its prices and not by its sales.
    """
    sold = orders.filter(F.col("deleted_at").isNull() & F.col("order_status").isin(*SOLD)).select(
        "order_id", seller_id().alias("seller_id"), month_start("order_date").alias("month"))
    sales = (items.filter(F.col("plant_id").isNotNull() & F.col("size_id").isNotNull()
                          & (F.col("unit_price") > 0) & (F.col("quantity") > 0))
                  .join(sold, "order_id").select(*KEY, "seller_id", "unit_price", "quantity"))
    sellers = sales.groupBy(*KEY).agg(F.countDistinct("seller_id").alias("sellers"))
    priced = sales.groupBy(*KEY, "unit_price").agg(F.sum("quantity").alias("_sold"))
    up_to = Window.partitionBy(*KEY).orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (priced.withColumn("_below", F.sum("_sold").over(up_to))
                    .withColumn("_all", F.sum("_sold").over(Window.partitionBy(*KEY))))
    guide = placed.groupBy(*KEY).agg(
        F.first("_all").cast("decimal(38,2)").alias("quantity"),
        *[F.min(F.when(F.col("_below") * 100 >= F.col("_all") * share, F.col("unit_price"))).cast("decimal(15,2)").alias(name)
          for name, share in SHARES.items()])
    before = guide.select("plant_id", "size_id", F.add_months("month", 1).alias("month"), F.col("middle").alias("_before"))
    change = F.col("middle").cast("double") / F.col("_before").cast("double") - 1
    return (guide.join(sellers, KEY).join(before, KEY, "left")
                 .select(*KEY, "sellers", "quantity", *SHARES, change.alias("change")))
