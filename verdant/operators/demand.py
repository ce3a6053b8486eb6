"""What buyers order: plants bought together and the demand to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import date_lit, month_start

HISTORY_MONTHS = 12


def plant_affinity(items: DataFrame) -> DataFrame:
    """Every pair of plants found together in an order, with confidence and lift.

    ``orders_both`` counts the orders holding both; ``confidence_ab`` is its
    share of the orders holding ``plant_a``; ``lift`` compares it with chance.
    A plant repeated in an order counts once.  Pairs are formed only within an
    order and counted before they are shuffled.
    """
    baskets = items.filter(F.col("plant_id").isNotNull()).select("order_id", "plant_id").distinct()
    holding = baskets.groupBy("plant_id").agg(F.count(F.lit(1)).alias("_orders"))
    orders = baskets.select(F.count_distinct("order_id")).scalar()
    a = baskets.withColumnRenamed("plant_id", "plant_a")
    b = baskets.withColumnRenamed("plant_id", "plant_b")
    pairs = (a.join(b, "order_id").filter(F.col("plant_a") < F.col("plant_b"))
              .groupBy("plant_a", "plant_b").agg(F.count(F.lit(1)).alias("orders_both")))
    both, in_a, in_b = F.col("orders_both").cast("double"), F.col("_in_a"), F.col("_in_b")
    return (pairs.join(holding.toDF("plant_a", "_in_a"), "plant_a").join(holding.toDF("plant_b", "_in_b"), "plant_b")
                 .select("plant_a", "plant_b", "orders_both", (both / in_a).alias("confidence_ab"),
                         (both / in_b).alias("confidence_ba"), (both * orders / in_a / in_b).alias("lift")))


def plant_demand_forecast(orders: DataFrame, items: DataFrame, month) -> DataFrame:
    """Quantity of each plant to expect in ``month``, from the months before it.

    The forecast is the median of the plant's monthly demand over the last
    twelve months, or since it was first ordered if that is later; months
    without an order count as 0.  The median keeps one large order from
    raising the forecast for a year.  Plants without an order before ``month``
    have no row.
    """
    target = date_lit(month)
    dated = (orders.select("order_id", month_start("order_date").alias("_month"))
                   .filter(F.col("_month") < target).distinct())
    monthly = (items.filter(F.col("plant_id").isNotNull()).join(dated, "order_id")
                    .groupBy("plant_id", "_month").agg(F.sum("quantity").cast("double").alias("_demand")))
    age = F.months_between(target, F.col("_month")).cast("int")
    recent = (monthly.withColumn("_age", age).groupBy("plant_id")
                     .agg(F.max("_age").alias("_oldest"),
                          F.collect_list(F.when(F.col("_age") <= HISTORY_MONTHS, F.col("_demand"))).alias("_known")))
    months = F.least(F.col("_oldest"), F.lit(HISTORY_MONTHS))
    idle = F.array_repeat(F.lit(0.0), months - F.size("_known"))
    ranked = F.array_sort(F.concat("_known", idle))
    middle = (F.get(ranked, F.floor((months - 1) / 2).cast("int")) + F.get(ranked, F.floor(months / 2).cast("int"))) / 2
    return recent.select("plant_id", F.greatest(middle, F.lit(0.0)).alias("forecast"))
