"""Jobs over what buyers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import demand as ops
from verdant.operators.prices import price_guide
from verdant.sources import read_table, write_snapshot


def plant_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    """Plants ordered together, to place beside each other in a catalogue."""
    return ops.plant_affinity(read_table(spark, root, "order_items"))


def plant_demand_forecast_job(spark: SparkSession, root: str, month: str = "2026-06-01") -> DataFrame:
    """The quantity of each plant to expect next month, so that nurseries can grow ahead."""
    return ops.plant_demand_forecast(read_table(spark, root, "nursery_orders"),
                                     read_table(spark, root, "order_items"), month)


def price_guide_job(spark: SparkSession, root: str) -> DataFrame:
    """What every plant and size sold for, month by month, written as a new snapshot."""
    return write_snapshot(price_guide(read_table(spark, root, "nursery_orders"), read_table(spark, root, "order_items")),
                          "price_guide")
