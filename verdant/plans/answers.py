"""Jobs over quotations and the log of their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import answers as ops
from verdant.sources import read_table


def late_acceptances_job(spark: SparkSession, root: str) -> DataFrame:
    """Quotations that buyers accepted although their validity had passed."""
    return ops.late_acceptances(read_table(spark, root, "quotations"), read_table(spark, root, "quotation_logs"))


def quotation_response_time_job(spark: SparkSession, root: str) -> DataFrame:
    """How long buyers take to answer each nursery's quotations, per month."""
    return ops.quotation_response_time(read_table(spark, root, "quotations"),
                                       read_table(spark, root, "quotation_logs"))
