"""Merging the batches that a stream has stored into its current table.

A stream writes the rows that each micro-batch changed under the batch's number.
Reading the current table would mean reading every batch ever written.  Now and
then the batches so far are therefore merged into one base table; a read takes the
newest base and the batches after it.  The stream itself goes on writing batches and
knows nothing of this, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from verdant.sources.files import child_names

BATCHES = 20
"""Batches after the base that a read opens at most before they are merged."""


def _bases(spark: SparkSession, folder: str) -> dict[int, str]:
    """The last batch in each base that was written whole, and the base's folder."""
    names = [n for n in child_names(spark, f"{folder}_base") if "_SUCCESS" in child_names(spark, f"{folder}_base/{n}")]
    return {int(n.split("-")[1]): f"{folder}_base/{n}" for n in names}


def stored_files(spark: SparkSession, folder: str) -> tuple[int, list[int]]:
    """The last batch in the newest whole base (-1 if there is none), and the batches after it."""
    base = max(_bases(spark, folder), default=-1)
    batches = sorted(int(n.split("=")[1]) for n in child_names(spark, folder) if n.startswith("batch_id="))
    return base, [n for n in batches if n > base]


def current_rows(spark: SparkSession, folder: str, schema: str, newest: Callable[[DataFrame], DataFrame],
                 most_batches: int = BATCHES) -> DataFrame:
    """The rows that the batches in ``folder`` left, with ``batch_id``.

    ``newest`` reduces them to those that still count, with the same columns.  If
    many batches have gathered since the last base, a new one is written first; the
    batches in it stay where they are.
    """
    schema = f"{schema}, batch_id bigint"

    def read(base: int, later: list[int]) -> DataFrame:
        batches = (spark.read.schema(schema).option("basePath", folder)
                   .parquet(*[f"{folder}/batch_id={n}" for n in later]) if later else spark.createDataFrame([], schema))
        return batches if base < 0 else batches.unionByName(
            spark.read.schema(schema).parquet(_bases(spark, folder)[base]))

    base, later = stored_files(spark, folder)
    if len(later) > most_batches:
        newest(read(base, later)).write.parquet(f"{folder}_base/upto-{later[-1]}-{uuid.uuid4().hex}")
        base, later = stored_files(spark, folder)
    return read(base, later)
