"""What the text operators share: reading, stored intermediate tables, and
Arrow batches as plain Python or numpy values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdant.sources.storage import write_snapshot

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that
    several later steps use it without computing it again, and a lost executor
    costs a read.

    Per-key summaries are stored before they are joined back: a join right
    after the aggregate would reuse its partitions, which Spark cannot split
    when one key holds much of the rows."""
    return write_snapshot(df, name, area="corpus")


def map_batches(df: DataFrame, rows: Callable[[dict[str, pa.Array]], dict], schema: str,
                setup: Callable[[], Callable] | None = None) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of ``df``.

    It gets the batch's columns by name and returns the new columns in the
    order of ``schema`` as lists, numpy arrays or Arrow arrays.  ``setup``, if
    given, runs once in each task and returns the function to use instead.
    """
    types = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = setup() if setup else rows
        for batch in batches:
            if batch.num_rows:
                made = own(dict(zip(batch.schema.names, batch.columns)))
                yield pa.RecordBatch.from_arrays(
                    [v.cast(t.type) if isinstance(v, pa.Array) else pa.array(v, t.type)
                     for v, t in zip(made.values(), types)], schema=types)

    return df.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema))


def encoded(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


def matching_rows(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (``left_semi``) or is not
    (``left_anti``) among ``ids``; a null id matches a null id."""
    wanted = ids.select(F.col("doc_id").alias("_wanted"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted"]), how)


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own for every row, and the one it came
    with as ``given_id``.

    Ids that are unique and not null stay.  Otherwise the rows are numbered in
    the order of their ids, nulls first, and stored with these numbers, so that
    the first or last of a group is still the one with the smallest or largest id.
    """
    docs = docs.drop("given_id").withColumn("given_id", F.col("doc_id"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered_documents")


def per_task(values: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``values`` (sizes) add up to about ``limit``, so
    that work arrays stay small whatever the batch holds."""
    start, total = 0, 0
    for i, v in enumerate(values):
        total += int(v)
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(values):
        yield start, len(values)
