"""Vectors dealt into blocks of bounded size, so that comparing many with many
becomes comparing block with block, each pair of blocks in a task of its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import stored


def finite(vector: str) -> Column:
    """Whether the vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))), F.lit(False))


def in_blocks(rows: DataFrame, group: list[str], key: str, most: int) -> DataFrame:
    """One row per block: the ``group`` columns, ``blocks`` (how many the group
    has), ``block`` (counted from 0) and ``rows``, the other columns of about
    ``most`` rows.  ``key`` tells rows apart and deals them out evenly."""
    sizes = stored(rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / most).alias("blocks")), "block_counts")
    others = [c for c in rows.columns if c not in group]
    return (rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(key), "blocks"))
            .groupBy(*group, "blocks", "block").agg(F.collect_list(F.struct(*others)).alias("rows")))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def compared(pairs: DataFrame, compare: Callable[[dict, dict], Iterator[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """Apply ``compare`` to the blocks ``left_rows`` and ``right_rows`` of every
    row, given as Arrow arrays by column name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch[side][i].values for side in ("left_rows", "right_rows")]
                own = [dict(zip([f.name for f in rows.type], rows.flatten())) for rows in sides]
                yield from compare(*own, *[batch[c][i].as_py() for c in batch.schema.names[2:]])

    return pairs.mapInArrow(run, schema)
