"""Mixing sources to target weights by proportionate fair (Pfair) scheduling.

Every source is cut into blocks of equal volume, and one block is read in each
time slot.  Block ``j`` of a source with weight ``w`` may start at slot
``(j - 1) / w`` rounded down and must be over by ``j / w`` rounded up; of the
blocks that may start, the one due first goes first.  At any slot each source
is then less than one block away from its share.  Releases and deadlines follow
from the exact weights over the whole run.  One task goes through the blocks, not
the documents, and holds one block of each source at a time.  Blocks are a
millionth of the corpus, or 100,000 characters if that is more, so this task
takes seconds for a corpus of any size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.shared import stored

BLOCK_CHARS = 100_000
BLOCKS = 1_000_000
"""Blocks that a large corpus is cut into."""
GROUP_ROWS = 2_000
"""Documents numbered together; a larger source is numbered in several tasks."""


def schedule(sources: Iterable[tuple[float, int]]) -> Iterator[tuple[int, int, int]]:
    """``(source, block, slot)`` for sources given as weight and number of
    blocks, and named by their place: earliest deadline first among the blocks
    that are released.  Slots in which no block may start stay empty."""
    sources = list(sources)
    exact = [Fraction(weight) for weight, _ in sources]
    total = sum(exact)
    steps = [(total / weight).as_integer_ratio() for weight in exact]
    waiting = [(0, n, 0) for n, (_, blocks) in enumerate(sources) if blocks > 0]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, n, block = heapq.heappop(waiting)
            up, down = steps[n]
            heapq.heappush(ready, (-(-(block + 1) * up // down), n, block))
        _, n, block = heapq.heappop(ready)
        yield n, block, slot
        slot += 1
        if block + 1 < sources[n][1]:
            up, down = steps[n]
            heapq.heappush(waiting, ((block + 1) * up // down, n, block + 1))


def _plan(blocks: DataFrame) -> DataFrame:
    """``_named, _turn, _slot`` for every block of the sources in ``blocks``, a
    row each with its weight and number of blocks."""
    schema = pa.schema([("_named", pa.string()), ("_turn", pa.int64()), ("_slot", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        rows.sort(key=lambda r: (r["_named"] is None, r["_named"] or ""))
        turns = schedule((r["_weight"], r["_blocks"]) for r in rows)
        while part := list(islice(turns, 10_000)):
            of, turn, slot = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[n]["_named"] for n in of], pa.string()), pa.array(turn, pa.int64()),
                 pa.array(slot, pa.int64())], schema=schema)

    return blocks.repartition(1).mapInArrow(run, "_named string, _turn long, _slot long")


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Target weights that favour small sources: each source's characters, all
    documents counted, to ``power``."""
    volume = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    return {r["source"]: max(1, r["chars"]) ** power for r in volume.collect()}


def mixing_order(docs: DataFrame, weights: dict[str | None, float], block_chars: int | None = None,
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id, source, block, slot, place`` for every document: sorted by
    ``slot`` and ``place`` they follow the target weights.

    ``block_chars`` is the size of a block, by default as large as keeps their
    number near ``BLOCKS``.  A source's documents are taken in a random but repeatable order.  A
    document belongs to the block in which it begins.  All documents stay: once
    a source has run out its slots are empty, and the others keep their
    proportions to each other.  A null source is a source of its own; sources
    without a weight come last, in slot null.
    """
    if weights and not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("weights must be positive and finite")
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length("text")).alias("chars")).first()
    groups = size["rows"] // group_rows + 1
    block_chars = block_chars or max(BLOCK_CHARS, (size["chars"] or 0) // BLOCKS)
    sized = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("_size"),
                        F.xxhash64("doc_id").alias("_at"))
    sized = sized.withColumn("_group", F.pmod("_at", F.lit(groups)))
    within = Window.partitionBy("source", "_group").orderBy("_at", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sized = sized.withColumn("_end", F.sum("_size").over(within))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source", "_group").agg(F.sum("_size").alias("_all"))
               .select(F.col("source").alias("_source"), F.col("_group").alias("_part"), "_all",
                       F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_offset")))
    placed = (sized.join(offsets, sized["source"].eqNullSafe(offsets["_source"]) & (F.col("_group") == F.col("_part")))
              .withColumn("place", F.col("_offset") + F.col("_end") - F.col("_size"))
              .withColumn("block", F.floor(F.col("place") / block_chars)))
    weighted = docs.sparkSession.createDataFrame(
        [(s, float(w)) for s, w in weights.items()], "_named string, _weight double")
    volume = offsets.groupBy("_source").agg(F.max(F.col("_offset") + F.col("_all")).alias("_volume"))
    plan = stored(_plan(weighted.join(volume, weighted["_named"].eqNullSafe(volume["_source"]), "left").select(
        "_named", "_weight", F.coalesce(F.floor(F.col("_volume") / block_chars) + 1, F.lit(0)).alias("_blocks"))),
        "mixing_plan")
    return placed.join(plan, placed["source"].eqNullSafe(plan["_named"]) & (F.col("block") == F.col("_turn")),
                       "left").select("doc_id", "source", "block", F.col("_slot").alias("slot"), "place")
