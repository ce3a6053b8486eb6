"""Hard negatives by Fagin's threshold algorithm.

A block of candidates is listed by each dimension in order of its components.
An anchor reads every list from the end that favours the sign of its own
component, and scores each candidate that it meets in full.  What it has not met
yet can score at most the sum of its components times the last values read.  As
soon as that bound is below the last place of every list of winners, the rest
of the block can't change them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.blocks import compared, finite, in_blocks, matrix
from verdant.llm.shared import stored

POSITIVES = 5
NEGATIVES = 10
PERCENT = (30, 90)
STEPS = 256
"""Whole steps in one unit of a component."""
CANDIDATES = 8192
ANCHORS = 512
FIRST_DEPTH = 32
LONG = np.iinfo(np.int64)
FOUND = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()),
                   ("score", pa.int64())])


class Lists:
    """Candidates in order of each dimension, and their scores for anchors."""

    def __init__(self, values: np.ndarray, largest: int):
        exact = int(np.abs(values.astype(np.float64)).max()) * largest * values.shape[1] < 1 << 53
        self.kind = np.float64 if exact else object  # Python's whole numbers where doubles would round
        self.values = values.astype(self.kind)
        self.order = np.argsort(values, axis=0, kind="stable").astype(np.int32)

    def winners(self, anchor: np.ndarray, groups: list[tuple[np.ndarray, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met before no other can matter, and their scores.  Each group
        is asked for its best ``most`` among the rows of a mask with a score
        from ``low`` to ``high``."""
        anchor = anchor.astype(self.kind)
        size, depth = len(self.values), FIRST_DEPTH
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scored, scores = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, self.kind)
        while True:
            depth = min(depth, size)
            met[self.order[size - depth:, up]] = True
            met[self.order[:depth, down]] = True
            if depth == size:
                met[:] = True  # also what an anchor of zeros reads in no list
            new = np.flatnonzero(met & ~scored)
            scores[new] = self.values[new] @ anchor
            scored[new] = True
            if depth == size:
                break
            most_left = (anchor[up] @ self.values[self.order[size - depth, up], up]
                         + anchor[down] @ self.values[self.order[depth - 1, down], down])
            above = scored & (scores > most_left)
            if all(most_left < low or np.count_nonzero(above & mask & (scores >= low) & (scores <= high)) >= most
                   for mask, low, high, most in groups):
                break
            depth *= 4
        rows = np.flatnonzero(scored)
        return rows, scores[rows]


def best_in_block(anchors: dict, block: dict, same_label: bool, most: int) -> Iterator[pa.RecordBatch]:
    """For every anchor and each of its windows of scores, the block's ``most``
    best rows of the same label (itself left out) or of different labels."""
    values, own = matrix(block["whole"]), matrix(anchors["whole"])
    lists = Lists(values, int(np.abs(own.astype(np.float64)).max()))
    rows, ids, labels = (block[c].to_numpy() for c in ("row", "vec_id", "label"))
    made = [[] for _ in FOUND]
    for vector, row, label, windows in zip(own, *(anchors[c].to_pylist() for c in ("row", "label", "windows"))):
        mask = (labels == label) & (rows != row) if same_label else labels != label
        met, scores = lists.winners(vector, [(mask, w["low"], w["high"], most) for w in windows])
        met, scores = met[mask[met]], scores[mask[met]]
        for window in windows:
            inside = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
            score = np.array([min(max(int(s), LONG.min), LONG.max) for s in scores[inside]], np.int64) \
                if lists.kind is object else scores[inside].astype(np.int64)
            at = met[inside]
            first = np.lexsort((rows[at], ids[at], ~score))[:most]  # ~score falls as the score rises
            for column, value in zip(made, (np.full(len(first), row), np.full(len(first), window["number"]),
                                            rows[at[first]], ids[at[first]], score[first])):
                column.append(value)
    if made[0]:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(made, FOUND)], schema=FOUND)


def best(anchors: DataFrame, blocks: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor, window, rank, row, vec_id, score``: the ``most`` best rows for
    every anchor and window, over all blocks."""
    dealt = in_blocks(anchors, ["length"], "row", ANCHORS)
    everywhere = dealt.select("length", F.col("rows").alias("left_rows")).join(
        blocks.select("length", F.col("blocks").alias("all")).distinct(), "length")
    numbers = F.sequence(F.lit(0).cast("long"), F.col("all") - 1)
    pairs = (everywhere.select("length", "left_rows", F.explode(numbers).alias("block"))
             .join(blocks, ["length", "block"]).select("left_rows", F.col("rows").alias("right_rows")))

    def compare(left: dict, right: dict) -> Iterator[pa.RecordBatch]:
        yield from best_in_block(left, right, same_label, most)

    found = compared(pairs, compare, "anchor long, window int, row long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for every anchor and each of its ``positives`` best rows of
    the same label, the ``negatives`` best rows of other labels whose score lies
    between the two percentages of the positive's.

    ``vectors`` has ``vec_id, embedding, label`` (whole numbers as labels), and
    ``is_anchor`` says which of them are anchors.  A score is the product of two
    vectors in steps of 1/256, rounded down; higher ones come first, ties by
    smaller ``vec_id``.  Scores and components that a long can't hold count as
    the nearest long.  Rows without id or label and vectors that are null, empty
    or hold anything but finite numbers take no part; vectors of different
    lengths never meet.  Rows that share an id are told apart.
    """
    whole = F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")).cast("long"))
    known = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor"))
    rows = stored(known.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
                  .select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "is_anchor",
                          F.size("embedding").alias("length"), whole.alias("whole")), "scored_vectors")
    blocks = stored(in_blocks(rows.drop("is_anchor"), ["length"], "row", CANDIDATES), "candidates")
    anchors = rows.where("is_anchor").drop("is_anchor")

    def window(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("int").alias("number"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    any_score = F.array(window(F.lit(0), F.lit(int(LONG.min)), F.lit(int(LONG.max))))
    near = stored(best(anchors.withColumn("windows", any_score), blocks, True, positives), "positives")
    score = F.col("score").cast("decimal(38,0)")
    low, high = F.ceil(score * percent[0] / 100), F.floor(score * percent[1] / 100)
    windows = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(window(F.col("rank"), low, high)).alias("windows"))
    hard = best(anchors.join(windows, "row"), blocks, False, negatives)
    chosen = near.select("anchor", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (hard.join(chosen, ["anchor", "window"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
