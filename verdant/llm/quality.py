"""Quality scores learnt from pairs: a better document against a worse one.

The Bradley-Terry model gives each document a score such that the better one of
a pair wins with the logistic probability of the difference of both scores.
The score is linear in simple measures of the text, so learning it is a
logistic regression on differences of measures, summed up over all pairs by
Spark.  A quantile of the scores, taken so that as many labelled documents pass as are labelled good, becomes the
threshold between good and bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import encoded, map_batches, stored

GROUP_ROWS = 4_000
"""Labelled documents are paired within groups of about this size."""
PAIRS_EACH = 5
"""Pairs formed with each of them."""
MEASURES = 12


def _measures(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * MEASURES
    n, size = len(words), len(text)
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    capitals, small, digits = of[65:91].sum(), of[97:123].sum(), of[48:58].sum()
    marks = of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum()
    stops = of[44] + of[46]  # comma and full stop
    lines = text.split(b"\n")
    return [np.log1p(n), len(set(words)) / n, len(set(words)) / n ** 0.8,
            sum(map(eq, words, words[1:])) / n, capitals / (capitals + small + 1), digits / size,
            (marks - stops) / n, stops / n, (of[33] + of[63]) / n, of[124] / n,
            (size - n) / n / 10, len(set(lines)) / len(lines)]


def measures(texts: list[bytes]) -> np.ndarray:
    """One row of measures for each text: length, variety and repetition of its
    words and lines, shares of capitals, digits and punctuation."""
    plain = np.array([_measures(t) for t in texts], float).reshape(-1, MEASURES)
    return np.hstack([plain, np.sqrt(plain), np.minimum(plain, 0.05)])


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, MEASURES * 3)


def _total(df: DataFrame, work: Callable[[dict[str, pa.Array]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the ``size`` numbers that ``work`` makes of each batch of ``df``.
    Each task adds up its own, so the driver gets one row per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                sums += work(dict(zip(batch.schema.names, batch.columns)))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r.sums for r in df.mapInArrow(run, "sums array<double>").collect()] + [np.zeros(size)], axis=0)


def _pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Each document of the group against ``PAIRS_EACH`` random ones of the other label:
    measures of the better one less those of the worse."""
    group = group.sort_values(["doc_id", "quality"])
    x, good = np.array(group["row"].tolist()), group["quality"].to_numpy() == 1
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return pd.DataFrame({"gap": []})
    dice, each = np.random.default_rng(7), np.repeat(np.arange(len(x)), PAIRS_EACH)
    above = np.where(good[each], each, dice.choice(better, len(each)))
    below = np.where(good[each], dice.choice(worse, len(each)), each)
    return pd.DataFrame({"gap": list(x[above] - x[below])})


def _weights(gaps: DataFrame, spread: np.ndarray) -> np.ndarray:
    """Newton steps on the logistic loss of all pairs, with a small ridge."""
    size = len(spread)
    weights = np.zeros(size)
    for _ in range(30):
        def slopes(batch, weights=weights):
            gap = _matrix(batch["gap"]) / spread
            wins = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
            curve = (gap * (wins * (1 - wins))[:, None]).T @ gap
            return np.concatenate([[len(gap)], gap.T @ (1 - wins), curve.ravel()])

        sums = _total(gaps, slopes, 1 + size + size * size)
        count = max(sums[0], 1)
        curve = sums[1 + size:].reshape(size, size) / count + 1e-3 * np.eye(size)
        step = np.linalg.solve(curve, sums[1:1 + size] / count - 1e-3 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _threshold(rows: DataFrame, model: dict[str, np.ndarray], bad: int) -> float:
    """A value with exactly ``bad`` scores of ``rows`` below it, or the most that
    equal scores allow.  Scores are counted between ever closer marks."""
    low, high = -1000.0, 1000.0
    for _ in range(6):
        marks = np.linspace(low, high, 1001)
        below = _total(rows, lambda batch, marks=marks: np.searchsorted(
            np.sort(np.clip(_raw(model, _matrix(batch["row"])), -999, 999)), marks), len(marks))
        if (below == bad).any():
            return float(marks[below == bad].mean())
        after = int(np.argmax(below > bad))
        low, high = marks[after - 1], marks[after]
    return float(low)


def _raw(model: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return (rows - model["centre"]) / model["spread"] @ model["weights"]


def score(model: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Scores between 0 and 1; at least 0.5 means good."""
    raw = _raw(model, rows) - model["threshold"]
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def held_out():
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """The model learnt from every labelled document that is not held out: centre
    and spread of the measures, weights, and the threshold.

    Null labels are left out.  Without both labels all scores are equal.  Texts are
    measured where they lie; only their measures meet the labels.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int"))
    measured = map_batches(docs.where(~held_out()).select("doc_id", "text"), lambda batch: {
        "doc_id": batch["doc_id"], "row": measures(encoded(batch["text"])).tolist()}, "doc_id long, row array<double>")
    rows = stored(measured.join(chosen, "doc_id"), "labelled_measures")

    def moments(batch):
        x = _matrix(batch["row"])
        return np.concatenate([[len(x), np.sum(batch["quality"].to_numpy())], x.sum(axis=0), (x * x).sum(axis=0)])

    size = MEASURES * 3
    count, good, *sums = _total(rows, moments, 2 + 2 * size)
    centre, squares = np.array(sums).reshape(2, size) / max(count, 1)
    model = {"centre": centre, "spread": np.sqrt(np.maximum(squares - centre ** 2, 0)) + 1e-9,
             "weights": np.zeros(size), "threshold": 0.0}
    if 0 < good < count:
        # Groups are small, but hold both labels even if one is rare.
        groups = int(max(1, min(count // GROUP_ROWS, min(good, count - good) // 50)))
        grouped = rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
        model["weights"] = _weights(stored(grouped.applyInPandas(_pairs, "gap array<double>"), "label_pairs"), model["spread"])
        model["threshold"] = _threshold(rows, model, int(count - good))
    return model


def quality_scores(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; ``predicted``
    is 1 from a score of 0.5.  Only the text counts; a null text is scored as
    an empty one."""
    scored = map_batches(docs.select("doc_id", "text"), lambda batch: {
        "doc_id": batch["doc_id"], "score": score(model, measures(encoded(batch["text"])))},
        "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
