"""Links and hard negatives among vectors against brute force.  The vectors are
made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0, 0.0, 0.0], [NAN, 1.0, 0.0], [INF, 1.0, 0.0], [None, 1.0, 0.0], [1e30, 2e30, 0.0], [1e-30, 0.0, 0.0],
       [1.0, 2.0], [-1.0, -2.0, -0.0], [1.0, 2.0, 0.0]]


def near_copies(dice: random.Random, groups: int, each: int, noise: float, length: int = 3):
    """Rows around common points, and odd ones."""
    rows = []
    for g in range(groups):
        point = [dice.gauss(0, 1) for _ in range(length)]
        rows += [([x + dice.gauss(0, noise) for x in point], g % 3) for _ in range(each)]
    rows += [(v, label) for v in ODD for label in (0, 0, None)]
    dice.shuffle(rows)
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def plain_links(rows, threshold):
    single = [None if v is None or not usable(v) else np.array(v, np.float32).astype(float) for _, v, _ in rows]

    def linked(i, j):
        a, b = single[i], single[j]
        if i == j or a is None or b is None or len(a) != len(b) or rows[i][2] is None or rows[i][2] != rows[j][2]:
            return False
        a, b = (x / (np.abs(x).max() or 1) for x in (a, b))
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return size > 0 and a @ b / size >= threshold
    return {i: {j for j in range(len(rows)) if linked(i, j)} for i in range(len(rows))}


@pytest.mark.parametrize("block, threshold", [(vectors.BLOCK, 0.98), (7, 0.98), (7, 0.6)])  # small blocks share links
def test_similar_vectors(spark, monkeypatch, block, threshold):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "STRIP", max(3, block // 2))
    rows = near_copies(random.Random(5), 8, 12, 0.12)
    links = plain_links(rows, threshold)
    root = {}
    for start in links:
        todo = [start]
        while todo:
            if (node := todo.pop()) not in root:
                root[node] = start
                todo += links[node]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("clash")).withColumn("root", F.lit("clash"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(table, threshold).collect()}
    assert got == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert any(len(v) > 3 for v in links.values()) and any(not v for v in links.values())


def test_rows_that_share_an_id_or_have_none(spark):
    same, other = [1.0, 0.0], [0.0, 1.0]
    rows = [(5, same, 1), (5, other, 1), (None, same, 1), (None, other, 2), (3, other, 1), (None, other, 2)]
    got = sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept)
                 for r in vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("3", 1, "3", True), ("5", 1, "3", False), ("5", 1, "5", True), ("None", 1, "5", False),
                   ("None", 1, "None", True), ("None", 1, "None", True)]


def test_rounding_bound_holds():
    dice = np.random.default_rng(6)
    points = dice.normal(size=(40, 64))
    block = vectors.Rounded((points[dice.integers(0, 40, 600)] + dice.normal(size=(600, 64)) * 0.14).astype(np.float32))
    exact = block.unit @ block.unit.T
    for threshold in (0.9, 0.98, 0.985):
        maybe = vectors.possible(block, block, slice(0, 600), threshold)
        assert not (~maybe & (exact >= threshold)).any()
        assert np.count_nonzero(maybe) < 2 * np.count_nonzero(exact >= threshold - 0.02)


def plain_negatives(rows, is_anchor, positives, wanted, percent):
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, label in rows if usable(v) and label is not None}
    labels = {i: label for i, _, label in rows}
    found = set()
    for a in filter(is_anchor, whole):
        score = {i: max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(whole[a], v))))
                 for i, v in whole.items() if len(v) == len(whole[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a]
                    and percent[0] * score[p] <= 100 * score[i] <= percent[1] * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:wanted], 1)}
    return found


@pytest.mark.parametrize("candidates, depth", [(negatives.CANDIDATES, negatives.FIRST_DEPTH), (9, 1)])
def test_hard_negatives(spark, monkeypatch, candidates, depth):
    monkeypatch.setattr(negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    monkeypatch.setattr(negatives, "FIRST_DEPTH", depth)
    rows = near_copies(random.Random(7), 20, 8, 0.5)
    rows = [(i, v, label) for i, v, label in rows if v is None or None in v or max(map(abs, v), default=0) < 1e20]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("clash")).withColumn("rank", F.lit("clash"))
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, 4, 3).collect()]
    want = plain_negatives(rows, lambda i: i % 5 == 0, 4, 3, (30, 90))
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_scores_beyond_double_precision(spark):
    rows = [(0, [3e6, 1.0], 1), (1, [3e6, 1.5], 1), (2, [2e6, 7.0], 2), (3, [2e6, 7.25], 2), (4, [1e30, 1.0], 3)]
    got = {tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()}
    assert got == plain_negatives(rows, lambda i: i == 0, 5, 10, (30, 90)) and len(got) == 2


def test_threshold_leaves_candidates_unread():
    dice = np.random.default_rng(8)
    values = dice.integers(-100, 100, (4000, 4))
    lists = negatives.Lists(values, 100)
    everyone = np.ones(4000, bool)
    rows, scores = lists.winners(values[0], [(everyone, -10**9, 10**9, 5)])
    assert len(rows) < 2000
    assert sorted(scores)[-5:] == sorted(values @ values[0])[-5:]


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vectors.similar_vectors(none).count() == 0
    assert negatives.hard_negatives(none, F.col("vec_id") == 0).count() == 0
