"""Nearest points, radius matches and ranges of days against plain loops, with most
points crowded into one city."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from verdant.functions.days import blocks_of_day, blocks_of_range
from verdant.operators import spatial

CITY = (18.52, 73.85)


def km(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def places(dice: random.Random, n: int, spread: float):
    """Places around the city, some elsewhere, some at the date line and the poles."""
    odd = [(0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (89.9, 120.0), CITY, CITY, CITY, CITY]
    found = [(CITY[0] + dice.gauss(0, spread), CITY[1] + dice.gauss(0, spread)) for _ in range(n)]
    return [(round(a, 7), round(b, 7)) for a, b in odd + found]


@pytest.mark.parametrize("crowded", [spatial.CROWDED, 3])
def test_nearest_points(spark, monkeypatch, crowded):
    monkeypatch.setattr(spatial, "CROWDED", crowded)
    dice = random.Random(11)
    points = places(dice, 400, 0.02) + places(dice, 40, 1.5)
    origins = places(dice, 60, 0.05) + places(dice, 30, 1.5)
    got = spatial.nearest_points(
        spark.createDataFrame([(i, *p) for i, p in enumerate(origins)], "origin_id long, lat double, lon double"),
        spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "point_id long, lat double, lon double"), 3, 50.0)
    want = {}
    for i, o in enumerate(origins):
        near = sorted((km(o, p), j) for j, p in enumerate(points))[:3]
        want |= {(i, rank): (j, d) for rank, (d, j) in enumerate(near, 1) if d <= 50}
    rows = {(r.origin_id, r["rank"]): (r.point_id, r.distance_km) for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(math.isclose(rows[x][1], want[x][1], abs_tol=1e-6) for x in want)
    assert sum(rows[x][0] != want[x][0] for x in want) <= 2  # equal distances but for rounding


def test_a_crowded_city_forms_few_pairs(spark):
    def table(n, name):
        return spark.range(n).select(F.col("id").alias(name), (CITY[0] + F.randn(1) * 0.02).alias("lat"),
                                     (CITY[1] + F.randn(2) * 0.02).alias("lon"))

    pairs = spatial.candidate_pairs(table(2000, "origin_id"), table(20000, "point_id"), 3, 50.0).count()
    assert pairs < 2000 * 150  # of 2000 * 20000


def test_radius_match(spark):
    dice = random.Random(12)
    radii = [0.0, 0.5, 1.0, 5.0, 40.0, 300.0, 20000.0, None]
    sides = [[(i, *p, dice.choice(radii)) for i, p in enumerate(places(dice, 60, spread))] for spread in (0.03, 1.0)]
    want = {(a[0], b[0]) for a in sides[0] for b in sides[1]
            if a[0] != b[0] and None not in (a[3], b[3]) and km(a[1:3], b[1:3]) <= min(a[3], b[3])}
    got = [tuple(r)[:2] for r in spatial.radius_match(
        *[spark.createDataFrame(rows, f"{name} long, lat double, lon double, radius_km double")
          for rows, name in zip(sides, ("requester_id", "supplier_id"))]).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_one_far_reaching_party_widens_no_other_cells(spark):
    """The pairs that meet before distances are compared stay near those that match."""
    rows = spark.range(3000).select(F.col("id").alias("requester_id"), (10 + F.rand(3) * 10).alias("lat"),
                                    (70 + F.rand(4) * 10).alias("lon"),
                                    F.when(F.col("id") == 0, 20000.0).otherwise(2.0).alias("radius_km"))
    cells = spatial._on_grids(rows, "requester").groupBy("grid").count().filter("grid > 1")
    assert {r["count"] for r in cells.collect()} == {1}


def test_every_day_meets_its_ranges_once(spark):
    dice, first = random.Random(13), dt.date(1969, 11, 1)
    ranges = [(i, first + dt.timedelta(dice.randrange(200)), dice.randrange(-2, 90)) for i in range(60)]
    ranges = [(i, a, a + dt.timedelta(n)) for i, a, n in ranges]
    ranges += [(60, None, first), (61, first, None), (62, dt.date(1, 1, 1), dt.date(9999, 12, 31))]
    days = [(first + dt.timedelta(n),) for n in range(0, 300, 7)]
    left = spark.createDataFrame(ranges, "id int, a date, b date").select("id", F.explode(blocks_of_range("a", "b")).alias("block"))
    right = spark.createDataFrame(days, "day date").select("day", F.explode(blocks_of_day("day")).alias("block"))
    got = [tuple(r) for r in left.join(right, "block").select("id", "day").collect()]
    want = {(i, d) for i, a, b in ranges for d, in days if a and b and a <= d <= b}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 300
