"""Driver and trip paths from pings made up here (repeats, missing times and drivers
included): results against a plain loop, and how often their plans shuffle."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tests.test_spatial import km
from verdant.operators import delivery

T0 = dt.datetime(2025, 3, 1, 20, 0, 0)
PING = ("location_id bigint, driver_id bigint, dispatch_id bigint, latitude decimal(10,7), "
        "longitude decimal(10,7), recorded_at timestamp_ntz")


def made_up_pings():
    """Two days of pings; every fifth comes again later, one latitude is impossible."""
    dice = random.Random(5)
    rows = [(i, dice.choice([1, 1, 1, 2, None]), dice.choice([7, 7, 8, None]),
             Decimal(dice.randint(100, 300)) / 10, Decimal(dice.randint(700, 900)) / 10,
             None if i % 50 == 0 else T0 + dt.timedelta(minutes=dice.randrange(0, 600))) for i in range(300)]
    return [*rows, *rows[::5], *rows[::10], (300, 1, 7, Decimal(95), Decimal(75), T0)]


def paths(rows, owner):
    """Each owner's distinct valid pings in order (those without a time first), by a plain loop."""
    found = {}
    for r in sorted({r for r in rows if abs(r[3]) <= 90}, key=lambda r: (r[5] or dt.datetime.min, r[0])):
        found.setdefault(owner(r), []).append(r)
    return found


def leg(a, b):
    return km((float(a[3]), float(a[4])), (float(b[3]), float(b[4])))


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_daily_distance_of_repeated_pings(spark):
    rows = made_up_pings()
    got = delivery.driver_daily_distance(spark.createDataFrame(rows, PING).repartition(5))
    want = {k: (len(p), pytest.approx(sum(map(leg, p, p[1:])))) for k, p in paths(rows, lambda r: (r[1], r[5] and r[5].date())).items()}
    assert {(r.driver_id, r.day): (r.pings, r.km) for r in got.collect()} == want


def test_daily_distance_shuffles_pings_once(spark):
    assert shuffles(delivery.driver_daily_distance(spark.createDataFrame(made_up_pings(), PING))) == 1


def test_daily_distance_keeps_no_table_of_driver_days(spark):
    """Sorted rows are added up as they pass; a hash table would hold every driver and day of a task beside them."""
    plan = delivery.driver_daily_distance(spark.createDataFrame(made_up_pings(), PING))._jdf.queryExecution().executedPlan()
    assert "HashAggregate" not in plan.toString()


def test_trips_over_midnight_run_on(spark):
    got = {(r.dispatch_id, r.location_id): (r.seq, r.leg_km, r.running_km)
           for r in delivery.trip_trace(spark.createDataFrame(made_up_pings(), PING).repartition(5)).collect()}
    want = {}
    for trip, p in paths(made_up_pings(), lambda r: r[2]).items():
        legs = [0.0, *map(leg, p, p[1:])]
        want |= {(trip, r[0]): (i + 1, pytest.approx(legs[i]), pytest.approx(sum(legs[:i + 1])))
                 for i, r in enumerate(p) if trip is not None}
    assert got == want


def test_trips_meet_their_carried_distances_where_they_are(spark):
    """Pings are laid out once (planned for the route and for the sums); only sums go to their trip and back."""
    assert shuffles(delivery.trip_trace(spark.createDataFrame(made_up_pings(), PING))) == 4
