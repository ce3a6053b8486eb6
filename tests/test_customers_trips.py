"""Customers behind several accounts, and delivery times learned from finished trips."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_root
from verdant.operators import customers, trip_times
from verdant.plans import delivery
from verdant.sources import published_version

T0 = dt.datetime(2026, 1, 1)
QUOTATIONS = "quotation_id bigint, customer_user_id bigint, recipient_mobile string"
ORDERS = "order_id bigint, buyer_user_id bigint, customer_mobile string, order_status string, total_amount decimal(15,2)"
USERS = "user_id bigint, mobile string"
TRIPS = ("dispatch_id bigint, trip_started_at timestamp_ntz, completed_at timestamp_ntz, deleted_at timestamp_ntz, "
         "km double, hour string, vehicle string, driver string, took double")


def test_a_chain_of_shared_accounts_and_numbers_is_one_customer(spark):
    """Made-up numbers: 1 and 40 are joined only through a long chain of accounts."""
    number = "90000000{:02d}".format
    chain = [(i, number(i)) for i in range(1, 40)]
    quotations = [(i, i, number(i + 1)) for i in range(1, 40)] + [(90, None, None), (91, 77, "12 34"), (92, None, "+91 90000-00099")]
    orders = [(1, None, "(0)90000 00040", "COMPLETED", Decimal("5.50")), (2, 77, None, "COMPLETED", None),
              (3, 77, None, "completed", Decimal("9.00"))]
    records = customers.customer_records(spark.createDataFrame(quotations, QUOTATIONS), spark.createDataFrame(orders, ORDERS),
                                         spark.createDataFrame([*chain, (500, "9111111111")], USERS))
    got = {r.customer_key: tuple(r)[1:] for r in customers.customer_directory(records).collect()}
    assert got == {number(1): (list(range(1, 40)), [number(i) for i in range(1, 41)], 39, 1, Decimal("5.50")),
                   "U77": ([77], [], 1, 2, Decimal("0.00")),
                   "9000000099": ([], ["9000000099"], 1, 0, Decimal("0.00"))}


def _trip(i, km, hour, vehicle, driver, took):
    return i, T0, T0 + dt.timedelta(minutes=took), None, km, str(hour), vehicle, driver, float(took)


def _true_minutes(km, hour, vehicle, driver):
    return 2 * (km + 8) * (1.4 if hour == 9 else 1) * (1.3 if vehicle == "LORRY" else 1) * (0.8 if driver == "a" else 1)


def test_learns_each_factor_though_some_trips_were_closed_days_late(spark):
    rows = [(km, hour, vehicle, driver) for km in range(5, 100, 3) for hour in (1, 2, 9)
            for vehicle in ("PICKUP", "VAN", "LORRY") for driver in "abc"]
    trips = [_trip(i, float(r[0]), *r[1:], _true_minutes(*r) + (4000 if i % 50 == 7 else 0)) for i, r in enumerate(rows)]
    model = trip_times.learn_trip_times(spark.createDataFrame(trips, TRIPS), T0 + dt.timedelta(days=30))
    effect = {(r.part, r.level): r.effect for r in model.collect()}
    assert effect["hour", "9"] - effect["hour", "1"] == pytest.approx(math.log(1.4), abs=0.08)
    assert effect["vehicle", "LORRY"] - effect["vehicle", "VAN"] == pytest.approx(math.log(1.3), abs=0.08)
    assert effect["driver", "a"] - effect["driver", "b"] == pytest.approx(math.log(0.8), abs=0.08)
    timed = trip_times.expected_times(spark.createDataFrame(trips, TRIPS), model)
    assert trip_times.estimate_error(timed).first()["median_error"] < 0.08


def test_unknown_trips_have_an_estimate_also_without_anything_learned(spark):
    asked = spark.createDataFrame([(1, T0, None, None, None, None, None, None, None), (2, T0, None, None, 0.0, "3", "CART", "z", None)], TRIPS)
    for taught in ([], [_trip(9, 10.0, 3, "VAN", "b", 50)]):
        model = trip_times.learn_trip_times(spark.createDataFrame(taught, TRIPS), T0 + dt.timedelta(days=1))
        for r in trip_times.expected_times(asked, model).collect():
            assert r.minutes > 0
            assert r.expected_at - T0 == pytest.approx(dt.timedelta(minutes=r.minutes), abs=dt.timedelta(seconds=1))


def test_estimates_are_close_and_know_nothing_of_the_outcome(spark):
    root, since = table_root("sf0.1"), "2026-06-01 00:00:00"
    got = {r.dispatch_id: r for r in delivery.delivery_eta_job(spark, root).collect()}
    dispatches, nurseries, users = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("dispatches", "nurseries", "users")]
    asked = dispatches.filter(F.col("deleted_at").isNull() & (F.col("trip_started_at") >= since))
    assert sorted(got) == sorted(r.dispatch_id for r in asked.collect())
    errors = sorted(abs(got[r.dispatch_id].minutes - took) / took for r in asked.filter("completed_at > trip_started_at").collect()
                    for took in [(r.completed_at - r.trip_started_at).total_seconds() / 60])
    assert errors[len(errors) // 2] <= 0.15

    hidden = dispatches.withColumn("completed_at", F.expr(f"if(trip_started_at >= timestamp_ntz'{since}', null, completed_at)"))
    trips = trip_times.described_trips(hidden, nurseries, users)
    again = trip_times.expected_times(trips, spark.read.parquet(published_version(spark, "trip_times")))
    relearned = trip_times.expected_times(trips, trip_times.learn_trip_times(trips, since))
    for timed in (again, relearned):
        found = {r.dispatch_id: r.minutes for r in timed.select("dispatch_id", "minutes").collect()}
        assert all(found[i] == pytest.approx(r.minutes) for i, r in got.items())
