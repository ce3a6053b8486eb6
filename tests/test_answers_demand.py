"""Status history from a stream, answers to quotations, demand and loading plans on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

from verdant.operators import delivery, demand, market, stock
from verdant.streaming.periods import quotation_history

T0 = dt.datetime(2026, 1, 1)
LOGS = "log_id bigint, quotation_id bigint, action_type string, new_data string, changed_by bigint, changed_at timestamp_ntz"


def _log(log_id, quotation_id, hour, data):
    return log_id, quotation_id, "UPDATE", data, 1, T0 + dt.timedelta(hours=hour)


def _status(log_id, quotation_id, hour, status):
    return _log(log_id, quotation_id, hour, f'{{"status": "{status}"}}')


def _history(df):
    return sorted((r.quotation_id, r.seq, r.status, (r.valid_from - T0).total_seconds() / 3600,
                   r.valid_to and (r.valid_to - T0).total_seconds() / 3600) for r in df.collect())


def test_late_changes_correct_stored_periods_across_restarts(spark, tmp_path):
    root, home = str(tmp_path / "in"), str(tmp_path / "home")
    table = os.path.join(root, "quotation_logs.parquet")

    def deliver(rows):
        spark.createDataFrame(rows, LOGS).coalesce(1).write.mode("append").parquet(table)
        return _history(quotation_history(spark, root, home))

    first = deliver([_status(1, 7, 0, "A"), _status(2, 7, 10, "A"), _log(3, 7, 11, '{"total_amount": 5}'),
                     _log(4, 7, 12, '{"status": null}'), _status(5, 8, 1, "A"), _status(6, 2_000_007, 1, "A")])
    assert first == [(7, 1, "A", 0, None), (8, 1, "A", 1, None), (2_000_007, 1, "A", 1, None)]
    # A late change between two equal ones: the second "A" now begins a period of its own.
    second = deliver([_status(7, 7, 5, "B")])
    assert second == [(7, 1, "A", 0, 5), (7, 2, "B", 5, 10), (7, 3, "A", 10, None), (8, 1, "A", 1, None),
                      (2_000_007, 1, "A", 1, None)]
    assert _history(quotation_history(spark, root, home)) == second
    # Changes without a status touch nothing.
    assert deliver([_log(8, 8, 30, '{"total_amount": 1}')]) == second


def test_forecast_is_the_median_month_and_ignores_later_orders(spark):
    orders = [(i, dt.datetime(2025, m, 3) if m <= 12 else dt.datetime(2026, m - 12, 3))
              for i, m in enumerate([9, 10, 11, 12, 13], 1)]
    lines = [(1, 1, 10), (2, 1, 30), (3, 1, 20), (4, 1, 900), (5, 1, 7000), (4, 2, 8), (5, 3, 4), (1, None, 5),
             (99, 4, 5), (1, 5, 6)]
    got = demand.plant_demand_forecast(
        spark.createDataFrame(orders, "order_id bigint, order_date timestamp_ntz"),
        spark.createDataFrame(lines, "order_id bigint, plant_id bigint, quantity int"), "2026-01-01")
    # Plant 1 sold 10, 30, 20 and 900; plant 5 only once in four months; plant 3 not before January.
    assert {r.plant_id: r.forecast for r in got.collect()} == {1: 25.0, 2: 8.0, 5: 0.0}


def test_allocation_never_exceeds_stock_and_serves_the_oldest_first(spark):
    shelf = spark.createDataFrame(
        [(1, 1, 5, 1, 10, "x", T0), (2, 1, 5, 1, 7, "x", T0 + dt.timedelta(1)), (3, 1, 6, 1, -4, "x", T0)],
        "inventory_id bigint, nursery_id bigint, plant_id bigint, size_id smallint, available_quantity int, "
        "inventory_status string, last_updated_at timestamp_ntz")
    orders = spark.createDataFrame(
        [(1, 1, None, T0 + dt.timedelta(5), "PENDING", None), (2, None, 1, T0, "LOADING", None),
         (3, 1, None, T0, "COMPLETED", None), (4, None, None, T0, "PENDING", None)],
        "order_id bigint, nursery_id bigint, seller_nursery_id bigint, order_date timestamp_ntz, "
        "order_status string, deleted_at timestamp_ntz")
    items = spark.createDataFrame(
        [(1, 1, 5, 1, 4.0, None), (2, 2, 5, 1, 5.0, None), (3, 3, 5, 1, 5.0, None), (4, 4, 5, 1, 2.0, None),
         (5, 1, 6, 1, 3.0, None), (6, 2, 5, 1, 1.0, 1.0), (7, 1, 5, 1, 1.0, None), (8, 1, None, 1, 1.0, None)],
        "order_item_id bigint, order_id bigint, plant_id bigint, size_id smallint, quantity double, loaded_quantity double")
    got = {r.order_item_id: (r.seller_id, float(r.allocated), float(r.short))
           for r in stock.stock_allocation(shelf, orders, items).collect()}
    assert got == {2: (1, 5, 0), 1: (1, 2, 2), 7: (1, 0, 1), 4: (None, 0, 2), 5: (1, 0, 3), 8: (1, 0, 1)}


def test_digest_looks_past_ads_already_seen_or_posted(spark):
    now = dt.datetime(2026, 5, 29)
    # Nursery 1 has seen the 15 newest ads of plant 9 and posted the 3 after them.
    ads = [(i, 1 if 15 < i <= 18 else 2, 9, "PUBLISHED", now - dt.timedelta(hours=i)) for i in range(1, 31)]
    views = [(1, i, now - dt.timedelta(minutes=1)) for i in range(1, 16)] * 2 + [(None, 20, now), (3, 20, now)]
    got = market.ad_digest(
        spark.createDataFrame(ads, "ad_id bigint, nursery_id bigint, plant_id bigint, status string, published_at timestamp_ntz"),
        spark.createDataFrame(views, "nursery_id bigint, ad_id bigint, viewed_at timestamp_ntz"), now)
    assert sorted(map(tuple, got.collect())) == [(1, 18 + n, n, 15) for n in range(1, 11)]


def test_overlapping_trips_count_once_and_idle_days_are_kept(spark):
    def ping(dispatch, hour):
        return 1, dispatch, T0 + dt.timedelta(hours=hour)

    pings = [ping(1, 6), ping(1, 10), ping(2, 8), ping(2, 12), ping(3, 9), ping(None, 1), ping(4, 70), ping(4, 74)]
    got = delivery.driver_utilisation(
        spark.createDataFrame(pings, "driver_id bigint, dispatch_id bigint, recorded_at timestamp_ntz"))
    assert [(r.day.day, r.trips, r.trip_hours, r.between_hours) for r in got.orderBy("day").collect()] == [
        (1, 3, 6, 12), (2, 0, 0, 24), (3, 1, 2, 22), (4, 1, 2, 0)]
