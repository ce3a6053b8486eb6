"""Jobs that work in passes against plain loops: sourcing, closed accounts, merged
stream batches, and quotations accepted after a refused sending."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import table_root
from tests.test_spatial import km
from verdant.operators import lifecycle, sourcing
from verdant.plans import intake
from verdant.plans.stock import network_sourcing_job
from verdant.sources import read_table, write_snapshot
from verdant.streaming.common import batch_writer
from verdant.streaming.compaction import current_rows, stored_files
from verdant.streaming.state import current_counts


def test_nearest_stock_serves_first(spark):
    dice = random.Random(41)
    lacking, held = {n: dice.randint(1, 9) for n in range(25)}, {s: dice.randint(1, 15) for s in range(12)}
    pairs = [(n, s, 1, 1, float(dice.randint(1, 6)), lacking[n], held[s]) for n in lacking for s in held if dice.random() < 0.5]
    want = set()
    for n, s, _, _, km, *_ in sorted(pairs, key=lambda p: (p[4], p[0], p[1])):
        if given := min(lacking[n], held[s]):
            want.add((n, s, given, km))
            lacking[n] -= given
            held[s] -= given
    got = sourcing.served(spark.createDataFrame(
        pairs, "order_item_id long, supplier_id long, plant_id long, size_id int, distance_km double, lacking int, held int"))
    assert {(r.order_item_id, r.supplier_id, int(r.quantity), r.distance_km) for r in got.collect()} == want


def test_one_stock_serves_its_whole_queue_at_once(spark, monkeypatch):
    """Forty needs next to one stock take as many passes as one need does."""
    passes = []
    monkeypatch.setattr(sourcing, "write_snapshot", lambda df, *a, **k: passes.append(a) or write_snapshot(df, *a, **k))
    rows = [(n, 7, 1, 1, n / 10, 2, 75) for n in range(40)]
    got = sourcing.served(spark.createDataFrame(
        rows, "order_item_id long, supplier_id long, plant_id long, size_id int, distance_km double, lacking int, held int"))
    assert sorted((r.order_item_id, int(r.quantity)) for r in got.collect()) == [(n, 2) for n in range(37)] + [(37, 1)]
    assert len(passes) == 2


def test_closed_accounts_that_can_go(spark):
    root = table_root("sf0.001")
    names = {"nurseries": ["owner_user_id"], "quotations": ["created_by_user_id", "assigned_manager_user_id", "customer_user_id"],
             "nursery_orders": ["buyer_user_id", "assigned_manager_user_id"], "market_ads": ["created_by_user_id"],
             "user_subscriptions": ["user_id"], "payments": ["payer_user_id"]}
    used = {v for t, cs in names.items() for r in read_table(spark, root, t).select(*cs).distinct().collect() for v in r}
    drivers = {r[0] for t in ("dispatches", "driver_pings") for r in read_table(spark, root, t).select("driver_id").distinct().collect()}
    users = {r.user_id: r for r in read_table(spark, root, "users").collect()}
    used |= {u for u, r in users.items() if r.driver_id is not None and r.driver_id in drivers}
    stays = {u for u, r in users.items() if r.deleted_at is None or u in used}
    todo = list(stays)
    while todo:
        for named in (users[u := todo.pop()].created_by, users[u].updated_by):
            if named in users and named not in stays:
                stays.add(named)
                todo.append(named)
    want = {(u, u not in stays, u in used) for u, r in users.items() if r.deleted_at is not None}
    assert {tuple(r) for r in intake.account_purge_job(spark, root).collect()} == want
    assert {can_go for _, can_go, _ in want} == {True, False}


def test_reads_after_many_batches_open_few(spark, tmp_path):
    folder = str(tmp_path / "counts")
    write = batch_writer(folder)
    want = {}
    for batch in range(26):
        rows = [(ad, 100 * batch + ad) for ad in range(batch % 5, 5)]
        write(spark.createDataFrame(rows, "ad_id bigint, views bigint").coalesce(1), batch)
        want |= dict(rows)
        if batch in (9, 20, 25):
            rows = current_rows(spark, folder, "ad_id bigint, views bigint", current_counts, most_batches=8)
            assert {r.ad_id: r.views for r in current_counts(rows).collect()} == want
    assert stored_files(spark, folder) == (20, [21, 22, 23, 24, 25])
    write(spark.createDataFrame([(0, 7)], "ad_id bigint, views bigint"), 25)  # the last batch is replayed after a restart
    rows = current_rows(spark, folder, "ad_id bigint, views bigint", current_counts, most_batches=8)
    assert {r.ad_id: r.views for r in current_counts(rows).collect()}[0] == 7


def test_a_refused_sending_moves_no_deadline(spark):
    """Sent on day 0; a second sending on day 14 is refused, so day 18 is too late,
    but after a recall and a new sending it isn't."""
    start = dt.datetime(2026, 1, 1)
    quotations = spark.createDataFrame([(1, None), (2, None)], "quotation_id long, valid_until timestamp_ntz")
    log = [(1, "create_customer", 0, "OWNER"), (1, "send", 0, "OWNER"), (1, "send", 14, "OWNER"), (1, "accept", 18, "BUYER"),
           (2, "create_customer", 0, "OWNER"), (2, "send", 0, "OWNER"), (2, "recall", 14, "OWNER"), (2, "send", 14, "OWNER"),
           (2, "accept", 18, "BUYER")]
    commands = spark.createDataFrame([(q, n, start + dt.timedelta(days=day), role, action) for n, (q, action, day, role)
                                      in enumerate(log)], "entity_id long, seq long, ts timestamp_ntz, role string, action string")
    states = spark.createDataFrame([], "entity_id long, status string")
    got = {(r.entity_id, r.seq): r.reason for r in lifecycle.quotation_apply(quotations, states, commands).collect()}
    assert got[1, 3] == "expired" and got[1, 2] is not None
    assert got[2, 8] is None and got[2, 7] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_short_loaded_lines_are_covered_by_the_nearest_stock(spark, scale):
    root = table_root(scale)
    rows = {t: [r for r in read_table(spark, root, t).collect()]
            for t in ("nursery_orders", "order_items", "nursery_inventory", "nurseries")}
    orders = {r.order_id: r for r in rows["nursery_orders"] if r.deleted_at is None
              and r.order_status in ("LOADING", "PARTIALLY_FULFILLED")}
    newest = {}
    for r in rows["nursery_inventory"]:
        key = r.nursery_id, r.plant_id, r.size_id
        newest[key] = max(newest.get(key, (dt.datetime.min, 0, 0)), (r.last_updated_at, r.inventory_id, r.available_quantity))
    held = {key: max(0, value[2]) for key, value in newest.items()}
    place = {r.nursery_id: r for r in rows["nurseries"] if None not in (r.latitude, r.longitude)}
    pairs, lacking = [], {}
    for i in rows["order_items"]:
        o = orders.get(i.order_id)
        if not o or None in (i.loaded_quantity, i.plant_id, i.size_id) or i.loaded_quantity >= i.quantity:
            continue
        seller = o.nursery_id if o.nursery_id is not None else o.seller_nursery_id
        lacking[i.order_item_id] = i.quantity - i.loaded_quantity
        for (s, plant, size), n in held.items():
            a, b = place.get(seller), place.get(s)
            if n and a and b and s != seller and (plant, size) == (i.plant_id, i.size_id) and b.network_member and b.deleted_at is None:
                d = km((float(a.latitude), float(a.longitude)), (float(b.latitude), float(b.longitude)))
                if d <= min(200, b.service_radius_km):
                    pairs.append((d, i.order_item_id, (s, plant, size)))
    want = {}
    for _, item, stock in sorted(set(pairs)):
        if given := min(lacking[item], held[stock]):
            want[item, stock[0]] = given
            lacking[item] -= given
            held[stock] -= given
    got = network_sourcing_job(spark, root).collect()
    assert {(r.order_item_id, r.supplier_id): r.quantity for r in got} == want and len(got) == len(want)
