"""Operators whose result plain SQL cannot easily state, checked on small rows
built here (odd ones included) against a brute force or an exact round trip."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_root
from verdant.operators import fold, lifecycle, market, orders, writes
from verdant.operators.sequencing import number_within
from verdant.sources import read_table

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def _brute_fold(machine, commands):
    """Plain Python fold of one log: list of (entity, seq, ts, role, action)."""
    table = {(t.source, t.action, r): t.target for t in machine.transitions for r in t.roles}
    known = {(t.source, t.action) for t in machine.transitions}
    state, out = {}, {}
    for e, seq, ts, role, action in sorted(commands, key=lambda c: (c[0], c[2], c[1])):
        before = state.get(e, fold.NONE)
        after = table.get((before, action, role))
        reason = None if after else ("forbidden" if (before, action) in known else "illegal_transition")
        state[e] = after or before
        out[(e, seq)] = (before, after or before, after is not None, reason)
    return out


@pytest.mark.parametrize("fanout", [64, 4])
def test_fold_matches_brute_force_across_buckets(spark, fanout):
    rng = random.Random(7)
    actions = sorted({t.action for t in fold.ORDER_MACHINE.transitions})
    roles = ["OWNER", "MANAGER", "BUYER", "DRIVER"]
    commands = []
    for entity in range(1, 40):
        # entity 1 is hot: a long log spread over many hourly buckets
        n = 400 if entity == 1 else rng.randint(0, 12)
        for seq in range(n):
            ts = T0 + dt.timedelta(minutes=rng.randint(0, 60 * 48))
            commands.append((entity, seq, ts, rng.choice(roles), rng.choice(actions)))
    df = spark.createDataFrame(commands, "entity_id bigint, seq bigint, ts timestamp_ntz, role string, action string")
    states = spark.createDataFrame([], "entity_id bigint, status string")
    got = {(r.entity_id, r.seq): (r.status_before, r.status_after, r.accepted, r.reason)
           for r in fold.apply_commands(states, df, fold.ORDER_MACHINE, fanout=fanout).collect()}
    assert got == _brute_fold(fold.ORDER_MACHINE, commands)


def test_fold_starts_from_stored_status_and_refuses_unknown_ones(spark):
    states = spark.createDataFrame([(1, "CONFIRMED"), (2, "SHIPPED")], "entity_id bigint, status string")
    cmds = spark.createDataFrame([(1, 1, T0, "MANAGER", "start_loading"), (2, 1, T0, "OWNER", "confirm")],
                                 "entity_id bigint, seq bigint, ts timestamp_ntz, role string, action string")
    rows = {r.entity_id: r for r in fold.apply_commands(states, cmds, fold.ORDER_MACHINE).collect()}
    assert (rows[1].status_after, rows[1].accepted) == ("LOADING", True)
    assert (rows[2].status_after, rows[2].accepted, rows[2].reason) == ("SHIPPED", False, "illegal_transition")


def test_number_within_is_dense_in_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c"]), T0 + dt.timedelta(hours=rng.randint(0, 500))) for i in range(300)]
    rows.append((300, "a", T0))  # same time as others in group a: the id breaks the tie
    df = spark.createDataFrame(rows, "id bigint, g string, ts timestamp_ntz")
    got = {r.id: r.n for r in number_within(df, ["g"], ["ts", "id"], F.date_trunc("day", "ts")).collect()}
    expected = {}
    for g in "abc":
        for n, (_, i) in enumerate(sorted((ts, i) for i, gg, ts in rows if gg == g), start=1):
            expected[i] = n
    assert got == expected


def test_cascade_delete_cascades_sets_null_and_blocks(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "pid bigint")
    children = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, None)], "cid bigint, pid bigint")
    notes = spark.createDataFrame([(100, 1), (200, 3)], "nid bigint, pid bigint")
    locks = spark.createDataFrame([(900, 2)], "lid bigint, pid bigint")
    tables = {"p": parents, "c": children, "n": notes, "l": locks}
    keys = {"p": "pid", "c": "cid", "n": "nid", "l": "lid"}
    edges = [writes.Edge("c", "pid", "p", "pid", "cascade"), writes.Edge("n", "pid", "p", "pid", "set_null"),
             writes.Edge("l", "pid", "p", "pid", "restrict")]
    plan = writes.cascade_delete(tables, keys, "p", parents.filter("pid IN (1, 2)"), edges)
    got = sorted((r.table_name, r.row_key, r.action) for r in plan.collect())
    assert got == sorted([("p", "1", "delete"), ("c", "10", "delete"), ("c", "11", "delete"),
                          ("n", "100", "set_null:pid"), ("p", "2", "blocked")])
    assert sorted(r.cid for r in writes.apply_deletes(children, "c", "cid", plan).collect()) == [20, 30]


def test_check_transitions_flags_only_unreachable_moves(spark):
    hist = spark.createDataFrame([
        ("order", 1, T0, 0, "PENDING"), ("order", 1, T0 + dt.timedelta(hours=1), 1, "COMPLETED"),
        ("order", 2, T0, 0, "PENDING"), ("order", 2, T0 + dt.timedelta(hours=1), 1, "PENDING"),
        ("order", 3, T0, 0, "COMPLETED"), ("order", 3, T0 + dt.timedelta(hours=1), 1, "PENDING"),
    ], "entity string, entity_id bigint, ts timestamp_ntz, ord int, status string")
    out = lifecycle.check_transitions(hist, fold.MACHINES).collect()
    assert [(r.entity_id, r.from_status, r.to_status) for r in out] == [(3, "COMPLETED", "PENDING")]


def test_audit_diff_holds_only_changed_fields(spark):
    before = spark.createDataFrame([(1, "A", 5), (2, "B", None)], "id bigint, s string, v int")
    after = spark.createDataFrame([(1, "A", 6), (2, "B", None), (3, "C", 1)], "id bigint, s string, v int")
    rows = {r.entity_id: r for r in lifecycle.audit_diff(before, after, "id", ["s", "v"], "thing", T0).collect()}
    assert set(rows) == {1, 3}
    assert rows[1].action == "UPDATE" and rows[1].changes == '{"v":{"old":"5","new":"6"}}'
    assert rows[3].action == "INSERT"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_reach_is_close_to_exact(spark, scale):
    views = read_table(spark, table_root(scale), "market_ad_views")
    approx = market.approx_ad_reach(views)
    exact = views.groupBy("ad_id").agg(F.countDistinct("nursery_id").alias("exact"))
    worst = approx.join(exact, "ad_id").select(
        F.max(F.abs(F.col("reach") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1)))).first()[0]
    assert worst <= 0.05
    assert approx.count() == views.select("ad_id").distinct().count()


def test_reach_of_quiet_and_busy_ads(spark):
    """Exact for few viewers, close for many; the sketches of quiet ads can be sorted to disk."""
    quiet = spark.range(3000).select(F.col("id").alias("ad_id"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("nursery_id"))
    busy = spark.range(50_000).select(F.lit(-1).cast("long").alias("ad_id"), F.col("id").alias("nursery_id"))
    reach = market.approx_ad_reach(quiet.unionByName(busy).unionByName(busy))
    assert "ObjectHashAggregate" in reach._jdf.queryExecution().executedPlan().toString()
    got = {r.ad_id: r.reach for r in reach.collect()}
    assert abs(got.pop(-1) - 50_000) < 2500
    assert got == {ad: int(ad % 3 > 0) for ad in range(3000)}


def test_daily_views_count_repeats_once_in_two_shuffles(spark):
    """Few ids, so that views repeat and share their number with a nursery; ads, viewers and times can be missing."""
    dice = random.Random(3)
    rows = [(dice.choice([*range(40), None]), dice.choice([1, 1, 1, 2, None]), dice.choice([None, None, 1, 2, 3]),
             dice.choice([None, T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=1)])) for _ in range(600)]
    views = spark.createDataFrame(rows, "view_id bigint, ad_id bigint, nursery_id bigint, viewed_at timestamp_ntz")
    want = {}
    for view, ad, nursery, at in rows:
        want.setdefault((ad, at and at.date()), set()).add((nursery, view))
    got = market.daily_ad_views(views.repartition(5))
    assert {(r.ad_id, r.day): (r.views, r.viewers, r.anonymous) for r in got.collect()} == {
        k: (len(seen), len({n for n, _ in seen} - {None}), sum(n is None for n, _ in seen)) for k, seen in want.items()}
    plan = market.daily_ad_views(views)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_detail_nests_every_line_once_in_id_order(spark, scale):
    root = table_root(scale)
    o, items = read_table(spark, root, "nursery_orders"), read_table(spark, root, "order_items")
    detail = orders.order_detail(o, items)
    assert detail.count() == o.count()
    nested = detail.select(F.explode("lines").alias("l")).select("l.order_item_id")
    expected = items.join(o.select("order_id"), "order_id", "left_semi").select("order_item_id")
    assert sorted(nested.collect()) == sorted(expected.collect())
    ids = detail.select(F.transform("lines", lambda x: x["order_item_id"]).alias("ids")).collect()
    assert all(r.ids == sorted(r.ids) for r in ids)


def test_line_edits_apply_in_order_and_number_additions(spark):
    # Made-up orders and lines: one open, one loading, one completed.
    o = spark.createDataFrame([(1, "PENDING"), (2, "LOADING"), (3, "COMPLETED")], "order_id bigint, order_status string")
    items = spark.createDataFrame([(10, 1, 5, 2.0, 3.0, None), (20, 2, 5, 4.0, 3.0, None), (30, 3, 5, 1.0, 3.0, None)],
                                  "order_item_id bigint, order_id bigint, plant_id bigint, quantity double, "
                                  "unit_price double, loaded_quantity double")
    edits = spark.createDataFrame([
        (1, 1, 10, T0, 1, "change", None, 7.0, None, None),
        (2, 1, 10, T0 + dt.timedelta(hours=1), 2, "remove", None, None, None, None),
        (3, 2, 20, T0, 1, "set_loaded", None, None, None, 3.0),
        (4, 2, 20, T0, 2, "change", None, 0.0, None, None),        # bad quantity
        (5, 3, 30, T0, 1, "change", None, 2.0, None, None),        # locked
        (6, 1, None, T0, 3, "add", 9, 1.0, 2.5, None),
        (7, 1, 20, T0, 4, "remove", None, None, None, None),       # line of another order
        (8, 9, None, T0, 1, "add", 9, 1.0, None, None),            # no such order
    ], "edit_id bigint, order_id bigint, order_item_id bigint, ts timestamp_ntz, seq bigint, action string, "
       "plant_id bigint, quantity double, unit_price double, loaded_quantity double")
    d = orders.order_item_apply(o, items, edits)
    assert {r.edit_id: r.reason for r in d.collect()} == {
        1: None, 2: None, 3: None, 4: "bad_quantity", 5: "locked", 6: None, 7: "unknown_line", 8: "unknown_order"}
    new_ids = spark.createDataFrame([(6, 40)], "edit_id bigint, order_item_id bigint")
    after = {r.order_item_id: (r.quantity, r.loaded_quantity)
             for r in orders.apply_item_edits(items, d, new_ids).collect()}
    assert after == {20: (4.0, 3.0), 30: (1.0, None), 40: (1.0, None)}


def test_previous_within_matches_lag_across_buckets(spark):
    from pyspark.sql import Window

    from verdant.operators.sequencing import previous_within
    rnd = random.Random(11)
    # A hot group over many hours, a quiet group, a null group and rows without a time.
    data = [(i, rnd.choice([1, 1, 1, 2, None]),
             None if i % 97 == 0 else T0 + dt.timedelta(minutes=rnd.randrange(0, 20 * 60)),
             rnd.choice(["A", "B", "C"])) for i in range(600)]
    df = spark.createDataFrame(data, "id bigint, g bigint, ts timestamp_ntz, v string")
    got = previous_within(df, ["g"], ["ts", "id"], "v", F.date_trunc("hour", "ts"), name="prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("g").orderBy("ts", "id")))
    assert sorted(map(tuple, got.select("id", "prev").collect()), key=str) == \
        sorted(map(tuple, want.select("id", "prev").collect()), key=str)
    assert got.count() == 600


def test_subscription_churn_counts_month_ends_by_brute_force(spark):
    import calendar

    from verdant.operators import billing
    until = dt.date(2025, 6, 15)
    # Odd rows on purpose: an end before the start, an open end, a start after the cut-off,
    # an end after the cut-off, and statuses that do not count as endings.
    subs = [(1, dt.date(2025, 1, 31), dt.date(2025, 3, 31), "EXPIRED"),
            (1, dt.date(2025, 2, 1), None, "ACTIVE"),
            (1, dt.date(2025, 4, 10), dt.date(2025, 4, 2), "CANCELLED"),
            (2, dt.date(2024, 12, 31), dt.date(2025, 9, 30), "CANCELLED"),
            (2, dt.date(2025, 7, 1), None, "ACTIVE"),
            (2, dt.date(2025, 5, 31), dt.date(2025, 5, 31), "PAUSED")]
    # Cancelled ones were cancelled on May 20, whatever their end.
    cancelled_on = dt.date(2025, 5, 20)
    df = spark.createDataFrame([(*s, cancelled_on) for s in subs],
                               "plan_id bigint, start_date date, end_date date, subscription_status string, updated_at date")
    got = {(r.plan_id, r.month): (r.started, r.cancelled, r.expired, r.active_at_month_end)
           for r in billing.subscription_churn(df, until.isoformat()).collect()}

    def month_end(d):
        return d.replace(day=calendar.monthrange(d.year, d.month)[1])

    want = {}

    def bump(plan, day, slot):
        key = (plan, day.replace(day=1))
        row = list(want.get(key, (0, 0, 0, 0)))
        row[slot] += 1
        want[key] = tuple(row)

    for plan, start, end, status in subs:
        if start > until:
            continue
        bump(plan, start, 0)
        if status == "CANCELLED":
            bump(plan, cancelled_on, 1)
        if end is not None and end <= until and status == "EXPIRED":
            bump(plan, end, 2)
        stop = min(end or until, until)
        if status == "CANCELLED":
            stop = min(stop, cancelled_on - dt.timedelta(days=1))
        if status == "PAUSED":
            continue
        m = start.replace(day=1)
        while m <= stop:
            if start <= month_end(m) <= stop:
                bump(plan, m, 3)
            m = (m + dt.timedelta(days=32)).replace(day=1)
    assert got == want
