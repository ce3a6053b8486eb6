"""Rules worked out by hand on small rows: published stock, subscription
requests, codes, deletes along several paths, assignment and market rights."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import table_root
from verdant.operators import access, billing, engagement, lifecycle, stock, writes
from verdant.sources import publish_version, published_version, read_table
from verdant.streaming.state import deadline_timers, run_deadline_timers


def test_rows_added_during_a_session_are_read(spark, tmp_path):
    plans = spark.read.parquet(f"{table_root('sf0.001')}/subscription_plans.parquet")
    plans.write.parquet(str(tmp_path / "subscription_plans.parquet"))
    before = read_table(spark, str(tmp_path), "subscription_plans").count()
    plans.write.mode("append").parquet(str(tmp_path / "subscription_plans.parquet"))
    assert read_table(spark, str(tmp_path), "subscription_plans").count() == 2 * before


def test_only_a_missing_log_means_never_published(spark):
    assert published_version(spark, "test_never_published") is None
    publish_version(spark, "test_published", "/v1")
    assert published_version(spark, "test_published") == "/v1"
    with pytest.raises(Exception, match="No FileSystem|UNSUPPORTED|unknown"):
        published_version(_Elsewhere(spark), "test_published")


class _Elsewhere:
    """A session whose work folder lies in a store that cannot be read."""

    def __init__(self, spark):
        self.read = spark.read
        self.conf = {"spark.checkpoint.dir": "unknown://store/work"}


def test_older_stock_never_replaces_newer(spark):
    schema = ("nursery_id long, plant_id long, size_id short, inventory_id long, available_quantity int, "
              "inventory_status string, last_updated_at timestamp, versions long")
    day = lambda n: dt.datetime(2025, 1, n)
    newer = spark.createDataFrame([(1, 1, 1, 7, 70, "A", day(9), 1), (1, 2, 1, 8, 80, "A", day(9), 1)], schema)
    older = spark.createDataFrame([(1, 1, 1, 5, 50, "A", day(2), 1), (1, 3, 1, 9, 90, None, day(2), 1)], schema)
    merged = stock.merge_current_stock(newer, older)
    assert sorted((r.plant_id, r.available_quantity) for r in merged.collect()) == [(1, 70), (2, 80), (3, 90)]
    assert merged.columns == older.columns


def test_subscription_requests(spark):
    day = dt.date(2025, 5, 1)
    plans = spark.createDataFrame([(1, True, 10, 100, '{"cycles": ["MONTHLY"]}'), (2, False, 10, 100, "{}")],
                                  "plan_id long, is_active boolean, monthly_price int, yearly_price int, features string")
    held = spark.createDataFrame([(5, "ACTIVE", dt.date(2020, 1, 1), dt.date(2020, 2, 1)), (6, "EXPIRED", day, day)],
                                 "user_id long, subscription_status string, start_date date, end_date date")
    asked = spark.createDataFrame([(1, 5, 1, None, day), (2, 6, 2, None, day), (3, 6, 1, "monthly", day),
                                   (4, 6, 1, None, day)],
                                  "request_id long, user_id long, plan_id long, billing_cycle string, start_date date")
    got = {r.request_id: r.reason for r in billing.subscription_create(asked, plans, held).collect()}
    assert got == {1: "already_active", 2: "plan_inactive", 3: None, 4: "duplicate_request"}


def test_codes_with_impossible_days_are_ignored(spark):
    codes = spark.createDataFrame([("QUO-20259999-0009",), ("QUO-20250102-0003",)], "code string")
    got = writes.counter_resync([writes.CodeColumn(codes, "code", "QUO", True)]).collect()
    assert [tuple(r) for r in got] == [("QUO", dt.date(2025, 1, 2), 3)]


def test_deletes_reach_rows_below_a_table_with_two_parents(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = {"a": frame([(1,)], "a_id long"), "b": frame([(10, 1, None), (11, None, 20)], "b_id long, a_id long, c_id long"),
              "c": frame([(20, 1)], "c_id long, a_id long"), "d": frame([(30, 10), (31, 11)], "d_id long, b_id long")}
    edges = [writes.Edge("b", "a_id", "a", "a_id", "cascade"), writes.Edge("c", "a_id", "a", "a_id", "cascade"),
             writes.Edge("b", "c_id", "c", "c_id", "cascade"), writes.Edge("d", "b_id", "b", "b_id", "cascade")]
    got = writes.cascade_delete(tables, {t: f"{t}_id" for t in tables}, "a", tables["a"], edges).collect()
    assert sorted((r.table_name, r.row_key) for r in got) == [
        ("a", "1"), ("b", "10"), ("b", "11"), ("c", "20"), ("d", "30"), ("d", "31")]


def test_owner_and_admin_assign(spark):
    quotations = spark.createDataFrame([(1, 3, "CUSTOMER_SENT"), (2, 3, "CONVERTED")],
                                       "quotation_id long, nursery_id long, status string")
    nurseries = spark.createDataFrame([(3, 100, None)], "nursery_id long, owner_user_id long, deleted_at timestamp")
    now = dt.datetime(2025, 1, 1)
    commands = spark.createDataFrame([(1, 1, now, 100, "OWNER", 7), (1, 2, now, 9, "ADMIN", None),
                                      (1, 3, now, 9, "MANAGER", 9), (2, 1, now, 9, "ADMIN", 7)],
                                     "quotation_id long, seq long, ts timestamp, actor_id long, actor_role string, assignee_id long")
    got = lifecycle.quotation_assign(quotations, nurseries, commands).collect()
    assert {(r.quotation_id, r.seq): r.reason for r in got} == {
        (1, 1): None, (1, 2): None, (1, 3): "forbidden", (2, 1): "already_converted"}


def test_market_rights(spark):
    ads = spark.createDataFrame([(1, "DRAFT"), (2, "PUBLISHED"), (3, None)], "ad_id long, status string")
    rights = {(r.ad_id, r.role, r.own_nursery): r for r in access.market_permissions(ads).collect()}
    assert not rights[1, "OWNER", False].browse and not rights[3, "MANAGER", False].browse
    assert rights[1, "OWNER", True].browse and rights[2, "MANAGER", False].browse and rights[1, "ADMIN", None].browse
    assert rights[2, "OWNER", True].reply and not rights[2, "OWNER", False].reply and not rights[2, "ADMIN", None].reply


def test_values_that_look_like_placeholders_stay(spark):
    notes = spark.createDataFrame([(1, 5, "T", '{"a": "{{b}}", "b": "B", "n": null}')],
                                  "notification_id long, user_id long, type string, data string")
    templates = spark.createDataFrame([("T", 1, "{{a}}-{{b}}-{{n}}-{{x}}.", True)],
                                      "type string, version int, body string, is_active boolean")
    assert engagement.notification_render(notes, templates).first().text == "{{b}}-B--{{x}}."


def deadlines_fired(spark, folder, *deliveries):
    """``(entity, deadline hour, fired hour)`` after the deliveries of ``(entity, seq, hour, deadline hour)``
    came in one at a time, the job starting again for each."""
    at = lambda hour: hour and dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)
    schema = "entity_id long, seq long, ts timestamp, due_at timestamp"
    for rows in deliveries:
        (spark.createDataFrame([(e, seq, at(ts), at(due)) for e, seq, ts, due in rows], schema)
         .coalesce(1).write.mode("append").parquet(f"{folder}/in"))
        fired = run_deadline_timers(spark.readStream.schema(schema).parquet(f"{folder}/in"), f"{folder}/home")
    hour = lambda t: round((t - at(0.0001)).total_seconds() / 3600)
    return sorted((r.entity_id, hour(r.due_at), hour(r.fired_at)) for r in fired.collect())


def test_an_older_event_does_not_revive_a_cancelled_deadline(spark, tmp_path):
    assert deadlines_fired(
        spark, tmp_path,
        [(1, 2, 5, None), (2, 2, 5, None)],
        [(1, 1, 4.5, 9)],  # late, but still awaited
        [(3, 1, 10, None)],
        [(2, 1, 3, 20)],  # too late
        [(1, 3, 11, 12), (3, 2, 30, None)]) == [(1, 12, 12)]


def test_deadlines_move_and_fire_once(spark, tmp_path):
    got = deadlines_fired(
        spark, tmp_path,
        [(1, 1, 1, 10), (2, 1, 1, 10), (3, 1, 1, 10), (4, 1, 3, 2), (5, 1, 1, 10)],
        [(1, 1, 1, 10), (1, 2, 4, 15), (2, 2, 4, 6), (2, 3, 8, None), (3, 2, 10, None), (5, 2, 9, None)],
        [(9, 1, 40, None)],
        [(9, 2, 80, None)])
    # moved on; brought forward, and not undone by what came after it; cancelled as it fell due; over from the start
    assert got == [(1, 15, 15), (2, 6, 10), (3, 10, 10), (4, 2, 3)]


def test_deadlines_run_without_python(spark, tmp_path):
    schema = "entity_id long, seq long, ts timestamp, due_at timestamp"
    plan = deadline_timers(spark.readStream.schema(schema).parquet(str(tmp_path)))
    assert "Pandas" not in plan._jdf.queryExecution().toString()
