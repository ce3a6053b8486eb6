"""Datasets that several runs write, deletes along chains of rows, and loads that
are published only when clean."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_root
from verdant.operators import violations, writes
from verdant.operators.quality import RuleBook
from verdant.plans import intake, quality
from verdant.sources import (TABLES, declared_schema, published_version, published_versions, read_table, storage,
                             update_dataset, write_snapshot)
from verdant.sources.files import child_names


def test_a_version_made_from_an_older_one_is_refused(spark):
    race = f"test_{uuid.uuid4().hex}"  # the work folder may outlive a session
    storage.publish_version(spark, race, "/v1", after=0)
    with pytest.raises(storage.Outdated):
        storage.publish_version(spark, race, "/v2", after=0)
    storage.publish_version(spark, race, "/v2", after=1)
    storage.publish_version(spark, race, "/v3")
    assert published_versions(spark, race) == ["/v1", "/v2", "/v3"]


def test_the_slower_of_two_writers_starts_again(spark):
    tries, dataset = [], f"test_{uuid.uuid4().hex}"

    def slow(versions):
        tries.append(list(versions))
        if len(tries) == 1:  # another run publishes while this one works
            update_dataset(spark, dataset, lambda earlier: "/quick")
        return "/slow"

    assert update_dataset(spark, dataset, slow) == ["/quick", "/slow"]
    assert tries == [[], ["/quick"]]
    assert update_dataset(spark, dataset, lambda earlier: None) == ["/quick", "/slow"]


def test_requests_become_quotations_once(spark):
    root = table_root("sf0.001")
    first = sorted(map(tuple, intake.quotation_intake_job(spark, root).collect()))
    dataset = child_names(spark, f"{storage.work_root(spark)}/published/quotation_intake")
    assert sorted(map(tuple, intake.quotation_intake_job(spark, root).collect())) == first and first
    versions = [v for name in dataset for v in published_versions(spark, f"quotation_intake/{name}")]
    made = [v for v in versions if spark.read.parquet(f"{v}/quotations").count() == len(first)]
    assert len(made) == 1
    lines = spark.read.parquet(f"{made[0]}/quotation_items")
    assert lines.count() == sum(r[4] for r in first)
    assert lines.select("quotation_item_id").distinct().count() == lines.count()
    assert lines.join(read_table(spark, root, "quotation_items"), "quotation_item_id").count() == 0
    assert lines.columns == read_table(spark, root, "quotation_items").columns
    faulty = spark.read.parquet(f"{made[0]}/faulty")
    asked = read_table(spark, root, "quotation_requests").select("request_id").distinct().count()
    assert faulty.filter("reason is null").count() == 0 and faulty.count() + len(first) == asked


def test_deletes_follow_a_table_that_names_itself(spark):
    """A chain of four rows, a circle, and a row that blocks another chain."""
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (10, 11), (11, 10), (20, None), (21, 20), (22, 21), (30, None)]
    tables = {"user": spark.createDataFrame(rows, "id long, made_by long"),
              "lock": spark.createDataFrame([(1, 22)], "id long, user long")}
    edges = [writes.Edge("user", "made_by", "user", "id", "cascade"), writes.Edge("lock", "user", "user", "id", "restrict")]
    gone = tables["user"].filter("id in (1, 10, 20)")
    got = writes.cascade_delete(tables, {"user": "id", "lock": "id"}, "user", gone, edges).collect()
    assert sorted((r.root_key, r.row_key, r.action) for r in got) == [
        (1, "1", "delete"), (1, "2", "delete"), (1, "3", "delete"), (1, "4", "delete"),
        (10, "10", "delete"), (10, "11", "delete"), (20, "20", "blocked")]


def small_tables(spark, folder, **changed):
    """Every table empty but for the given rows."""
    for name in TABLES:
        spark.createDataFrame(changed.get(name, []), declared_schema(name)).write.parquet(str(folder / f"{name}.parquet"))


def row(table: str, **values):
    return tuple(values.get(f.name) for f in declared_schema(table))


def test_violations_worked_out_by_hand(spark, tmp_path):
    """Made-up rows: a repeated payment, one that names no order, a bad status, and
    a user with two active subscriptions."""
    paid = row("payments", payment_id=1, payment_code="P1", order_id=5, payment_status="SUCCESS")
    small_tables(
        spark, tmp_path, nursery_orders=[row("nursery_orders", order_id=5, order_status="shipped")],
        payments=[paid, paid, row("payments", payment_id=2, order_id=6)],
        user_subscriptions=[row("user_subscriptions", user_subscription_id=i, user_id=3, subscription_status="ACTIVE")
                            for i in (1, 2)])
    report = quality.violation_report_job(spark, str(tmp_path)).collect()
    assert sorted((r.table_name, r.rule, r.row_key, r.detail) for r in report) == [
        ("nursery_orders", "enum:order_status", "5", "shipped"),
        ("payments", "fk:order_id", "2", "missing 6"),
        ("payments", "unique:payment_code", "P1", "count=2"),
        ("payments", "unique:payment_id", "1", "count=2"),
        ("user_subscriptions", "partial_unique:user_id", "3", "count=2")]
    before = published_version(spark, quality.DATASET)
    counts = {r.table_name: tuple(r)[1:] for r in quality.dataset_load_job(spark, str(tmp_path)).collect()}
    assert counts.pop("ALL") == (6, 4, False) and counts.pop("payments") == (3, 3, False)
    assert counts.pop("nursery_orders") == (1, 1, False) and counts.pop("user_subscriptions") == (2, 0, False)
    assert set(counts.values()) == {(0, 0, False)} and len(counts) == len(TABLES) - 3
    assert published_version(spark, quality.DATASET) == before


def test_a_clean_dataset_is_published(spark, tmp_path):
    small_tables(spark, tmp_path, nursery_orders=[row("nursery_orders", order_id=5, order_status="LOADED")])
    assert all(r.published for r in quality.dataset_load_job(spark, str(tmp_path)).collect())
    version = published_version(spark, quality.DATASET)
    assert [r.order_id for r in spark.read.parquet(f"{version}/nursery_orders").collect()] == [5]


def test_each_table_is_scanned_once(spark, small_root):
    tables = {t: read_table(spark, small_root, t) for t in TABLES}
    plan = violations.facts(tables, violations.marketplace_rules())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(TABLES)


def test_a_value_named_by_many_rows_is_looked_up_once(spark, monkeypatch):
    """Half of all rows name one parent, others one that is missing; no join gets a row of the first."""
    book = RuleBook(unique=[("p", ("pid",))], references=[("c", "pid", "p", "pid")])
    tables = {"p": spark.createDataFrame([(1,), (2,), (2,)], "pid long"),
              "c": spark.range(3000).select("id", (F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 3 == 0, 9)).cast("long").alias("pid"))}
    stored = {}
    monkeypatch.setattr(violations, "write_snapshot", lambda df, name, **k: stored.setdefault(name, write_snapshot(df, name, **k)))
    missing = violations.check_foreign_keys(tables, book).collect()
    assert sorted(int(r.row_key) for r in missing) == [n for n in range(3000) if n % 2 and n % 3 == 0]
    assert {r.missing_value for r in missing} == {9}
    assert [r.value for r in stored["missing_parents"].collect()] == [["9"]]


def test_only_keys_seen_again_are_compared(spark, monkeypatch):
    """Loading counts hashes of keys first; the keys themselves only where a hash comes again."""
    stored = {}
    monkeypatch.setattr(violations, "write_snapshot", lambda df, name, **k: stored.setdefault(name, write_snapshot(df, name, **k)))
    book = RuleBook(unique=[("p", ("pid",))])
    tables = {"p": spark.range(500).select(F.greatest("id", F.lit(2)).alias("pid"))}
    broken = violations.violating_rows(tables, book).collect()
    assert [(r.rule, r.row_key, r.detail) for r in broken] == [("unique:pid", "2", "count=3")] * 3
    assert stored["repeated_hashes"].count() == 1


def test_tasks_of_the_checks_grow_in_number_not_in_rows(spark, monkeypatch):
    """Rows of keys and references are dealt out by number before they are grouped."""
    tasks = {}

    def stored(df, name, **k):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        tasks[name] = [int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)]
        return write_snapshot(df, name, **k)

    monkeypatch.setattr(violations, "write_snapshot", stored)
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 100)
    book = RuleBook(unique=[("p", ("pid",))], references=[("c", "pid", "p", "pid")])
    tables = {"p": spark.range(450).select(F.col("id").alias("pid")), "c": spark.range(250, 1000).select("id", F.col("id").alias("pid"))}
    assert violations.violating_rows(tables, book).count() == 550
    assert tasks["repeated_hashes"] == [5] and tasks["missing_parents"] == [8]
