"""Who may do what, and until when: expected results are written out from the rules, not from the code."""

from __future__ import annotations

import datetime as dt

from verdant.operators import catalogue, engagement, fold, lifecycle, orders
from verdant.sources import storage

T0 = dt.datetime(2026, 1, 1)
NO_STATES = "entity_id bigint, status string"
COMMANDS = "entity_id bigint, seq bigint, ts timestamp_ntz, role string, action string"


def day(n):
    return T0 + dt.timedelta(days=n)


def test_a_quotation_cannot_be_accepted_after_its_validity(spark):
    quotations = spark.createDataFrame([(1, None), (2, None), (3, day(2)), (4, day(2))],
                                       "quotation_id bigint, valid_until timestamp_ntz")
    start = [(q, 1, T0, "OWNER", "create_customer") for q in (1, 2, 3, 4)]
    commands = spark.createDataFrame(start + [
        (1, 2, day(0), "OWNER", "send"), (1, 3, day(16), "BUYER", "accept"), (1, 4, day(16), "BUYER", "reject"),
        # Recalled and sent again: the fifteen days start over.
        (2, 2, day(0), "OWNER", "send"), (2, 3, day(9), "OWNER", "recall"), (2, 4, day(10), "OWNER", "send"),
        (2, 5, day(20), "BUYER", "accept"),
        (3, 2, day(0), "OWNER", "send"), (3, 3, day(2), "BUYER", "accept"),
        (4, 2, day(0), "OWNER", "send"), (4, 3, day(3), "BUYER", "accept")], COMMANDS)
    out = lifecycle.quotation_apply(quotations, spark.createDataFrame([], NO_STATES), commands)
    answers = {(r.entity_id, r.action): (r.accepted, r.reason, r.status_after)
               for r in out.collect() if r.role == "BUYER"}
    assert answers == {
        (1, "accept"): (False, "expired", "CUSTOMER_SENT"), (1, "reject"): (True, None, "CUSTOMER_REJECTED"),
        (2, "accept"): (True, None, "CUSTOMER_ACCEPTED"), (3, "accept"): (True, None, "CUSTOMER_ACCEPTED"),
        (4, "accept"): (False, "expired", "CUSTOMER_SENT")}


def test_cancelling_ends_automatic_renewal(spark):
    subscriptions = spark.createDataFrame([(1, True), (2, True)], "user_subscription_id bigint, auto_renew boolean")
    states = spark.createDataFrame([(1, "ACTIVE"), (2, "ACTIVE")], NO_STATES)
    commands = spark.createDataFrame([
        (1, 1, day(0), "ADMIN", "pause"), (1, 2, day(1), "OWNER", "cancel"), (1, 3, day(2), "ADMIN", "force_active"),
        (2, 1, day(0), "BUYER", "cancel")], COMMANDS)
    out = lifecycle.subscription_apply(subscriptions, states, commands)
    assert {(r.entity_id, r.seq): (r.status_after, r.auto_renew) for r in out.collect()} == {
        (1, 1): ("PAUSED", True), (1, 2): ("CANCELLED", False), (1, 3): ("ACTIVE", False), (2, 1): ("ACTIVE", True)}


def test_admins_do_not_enquire_and_only_the_enquirer_cancels(spark):
    ads = spark.createDataFrame([(10, 1)], "ad_id bigint, nursery_id bigint")
    none = spark.createDataFrame([], "enquiry_id bigint, ad_id bigint, enquirer_nursery_id bigint, status string")
    commands = spark.createDataFrame([
        (1, 1, day(0), "ADMIN", "create", 10, 2), (2, 1, day(1), "OWNER", "create", 10, 2),
        (2, 2, day(2), "OWNER", "cancel", 10, 1), (2, 3, day(3), "MANAGER", "cancel", 10, 2)],
        "enquiry_id bigint, seq bigint, ts timestamp_ntz, role string, action string, ad_id bigint, nursery_id bigint")
    out = engagement.enquiry_apply(none, ads, commands)
    assert sorted((r.entity_id, r.seq, r.role, r.accepted, r.reason) for r in out.collect()) == [
        (1, 1, "ADMIN", False, "forbidden"), (2, 1, "OWNER", True, None), (2, 2, "OWNER", False, "forbidden"),
        (2, 3, "MANAGER", True, None)]


def test_a_purchase_uses_up_only_the_promo_it_takes(spark):
    purchases = spark.createDataFrame([(i, day(0) + dt.timedelta(hours=i), 1, "MONTHLY", 100.0) for i in (1, 2, 3, 4)],
                                      "purchase_id bigint, purchased_at timestamp_ntz, plan_id bigint, "
                                      "billing_cycle string, price double")
    first, last = T0.date(), day(9).date()
    promos = spark.createDataFrame(
        [(n, first, last, None, None, None, off, None, uses, True) for n, off, uses in ((1, 30.0, 1), (2, 20.0, 1), (3, 5.0, 1), (4, 50.0, 0))],
        "promo_id bigint, starts_on date, ends_on date, plan_ids array<bigint>, cycles array<string>, "
        "percent_off double, amount_off double, max_discount double, max_uses int, is_active boolean")
    got = catalogue.promo_pricing(purchases, promos).orderBy("purchase_id").collect()
    assert [(r.promo_id, float(r.final_price)) for r in got] == [(1, 70), (2, 80), (3, 95), (None, 100)]


def test_edits_of_a_draft_change_its_details_and_lines(spark):
    quotations = spark.createDataFrame(
        [(1, "CUSTOMER_DRAFT", None, "old", "keep", day(0)), (2, "CUSTOMER_SENT", None, "sent", None, day(0)),
         (3, "INTERNAL_DRAFT", 70, "mine", None, day(0))],
        "quotation_id bigint, status string, assigned_manager_user_id bigint, recipient_name string, notes string, "
        "updated_at timestamp_ntz")
    drafts = spark.createDataFrame(
        [(1, 1, None, 5, "OWNER", None, day(1), "new", None), (2, 1, None, 5, "BUYER", None, day(2), "thief", "x"),
         (3, 2, None, 5, "OWNER", None, day(1), "late", None), (4, 3, None, 5, "OWNER", None, day(1), "not mine", None),
         (5, None, "CUSTOMER", 5, "DRIVER", None, day(1), "none", None)],
        "draft_id bigint, quotation_id bigint, quotation_type string, actor_id bigint, actor_role string, "
        "assignee_id bigint, ts timestamp_ntz, recipient_name string, notes string")
    decisions = lifecycle.quotation_write(quotations, drafts)
    assert {r.draft_id: r.reason for r in decisions.collect()} == {
        1: None, 2: "forbidden", 3: "not_draft", 4: "not_assignee", 5: "forbidden"}
    after = lifecycle.edited_quotations(quotations, decisions, drafts).orderBy("quotation_id").collect()
    assert [(r.recipient_name, r.notes, r.updated_at) for r in after] == [
        ("new", "keep", day(1)), ("sent", None, day(0)), ("mine", None, day(0))]
    items = spark.createDataFrame([(1, 1, 8), (2, 1, 9), (3, 2, 8)], "quotation_item_id bigint, quotation_id bigint, quantity int")
    lines = spark.createDataFrame([(1, 10, 4), (2, 11, 5), (3, 12, 6)], "draft_id bigint, quotation_item_id bigint, quantity int")
    got = lifecycle.edited_quotation_lines(items, decisions, drafts, lines)
    assert sorted(map(tuple, got.collect())) == [(3, 2, 8), (10, 1, 4)]


def test_a_removed_order_line_does_not_come_back(spark):
    header = spark.createDataFrame([(1, "PENDING")], "order_id bigint, order_status string")
    items = spark.createDataFrame([(10, 1, 5, "Fern", 2, 3.0, 6.0, None), (11, 1, 6, "Moss", 2, 3.0, 6.0, None)],
                                  "order_item_id bigint, order_id bigint, plant_id bigint, plant_name_snapshot string, "
                                  "quantity int, unit_price double, total_price double, loaded_quantity int")
    edits = spark.createDataFrame(
        [(1, 1, 10, day(1), 1, "remove", None, None, None, None), (2, 1, 10, day(2), 1, "change", None, 9, None, None),
         (3, 1, 11, day(1), 1, "change", None, 4, None, None), (4, 1, 11, day(0), 1, "change", None, 7, 2.0, None)],
        "edit_id bigint, order_id bigint, order_item_id bigint, ts timestamp_ntz, seq bigint, action string, "
        "plant_id bigint, quantity int, unit_price double, loaded_quantity int")
    decisions = orders.order_item_apply(header, items, edits)
    assert {r.edit_id: r.reason for r in decisions.collect()} == {1: None, 2: "removed_line", 3: None, 4: None}
    none_new = spark.createDataFrame([], "edit_id bigint, order_item_id bigint")
    got = orders.apply_item_edits(items, decisions, none_new).collect()
    assert [tuple(r) for r in got] == [(11, 1, 6, "Moss", 4, 2.0, 8.0, None)]


def test_values_that_do_not_convert_are_reported_and_key_rules_drop_no_row(spark, tmp_path):
    from verdant.operators import quality, violations
    from verdant.sources import read_declared
    # Made up for the test: an id that is no number, and a table without its other columns.
    spark.createDataFrame([("7", "EXPIRED"), ("x", "ACTIVE")], "user_subscription_id string, subscription_status string") \
         .write.parquet(str(tmp_path / "user_subscriptions.parquet"))
    declared = read_declared(spark, str(tmp_path), "user_subscriptions")
    found = violations.violating_rows({"user_subscriptions": declared}).collect()
    assert sorted((r.rule, r.row_key) for r in found) == [("missing:subscription_code", "7"),
                                                          ("type:user_subscription_id", None)]
    table = spark.createDataFrame([(1, 5), (2, 6), (5, 7)], "user_subscription_id bigint, user_id bigint")
    report = spark.createDataFrame([("user_subscriptions", "partial_unique:user_id", "5"),
                                    ("user_subscriptions", "enum:billing_cycle", "2"), ("payments", "enum:x", "1")],
                                   "table_name string, rule string, row_key string")
    kept = quality.valid_rows(table, report, "user_subscriptions")
    assert sorted(r.user_subscription_id for r in kept.collect()) == [1, 5]


def test_no_task_numbers_and_folds_commands_at_once(spark, monkeypatch):
    """Numbered commands are stored, so folding them sorts no log again; a long log has several levels."""
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 7)
    machine = fold.StateMachine("lamp", (fold.Transition("off", "press", "on", ("A",)), fold.Transition("on", "press", "off", ("A",))))
    commands = spark.range(30).selectExpr("if(id < 27, 1L, id) entity_id", "id seq", "'A' role", "'press' action",
                                          "timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, 0, cast(id div 4 as int)) ts")
    out = fold.apply_commands(spark.createDataFrame([(1, "off")], "entity_id long, status string"), commands, machine, fanout=3)
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = {r.seq: (r.status_before, r.accepted) for r in out.collect()}
    assert got == {n: (("off", "on")[n % 2], True) if n < 27 else ("", False) for n in range(30)}
