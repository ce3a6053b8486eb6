"""Engagement, catalogue, dispatch and history operators on small rows built here.

Every input row below is made up for the test; odd rows (nulls, blanks,
repeats, ties, refused commands) are included on purpose.
"""

from __future__ import annotations

import datetime as dt

from tests.test_plans import plan_text
from verdant.operators import catalogue, dispatch, engagement, history

T0 = dt.datetime(2025, 5, 1, 9, 0, 0)


def h(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_save_toggle_last_action_wins(spark):
    toggles = spark.createDataFrame([
        (1, 10, h(0), 1, "save"), (1, 10, h(1), 2, "unsave"),              # saved then removed
        (1, 11, h(0), 1, "save"), (1, 11, h(0), 2, " SAVE "),              # repeated save, odd case
        (2, 10, h(2), 1, "unsave"), (2, 10, h(2), 2, "save"),              # same time: seq decides
    ], "nursery_id bigint, ad_id bigint, ts timestamp_ntz, seq bigint, action string")
    saves = engagement.save_toggle(toggles)
    assert rows(saves, "nursery_id", "ad_id") == [(1, 11), (2, 10)]
    ads = spark.createDataFrame([(10, "Mango saplings", "PUBLISHED")], "ad_id bigint, title string, status string")
    assert rows(engagement.saved_ads(saves, ads), "nursery_id", "ad_id") == [(2, 10)]


def test_enquiry_inbox_and_thread(spark):
    ads = spark.createDataFrame([(10, 1), (11, 2)], "ad_id bigint, nursery_id bigint")
    enquiries = spark.createDataFrame([(100, 10, 2, "NEW", h(0)), (101, 99, 3, "NEW", h(1))],
                                      "enquiry_id bigint, ad_id bigint, enquirer_nursery_id bigint, "
                                      "status string, created_at timestamp_ntz")
    inbox = engagement.enquiry_inbox(enquiries, ads)
    assert rows(inbox, "nursery_id", "enquiry_id", "direction") == [
        (1, 100, "received"), (2, 100, "sent"), (3, 101, "sent")]
    messages = spark.createDataFrame([(7, 100, 1, "yes", h(2)), (5, 100, 2, "hi", h(1)), (6, 100, 2, "price?", h(1))],
                                     "message_id bigint, enquiry_id bigint, sender_nursery_id bigint, "
                                     "body string, sent_at timestamp_ntz")
    thread = engagement.enquiry_thread(enquiries, messages)
    assert rows(thread, "position", "message_id", "side") == [(1, 5, "enquirer"), (2, 6, "enquirer"), (3, 7, "owner")]


def test_enquiry_apply_refuses_own_ad_and_duplicates(spark):
    ads = spark.createDataFrame([(10, 1)], "ad_id bigint, nursery_id bigint")
    enquiries = spark.createDataFrame([], "enquiry_id bigint, ad_id bigint, enquirer_nursery_id bigint, status string")
    cmds = spark.createDataFrame([
        (1, 1, h(0), "OWNER", "create", 10, 2), (1, 2, h(1), "OWNER", "engage", 10, 2),
        (2, 1, h(0), "OWNER", "create", 10, 1),                         # own ad
        (3, 1, h(2), "MANAGER", "create", 10, 2), (3, 2, h(3), "OWNER", "close", 10, 2),  # duplicate
    ], "enquiry_id bigint, seq bigint, ts timestamp_ntz, role string, action string, ad_id bigint, nursery_id bigint")
    out = engagement.enquiry_apply(enquiries, ads, cmds)
    got = rows(out, "entity_id", "seq", "accepted", "reason", "status_after")
    assert got == [(1, 1, True, None, "NEW"), (1, 2, True, None, "IN_PROGRESS"),
                   (2, 1, False, "own_ad", ""), (3, 1, False, "duplicate_enquiry", ""),
                   (3, 2, False, "no_enquiry", "")]


def test_report_apply_and_moderation_queue(spark):
    reports = spark.createDataFrame([(1, 10, 5, "spam", "PENDING", h(0)), (2, 10, 6, "spam", "pending ", h(1)),
                                     (3, 10, 7, "fake", "REVIEWED", h(1))],
                                    "report_id bigint, ad_id bigint, reporter_user_id bigint, reason string, "
                                    "status string, created_at timestamp_ntz")
    cmds = spark.createDataFrame([
        (1, 1, h(2), "ADMIN", "review", 10, 5),
        (4, 1, h(2), "OWNER", "file", 10, 5),                           # second report by user 5
        (5, 1, h(2), "MANAGER", "file", 11, 5), (5, 2, h(3), "MANAGER", "dismiss", 11, 5),  # admins only
    ], "report_id bigint, seq bigint, ts timestamp_ntz, role string, action string, ad_id bigint, user_id bigint")
    out = engagement.report_apply(reports, cmds)
    got = rows(out, "entity_id", "seq", "accepted", "reason")
    assert got == [(1, 1, True, None), (4, 1, False, "duplicate_report"), (5, 1, True, None),
                   (5, 2, False, "forbidden")]
    ads = spark.createDataFrame([(10, "Neem", "PUBLISHED")], "ad_id bigint, title string, status string")
    assert rows(engagement.moderation_queue(reports, ads), "ad_id", "reason", "reporters") == [(10, "spam", 2)]


def test_notification_inbox_and_render(spark):
    notes = spark.createDataFrame([
        (1, 5, "QUOTE", False, h(0), '{"code": "QUO-1", "who": "Asha"}'),
        (2, 5, "QUOTE", True, h(1), '{"code": "QUO-2"}'),
        (3, 5, "ORDER", None, h(0), None),
        (4, 6, "OTHER", False, h(0), "{}"),
    ], "notification_id bigint, user_id bigint, type string, is_read boolean, created_at timestamp_ntz, data string")
    inbox = engagement.notification_inbox(notes)
    assert rows(inbox, "user_id", "type", "unread", "newest_notification_id") == [
        (5, "ORDER", 1, 3), (5, "QUOTE", 1, 2), (6, "OTHER", 1, 4)]
    templates = spark.createDataFrame([("QUOTE", 1, "old {{code}}", True), ("QUOTE", 2, "{{who}} sent {{code}}", True),
                                       ("QUOTE", 3, "draft", False), ("ORDER", 1, "Order ready", True)],
                                      "type string, version int, body string, is_active boolean")
    text = {r.notification_id: r.text for r in engagement.notification_render(notes, templates).collect()}
    assert text == {1: "Asha sent QUO-1", 2: "{{who}} sent QUO-2", 3: "Order ready", 4: None}


def test_session_activity(spark):
    sessions = spark.createDataFrame([(1, 5, h(0), h(1)), (2, 5, h(2), None)],
                                     "session_id bigint, user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz")
    acts = spark.createDataFrame([(1, "view", h(0.1)), (1, "view", h(0.2)), (1, "search", h(0.3))],
                                 "session_id bigint, activity_type string, at timestamp_ntz")
    got = rows(engagement.session_activity(sessions, acts), "session_id", "duration_s", "activity_type", "activities")
    assert got == [(1, 3600, "search", 1), (1, 3600, "view", 2), (2, None, None, 0)]


def test_catalogue_localize_and_showcase(spark):
    plants = spark.createDataFrame([(1, "Mangifera indica", "Mango", True), (2, "Azadirachta indica", " ", True),
                                    (3, "Ficus", None, False)],
                                   "plant_id bigint, scientific_name string, common_name string, is_active boolean")
    names = spark.createDataFrame([(1, "HI", "Aam"), (2, "hi", "")], "plant_id bigint, language string, name string")
    loc = {r.plant_id: (r.name, r.source) for r in catalogue.plant_localize(plants, names, "hi").collect()}
    assert loc == {1: ("Aam", "translation"), 2: ("Azadirachta indica", "scientific"), 3: ("Ficus", "scientific")}
    mappings = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "plant_id bigint, category_id bigint")
    cats = spark.createDataFrame([(1, "Fruit"), (2, "Tree")], "category_id bigint, name string")
    images = spark.createDataFrame([(1, "a.jpg", False, 1), (1, "b.jpg", True, 2), (2, "c.jpg", None, 3)],
                                   "plant_id bigint, url string, is_primary boolean, display_order int")
    guides = spark.createDataFrame([(1, "Water weekly")], "plant_id bigint, guide string")
    cat = {r.plant_id: (r.categories, r.primary_image, r.care_guide)
           for r in catalogue.plant_catalogue(plants, mappings, cats, images, guides).collect()}
    assert cat == {1: (["Fruit", "Tree"], "b.jpg", "Water weekly"), 2: (["Tree"], "c.jpg", None)}
    featured = spark.createDataFrame([(9, p % 2 + 1, p // 3, True) for p in range(30)] + [(9, 3, 0, True)],
                                     "nursery_id bigint, plant_id bigint, display_order int, is_active boolean")
    show = catalogue.featured_plants(featured, plants)
    assert show.count() == catalogue.SHOWCASE_SIZE
    assert show.filter("plant_id = 3").count() == 0


def test_sourcing_feed_and_request_coverage(spark):
    posts = spark.createDataFrame([(1, "NEED", "OPEN", None, 7, 3, 10, h(0)), (2, "need ", "open", None, 7, 3, 5, h(1)),
                                   (3, "NEED", "CLOSED", None, 7, 3, 5, h(2)), (4, "NEED", "OPEN", h(3), 7, 3, 5, h(3))],
                                  "post_id bigint, post_type string, status string, deleted_at timestamp_ntz, "
                                  "nursery_id bigint, plant_id bigint, quantity int, created_at timestamp_ntz")
    photos = spark.createDataFrame([(1, "z.jpg", 2), (1, "y.jpg", 1)], "post_id bigint, url string, display_order int")
    feed = [(r.post_id, r.photos) for r in catalogue.sourcing_feed(posts, photos, "need").collect()]
    assert feed == [(2, []), (1, ["y.jpg", "z.jpg"])]
    requests = spark.createDataFrame([(1, 10), (2, 5)], "request_id bigint, quantity int")
    responses = spark.createDataFrame([(1, 7, 4), (1, 7, 3), (1, 8, None), (2, 9, 9)],
                                      "request_id bigint, responder_nursery_id bigint, offered_quantity int")
    got = rows(catalogue.request_coverage(requests, responses), "request_id", "responses", "responders",
               "offered", "shortfall")
    assert got == [(1, 3, 2, 7, 3), (2, 1, 1, 9, 0)]


def test_promo_pricing_range_join_caps_and_uses(spark):
    purchases = spark.createDataFrame([
        (1, h(0), 1, "MONTHLY", 100.0), (2, h(1), 1, "MONTHLY", 100.0), (3, h(2), 2, "YEARLY", 1000.0),
        (4, h(24 * 40), 1, "MONTHLY", 100.0),
    ], "purchase_id bigint, purchased_at timestamp_ntz, plan_id bigint, billing_cycle string, price double")
    d0 = T0.date()
    promos = spark.createDataFrame([
        (10, d0, d0 + dt.timedelta(days=30), [1], None, 10.0, None, None, 1, True),     # one use only
        (11, d0, d0 + dt.timedelta(days=30), [], ["YEARLY"], 50.0, None, 200.0, None, True),  # capped
        (12, d0, d0 + dt.timedelta(days=30), None, None, None, 5.0, None, None, True),  # flat, any plan
        (13, d0, d0 + dt.timedelta(days=30), None, None, 90.0, None, None, None, False),  # inactive
    ], "promo_id bigint, starts_on date, ends_on date, plan_ids array<bigint>, cycles array<string>, "
       "percent_off double, amount_off double, max_discount double, max_uses int, is_active boolean")
    got = {r.purchase_id: (r.promo_id, float(r.discount), float(r.final_price))
           for r in catalogue.promo_pricing(purchases, promos).collect()}
    assert got == {1: (10, 10.0, 90.0), 2: (12, 5.0, 95.0), 3: (11, 200.0, 800.0), 4: (None, 0.0, 100.0)}


def test_dispatch_manifest_ack_and_tokens(spark):
    dispatches = spark.createDataFrame([(1, 100, "IN_TRANSIT"), (2, 100, "delivered")],
                                       "dispatch_id bigint, order_id bigint, status string")
    items = spark.createDataFrame([(1, 1000, 4), (2, 1000, 3), (1, 1001, 2)],
                                  "dispatch_id bigint, order_item_id bigint, quantity int")
    lines = spark.createDataFrame([(1000, 10), (1001, 2)], "order_item_id bigint, quantity int")
    assign = spark.createDataFrame([(1, 50, 70, h(0)), (1, 51, 71, h(1)), (2, 52, 72, h(0))],
                                   "dispatch_id bigint, driver_id bigint, vehicle_id bigint, assigned_at timestamp_ntz")
    man = rows(dispatch.dispatch_manifest(dispatches, items, lines, assign),
               "dispatch_id", "order_item_id", "driver_id", "dispatched", "remaining")
    assert man == [(1, 1000, 51, 4, 3), (1, 1001, 51, 2, 0), (2, 1000, 52, 3, 3)]
    snaps = spark.createDataFrame([(1, 1, True, h(0), h(0)), (1, 2, True, None, h(1)), (2, 1, True, None, h(0))],
                                  "dispatch_id bigint, version int, requires_ack boolean, "
                                  "acknowledged_at timestamp_ntz, created_at timestamp_ntz")
    assert rows(dispatch.pending_driver_ack(snaps, dispatches), "dispatch_id", "version") == [(1, 2)]
    tokens = spark.createDataFrame([("a", 1, h(10), None), ("b", 2, h(1), None), ("c", 3, h(10), h(0))],
                                   "token string, entity_id bigint, expires_at timestamp_ntz, revoked_at timestamp_ntz")
    lookups = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "zz"), (5, None)], "lookup_id bigint, token string")
    st = {r.lookup_id: r.status for r in dispatch.token_status(lookups, tokens, h(5)).collect()}
    assert st == {1: "active", 2: "expired", 3: "revoked", 4: "unknown", 5: "unknown"}


def test_audit_as_of_against_brute_force(spark):
    changes = [("sub", 1, h(0), '{"status": "ACTIVE", "plan": "BASIC"}'), ("sub", 1, h(5), '{"status": "PAUSED"}'),
               ("sub", 1, h(9), '{"plan": "PRO", "status": null}'), ("sub", 2, h(1), '{"status": "ACTIVE"}')]
    probes = [(1, "sub", 1, h(-1)), (2, "sub", 1, h(5)), (3, "sub", 1, h(7)), (4, "sub", 1, h(10)),
              (5, "sub", 2, h(3)), (6, "sub", 3, h(3))]
    cdf = spark.createDataFrame(changes, "entity string, entity_id bigint, changed_at timestamp_ntz, changes string")
    pdf = spark.createDataFrame(probes, "probe_id bigint, entity string, entity_id bigint, at timestamp_ntz")
    got = rows(history.audit_as_of(pdf, cdf), "probe_id", "field", "value")
    import json
    expected = []
    for pid, ent, eid, at in probes:
        state = {}
        for e, i, t, js in sorted(changes, key=lambda c: c[2]):
            if (e, i) == (ent, eid) and t <= at:
                state.update(json.loads(js))
        expected += [(pid, k, v) for k, v in state.items()]
    assert got == sorted(expected)


def test_audit_timeline_and_document_versions(spark):
    audit = spark.createDataFrame([(1, 5, 9, "orders", "update", h(1))],
                                  "log_id bigint, user_id bigint, nursery_id bigint, module string, "
                                  "action string, at timestamp_ntz")
    epoch = int((h(2) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    security = spark.createDataFrame([(1, 5, "login", epoch), (2, 6, "login", epoch)],
                                     "log_id bigint, user_id bigint, event string, at_epoch_ms bigint")
    tl = [(r.source, r.log_id) for r in history.audit_timeline(audit, security, user_id=5).collect()]
    assert tl == [("security", 1), ("audit", 1)]
    docs = spark.createDataFrame([(1, "order", 7, h(0)), (2, "order", 7, h(1)), (3, "quotation", 7, h(0))],
                                 "document_id bigint, owner_type string, owner_id bigint, created_at timestamp_ntz")
    got = rows(history.document_versions(docs), "document_id", "version", "is_current")
    assert got == [(1, 1, False), (2, 2, True), (3, 1, True)]


def test_promo_day_join_has_no_pairwise_plan(spark):
    purchases = spark.createDataFrame([(1, T0, 1, "MONTHLY", 1.0)],
                                      "purchase_id bigint, purchased_at timestamp_ntz, plan_id bigint, "
                                      "billing_cycle string, price double")
    promos = spark.createDataFrame([(1, T0.date(), T0.date(), None, None, 1.0, None, None, None, True)],
                                   "promo_id bigint, starts_on date, ends_on date, plan_ids array<bigint>, "
                                   "cycles array<string>, percent_off double, amount_off double, "
                                   "max_discount double, max_uses int, is_active boolean")
    plan = plan_text(catalogue.promo_pricing(purchases, promos))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_hot_record_as_of_and_versions_across_buckets(spark):
    import json
    import random
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    # One hot record with many changes over two days, a quiet one, and a change without a time.
    changes = []
    for i in range(400):
        at = base + dt.timedelta(minutes=rnd.randrange(0, 48 * 60))
        field = rnd.choice(["status", "plan", "seats"])
        value = None if rnd.random() < 0.1 else f"v{i}"
        changes.append((i, "sub", 1 if i % 10 else 2, at, json.dumps({field: value})))
    changes.append((400, "sub", 1, None, json.dumps({"status": "SEEDED"})))
    probes = [(k, "sub", 1 if k % 3 else 2, base + dt.timedelta(minutes=rnd.randrange(-60, 50 * 60)))
              for k in range(150)] + [(150, "sub", 1, None)]
    cdf = spark.createDataFrame(changes, "log_id bigint, entity string, entity_id bigint, changed_at timestamp_ntz, "
                                         "changes string")
    pdf = spark.createDataFrame(probes, "probe_id bigint, entity string, entity_id bigint, at timestamp_ntz")
    got = sorted((r.probe_id, r.field, r.value) for r in history.audit_as_of(pdf, cdf).collect())

    def order(c):
        return (c[3] is not None, c[3] or dt.datetime.min, c[0])

    expected = []
    for pid, ent, eid, at in probes:
        state = {}
        for log_id, e, i, t, js in sorted(changes, key=order):
            if (e, i) == (ent, eid) and (t is None or (at is not None and t <= at)):
                state.update(json.loads(js))
        expected += [(pid, k, v) for k, v in state.items()]
    assert got == sorted(expected)

    docs = [(k, "order", 1 if k % 4 else None, base + dt.timedelta(minutes=rnd.randrange(0, 30 * 60)))
            for k in range(300)]
    ddf = spark.createDataFrame(docs, "document_id bigint, owner_type string, owner_id bigint, created_at timestamp_ntz")
    got = sorted(tuple(r) for r in history.document_versions(ddf).collect())
    expected = []
    for owner in (1, None):
        mine = sorted((d for d in docs if d[2] == owner), key=lambda d: (d[3], d[0]))
        expected += [(d[0], "order", owner, v, v == len(mine)) for v, d in enumerate(mine, 1)]
    assert got == sorted(expected, key=lambda r: r[0])


def test_audit_timeline_filters_by_entity_and_request(spark):
    audit = spark.createDataFrame(
        [(1, 5, 9, "orders", "update", h(1), "order", 70, "r1"), (2, 5, 9, "orders", "cancel", h(2), "order", 71, "r2"),
         (3, 6, 9, "quotations", "send", h(3), "quotation", 70, None)],
        "log_id bigint, user_id bigint, nursery_id bigint, module string, action string, at timestamp_ntz, "
        "entity string, entity_id bigint, request_id string")
    security = spark.createDataFrame([(9, 5, "login", 1_700_000_000_000, "r1")],
                                     "log_id bigint, user_id bigint, event string, at_epoch_ms bigint, request_id string")
    by_entity = history.audit_timeline(audit, security, entity="order", entity_id=70)
    assert [r.log_id for r in by_entity.collect()] == [1]
    by_request = history.audit_timeline(audit, security, request_id="r1")
    assert sorted((r.source, r.log_id) for r in by_request.collect()) == [("audit", 1), ("security", 9)]
    everything = history.audit_timeline(audit, security)
    assert [r.log_id for r in everything.collect()] == [3, 2, 1, 9]
