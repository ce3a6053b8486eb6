"""Lifecycle rules applied in bulk: conversions, notifications, sweeps,
transition checks, audit rows and assignments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import clean_status, month_start, ts_lit
from verdant.operators.access import owners, quotation_routes
from verdant.operators.answers import VALIDITY
from verdant.operators.fold import NONE, QUOTATION_MACHINE, SUBSCRIPTION_MACHINE, StateMachine, apply_commands
from verdant.operators.sequencing import previous_within
from verdant.sources.storage import write_snapshot


def order_links(orders: DataFrame) -> DataFrame:
    """Links from orders to the quotation they name, at the order's creation."""
    return (orders.filter(F.col("quotation_id").isNotNull())
                  .select("quotation_id", "order_id", F.col("created_at").alias("linked_at")))


def quotation_convert(quotations: DataFrame, links: DataFrame) -> DataFrame:
    """Link accepted quotations to existing orders; the earliest link wins.

    Only quotations exactly ``CUSTOMER_ACCEPTED`` take a link (no order is
    created); ties on time go to the smaller order id.
    """
    accepted = quotations.filter(F.col("status") == "CUSTOMER_ACCEPTED").select("quotation_id")
    first = (links.join(accepted, "quotation_id", "left_semi")
                  .groupBy("quotation_id").agg(F.min(F.struct("linked_at", "order_id")).alias("l")))
    return first.select("quotation_id", F.col("l.order_id").alias("order_id"),
                        F.col("l.linked_at").alias("converted_at"), F.lit("CONVERTED").alias("new_status"))


def quotation_events(quotations: DataFrame) -> DataFrame:
    """Events implied by the current quotation rows: assigned, sent, answered."""
    q = quotations
    assigned = q.filter(F.col("assigned_manager_user_id").isNotNull()).select(
        "quotation_id", "nursery_id", F.lit("assigned").alias("event"),
        F.col("assigned_manager_user_id").alias("user_id"))
    sent = q.filter(F.col("status") == "CUSTOMER_SENT").select(
        "quotation_id", "nursery_id", F.lit("sent").alias("event"), F.col("customer_user_id").alias("user_id"))
    answered = q.filter(F.col("status").isin("CUSTOMER_ACCEPTED", "CUSTOMER_REJECTED")).select(
        "quotation_id", "nursery_id", F.lit("answered").alias("event"), F.lit(None).cast("bigint").alias("user_id"))
    return assigned.unionByName(sent).unionByName(answered)


def notification_fanout(events: DataFrame, nurseries: DataFrame) -> DataFrame:
    """Route quotation events to one recipient each.

    Assignment notifies the manager, sending notifies the buyer, an answer
    notifies the owner of the quotation's nursery.  Events without a
    recipient are dropped; each ``(quotation, event, recipient)`` appears once.
    """
    own = nurseries.select("nursery_id", F.col("owner_user_id"))
    j = events.join(own, "nursery_id", "left")
    recipient = F.when(F.col("event") == "answered", F.col("owner_user_id")).otherwise(F.col("user_id"))
    return (j.select("quotation_id", "event", recipient.alias("recipient_user_id"))
             .filter(F.col("recipient_user_id").isNotNull()).distinct())


def expired_quotations(quotations: DataFrame, as_of) -> DataFrame:
    """Sent quotations valid until before ``as_of``, as changes to ``EXPIRED`` (deleted ones skipped)."""
    lapsed = ((clean_status("status") == "CUSTOMER_SENT") & (F.col("valid_until") < ts_lit(as_of))
              & F.col("deleted_at").isNull())
    return quotations.filter(lapsed).select(
        F.lit("quotation").alias("entity"), F.col("quotation_id").alias("entity_id"),
        F.col("status").alias("old_status"), F.lit("EXPIRED").alias("new_status"))


def lifecycle_sweep(quotations: DataFrame, ads: DataFrame, subscriptions: DataFrame, as_of) -> DataFrame:
    """Entities whose deadline passed at ``as_of`` and now expire.

    Statuses are compared trimmed and upper-cased.  Quotations sent and valid
    until before ``as_of`` (deleted ones skipped), ads published more than 30
    days before, subscriptions active and ended before the day of ``as_of``
    (an open end never expires).
    """
    t = ts_lit(as_of)
    a = (ads.filter((clean_status("status") == "PUBLISHED")
                    & ((F.col("published_at") + F.expr("INTERVAL 30 DAYS")) < t))
            .select(F.lit("ad").alias("entity"), F.col("ad_id").alias("entity_id"), F.col("status").alias("old_status")))
    s = (subscriptions.filter((clean_status("subscription_status") == "ACTIVE")
                              & (F.col("end_date") < F.to_date(t)))
                      .select(F.lit("subscription").alias("entity"), F.col("user_subscription_id").alias("entity_id"),
                              F.col("subscription_status").alias("old_status")))
    return expired_quotations(quotations, as_of).unionByName(
        a.unionByName(s).withColumn("new_status", F.lit("EXPIRED")))


def apply_status_changes(table: DataFrame, changes: DataFrame, entity: str, key: str,
                         status_col: str) -> DataFrame:
    """``table`` with the sweep's new statuses written into it."""
    c = (changes.filter(F.col("entity") == entity)
                .select(F.col("entity_id").alias(key), F.col("new_status").alias("_new")))
    j = table.join(c, key, "left")
    return j.select(*[F.coalesce(F.col("_new"), F.col(c2)).alias(c2) if c2 == status_col else F.col(c2)
                      for c2 in table.columns])


def quotation_funnel(quotations: DataFrame) -> DataFrame:
    """Customer quotations per nursery and creation month through the funnel.

    Statuses are trimmed and upper-cased and ``SENT`` reads as
    ``CUSTOMER_SENT``; a row counts as sent when it has a send time.
    """
    s = clean_status("status")
    s = F.when(s == "SENT", F.lit("CUSTOMER_SENT")).otherwise(s)
    q = (quotations.filter((F.col("quotation_type") == "CUSTOMER") & F.col("deleted_at").isNull()
                           & F.col("nursery_id").isNotNull())
                   .select("nursery_id", month_start("created_at").alias("month"), s.alias("s"), "sent_at"))
    return (q.groupBy("nursery_id", "month")
             .agg(F.count(F.lit(1)).alias("created"),
                  F.count("sent_at").alias("sent"),
                  F.count_if(F.col("s").isin("CUSTOMER_ACCEPTED", "CONVERTED")).alias("accepted"),
                  F.count_if(F.col("s") == "CUSTOMER_REJECTED").alias("rejected"),
                  F.count_if(F.col("s") == "CONVERTED").alias("converted")))


# ---- transitions --------------------------------------------------------------

def reachable_pairs(machine: StateMachine) -> list[tuple[str, str]]:
    """``(from, to)`` pairs joined by one or more moves of the machine."""
    nxt: dict[str, set[str]] = {}
    for t in machine.transitions:
        if t.source != NONE:
            nxt.setdefault(t.source, set()).add(t.target)
    pairs = set()
    for start in nxt:
        seen, todo = set(), [start]
        while todo:
            for n in nxt.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        pairs |= {(start, n) for n in seen}
    return sorted(pairs)


def check_transitions(history: DataFrame, machines: dict[str, StateMachine]) -> DataFrame:
    """Status changes no sequence of legal moves explains.

    ``history`` holds ``entity, entity_id, ts, ord, status`` observations; the
    status after each change is compared with the one before (unchanged
    observations are skipped).  The allowed pairs come from the machines'
    reachability and form a small literal table that is broadcast.  The
    status before each observation is taken per hour of an entity's history,
    so a very long history is not ordered in one task.
    """
    spark = history.sparkSession
    allowed = spark.createDataFrame(
        [(name, a, b) for name, m in machines.items() for a, b in reachable_pairs(m)],
        "entity string, from_status string, to_status string")
    observed = history.filter(F.col("status").isNotNull())
    steps = (previous_within(observed, ["entity", "entity_id"], ["ts", "ord"], "status",
                             F.date_trunc("hour", "ts"), name="from_status")
             .filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
             .select("entity", "entity_id", "from_status", F.col("status").alias("to_status"), F.col("ts").alias("at")))
    return steps.join(F.broadcast(allowed), ["entity", "from_status", "to_status"], "left_anti") \
                .select("entity", "entity_id", "from_status", "to_status", "at")


STATUS_OBSERVATIONS_PER_ROW = 4
"""Most observations ``status_history`` derives from one stored row (an ad)."""


def status_history(orders: DataFrame, quotations: DataFrame, ads: DataFrame,
                   subscriptions: DataFrame) -> DataFrame:
    """Status observations implied by each row's own timestamps.

    Creation gives the initial status, the recorded milestones (send,
    publication, cancellation, archiving) their status, and the last update
    the current status.
    """
    def obs(df: DataFrame, entity: str, key: str, ts: str, status: Column, ord_: int) -> DataFrame:
        return (df.filter(F.col(ts).isNotNull())
                  .select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"),
                          F.col(ts).cast("timestamp_ntz").alias("ts"), F.lit(ord_).alias("ord"),
                          status.alias("status")))
    draft = F.when(F.col("quotation_type") == "INTERNAL", F.lit("INTERNAL_DRAFT")).otherwise(F.lit("CUSTOMER_DRAFT"))
    parts = [
        obs(orders, "order", "order_id", "created_at", F.lit("PENDING"), 0),
        obs(orders, "order", "order_id", "cancelled_at", F.lit("CANCELLED"), 1),
        obs(orders, "order", "order_id", "updated_at", F.col("order_status"), 2),
        obs(quotations, "quotation", "quotation_id", "created_at", draft, 0),
        obs(quotations, "quotation", "quotation_id", "sent_at", F.lit("CUSTOMER_SENT"), 1),
        obs(quotations, "quotation", "quotation_id", "updated_at", F.col("status"), 2),
        obs(ads, "ad", "ad_id", "created_at", F.lit("DRAFT"), 0),
        obs(ads, "ad", "ad_id", "published_at", F.lit("PUBLISHED"), 1),
        obs(ads, "ad", "ad_id", "archived_at", F.lit("ARCHIVED"), 2),
        obs(ads, "ad", "ad_id", "updated_at", F.col("status"), 3),
        obs(subscriptions, "subscription", "user_subscription_id", "created_at", F.lit("ACTIVE"), 0),
        obs(subscriptions, "subscription", "user_subscription_id", "updated_at", F.col("subscription_status"), 1),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---- audit -------------------------------------------------------------------

def audit_diff(before: DataFrame, after: DataFrame, key: str, columns: list[str], entity: str,
               at) -> DataFrame:
    """Audit rows for inserted and updated records, holding only changed fields.

    ``changes`` is JSON ``{"field": {"old": ..., "new": ...}}`` over the
    fields whose values differ (null-safe); unchanged records give no row.
    """
    b = before.select(key, *[F.col(c).cast("string").alias(f"_b_{c}") for c in columns],
                      F.lit(True).alias("_existed"))
    a = after.select(key, *[F.col(c).cast("string").alias(f"_a_{c}") for c in columns])
    j = a.join(b, key, "left")
    pairs = F.map_from_arrays(
        F.array(*[F.lit(c) for c in columns]),
        F.array(*[F.struct(F.col(f"_b_{c}").alias("old"), F.col(f"_a_{c}").alias("new")) for c in columns]))
    changed = F.map_filter(pairs, lambda k, v: ~v["old"].eqNullSafe(v["new"]))
    out = j.select(key, F.when(F.col("_existed").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("action"),
                   changed.alias("_changed"))
    return (out.filter(F.size("_changed") > 0)
               .select(F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), "action",
                       F.to_json("_changed").alias("changes"), ts_lit(at).alias("logged_at")))


def download_audit(downloads: DataFrame, quotations: DataFrame, nurseries: DataFrame) -> DataFrame:
    """One audit row per authorised quotation download.

    A download is authorised when the user sees the quotation by some route;
    ``scope`` lists the routes and ``masked`` tells whether a manager-only
    user received the masked document.  Unauthorised downloads give no row.
    """
    routes = (quotation_routes(quotations, nurseries)
              .groupBy("user_id", "quotation_id")
              .agg(F.array_sort(F.collect_set("route")).alias("scope")))
    owner_ids = owners(nurseries).select("user_id").distinct().withColumn("_owner", F.lit(True))
    j = (downloads.join(routes, ["user_id", "quotation_id"]).join(owner_ids, "user_id", "left"))
    masked = F.array_contains("scope", "manager") & F.col("_owner").isNull()
    return j.select("user_id", "quotation_id", F.col("downloaded_at"), "scope", masked.alias("masked"),
                    F.to_json(F.struct(F.col("scope"), masked.alias("masked"))).alias("details"))


def quotation_assign(quotations: DataFrame, nurseries: DataFrame, commands: DataFrame) -> DataFrame:
    """Set, replace or clear the single assignee of quotations.

    ``commands``: ``quotation_id, seq, ts, actor_id, actor_role, assignee_id``
    (null clears).  Only the owner of the quotation's nursery (who may name
    themselves) and admins may assign; converted quotations refuse with
    ``already_converted``.  Returns each command with ``accepted`` and
    ``reason``; the last accepted command per quotation decides the assignee.
    """
    own = owners(nurseries).select(F.col("user_id").alias("actor_id"), "nursery_id", F.lit(True).alias("_owner"))
    q = quotations.select("quotation_id", "nursery_id", "status")
    j = commands.join(q, "quotation_id", "left").join(own, ["actor_id", "nursery_id"], "left")
    reason = (F.when(F.col("nursery_id").isNull() & F.col("status").isNull(), F.lit("unknown_quotation"))
               .when(F.col("status") == "CONVERTED", F.lit("already_converted"))
               .when(F.col("_owner").isNull() & ~F.col("actor_role").eqNullSafe("ADMIN"), F.lit("forbidden")))
    return j.select("quotation_id", "seq", "ts", "actor_id", "assignee_id",
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def final_assignees(quotations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each quotation's assignee after the accepted assignment commands."""
    last = (decisions.filter("accepted").groupBy("quotation_id")
                     .agg(F.max(F.struct("ts", "seq", "assignee_id")).alias("_l")))
    j = quotations.select("quotation_id", "assigned_manager_user_id").join(last, "quotation_id", "left")
    return j.select("quotation_id", F.when(F.col("_l").isNotNull(), F.col("_l.assignee_id"))
                    .otherwise(F.col("assigned_manager_user_id")).alias("assigned_manager_user_id"))



# Days a pending application waits for a decision before it lapses, per kind.
LAPSE_DAYS = {"driver": 3, "nursery": 7}


def approval_expiry(pending: DataFrame, as_of, lapse_days: dict[str, int] | None = None) -> DataFrame:
    """Decide which pending applications lapse at ``as_of``.

    ``pending``: ``entity, entity_id, submitted_at``.  An application lapses
    once its waiting period (``lapse_days`` by entity kind) has fully passed:
    ``submitted_at + days <= as_of``.  Kinds without a period never lapse.
    """
    days = lapse_days or LAPSE_DAYS
    period = F.lit(None).cast("int")
    for kind, n in days.items():
        period = F.when(F.col("entity") == kind, F.lit(n)).otherwise(period)
    lapses_at = F.col("submitted_at") + F.make_dt_interval(days=period)
    at = ts_lit(as_of)
    return pending.select("entity", "entity_id", "submitted_at", lapses_at.alias("lapses_at"),
                          F.coalesce(lapses_at <= at, F.lit(False)).alias("lapsed"))


DRAFT_OF_TYPE = {"CUSTOMER": "CUSTOMER_DRAFT", "INTERNAL": "INTERNAL_DRAFT"}


def quotation_write(quotations: DataFrame, drafts: DataFrame) -> DataFrame:
    """Judge quotation creations and draft edits.

    ``drafts``: ``draft_id, quotation_id (null to create), quotation_type,
    actor_id, actor_role, assignee_id, ts``.  A creation starts in its
    type's draft status; buyers and drivers write none (``forbidden``); only an
    owner or admin may name an assignee (``forbidden_assign``); an unknown type is refused (``bad_type``).  An
    edit needs an existing quotation (``unknown_quotation``) still in a draft
    status (``not_draft``); when it has an assignee, only that user or an
    admin may edit it (``not_assignee``).  Returns each draft with ``kind``,
    the resulting ``status``, ``accepted`` and ``reason``.
    """
    q = quotations.select(F.col("quotation_id").alias("_qid"), clean_status("status").alias("_status"),
                          F.col("assigned_manager_user_id").alias("_assignee")).dropDuplicates(["_qid"])
    j = drafts.join(q, F.col("quotation_id") == F.col("_qid"), "left")
    create = F.col("quotation_id").isNull()
    qtype = F.upper(F.trim("quotation_type"))
    new_status = F.when(qtype == "CUSTOMER", F.lit(DRAFT_OF_TYPE["CUSTOMER"])) \
                  .when(qtype == "INTERNAL", F.lit(DRAFT_OF_TYPE["INTERNAL"]))
    role = F.upper(F.trim("actor_role"))
    reason = (F.when(~F.coalesce(role.isin("OWNER", "MANAGER", "ADMIN"), F.lit(False)), F.lit("forbidden"))
               .when(create & new_status.isNull(), F.lit("bad_type"))
               .when(create & F.col("assignee_id").isNotNull() & ~role.isin("OWNER", "ADMIN"),
                     F.lit("forbidden_assign"))
               .when(~create & F.col("_qid").isNull(), F.lit("unknown_quotation"))
               .when(~create & ~F.col("_status").isin(*DRAFT_OF_TYPE.values()), F.lit("not_draft"))
               .when(~create & F.col("_assignee").isNotNull() & (role != "ADMIN")
                     & ~F.coalesce(F.col("actor_id") == F.col("_assignee"), F.lit(False)), F.lit("not_assignee")))
    status = F.when(create, new_status).otherwise(F.col("_status"))
    return j.select("draft_id", "quotation_id", F.when(create, F.lit("create")).otherwise(F.lit("edit")).alias("kind"),
                    status.alias("status"), reason.isNull().alias("accepted"), reason.alias("reason"))


def quotation_apply(quotations: DataFrame, states: DataFrame, commands: DataFrame) -> DataFrame:
    """Fold quotation commands; a buyer cannot accept once the validity has passed.

    The deadline is the quotation's ``valid_until``, else 15 days after the
    last send command that was accepted before.  A late acceptance is refused as
    ``expired`` and leaves the quotation as it was.  ``states`` and
    ``commands`` are those of ``fold.apply_commands``.

    Which sendings are accepted depends on earlier acceptances, so the commands are
    folded again until no acceptance is judged otherwise.  Each pass settles at least
    the next acceptance of every quotation.
    """
    late_action, key = "accept_expired", ["entity_id", "seq", "ts"]
    accepts = commands.filter(F.col("action") == "accept").select(*key)
    validity = quotations.select(F.col("quotation_id").alias("entity_id"), "valid_until")
    deadline = F.coalesce(F.col("valid_until"), F.col("_sent") + F.expr(VALIDITY))
    late = accepts.limit(0)
    while True:
        marked = commands.join(late.distinct().withColumn("_late", F.lit(True)), key, "left").withColumn(
            "action", F.when(F.col("_late") & (F.col("action") == "accept"), F.lit(late_action))
            .otherwise(F.col("action"))).drop("_late")
        results = write_snapshot(apply_commands(states, marked, QUOTATION_MACHINE), "quotation_commands", area="work")
        sends = (results.filter(F.col("accepted") & F.col("action").isin("send", "approve"))
                        .select("entity_id", F.col("ts").alias("_sent")))
        found = write_snapshot(
            accepts.join(sends, "entity_id", "left").groupBy(*key)
                   .agg(F.max(F.when(F.col("_sent") <= F.col("ts"), F.col("_sent"))).alias("_sent"))
                   .join(validity, "entity_id", "left").filter(deadline < F.col("ts")).select(*key),
            "late_acceptances", area="work")
        if found.exceptAll(late).isEmpty() and late.exceptAll(found).isEmpty():
            break
        late = found
    expired = (F.col("action") == late_action) & (F.col("status_before") == "CUSTOMER_SENT")
    return (results.withColumn("reason", F.when(expired, F.lit("expired")).otherwise(F.col("reason")))
                   .withColumn("action", F.when(F.col("action") == late_action, F.lit("accept")).otherwise(F.col("action"))))


def subscription_apply(subscriptions: DataFrame, states: DataFrame, commands: DataFrame) -> DataFrame:
    """Fold subscription commands; ``auto_renew`` is the setting after each command.

    Cancelling or expiring a subscription switches its automatic renewal off,
    and a later move back to ``ACTIVE`` does not switch it on again.
    """
    results = apply_commands(states, commands, SUBSCRIPTION_MACHINE)
    at = F.struct("ts", "seq")
    ended = (results.filter(F.col("accepted") & F.col("status_after").isin("CANCELLED", "EXPIRED"))
                    .groupBy("entity_id").agg(F.min(at).alias("_ended")))
    settings = subscriptions.select(F.col("user_subscription_id").alias("entity_id"), "auto_renew")
    off = F.coalesce(at >= F.col("_ended"), F.lit(False))
    return (results.join(settings, "entity_id", "left").join(ended, "entity_id", "left")
                   .withColumn("auto_renew", F.when(off, F.lit(False)).otherwise(F.col("auto_renew")))
                   .drop("_ended"))


QUOTATION_DETAILS = ("recipient_name", "recipient_mobile", "notes", "valid_until")


def edited_quotations(quotations: DataFrame, decisions: DataFrame, drafts: DataFrame) -> DataFrame:
    """The quotations table after the accepted edits of drafts.

    ``drafts`` may carry any of ``QUOTATION_DETAILS``; per quotation the latest
    value given for each wins, and a null leaves the stored one.
    """
    given = [c for c in QUOTATION_DETAILS if c in drafts.columns]
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("ts", "draft_id"))).alias(f"_{c}") for c in given]
    edits = (_accepted_edits(decisions, drafts).groupBy("quotation_id")
             .agg(F.max("ts").alias("_updated_at"), *latest))
    return (quotations.join(edits, "quotation_id", "left")
                      .withColumns({c: F.coalesce(f"_{c}", c) for c in [*given, "updated_at"]})
                      .select(*quotations.columns))


def edited_quotation_lines(items: DataFrame, decisions: DataFrame, drafts: DataFrame, lines: DataFrame) -> DataFrame:
    """The quotation lines after the accepted edits of drafts.

    ``lines``: ``draft_id`` and columns of ``items`` but for ``quotation_id``.
    The lines of the latest accepted edit that has any replace all lines of its
    quotation; other quotations keep theirs.
    """
    with_lines = _accepted_edits(decisions, drafts).join(lines.select("draft_id").distinct(), "draft_id", "left_semi")
    latest = (with_lines.groupBy("quotation_id").agg(F.max(F.struct("ts", "draft_id"))["draft_id"].alias("draft_id")))
    return (items.join(latest, "quotation_id", "left_anti")
                 .unionByName(lines.join(latest, "draft_id").drop("draft_id"), allowMissingColumns=True)
                 .select(*items.columns))


def _accepted_edits(decisions: DataFrame, drafts: DataFrame) -> DataFrame:
    edits = decisions.filter(F.col("accepted") & (F.col("kind") == "edit")).select("draft_id")
    return drafts.join(edits, "draft_id", "left_semi")
