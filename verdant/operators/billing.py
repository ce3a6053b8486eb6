"""Subscriptions, plans and payments: entitlement, renewal, sweeps, captures.

Periods include both ends: a period of ``m`` months starting on ``s`` ends on
``add_months(s, m) - 1 day`` (month ends clamp before the day is subtracted).
Repeated renewals are folded one period at a time, because clamping makes
``m`` months twice differ from ``2m`` months once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import cycle_months, date_lit, money, period_end
from verdant.operators.sequencing import first_in_group

FEATURES_SCHEMA = "max_managers int, max_ads_per_day int, cycles array<string>"
PAYMENT_METHODS = ("UPI", "CARD", "CASH", "BANK_TRANSFER", "NET_BANKING", "WALLET", "COD",
                   "CHEQUE", "OTHER")


def plan_features(plans: DataFrame) -> DataFrame:
    """One row per plan and allowed billing cycle with typed limits.

    A plan without a cycles list gives one row with a null cycle.  Null
    limits mean unlimited.  The price of a cycle is the yearly price for
    ``YEARLY`` and the monthly price otherwise.
    """
    f = F.from_json("features", FEATURES_SCHEMA)
    p = plans.select("plan_id", "monthly_price", "yearly_price", f.alias("f"))
    out = p.select("plan_id", "monthly_price", "yearly_price",
                   F.explode_outer("f.cycles").alias("billing_cycle"),
                   F.col("f.max_managers").alias("max_managers"),
                   F.col("f.max_ads_per_day").alias("max_ads_per_day"))
    price = (F.when(F.col("billing_cycle").isNull(), F.lit(None))
              .when(F.col("billing_cycle") == "YEARLY", F.col("yearly_price"))
              .otherwise(F.col("monthly_price")))
    return out.select("plan_id", "billing_cycle", "max_managers", "max_ads_per_day",
                      price.cast("decimal(12,2)").alias("price"))


def subscription_create(requests: DataFrame, plans: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accept or refuse subscription requests.

    ``requests``: ``request_id, user_id, plan_id, billing_cycle, start_date``.
    The cycle defaults to ``MONTHLY`` and ``ANNUAL`` reads as ``YEARLY``.
    Refusals, first match wins: ``plan_inactive`` (unknown or inactive plan),
    ``bad_cycle`` (not one of the plan's listed cycles, or no price for it),
    ``already_active`` (the user holds an ``ACTIVE`` subscription, whatever its
    dates), ``duplicate_request`` (of a user's requests that pass the other
    rules, all but the one with the earliest start, then the lowest id).
    An accepted request gets its inclusive end date and price.
    """
    raw = F.upper(F.trim(F.coalesce(F.col("billing_cycle"), F.lit("MONTHLY"))))
    cycle = F.when(raw == "ANNUAL", F.lit("YEARLY")).otherwise(raw)
    r = requests.select("request_id", "user_id", "plan_id", cycle.alias("billing_cycle"), "start_date")
    f = F.from_json("features", FEATURES_SCHEMA)
    p = plans.select("plan_id", F.col("is_active").alias("_plan_active"), "monthly_price", "yearly_price",
                     f["cycles"].alias("_cycles"))
    active = (subscriptions.filter(F.col("subscription_status") == "ACTIVE").select("user_id").distinct()
              .withColumn("_active", F.lit(True)))
    j = r.join(p, "plan_id", "left").join(active, "user_id", "left")
    price = F.when(F.col("billing_cycle") == "YEARLY", F.col("yearly_price")).otherwise(F.col("monthly_price"))
    months = cycle_months("billing_cycle")
    cycle_ok = months.isNotNull() & price.isNotNull() & (
        F.col("_cycles").isNull() | F.array_contains(F.col("_cycles"), F.col("billing_cycle")))
    reason = (F.when(~F.coalesce(F.col("_plan_active"), F.lit(False)), F.lit("plan_inactive"))
               .when(~cycle_ok, F.lit("bad_cycle"))
               .when(F.col("_active").isNotNull(), F.lit("already_active")))
    # Refused requests form groups of their own, so they never come before a good one.
    judged = first_in_group(j.withColumn("_refused", reason).withColumn("_open", reason.isNull()),
                            ["user_id", "_open"], ["start_date", "request_id"])
    reason = F.coalesce("_refused", F.when(~F.col("_first"), F.lit("duplicate_request")))
    ok = reason.isNull()
    return judged.select("request_id", "user_id", "plan_id", "billing_cycle", "start_date",
                    F.when(ok, period_end("start_date", months)).alias("end_date"),
                    F.when(ok, price).cast("decimal(12,2)").alias("price"),
                    ok.alias("accepted"), reason.alias("reason"))


def active_on(as_of_date) -> F.Column:
    """Subscription exactly ``ACTIVE`` whose end date is null or not before ``as_of_date``."""
    return (F.col("subscription_status") == "ACTIVE") & (
        F.col("end_date").isNull() | (F.col("end_date") >= date_lit(as_of_date)))


def manager_gate(nurseries: DataFrame, subscriptions: DataFrame, as_of_date) -> DataFrame:
    """Whether each nursery's managers are entitled on ``as_of_date``.

    The owner must hold an ``ACTIVE`` subscription ending that day or later
    (an open end never expires).  Otherwise ``reason`` is
    ``subscription_required``.
    """
    entitled_users = (subscriptions.filter(active_on(as_of_date))
                      .select(F.col("user_id").alias("owner_user_id")).distinct()
                      .withColumn("_ok", F.lit(True)))
    j = nurseries.select("nursery_id", "owner_user_id").join(entitled_users, "owner_user_id", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    return j.select("nursery_id", "owner_user_id", ok.alias("entitled"),
                    F.when(ok, F.lit(None).cast("string"))
                     .otherwise(F.lit("subscription_required")).alias("reason"))


def trial_provision(nurseries: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                    trial_code: str = "TRIAL", trial_months: int = 6) -> DataFrame:
    """A free trial for each approved nursery owner with no subscription yet.

    Starts on the day the nursery was created (the earliest, for an owner of
    several) and ends six months later minus a day.  No payment row is made.
    The trial plan's id is looked up once (a single scalar from the plan
    catalogue) and carried as a literal.
    """
    approved = (nurseries.filter((F.col("status") == "APPROVED") & F.col("owner_user_id").isNotNull())
                         .groupBy(F.col("owner_user_id").alias("user_id"))
                         .agg(F.min(F.to_date("created_at")).alias("start_date")))
    new_owners = approved.join(subscriptions.select("user_id"), "user_id", "left_anti")
    trial_plan = plans.filter(F.col("plan_code") == trial_code).agg(F.min("plan_id")).first()[0]
    return (new_owners
            .select("user_id", F.lit(trial_plan).cast("bigint").alias("plan_id"), "start_date",
                    period_end("start_date", trial_months).alias("end_date"),
                    F.lit("ACTIVE").alias("subscription_status")))


def subscription_renew(subscriptions: DataFrame, plans: DataFrame, today) -> DataFrame:
    """Renew every auto-renewing subscription once, same plan and cycle.

    The new period starts the day after a current or future end date, else
    today, so periods never overlap.  No end date gives no renewal.
    """
    t = date_lit(today)
    s = subscriptions.filter(F.coalesce(F.col("auto_renew"), F.lit(False)) & F.col("end_date").isNotNull())
    start = F.when(F.col("end_date") >= t, F.date_add("end_date", 1)).otherwise(t)
    j = (s.select("user_subscription_id", "plan_id", "billing_cycle", start.alias("start_date"))
          .join(plans.select("plan_id", "monthly_price", "yearly_price"), "plan_id", "left"))
    price = F.when(F.col("billing_cycle") == "YEARLY", F.col("yearly_price")).otherwise(F.col("monthly_price"))
    return j.select("user_subscription_id", "start_date",
                    period_end("start_date", cycle_months("billing_cycle")).alias("end_date"),
                    price.cast("decimal(12,2)").alias("price"))


def subscription_sweep(subscriptions: DataFrame, plans: DataFrame, today) -> DataFrame:
    """Daily sweep: expire ended subscriptions, pick auto-renewals, flag ending trials."""
    t = date_lit(today)
    s = (subscriptions.filter((F.col("subscription_status") == "ACTIVE") & F.col("end_date").isNotNull())
                      .join(plans.select("plan_id", "plan_code"), "plan_id", "left"))
    expire = F.col("end_date") < t
    days_left = F.datediff("end_date", t)
    out = s.select(
        "user_subscription_id",
        expire.alias("expire"),
        (expire & F.coalesce(F.col("auto_renew"), F.lit(False))).alias("renew"),
        F.coalesce((F.col("plan_code") == "TRIAL") & days_left.between(0, 30), F.lit(False)).alias("trial_ending"))
    return out.filter(F.col("expire") | F.col("renew") | F.col("trial_ending"))


def subscription_payments(charges: DataFrame) -> DataFrame:
    """Payment rows for subscription charges.

    No row for a zero amount.  The method defaults to ``CARD``; a gateway
    provider or a card payment stays ``PENDING`` until captured, any other
    method settles at once as ``SUCCESS``.
    """
    method = F.coalesce(F.col("payment_method"), F.lit("CARD"))
    status = F.when(F.col("provider").isNotNull() | (method == "CARD"), F.lit("PENDING")).otherwise(F.lit("SUCCESS"))
    return (charges.filter(F.col("amount") != 0)
                   .select("payment_id", method.alias("method"), status.alias("status"))
                   .withColumn("paid", F.col("status") == "SUCCESS"))


def capture_events(payments: DataFrame) -> DataFrame:
    """Gateway captures recorded in payments: a success response at its update time."""
    return (payments.filter(F.col("provider_order_id").isNotNull()
                            & F.col("raw_response").contains('"status": "success"'))
                    .select("provider_order_id", F.col("updated_at").alias("captured_at")))


def payment_capture(payments: DataFrame, captures: DataFrame) -> DataFrame:
    """Pending gateway payments that a capture turns into ``SUCCESS``.

    The earliest capture per provider order id wins, so repeated captures
    change nothing.
    """
    first = captures.groupBy("provider_order_id").agg(F.min("captured_at").alias("captured_at"))
    pending = payments.filter(F.col("payment_status") == "PENDING").select("payment_id", "provider_order_id")
    return (pending.join(first, "provider_order_id")
                   .select("payment_id", F.lit("SUCCESS").alias("new_status"),
                           F.col("captured_at").alias("payment_date")))


def payment_retry_dedup(payments: DataFrame) -> DataFrame:
    """Collapse gateway retries sharing a provider order id into one payment.

    The kept row is the earliest successful attempt, else the latest attempt;
    ties go to the smaller payment id.  Computed with min/max over structs, so
    retries combine partially and a hot order id never lands whole in one task.
    """
    success = F.col("payment_status") == "SUCCESS"
    first_ok = F.min(F.when(success, F.struct("created_at", "payment_id", "payment_status")))
    latest = F.max(F.struct(F.col("created_at"), (-F.col("payment_id")).alias("neg_id"),
                            F.col("payment_id"), F.col("payment_status")))
    g = (payments.filter(F.col("provider_order_id").isNotNull())
                 .groupBy("provider_order_id")
                 .agg(F.count(F.lit(1)).alias("attempts"), first_ok.alias("ok"), latest.alias("last")))
    return g.select("provider_order_id", "attempts",
                    F.coalesce("ok.payment_id", "last.payment_id").alias("kept_payment_id"),
                    F.when(F.col("ok").isNotNull(), F.col("ok.payment_status"))
                     .otherwise(F.col("last.payment_status")).alias("final_status"))


def renewal_chain(subscriptions: DataFrame, until) -> DataFrame:
    """Fold repeated renewals of each auto-renewing active subscription up to ``until``.

    Each period starts the day after the previous computed end.  The fold is a
    higher-order ``aggregate`` over a bounded sequence, evaluated in the JVM
    per row; its length is the number of periods that fit before ``until``.
    """
    u = date_lit(until)
    s = (subscriptions.filter(F.coalesce(F.col("auto_renew"), F.lit(False))
                              & (F.col("subscription_status") == "ACTIVE")
                              & F.col("end_date").isNotNull())
                      .select("user_subscription_id", "end_date", cycle_months("billing_cycle").alias("m"))
                      .filter(F.col("m").isNotNull()))
    steps = F.greatest(F.ceil(F.months_between(u, F.col("end_date")) / F.col("m")) + 1, F.lit(0)).cast("int")
    seed = F.array(F.struct(F.lit(0).alias("n"), F.col("end_date").alias("start_date"),
                            F.col("end_date").alias("end_date")))

    def step(acc, i):
        prev = F.element_at(acc, -1)
        start = F.date_add(prev["end_date"], 1)
        nxt = F.struct(i.alias("n"), start.alias("start_date"),
                       F.date_sub(F.add_months(start, F.col("m")), 1).alias("end_date"))
        return F.concat(acc, F.array(nxt))

    periods = F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), seed, step)
    out = s.select("user_subscription_id", F.explode(periods).alias("p"))
    return (out.filter((F.col("p.n") > 0) & (F.col("p.start_date") <= u))
               .select("user_subscription_id", F.col("p.n").cast("int").alias("n"),
                       F.col("p.start_date").alias("start_date"), F.col("p.end_date").alias("end_date")))


def latest_payment(subscriptions: DataFrame, plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Each subscription with its plan code and newest payment (any status).

    Newest is the greatest ``created_at``, ties to the greater payment id; a
    max over a struct per subscription, which combines partially.
    """
    newest = (payments.filter(F.col("user_subscription_id").isNotNull())
              .groupBy("user_subscription_id")
              .agg(F.max(F.struct("created_at", "payment_id", "amount", "payment_status")).alias("p")))
    return (subscriptions.select("user_subscription_id", "plan_id")
            .join(plans.select("plan_id", "plan_code"), "plan_id", "left")
            .join(newest, "user_subscription_id", "left")
            .select("user_subscription_id", "plan_code",
                    F.col("p.payment_id").alias("payment_id"), F.col("p.amount").alias("amount"),
                    F.col("p.payment_status").alias("payment_status")))


def plan_quota_usage(ads: DataFrame, nurseries: DataFrame, subscriptions: DataFrame,
                     plans: DataFrame) -> DataFrame:
    """Daily ad posts per nursery against the owner's plan limit that day.

    The plan of a day is the owner's ``ACTIVE`` subscription covering it,
    latest start then greatest id.  Posts are counted first (one row per
    nursery and day), so only those rows meet the subscriptions.
    """
    posts = (ads.select("nursery_id", F.to_date("created_at").alias("day"))
                .groupBy("nursery_id", "day").agg(F.count(F.lit(1)).alias("posts")))
    owned = posts.join(nurseries.select("nursery_id", "owner_user_id"), "nursery_id", "left")
    subs = (subscriptions.filter(F.col("subscription_status") == "ACTIVE")
            .select(F.col("user_id").alias("owner_user_id"), "start_date", "end_date",
                    "user_subscription_id", "plan_id"))
    cover = (owned.join(subs, "owner_user_id")
             .filter((F.col("start_date") <= F.col("day"))
                     & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date"))))
             .groupBy("nursery_id", "day")
             .agg(F.max(F.struct("start_date", "user_subscription_id", "plan_id")).alias("s")))
    limits = plans.select("plan_id", F.from_json("features", FEATURES_SCHEMA)["max_ads_per_day"].alias("limit"))
    out = (posts.join(cover, ["nursery_id", "day"], "left")
                .select("nursery_id", "day", "posts", F.col("s.plan_id").alias("plan_id"))
                .join(limits, "plan_id", "left"))
    return out.select("nursery_id", "day", "posts", "plan_id", "limit",
                      F.coalesce(F.col("posts") > F.col("limit"), F.lit(False)).alias("over"))


def subscription_revenue(payments: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly revenue per plan from successful subscription payments.

    One row per plan and calendar month of payment (the payment date, else
    its creation): the number of payments with status exactly ``SUCCESS``,
    their sum and the distinct paying users.  Payments naming an unknown
    subscription stay under a null plan, so the months add up to all revenue
    collected.  Payments are first summed per subscription, month and payer,
    so the joins meet one row per subscription-month, not every payment.
    """
    paid = (payments.filter((F.col("payment_for") == "SUBSCRIPTION") & (F.col("payment_status") == "SUCCESS"))
                    .withColumn("month", F.trunc(F.coalesce("payment_date", "created_at").cast("date"), "month"))
                    .groupBy("user_subscription_id", "month", "payer_user_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    subs = subscriptions.select("user_subscription_id", "plan_id")
    j = (paid.join(subs, "user_subscription_id", "left")
             .join(plans.select("plan_id", "plan_code"), "plan_id", "left"))
    return (j.groupBy("plan_id", "plan_code", "month")
             .agg(F.sum("_n").cast("bigint").alias("payments"), money(F.sum("_amount")).alias("revenue"),
                  F.countDistinct("payer_user_id").alias("paying_users")))


def subscription_churn(subscriptions: DataFrame, until) -> DataFrame:
    """Per plan and month up to ``until``: subscriptions started, cancelled,
    expired, and active at the month's end.

    Started counts by the month of ``start_date``, expired by the month of
    ``end_date`` and cancelled by the month of ``updated_at``, since cancelling
    takes effect at once (statuses exactly ``EXPIRED`` and ``CANCELLED``, days
    up to ``until``).  A subscription is active at a month's end when that day
    lies between its start and its end (open ends run to ``until``) and before
    its cancellation, and the month has ended by ``until``.  Paused ones are
    not active.  Every
    subscription adds one row per month it spans and one per event, and a
    single grouped count turns them into the table; no join is needed.
    """
    u = date_lit(until)
    cancelled = F.coalesce(F.col("subscription_status") == "CANCELLED", F.lit(False))
    s = subscriptions.filter(F.col("start_date") <= u).select(
        "plan_id", "start_date", "subscription_status",
        F.when(cancelled, F.to_date("updated_at")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(cancelled, F.least(F.date_sub(F.to_date("updated_at"), 1), F.col("end_date")))
         .otherwise(F.col("end_date")).alias("_last_day"))
    started = s.select("plan_id", F.trunc("start_date", "month").alias("month"), F.lit("started").alias("kind"))
    ended = (s.filter(F.col("end_date").isNotNull() & (F.col("end_date") <= u)
                      & F.col("subscription_status").isin("CANCELLED", "EXPIRED"))
              .select("plan_id", F.trunc("end_date", "month").alias("month"),
                      F.lower("subscription_status").alias("kind")))
    stop = F.least(F.coalesce(F.col("_last_day"), u), u)
    months = F.sequence(F.trunc("start_date", "month"), F.trunc(stop, "month"), F.expr("INTERVAL 1 MONTH"))
    active = (s.filter((stop >= F.col("start_date")) & ~F.col("subscription_status").eqNullSafe("PAUSED"))
               .select("plan_id", "start_date", stop.alias("_stop"), F.explode(months).alias("month"))
               .filter((F.last_day("month") >= F.col("start_date")) & (F.last_day("month") <= F.col("_stop")))
               .select("plan_id", "month", F.lit("active").alias("kind")))
    events = started.unionByName(ended).unionByName(active)
    return (events.groupBy("plan_id", "month")
                  .agg(F.count_if(F.col("kind") == "started").alias("started"),
                       F.count_if(F.col("kind") == "cancelled").alias("cancelled"),
                       F.count_if(F.col("kind") == "expired").alias("expired"),
                       F.count_if(F.col("kind") == "active").alias("active_at_month_end")))


def manager_quota_usage(nurseries: DataFrame, quotations: DataFrame, subscriptions: DataFrame,
                        plans: DataFrame, day) -> DataFrame:
    """Each nursery's managers at the end of ``day`` against the limit of its owner's plan.

    Managers are the users assigned to the nursery's live quotations so far,
    without its owner.  The plan is that of the owner's ``ACTIVE`` subscription
    covering ``day``, latest start then greatest id.  A null limit means
    unlimited.  Every nursery has a row.
    """
    d = date_lit(day)
    assigned = (quotations.filter(F.col("deleted_at").isNull() & (F.to_date("created_at") <= d)
                                  & F.col("assigned_manager_user_id").isNotNull())
                          .select("nursery_id", F.col("assigned_manager_user_id").alias("_manager")).distinct())
    owners = nurseries.select("nursery_id", "owner_user_id")
    managers = (assigned.join(owners, "nursery_id")
                        .filter(~F.col("_manager").eqNullSafe(F.col("owner_user_id")))
                        .groupBy("nursery_id").agg(F.count(F.lit(1)).alias("managers")))
    covering = (subscriptions.filter((F.col("subscription_status") == "ACTIVE") & (F.col("start_date") <= d)
                                     & (F.col("end_date").isNull() | (F.col("end_date") >= d)))
                             .groupBy(F.col("user_id").alias("owner_user_id"))
                             .agg(F.max(F.struct("start_date", "user_subscription_id", "plan_id"))["plan_id"]
                                  .alias("plan_id")))
    limits = plans.select("plan_id", F.col("max_managers").alias("manager_limit"))
    out = (owners.join(managers, "nursery_id", "left").join(covering, "owner_user_id", "left")
                 .join(limits, "plan_id", "left")
                 .withColumn("managers", F.coalesce("managers", F.lit(0).cast("bigint"))))
    return out.select("nursery_id", "managers", "plan_id", "manager_limit",
                      F.coalesce(F.col("managers") > F.col("manager_limit"), F.lit(False)).alias("over"))
