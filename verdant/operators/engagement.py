"""Market engagement: bookmarks, enquiries, reports, notifications and sessions.

These operators take the engagement tables (saves, enquiries and their
messages, ad reports, notifications and templates, user sessions) as
DataFrames; each result is computed per key with partial aggregation or
windows over bounded groups (one bookmark, one enquiry, one session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import clean_status
from verdant.operators import fold
from verdant.operators.sequencing import first_in_group, number_within
from verdant.sources.storage import write_snapshot


def save_toggle(toggles: DataFrame) -> DataFrame:
    """Current bookmarks after a log of save and unsave actions.

    ``toggles``: ``nursery_id, ad_id, ts, seq, action`` with action ``save``
    or ``unsave`` (any case).  The latest action per bookmark, by ``(ts,
    seq)``, decides; repeating an action changes nothing.  Returns the saved
    bookmarks with the time of the save that stands.
    """
    last = F.max(F.struct("ts", "seq", F.lower(F.trim("action")).alias("action")))
    latest = toggles.groupBy("nursery_id", "ad_id").agg(last.alias("_l"))
    return (latest.filter(F.col("_l.action") == "save")
                  .select("nursery_id", "ad_id", F.col("_l.ts").alias("saved_at")))


def ad_engagement_funnel(views: DataFrame, saves: DataFrame, enquiries: DataFrame) -> DataFrame:
    """Per ad and week (weeks start on Monday): how far nurseries went.

    ``viewing_nurseries`` distinct nurseries that viewed the ad,
    ``anonymous_views`` distinct anonymous views (delivered copies count
    once), ``saves`` bookmarks standing that were made that week (``saves``
    as returned by ``save_toggle``), ``enquiries`` opened that week and
    ``quotations`` among them that led to a quotation.  Each input is
    aggregated per ad and week on its own, then the parts are stacked and
    summed, so no outer join meets a hot ad's rows.
    """
    def week(c: str):
        return F.date_trunc("week", c).cast("date").alias("week")

    zero = F.lit(0).cast("bigint")
    v = (views.groupBy("ad_id", week("viewed_at"))
              .agg(F.countDistinct("nursery_id").alias("viewing_nurseries"),
                   F.countDistinct(F.when(F.col("nursery_id").isNull(), F.col("view_id"))).alias("anonymous_views"))
              .select("ad_id", "week", "viewing_nurseries", "anonymous_views", zero.alias("saves"),
                      zero.alias("enquiries"), zero.alias("quotations")))
    sv = (saves.groupBy("ad_id", week("saved_at")).agg(F.count(F.lit(1)).alias("saves"))
               .select("ad_id", "week", zero.alias("viewing_nurseries"), zero.alias("anonymous_views"), "saves",
                       zero.alias("enquiries"), zero.alias("quotations")))
    quoted = clean_status("status").isin("QUOTATION_CREATED")
    en = (enquiries.groupBy("ad_id", week("created_at"))
                   .agg(F.count(F.lit(1)).alias("enquiries"), F.count_if(quoted).alias("quotations"))
                   .select("ad_id", "week", zero.alias("viewing_nurseries"), zero.alias("anonymous_views"),
                           zero.alias("saves"), "enquiries", "quotations"))
    parts = v.unionByName(sv).unionByName(en)
    return (parts.groupBy("ad_id", "week")
                 .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                        ("viewing_nurseries", "anonymous_views", "saves", "enquiries", "quotations")]))


def saved_ads(saves: DataFrame, ads: DataFrame) -> DataFrame:
    """Each nursery's bookmarked ads that still exist, with their title and status."""
    return (saves.join(ads.select("ad_id", "title", "status"), "ad_id")
                 .select("nursery_id", "ad_id", "title", "status", "saved_at"))


def enquiry_inbox(enquiries: DataFrame, ads: DataFrame) -> DataFrame:
    """Each nursery's enquiries, tagged ``sent`` (it asked) or ``received`` (its ad).

    ``enquiries``: ``enquiry_id, ad_id, enquirer_nursery_id, status, created_at``.
    """
    e = enquiries.join(ads.select("ad_id", F.col("nursery_id").alias("_owner")), "ad_id", "left")
    sent = e.select(F.col("enquirer_nursery_id").alias("nursery_id"), "enquiry_id", "ad_id",
                    F.lit("sent").alias("direction"), "status", "created_at")
    received = (e.filter(F.col("_owner").isNotNull())
                 .select(F.col("_owner").alias("nursery_id"), "enquiry_id", "ad_id",
                         F.lit("received").alias("direction"), "status", "created_at"))
    return sent.unionByName(received)


def enquiry_thread(enquiries: DataFrame, messages: DataFrame) -> DataFrame:
    """Every message of each enquiry in time order, numbered from 1.

    ``messages``: ``message_id, enquiry_id, sender_nursery_id, body, sent_at``.
    ``side`` tells whether the enquirer or the ad's owner wrote it.  One row
    per message, so a long thread is never gathered into a single value, and
    positions are counted per hour of the thread and offset by the hours
    before, so a busy thread is numbered by many tasks.
    """
    e = enquiries.select("enquiry_id", "enquirer_nursery_id")
    m = number_within(messages.join(e, "enquiry_id"), ["enquiry_id"], ["sent_at", "message_id"],
                      F.date_trunc("hour", "sent_at"), name="position")
    side = F.when(F.col("sender_nursery_id") == F.col("enquirer_nursery_id"), F.lit("enquirer")) \
            .otherwise(F.lit("owner"))
    return m.select("enquiry_id", "position", "message_id",
                    "sender_nursery_id", side.alias("side"), "body", "sent_at")


STRANGER = " of another nursery"
"""Added to the role of someone who cancels an enquiry of another nursery, which no move allows."""


def enquiry_apply(enquiries: DataFrame, ads: DataFrame, commands: DataFrame) -> DataFrame:
    """Fold enquiry commands, creating at most one enquiry per ad and nursery.

    ``commands``: ``enquiry_id, seq, ts, role, action, ad_id, nursery_id``.
    A ``create`` for an ad the nursery itself posted is refused
    (``own_ad``), as is a second enquiry by the same nursery on the same ad
    (``duplicate_enquiry``, the earliest create or the existing enquiry
    wins; a create its role may not make takes no place).  Only the enquiring
    nursery may cancel.  The other commands go through the enquiry state machine.
    """
    existing = enquiries.select(F.col("enquiry_id").alias("_eid"), F.col("ad_id").alias("_ad"),
                                F.col("enquirer_nursery_id").alias("_n"))
    owners = ads.select(F.col("ad_id").alias("_oad"), F.col("nursery_id").alias("_owner"))
    creates = commands.filter((F.col("action") == "create") & F.col("role").isin("OWNER", "MANAGER"))
    c = (first_in_group(creates, ["ad_id", "nursery_id"], ["ts", "seq", "enquiry_id"])
         .join(owners, F.col("ad_id") == F.col("_oad"), "left")
         .join(existing, (F.col("ad_id") == F.col("_ad")) & (F.col("nursery_id") == F.col("_n")), "left"))
    refusal = (F.when(F.col("_owner") == F.col("nursery_id"), F.lit("own_ad"))
                .when(F.col("_eid").isNotNull() | ~F.col("_first"), F.lit("duplicate_enquiry")))
    refused = write_snapshot(c.filter(refusal.isNotNull()).select("enquiry_id", "seq", refusal.alias("_why")),
                             "refused_enquiries", area="work")
    states = enquiries.select(F.col("enquiry_id").alias("entity_id"), clean_status("status").alias("status"))
    enquirers = write_snapshot(existing.select(F.col("_eid").alias("enquiry_id"), F.col("_n").alias("_enquirer"))
                               .unionByName(creates.select("enquiry_id", F.col("nursery_id").alias("_enquirer")))
                               .groupBy("enquiry_id").agg(F.max("_enquirer").alias("_enquirer")),
                               "enquirers", area="work")
    stranger = (F.col("action") == "cancel") & ~F.col("nursery_id").eqNullSafe(F.col("_enquirer"))
    cmds = (commands.join(refused.select("enquiry_id").distinct(), "enquiry_id", "left_anti")
                    .join(enquirers, "enquiry_id", "left")
                    .select(F.col("enquiry_id").alias("entity_id"), "seq", "ts",
                            F.when(stranger, F.concat("role", F.lit(STRANGER))).otherwise(F.col("role")).alias("role"),
                            "action"))
    folded = (fold.apply_commands(states, cmds, fold.ENQUIRY_MACHINE)
              .withColumn("role", F.replace("role", F.lit(STRANGER), F.lit(""))))
    blocked = (commands.join(refused, ["enquiry_id", "seq"], "left")
                       .join(refused.select("enquiry_id").distinct().withColumn("_dead", F.lit(True)),
                             "enquiry_id")
                       .select(F.col("enquiry_id").alias("entity_id"), "seq",
                               F.col("ts").cast("timestamp_ntz").alias("ts"), "role", "action",
                               F.lit(fold.NONE).alias("status_before"), F.lit(fold.NONE).alias("status_after"),
                               F.lit(False).alias("accepted"),
                               F.coalesce(F.col("_why"), F.lit("no_enquiry")).alias("reason")))
    return folded.unionByName(blocked)


def report_apply(reports: DataFrame, commands: DataFrame) -> DataFrame:
    """Fold ad report commands: one ``file`` per ad and user, then an admin review.

    ``commands``: ``report_id, seq, ts, role, action, ad_id, user_id``.  A
    second report by the same user on the same ad is refused
    (``duplicate_report``); the rest go through the report state machine.
    """
    existing = reports.select(F.col("ad_id").alias("_ad"), F.col("reporter_user_id").alias("_u"),
                              F.lit(True).alias("_seen"))
    files = commands.filter(F.col("action") == "file")
    f = (first_in_group(files, ["ad_id", "user_id"], ["ts", "seq", "report_id"])
         .join(existing, (F.col("ad_id") == F.col("_ad")) & (F.col("user_id") == F.col("_u")), "left"))
    dup = f.filter(F.col("_seen").isNotNull() | ~F.col("_first")).select("report_id").distinct()
    states = reports.select(F.col("report_id").alias("entity_id"), clean_status("status").alias("status"))
    cmds = (commands.join(dup, "report_id", "left_anti")
                    .select(F.col("report_id").alias("entity_id"), "seq", "ts", "role", "action"))
    folded = fold.apply_commands(states, cmds, fold.REPORT_MACHINE)
    refused = (commands.join(dup, "report_id")
                       .select(F.col("report_id").alias("entity_id"), "seq",
                               F.col("ts").cast("timestamp_ntz").alias("ts"), "role", "action",
                               F.lit(fold.NONE).alias("status_before"), F.lit(fold.NONE).alias("status_after"),
                               F.lit(False).alias("accepted"), F.lit("duplicate_report").alias("reason")))
    return folded.unionByName(refused)


def moderation_queue(reports: DataFrame, ads: DataFrame) -> DataFrame:
    """Pending reports per ad and reason, each reporting user counted once."""
    pending = reports.filter(clean_status("status") == "PENDING")
    per = (pending.groupBy("ad_id", "reason")
                  .agg(F.countDistinct("reporter_user_id").alias("reporters"),
                       F.min("created_at").alias("first_reported_at")))
    return (per.join(ads.select("ad_id", "title", "status"), "ad_id", "left")
               .select("ad_id", "title", "status", "reason", "reporters", "first_reported_at"))


def notification_inbox(notifications: DataFrame) -> DataFrame:
    """Per user and type: unread count and the newest notification.

    ``notifications``: ``notification_id, user_id, type, is_read, created_at``.
    """
    newest = F.max_by("notification_id", F.struct("created_at", "notification_id"))
    return (notifications.groupBy("user_id", "type")
            .agg(F.count_if(~F.coalesce(F.col("is_read"), F.lit(False))).alias("unread"),
                 newest.alias("newest_notification_id"),
                 F.max("created_at").alias("newest_at")))


def notification_render(notifications: DataFrame, templates: DataFrame) -> DataFrame:
    """Fill each notification's active template from its JSON ``data``.

    ``templates``: ``type, version, body, is_active``; the highest active
    version of a type is used.  ``{{name}}`` in the body is replaced by the
    value of ``name`` in the data; unknown placeholders stay as written, and so
    do values that look like placeholders.
    A notification without an active template gets a null ``text``.
    """
    active = (templates.filter(F.col("is_active"))
                       .groupBy("type").agg(F.max_by("body", "version").alias("body")))
    data = F.from_json("data", "map<string,string>")
    place = r"\{\{[^{}]*\}\}"
    parts = F.arrays_zip(F.split("body", place, -1).alias("before"),
                         F.regexp_extract_all("body", F.lit(place), F.lit(0)).alias("name"))

    def filled(part):
        name = F.substring(part["name"], F.lit(3), F.length(part["name"]) - 4)
        value = F.when(F.map_contains_key(data, name), F.coalesce(F.element_at(data, name), F.lit("")))
        return F.concat(part["before"], F.coalesce(value, part["name"], F.lit("")))

    fill = F.array_join(F.transform(parts, filled), "")
    return (notifications.join(active, "type", "left")
                         .select("notification_id", "user_id", "type",
                                 F.when(F.col("body").isNotNull(), F.coalesce(fill, F.col("body")))
                                  .alias("text")))


def session_activity(sessions: DataFrame, activities: DataFrame) -> DataFrame:
    """Duration and activity counts by type for each stored session.

    ``sessions``: ``session_id, user_id, started_at, ended_at`` (open sessions
    have no end and no duration); ``activities``: ``session_id, activity_type,
    at``.  One row per session and activity type; a session without activity
    gives one row with a null type and count 0.
    """
    counts = activities.groupBy("session_id", "activity_type").agg(F.count(F.lit(1)).alias("activities"))
    duration = F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")
    return (sessions.join(counts, "session_id", "left")
                    .select("session_id", "user_id", duration.alias("duration_s"), "activity_type",
                            F.coalesce(F.col("activities"), F.lit(0).cast("bigint")).alias("activities")))
