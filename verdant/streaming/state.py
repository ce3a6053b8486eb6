"""Live state kept by streams: view counters, driver positions, notifications
and deadline timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.geo import valid_coordinates
from verdant.streaming.common import batch_writer, run_available, stream_home, stream_table
from verdant.streaming.compaction import current_rows


def running_view_counts(views: DataFrame) -> DataFrame:
    """Running view count per ad: each nursery once, each anonymous view once.

    Deduplication on ``(ad, anonymous, key)`` keeps one state entry per
    counted viewer, and the count per ad is an update-mode aggregation.
    """
    anon = F.col("nursery_id").isNull()
    keyed = views.select("ad_id", anon.alias("anonymous"),
                         F.when(anon, F.col("view_id")).otherwise(F.col("nursery_id")).alias("key"))
    return (keyed.dropDuplicates(["ad_id", "anonymous", "key"])
                 .groupBy("ad_id").agg(F.count(F.lit(1)).alias("views")))


def stream_ad_counters(spark: SparkSession, root: str, home: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the per-ad view counters; returns the current counts.

    Each micro-batch writes the counts it changed under its batch id; the
    current count of an ad is the one of its latest batch, and a replayed
    batch rewrites the same rows.
    """
    home = home or stream_home(spark, "ad_counters", root)
    q = (running_view_counts(stream_table(spark, root, "market_ad_views", max_files_per_trigger))
         .writeStream.outputMode("update")
         .foreachBatch(batch_writer(f"{home}/counts"))
         .option("checkpointLocation", f"{home}/checkpoint")
         .trigger(availableNow=True)
         .start())
    run_available(q)
    stored = current_rows(spark, f"{home}/counts", "ad_id bigint, views bigint", current_counts)
    return current_counts(stored).drop("batch_id")


def current_counts(batches: DataFrame) -> DataFrame:
    return batches.groupBy("ad_id").agg(F.max_by("views", "batch_id").alias("views"), F.max("batch_id").alias("batch_id"))


def live_positions(pings: DataFrame) -> DataFrame:
    """Newest valid position per driver; an older ping never replaces a newer one."""
    newest = F.max(F.struct("recorded_at", "location_id", "latitude", "longitude"))
    return (pings.filter(valid_coordinates("latitude", "longitude"))
                 .groupBy("driver_id").agg(newest.alias("p")))


def stream_live_location(spark: SparkSession, root: str, home: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current position table; returns one row per driver."""
    home = home or stream_home(spark, "live_location", root)
    q = (live_positions(stream_table(spark, root, "driver_pings", max_files_per_trigger))
         .writeStream.outputMode("update")
         .foreachBatch(batch_writer(f"{home}/positions"))
         .option("checkpointLocation", f"{home}/checkpoint")
         .trigger(availableNow=True)
         .start())
    run_available(q)
    stored = current_rows(spark, f"{home}/positions", POSITIONS, current_positions)
    return current_positions(stored).select("driver_id", "p.location_id", "p.latitude", "p.longitude", "p.recorded_at")


POSITIONS = ("driver_id bigint, p struct<recorded_at: timestamp_ntz, location_id: bigint, latitude: decimal(10,7), "
             "longitude: decimal(10,7)>")


def current_positions(batches: DataFrame) -> DataFrame:
    return batches.groupBy("driver_id").agg(F.max("p").alias("p"), F.max("batch_id").alias("batch_id"))


NOTIFICATION_KEY = ("quotation_id", "event", "recipient_user_id")


def stream_notifications(events: DataFrame, home: str) -> DataFrame:
    """Route a stream of notification events, each delivered once.

    ``events`` is a streaming DataFrame of ``quotation_id, event,
    recipient_user_id`` that may repeat deliveries; repeats are dropped by
    key and the rest appended to the notifications table, which is returned.
    """
    spark = events.sparkSession
    q = (events.select(*NOTIFICATION_KEY).dropDuplicates(list(NOTIFICATION_KEY))
               .writeStream.format("parquet")
               .option("path", f"{home}/notifications")
               .option("checkpointLocation", f"{home}/checkpoint")
               .outputMode("append")
               .trigger(availableNow=True)
               .start())
    run_available(q)
    return spark.read.schema("quotation_id bigint, event string, recipient_user_id bigint") \
                .parquet(f"{home}/notifications")


# ---- deadline timers ---------------------------------------------------------

DEADLINE_OUT = "entity_id long, due_at timestamp, fired_at timestamp"


def deadline_timers(deadlines: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Fire once per entity when event time passes its deadline.

    ``deadlines`` is a stream of ``entity_id, seq, ts, due_at`` (timestamps
    with time zone); a later event moves the deadline, a null ``due_at``
    cancels it.  An event opens a session that lasts until its deadline, and
    what happens to the entity before then joins that session.  Once the
    watermark (latest ``ts`` minus ``lateness``) passes the session's end, its
    events are gone through in order: a deadline fires unless another event
    came before it.  ``fired_at`` is the session's end, which is later than
    ``due_at`` where a deadline was brought forward.  Repeated deliveries, and
    events that arrive behind the watermark, change nothing.  The state holds
    the events of sessions that are still open.
    """
    once = deadlines.withWatermark("ts", lateness).dropDuplicates(["entity_id", "seq", "ts"])
    ahead = F.unix_micros("due_at") - F.unix_micros("ts")
    lasting = F.greatest(F.coalesce(ahead, F.lit(1)), F.lit(1))  # a session takes a microsecond at least
    session = F.session_window("ts", F.make_interval(secs=(lasting / 1_000_000).cast("decimal(18,6)")))
    events = F.array_sort("events")
    passed = F.filter(events, lambda e, i: e["due_at"].isNotNull()
                      & F.coalesce(e["due_at"] <= F.get(events, i + 1)["ts"], F.lit(True)))
    return (once.groupBy("entity_id", session.alias("open"))
                .agg(F.collect_list(F.struct("ts", "seq", "due_at")).alias("events"))
                .select("entity_id", F.col("open.end").alias("fired_at"), F.explode(passed).alias("event"))
                .select("entity_id", "event.due_at", "fired_at"))


def run_deadline_timers(deadlines: DataFrame, home: str, lateness: str = "1 hour") -> DataFrame:
    spark: SparkSession = deadlines.sparkSession
    q = (deadline_timers(deadlines, lateness).writeStream.format("parquet")
         .option("path", f"{home}/fired")
         .option("checkpointLocation", f"{home}/checkpoint")
         .outputMode("append")
         .trigger(availableNow=True)
         .start())
    run_available(q)
    return spark.read.schema(DEADLINE_OUT).parquet(f"{home}/fired")
