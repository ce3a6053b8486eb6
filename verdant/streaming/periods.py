"""History of quotation statuses, kept from the stream of their changes.

Changes arrive late, so a stored period may have to be split or moved.  Each
micro-batch stores its changes and then rewrites the history of the quotations
it touched, from all their changes so far.  Both tables are cut into spans of
quotation ids.  Ids grow with time, so a batch reads the few spans that
recent and late changes fall in, not all changes ever stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.answers import status_changes
from verdant.operators.sequencing import number_within, previous_within
from verdant.streaming.common import batch_writer, run_available, stream_home, stream_table

SPAN = 1_000_000
CHANGES = "quotation_id bigint, log_id bigint, changed_at timestamp_ntz, status string, span bigint, batch_id bigint"
PERIODS = ("quotation_id bigint, seq int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
           "span bigint, batch_id bigint")


def status_periods(changes: DataFrame) -> DataFrame:
    """Periods of equal status per quotation, in the order of ``(changed_at, log_id)``.

    ``changes``: ``quotation_id, log_id, changed_at, status``.  A change to the
    status that already holds begins no period; the last period is open.
    """
    key, order, day = ["quotation_id"], ["changed_at", "log_id"], F.to_date("changed_at")
    begins = (previous_within(changes, key, order, "status", day, name="_before")
              .filter(~F.col("status").eqNullSafe(F.col("_before"))).drop("_before"))
    periods = number_within(begins, key, order, day, name="seq")
    ends = periods.select("quotation_id", (F.col("seq") - 1).alias("seq"), F.col("changed_at").alias("valid_to"))
    return (periods.join(ends, ["quotation_id", "seq"], "left")
                   .select("quotation_id", F.col("seq").cast("int").alias("seq"), "status",
                           F.col("changed_at").alias("valid_from"), "valid_to"))


def with_span(df: DataFrame) -> DataFrame:
    return df.withColumn("span", F.floor(F.col("quotation_id") / SPAN))


def current_periods(batches: DataFrame) -> DataFrame:
    """Of every quotation, the periods that the latest batch touching it wrote."""
    latest = batches.groupBy("quotation_id").agg(F.max("batch_id").alias("batch_id"))
    return (batches.join(latest, ["quotation_id", "batch_id"])
                   .select("quotation_id", "seq", "status", "valid_from", "valid_to"))


def quotation_history(spark: SparkSession, root: str, home: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the history table up to date with all available changes and return it.

    ``quotation_id, seq, status, valid_from, valid_to``.  A replayed batch
    rewrites its own rows, and a rerun reads only files that arrived since.
    """
    home = home or stream_home(spark, "quotation_history", root)
    changes, periods = f"{home}/changes", f"{home}/periods"

    def correct(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch_writer(changes, ["span"])(with_span(status_changes(batch)), batch_id)
        stored = session.read.schema(CHANGES).parquet(changes).filter(F.col("batch_id") <= batch_id)
        fresh = stored.filter(F.col("batch_id") == batch_id)
        spans = [row.span for row in fresh.select("span").distinct().collect()]
        touched = (stored.filter(F.col("span").isin(spans))
                         .join(fresh.select("quotation_id").distinct(), "quotation_id", "left_semi")
                         .select("quotation_id", "log_id", "changed_at", "status").distinct())
        batch_writer(periods, ["span"])(with_span(status_periods(touched)), batch_id)

    run_available(stream_table(spark, root, "quotation_logs", max_files_per_trigger)
                  .writeStream.foreachBatch(correct)
                  .option("checkpointLocation", f"{home}/checkpoint")
                  .trigger(availableNow=True)
                  .start())
    return current_periods(spark.read.schema(PERIODS).parquet(periods))
