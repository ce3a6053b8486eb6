"""Buyers' answers to quotations, read from the log of quotation changes.

A quotation may be sent, recalled and sent again, and log rows arrive late, so
the log is always read in the order of ``(changed_at, log_id)``.  The first and
last rows of a kind are found with partially aggregated minima and maxima; no
quotation's log is ever ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import clean_status, month_start
from verdant.operators.sequencing import number_within

SENT, ACCEPTED, REJECTED = "CUSTOMER_SENT", "CUSTOMER_ACCEPTED", "CUSTOMER_REJECTED"
VALIDITY = "INTERVAL 15 DAYS"
"""How long a quotation stays valid after it was sent, unless it names a day itself."""


def status_changes(logs: DataFrame) -> DataFrame:
    """Log rows that set a status: ``quotation_id, log_id, changed_at, status`` as logged."""
    return (logs.select("quotation_id", "log_id", "changed_at",
                        F.get_json_object("new_data", "$.status").alias("status"))
                .filter(F.col("status").isNotNull()))


def _moments(logs: DataFrame, *statuses: str) -> DataFrame:
    """``quotation_id, at`` of the rows that set one of ``statuses`` (trimmed, any case)."""
    return (status_changes(logs).filter(clean_status("status").isin(*statuses))
            .select("quotation_id", F.struct("changed_at", "log_id").alias("at")))


def _last_sending(logs: DataFrame, answers: DataFrame) -> DataFrame:
    """``answers`` (``quotation_id, answer``) with ``sent``, the last sending before the answer."""
    return (answers.join(_moments(logs, SENT), "quotation_id", "left")
                   .groupBy("quotation_id")
                   .agg(F.first("answer").alias("answer"),
                        F.max(F.when(F.col("at") < F.col("answer"), F.col("at"))).alias("sent")))


def late_acceptances(quotations: DataFrame, logs: DataFrame) -> DataFrame:
    """Quotations first accepted after their validity had passed.

    The deadline is ``valid_until``, else 15 days after the last sending before
    the acceptance; a quotation with neither has none.  Accepting at the very
    deadline is in time.  Deleted and converted quotations are judged too.
    """
    accepted = _moments(logs, ACCEPTED).groupBy("quotation_id").agg(F.min("at").alias("answer"))
    deadline = F.coalesce(F.col("valid_until"), F.col("sent.changed_at") + F.expr(VALIDITY))
    return (_last_sending(logs, accepted)
            .join(quotations.select("quotation_id", "valid_until"), "quotation_id")
            .select("quotation_id", F.col("answer.changed_at").alias("accepted_at"), deadline.alias("deadline"))
            .filter(F.col("deadline") < F.col("accepted_at")))


def quotation_response_time(quotations: DataFrame, logs: DataFrame) -> DataFrame:
    """Median and 90th percentile of the hours buyers take to answer, per nursery and month of sending.

    Counts live ``CUSTOMER`` quotations with a nursery.  The answer is the first
    acceptance or rejection after any sending, timed from the last sending
    before it.  Percentiles are exact and interpolate between neighbours: the
    answers are numbered in order of their hours, hour by hour, and only the
    two around each percentile weigh in.
    """
    first_sent = _moments(logs, SENT).groupBy("quotation_id").agg(F.min("at").alias("_first"))
    answers = (_moments(logs, ACCEPTED, REJECTED).join(first_sent, "quotation_id")
               .filter(F.col("at") > F.col("_first"))
               .groupBy("quotation_id").agg(F.min("at").alias("answer")))
    live = (quotations.filter((F.col("quotation_type") == "CUSTOMER") & F.col("deleted_at").isNull()
                              & F.col("nursery_id").isNotNull())
                      .select("quotation_id", "nursery_id"))
    sent_at, answered_at = F.col("sent.changed_at"), F.col("answer.changed_at")
    key = ["nursery_id", "month"]
    waits = (_last_sending(logs, answers).join(live, "quotation_id")
             .select("quotation_id", "nursery_id", month_start(sent_at).alias("month"),
                     (F.timestamp_diff("MICROSECOND", sent_at, answered_at) / 3_600_000_000).alias("hours")))
    placed = number_within(waits, key, ["hours", "quotation_id"], F.floor("hours"), name="_n")
    counts = waits.groupBy(*key).agg(F.count(F.lit(1)).alias("answers"))

    def percentile(p: float):
        distance = F.abs(F.col("_n") - 1 - p * (F.col("answers") - 1))
        return F.sum(F.col("hours") * F.greatest(1 - distance, F.lit(0.0)))

    return (placed.join(counts, key).groupBy(*key, "answers")
                  .agg(percentile(0.5).alias("median_hours"), percentile(0.9).alias("p90_hours")))
