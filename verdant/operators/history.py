"""Audit history: values as of a time, a merged timeline, document versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.sequencing import join_matching_nulls, number_within


RECORD = ["entity", "entity_id"]


def _as_of(changes: DataFrame, asks: DataFrame, key: list[str]) -> DataFrame:
    """``asks`` with ``found``, the ``put`` of the latest change of the same
    ``key`` at or before ``t``; those before every change are left out.

    ``changes``: ``key, t, seq, put`` (a struct, never null itself); ``asks``:
    ``key, t`` and any other columns.  Both are merged into one timeline, cut
    into hours so that a very long one is spread over many tasks.  Questions that
    precede every change of their hour take the last change of the hours
    before, from a summary with one row per hour.
    """
    changed = F.col("_asked").isNull()
    line = (changes.unionByName(asks.withColumn("_asked", F.lit(1)), allowMissingColumns=True)
                   .withColumn("_hour", F.date_trunc("hour", "t")))
    so_far = (Window.partitionBy(*key, "_hour").orderBy("t", F.col("_asked").asc_nulls_first(), "seq")
                    .rowsBetween(Window.unboundedPreceding, 0))
    met = line.withColumn("_within", F.last(F.when(changed, F.col("put")), ignorenulls=True).over(so_far))
    hours = line.groupBy(*key, "_hour").agg(F.max(F.when(changed, F.struct("t", "seq", "put"))).alias("_last"))
    before = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(*key, "_hour", F.last("_last", ignorenulls=True).over(before)["put"].alias("_earlier"))
    return (met.filter(~changed).join(earlier, [*key, "_hour"], "left")
               .withColumn("found", F.coalesce("_within", "_earlier")).filter(F.col("found").isNotNull())
               .select(*asks.columns, "found"))


def audit_as_of(probes: DataFrame, changes: DataFrame) -> DataFrame:
    """A record's field values at a given time, rebuilt from logs of changed fields.

    ``changes``: ``entity, entity_id, changed_at, changes`` where ``changes``
    is JSON of only the fields that changed (``{"field": value}``);
    ``probes``: ``probe_id, entity, entity_id, at``.  Each field takes the
    value of its latest change at or before ``at``; fields never changed by
    then are absent.  An optional ``log_id`` column orders changes logged at
    the same instant (the higher id is the later change).  A change without a
    time counts as the first, and is all that a probe without a time sees.

    Each probe first finds the moment of its record's latest change.  The
    fields are then rebuilt once for every such moment, however many probes
    share it, so a record with many fields doesn't multiply its probes.
    """
    def known(time: str) -> Column:
        return F.coalesce(time, F.lit("0001-01-01").cast(changes.schema["changed_at"].dataType))

    seq = F.col("log_id") if "log_id" in changes.columns else F.lit(None).cast("bigint")
    logs = changes.select(*RECORD, known("changed_at").alias("t"), seq.alias("seq"), "changes")
    fields = (logs.select(*RECORD, "t", "seq", F.explode(F.from_json("changes", "map<string,string>")).alias("field", "value"))
                  .select(*RECORD, "field", "t", "seq", F.struct("value").alias("put")))
    asked = (_as_of(logs.select(*RECORD, "t", "seq", F.struct("t").alias("put")),
                    probes.select("probe_id", *RECORD, known("at").alias("t")), RECORD)
             .select("probe_id", *RECORD, F.col("found.t").alias("t")))
    moments = asked.select(*RECORD, "t").distinct().join(fields.select(*RECORD, "field").distinct(), RECORD)
    states = (_as_of(fields, moments, [*RECORD, "field"]).groupBy(*RECORD, "t")
              .agg(F.map_from_entries(F.collect_list(F.struct("field", "found.value"))).alias("state")))
    return asked.join(states, [*RECORD, "t"]).select("probe_id", *RECORD, F.explode("state").alias("field", "value"))


def audit_timeline(audit_logs: DataFrame, security_logs: DataFrame, user_id=None, nursery_id=None,
                   module: str | None = None, entity: str | None = None, entity_id=None,
                   request_id: str | None = None) -> DataFrame:
    """One newest-first history from the audit log and the security log.

    ``audit_logs``: ``log_id, user_id, nursery_id, module, action, at``
    (timestamp), optionally ``entity, entity_id, request_id``;
    ``security_logs``: ``log_id, user_id, event, at_epoch_ms`` (epoch
    milliseconds), optionally ``request_id``.  Both are brought to one
    timestamp and source tag; optional filters narrow by user, nursery,
    module, entity (type and id) or request.
    """
    def optional(df: DataFrame, name: str, dtype: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name)

    a = audit_logs.select(F.lit("audit").alias("source"), "log_id", "user_id", "nursery_id", "module",
                          F.col("action").alias("event"), F.col("at").cast("timestamp").alias("at"),
                          optional(audit_logs, "entity", "string"), optional(audit_logs, "entity_id", "bigint"),
                          optional(audit_logs, "request_id", "string"))
    s = security_logs.select(F.lit("security").alias("source"), "log_id", "user_id",
                             F.lit(None).cast(a.schema["nursery_id"].dataType).alias("nursery_id"),
                             F.lit("security").alias("module"), "event",
                             F.timestamp_millis("at_epoch_ms").alias("at"),
                             F.lit(None).cast("string").alias("entity"),
                             F.lit(None).cast(a.schema["entity_id"].dataType).alias("entity_id"),
                             optional(security_logs, "request_id", "string"))
    t = a.unionByName(s)
    for column, wanted in (("user_id", user_id), ("nursery_id", nursery_id), ("module", module),
                           ("entity", entity), ("entity_id", entity_id), ("request_id", request_id)):
        if wanted is not None:
            t = t.filter(F.col(column) == F.lit(wanted))
    return t.orderBy(F.col("at").desc(), "source", F.col("log_id").desc())


def document_versions(documents: DataFrame) -> DataFrame:
    """Number each owner's documents from 1 by creation and mark only the newest current.

    ``documents``: ``document_id, owner_type, owner_id, created_at``.
    Versions are counted per hour of creation and offset by the hours
    before, and the newest is found from a per-owner count, so an owner with
    very many documents is numbered by many tasks.
    """
    owner = ["owner_type", "owner_id"]
    d = number_within(documents, owner, ["created_at", "document_id"], F.date_trunc("hour", "created_at"),
                      name="version")
    counts = documents.groupBy(*owner).agg(F.count(F.lit(1)).alias("_n"))
    return (join_matching_nulls(d, counts, owner)
            .select("document_id", "owner_type", "owner_id", "version",
                    (F.col("version") == F.col("_n")).alias("is_current")))
