"""Table writes as set operations: every change produces a new snapshot.

Parquet tables are immutable, so an insert, update or delete is a join that
yields the next version of the table.  Numbering that a database would take
from a sequence or a locked counter row is computed in bulk with
``verdant.operators.sequencing.number_within``, which never orders a whole
table (or a whole hot day) in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import ts_lit
from verdant.operators.sequencing import number_within
from verdant.sources.storage import write_snapshot

NOW = object()
"""Marker for a default filled with the load time (``as_of``)."""


def apply_defaults(rows: DataFrame, defaults: dict, as_of, columns: list[str] | None = None) -> DataFrame:
    """Fill columns the batch omits with their declared defaults.

    Only absent columns are filled; a column present in the batch keeps its
    values, explicit nulls included.  A default is a plain value, a Column,
    or ``NOW`` for the load time.
    """
    out = rows
    for name, value in defaults.items():
        if name in rows.columns:
            continue
        if value is NOW:
            expr = ts_lit(as_of)
        elif isinstance(value, Column):
            expr = value
        else:
            expr = F.lit(value)
        out = out.withColumn(name, expr)
    return out.select(*(columns or out.columns))


def assign_ids(rows: DataFrame, existing: DataFrame, id_col: str, order_cols: list[str],
               bucket: Column, name: str = "new_id") -> DataFrame:
    """Give new rows dense ids above the current maximum, in ``order_cols`` order.

    Each row gets its own id, repeated rows included.  The current maximum is
    a one-row aggregate that meets only the per-bucket summary.
    """
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_start"))
    return number_within(rows, [], order_cols, bucket, starts=start, name=name)


def format_code(prefix: str, number: Column, width: int, day: Column | None = None) -> Column:
    """``PREFIX-000001`` or ``PREFIX-YYYYMMDD-0001``; wide numbers keep every digit."""
    digits = number.cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    if day is None:
        return F.concat(F.lit(prefix + "-"), padded)
    return F.concat(F.lit(prefix + "-"), F.date_format(day, "yyyyMMdd"), F.lit("-"), padded)


def public_codes(rows: DataFrame, prefix: str, ts_col: str, order_cols: list[str],
                 counters: DataFrame | None = None, width: int = 4, dated: bool = True,
                 bucket_unit: str = "minute") -> DataFrame:
    """Number rows with public codes, continuing from stored counters.

    Dated codes restart their counter every day of ``ts_col``; ``counters``
    holds ``prefix, day, counter`` of numbers already used (rows of other
    prefixes are ignored; a missing day starts at 0).  Adds ``code``.
    """
    bucket = F.date_trunc(bucket_unit, ts_col)
    starts = None
    if counters is not None:
        starts = (counters.filter(F.col("prefix") == prefix)
                          .select(*(["day"] if dated else []), F.col("counter").alias("_start")))
    if dated:
        d = rows.withColumn("_day", F.to_date(ts_col))
        if starts is not None:
            starts = starts.withColumnRenamed("day", "_day")
        n = number_within(d, ["_day"], order_cols, bucket, starts=starts, name="_n")
        return n.withColumn("code", format_code(prefix, F.col("_n"), width, F.col("_day"))).drop("_n", "_day")
    n = number_within(rows, [], order_cols, bucket, starts=starts, name="_n")
    return n.withColumn("code", format_code(prefix, F.col("_n"), width)).drop("_n")


@dataclass(frozen=True)
class CodeColumn:
    rows: DataFrame
    column: str
    prefix: str
    dated: bool


def counter_resync(codes: list[CodeColumn]) -> DataFrame:
    """Rebuild code counters from existing codes: ``prefix, day, counter``.

    Undated prefixes give one row with a null day and the largest number in
    use; dated prefixes give one row per day present.  Codes that do not match
    their pattern, or name an impossible day, are ignored; a prefix without a valid code gives 0.
    """
    parts = []
    for spec in codes:
        c = F.col(spec.column)
        if spec.dated:
            pattern = f"^{spec.prefix}-([0-9]{{8}})-([0-9]+)$"
            day = F.try_to_date(F.regexp_extract(c, pattern, 1), "yyyyMMdd")
            number = F.regexp_extract(c, pattern, 2)
        else:
            pattern = f"^{spec.prefix}-([0-9]+)$"
            day = F.lit(None).cast("date")
            number = F.regexp_extract(c, pattern, 1)
        parts.append(spec.rows.filter(c.rlike(pattern))
                     .select(F.lit(spec.prefix).alias("prefix"), day.alias("day"),
                             number.try_cast("decimal(38,0)").alias("n"))
                     .filter(F.col("n").isNotNull() & (~F.lit(spec.dated) | F.col("day").isNotNull())))
    found = (reduce(DataFrame.unionByName, parts)
             .groupBy("prefix", "day").agg(F.max("n").cast("bigint").alias("counter")))
    spark = codes[0].rows.sparkSession
    prefixes = spark.createDataFrame([(s.prefix,) for s in codes], "prefix string")
    missing = (prefixes.join(found.select("prefix"), "prefix", "left_anti")
                       .select("prefix", F.lit(None).cast("date").alias("day"),
                               F.lit(0).cast("bigint").alias("counter")))
    return found.unionByName(missing)


def upsert_accumulate(target: DataFrame, deltas: DataFrame, key: str, as_of) -> DataFrame:
    """Add per-key deltas to a counter table ``(key, value, updated_at)``.

    New keys are inserted; existing keys are summed and stamped ``as_of``;
    keys without deltas keep their value and stamp.  Deltas are summed per key
    before the join (partial aggregation absorbs hot keys).
    """
    summed = deltas.groupBy(key).agg(F.sum("delta").cast("bigint").alias("_delta"))
    j = target.join(summed, key, "full_outer")
    touched = F.col("_delta").isNotNull()
    return j.select(key,
                    (F.coalesce(F.col("value").cast("bigint"), F.lit(0).cast("bigint"))
                     + F.coalesce(F.col("_delta"), F.lit(0).cast("bigint"))).alias("value"),
                    F.when(touched, ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


def insert_if_absent(target: DataFrame, batch: DataFrame, key: list[str], order_cols: list[str]) -> DataFrame:
    """Target rows unchanged plus, per key absent from the target, the first batch row.

    "First" is the smallest ``order_cols``; it is picked with a min over a
    struct, so repeated keys in a batch combine partially.
    """
    fresh = batch.join(target.select(*key).distinct(), key, "left_anti")
    others = [c for c in batch.columns if c not in key and c not in order_cols]
    first = (fresh.groupBy(*key)
                  .agg(F.min(F.struct(*order_cols, *others)).alias("_r"))
                  .select(*key, *[F.col(f"_r.{c}").alias(c) for c in order_cols + others]))
    return target.unionByName(first.select(*target.columns))


def keyed_update(target: DataFrame, patches: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` on rows matched by ``key``; a patch may set null.

    A matched row takes the patch value even when it is null, which a
    ``coalesce`` would get wrong.
    """
    p = patches.select(key, *[F.col(c).alias(f"_p_{c}") for c in columns], F.lit(True).alias("_hit"))
    j = target.join(p, key, "left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in columns
                      else F.col(c) for c in target.columns])


def soft_delete(rows: DataFrame, keys: DataFrame, key: str, as_of) -> DataFrame:
    """Stamp ``deleted_at = as_of`` on chosen live rows; deleted rows keep their stamp."""
    k = keys.select(key).distinct().withColumn("_chosen", F.lit(True))
    j = rows.join(k, key, "left")
    stamp = F.when(F.col("_chosen").isNotNull() & F.col("deleted_at").isNull(), ts_lit(as_of)) \
             .otherwise(F.col("deleted_at"))
    return j.select(*[stamp.alias(c) if c == "deleted_at" else F.col(c) for c in rows.columns])


def live(rows: DataFrame) -> DataFrame:
    """Rows not soft-deleted."""
    return rows.filter(F.col("deleted_at").isNull())


def resolve_keys(rows: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """Replace a natural code by the dimension's surrogate id; unmatched rows drop."""
    dim = dimension.select(F.col(natural_key), F.col(surrogate_key))
    return rows.join(dim, natural_key, "inner").drop(natural_key)


def freeze_attributes(old_rows: DataFrame, new_rows: DataFrame, dimension: DataFrame, key: str,
                      ref: str, dim_key: str, dim_value: str, stored: str, out: str) -> DataFrame:
    """Copy a dimension value onto new rows only; old rows keep the stored one.

    The result is meant to be written once: reading it back later, after the
    dimension changed, still shows the values as they were frozen.
    """
    dim = dimension.select(F.col(dim_key).alias(ref), F.col(dim_value).alias(out))
    fresh = new_rows.select(key, ref).join(dim, ref, "left").select(key, out)
    kept = old_rows.select(key, F.col(stored).alias(out))
    return kept.unionByName(fresh)


@dataclass(frozen=True)
class Edge:
    """A declared reference ``child.column -> parent.parent_key`` and its delete action."""
    child: str
    column: str
    parent: str
    parent_key: str
    action: str  # "cascade", "set_null" or "restrict"


def _referring(tables: dict[str, DataFrame], keys: dict[str, str], doomed: DataFrame, edge: Edge) -> DataFrame:
    """Rows of the edge's child table that name one of the ``doomed`` rows."""
    parents = doomed.filter(F.col("table_name") == edge.parent).select(F.col("row_key").alias("_ref"), "root_key")
    return (tables[edge.child].select(F.col(keys[edge.child]).cast("string").alias("row_key"),
                                      F.col(edge.column).cast("string").alias("_ref"))
            .join(parents, "_ref").select(F.lit(edge.child).alias("table_name"), "row_key", "root_key"))


def cascade_delete(tables: dict[str, DataFrame], keys: dict[str, str], root: str,
                   root_keys: DataFrame, edges: list[Edge]) -> DataFrame:
    """Propagate a delete of ``root_keys`` from table ``root`` along ``edges``.

    Cascading children are deleted with their parent, set-null children lose
    the reference, and a restricting child blocks the delete of the root row
    it descends from (and of everything that delete would cascade to).

    References are followed one step at a time, each step only from rows not
    reached before, until there are none.  Tables may refer to themselves or to
    each other in a circle; there are as many steps as the longest chain of rows has.

    Returns ``table_name, row_key, root_key, action`` with action ``delete``,
    ``set_null:COLUMN`` or ``blocked``.
    """
    same = ["table_name", "row_key", "root_key"]
    cascading = [e for e in edges if e.action == "cascade"]
    root_key = F.col(keys[root])
    fresh = root_keys.select(F.lit(root).alias("table_name"), root_key.cast("string").alias("row_key"),
                             root_key.alias("root_key")).distinct()
    doomed, reached = fresh, {root}
    while steps := [e for e in cascading if e.parent in reached]:
        found = reduce(DataFrame.unionByName, [_referring(tables, keys, fresh, e) for e in steps]).distinct()
        fresh = write_snapshot(found.join(doomed, same, "left_anti"), "rows_to_delete", area="work")
        reached = {e.child for e in steps}
        doomed = doomed.unionByName(fresh)
        if fresh.isEmpty():
            break
    blocked = [_referring(tables, keys, doomed, e).select("root_key") for e in edges if e.action == "restrict"]
    blocked = reduce(DataFrame.unionByName, blocked).distinct() if blocked else doomed.select("root_key").limit(0)
    actions = [doomed.withColumn("action", F.lit("delete"))]
    actions += [_referring(tables, keys, doomed, e).withColumn("action", F.lit(f"set_null:{e.column}"))
                for e in edges if e.action == "set_null"]
    going = reduce(DataFrame.unionByName, actions).join(blocked, "root_key", "left_anti")
    held = blocked.select(F.lit(root).alias("table_name"), F.col("root_key").cast("string").alias("row_key"),
                          "root_key", F.lit("blocked").alias("action"))
    return going.select(*same, "action").unionByName(held).distinct()


def apply_deletes(table: DataFrame, table_name: str, key: str, plan: DataFrame) -> DataFrame:
    """The next version of ``table`` after a ``cascade_delete`` plan."""
    gone = (plan.filter((F.col("table_name") == table_name) & (F.col("action") == "delete"))
                .select(F.col("row_key").alias("_k")).distinct())
    return table.join(gone, F.col(key).cast("string") == F.col("_k"), "left_anti")
