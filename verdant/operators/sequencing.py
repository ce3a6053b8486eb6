"""Positions, previous rows and running sums inside ordered groups, without
putting a whole group into one task.

A window partitioned by the group key sends every row of a group to one
task; one hot group (a third of the rows) would then run alone.  Here each
group is cut into sub-groups by a ``bucket`` column that is monotone in the
order (for example the hour of a timestamp).  Windows run per
``(group, bucket)``; a small summary with one row per ``(group, bucket)``
carries counts, sums and the first and last row of each bucket, and a window
over that summary (one row per bucket, not per row) yields the offsets that
join back on ``(group, bucket)``.  Every shuffle is keyed by ``(group,
bucket)``, so a hot group spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.geo import haversine_km


def join_matching_nulls(rows: DataFrame, summary: DataFrame, cols: list[str]) -> DataFrame:
    """Inner-join ``rows`` to ``summary`` on ``cols`` with null keys matching
    each other, so rows with a null group or bucket keep their summary row."""
    s = summary.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(cols)],
                       *[c for c in summary.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_s{i}")) for i, c in enumerate(cols)]
    return rows.join(s, cond).drop(*[f"_s{i}" for i in range(len(cols))])


def first_in_group(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Add ``_first``: whether the row comes first in its ``key`` group by ``order``.

    The first row is found by a partially aggregated minimum and joined back
    (null keys match), so a hot key is never ranked in a single task.
    Exact copies of the first row are all first.
    """
    first = rows.groupBy(*key).agg(F.min(F.struct(*order)).alias("_min"))
    return (join_matching_nulls(rows, first, key)
            .withColumn("_first", F.struct(*order).eqNullSafe(F.col("_min")))
            .drop("_min"))


def previous_within(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
                    bucket: Column, name: str = "previous") -> DataFrame:
    """Add ``name``: the ``value`` of the row before in the group's order.

    The lag is taken within ``(group, bucket)`` chunks, and a chunk's first row
    takes the last value of the chunk before, from a summary with one row per
    chunk.  ``bucket`` must be non-decreasing along the order.
    """
    g = list(group_cols)
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*g, "_bucket").orderBy(*order_cols)
    inner = d.withColumn("_prev_in", F.lag(value).over(w)).withColumn("_pos", F.row_number().over(w))
    last = F.max(F.struct(*order_cols, F.col(value).alias("_v"))).alias("_last")
    summary = (d.groupBy(*g, "_bucket").agg(last)
                .withColumn("_carry", F.lag("_last").over(_summary_window(g))["_v"])
                .select(*g, "_bucket", "_carry"))
    out = join_matching_nulls(inner, summary, [*g, "_bucket"])
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
    return out.withColumn(name, prev).drop("_bucket", "_prev_in", "_pos", "_carry")


def sum_before(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
               bucket: Column, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group (0 for the first).

    ``order_cols`` must totally order the rows of a group and ``bucket`` must
    be non-decreasing along that order.
    """
    g, zero = list(group_cols), F.lit(0)
    earlier = (Window.unboundedPreceding, -1)
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*g, "_bucket").orderBy(*order_cols).rowsBetween(*earlier)
    inner = d.withColumn("_sum_in", F.coalesce(F.sum(value).over(w), zero))
    summary = (d.groupBy(*g, "_bucket").agg(F.sum(value).alias("_sum"))
                .withColumn("_carry", F.coalesce(F.sum("_sum").over(_summary_window(g).rowsBetween(*earlier)), zero))
                .drop("_sum"))
    out = join_matching_nulls(inner, summary, [*g, "_bucket"])
    return out.withColumn(name, F.col("_carry") + F.col("_sum_in")).drop("_bucket", "_sum_in", "_carry")


def _summary_window(group_cols: list[str]) -> Window:
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    return w.orderBy("_bucket")


def number_within(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                  bucket: Column, starts: DataFrame | None = None, name: str = "n") -> DataFrame:
    """Add ``name``: 1-based dense position of each row within its group.

    ``order_cols`` must totally order the rows of a group and ``bucket`` must
    be non-decreasing along that order.  ``starts`` (group columns plus
    ``_start``) shifts every position of a group, e.g. to continue from a
    stored counter; it meets only the per-bucket summary, never the rows.
    With no group columns the numbering is global and ``starts`` holds one
    row with ``_start`` alone.
    """
    g = list(group_cols) or ["_all"]
    d = df.withColumn("_bucket", bucket)
    if not group_cols:
        d = d.withColumn("_all", F.lit(0))
        if starts is not None:
            starts = starts.withColumn("_all", F.lit(0))
    w = Window.partitionBy(*g, "_bucket").orderBy(*order_cols)
    d = d.withColumn("_pos", F.row_number().over(w))
    summary = (d.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
                 .withColumn("_offset", F.coalesce(
                     F.sum("_cnt").over(_summary_window(g).rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)))
                 .drop("_cnt"))
    if starts is not None:
        summary = (summary.join(starts.select(*g, "_start"), g, "left")
                          .withColumn("_offset", F.col("_offset") + F.coalesce(F.col("_start"), F.lit(0)))
                          .drop("_start"))
    out = join_matching_nulls(d, summary, [*g, "_bucket"])
    pos = F.col("_offset") + F.col("_pos")
    out = out.withColumn(name, pos.cast("bigint")).drop("_bucket", "_pos", "_offset")
    return out.drop("_all") if not group_cols else out


def _drop_copies(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """``rows`` without exact copies, sorted by ``order_cols`` first, so that windows in this order don't sort again."""
    others = [c for c in rows.columns if c not in order_cols]
    copies = Window.partitionBy(*order_cols, *others).orderBy(order_cols[-1])
    return rows.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")


def _inner_path(df: DataFrame, group_cols: list[str], order_cols: list[str],
                bucket: Column, lat: str, lon: str) -> DataFrame:
    g = list(group_cols)
    d = _drop_copies(df.withColumn("_bucket", bucket), [*g, "_bucket", *order_cols])
    w = Window.partitionBy(*g, "_bucket").orderBy(*order_cols)
    prev_lat, prev_lon = F.lag(lat).over(w), F.lag(lon).over(w)
    d = (d.withColumn("_pos", F.row_number().over(w))
          .withColumn("_leg_in", F.coalesce(haversine_km(prev_lat, prev_lon, lat, lon), F.lit(0.0))))
    return d.withColumn("_run_in", F.sum("_leg_in").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def _path_summary(inner: DataFrame, group_cols: list[str], order_key: list[str],
                  lat: str, lon: str) -> DataFrame:
    g = list(group_cols)
    point = F.struct(*[F.col(c) for c in order_key], F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    s = (inner.groupBy(*g, "_bucket")
              .agg(F.count(F.lit(1)).alias("_cnt"), F.sum("_leg_in").alias("_inner_km"),
                   F.min(point).alias("_first"), F.max(point).alias("_last"))
              .select(*g, "_bucket", "_cnt", "_inner_km", "_first.lat", "_first.lon",
                      F.col("_last.lat").alias("_last_lat"), F.col("_last.lon").alias("_last_lon")))
    ws = _summary_window(g)
    s = s.withColumn("_boundary", F.coalesce(
        haversine_km(F.lag("_last_lat").over(ws), F.lag("_last_lon").over(ws), "lat", "lon"), F.lit(0.0)))
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    return (s.withColumn("_offset_cnt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
             .withColumn("_offset_km", F.coalesce(F.sum(F.col("_inner_km") + F.col("_boundary")).over(before),
                                                  F.lit(0.0))))


def ordered_path(df: DataFrame, group_cols: list[str], order_key: list[str], bucket: Column,
                 lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``seq``, ``leg_km`` and ``running_km`` along each group's ordered points.

    ``leg_km`` is the great-circle distance from the group's previous point
    (0 for the first), ``running_km`` the sum of legs up to and including the
    row.  Exact copies of a row are dropped; ``order_key`` columns must totally
    order a group's other rows, and group columns hold no nulls.

    A group's first bucket (the null one, if there is any) has nothing before it,
    so only later buckets take sums from the summary.  Their rows are matched by
    plain equality and stay in the partitions that ordered them.
    """
    g = list(group_cols)
    inner = _inner_path(df, g, order_key, bucket, lat, lon)
    later = (_path_summary(inner, g, order_key, lat, lon).filter("_offset_cnt > 0")
             .select(*g, "_bucket", "_boundary", "_offset_cnt", "_offset_km"))
    carried = {c: F.coalesce(c, F.lit(0)) for c in ("_boundary", "_offset_cnt", "_offset_km")}
    out = inner.join(later, [*g, "_bucket"], "left").withColumns(carried)
    first = F.col("_pos") == 1
    return (out.withColumn("seq", (F.col("_offset_cnt") + F.col("_pos")).cast("int"))
               .withColumn("leg_km", F.when(first, F.col("_boundary")).otherwise(F.col("_leg_in")))
               .withColumn("running_km", F.col("_offset_km") + F.col("_boundary") + F.col("_run_in"))
               .drop("_bucket", "_pos", "_leg_in", "_run_in", "_boundary", "_offset_cnt", "_offset_km"))


def path_length(df: DataFrame, group_cols: list[str], order_key: list[str], bucket: Column,
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Per group: number of points and total length of the ordered path in km; exact copies count once.

    A group's last bucket, with all that came before it, holds the totals.
    """
    g = list(group_cols)
    inner = _inner_path(df, g, order_key, bucket, lat, lon)
    summary = _path_summary(inner, g, order_key, lat, lon)
    is_last = F.lead("_cnt").over(_summary_window(g)).isNull()
    return (summary.withColumn("_is_last", is_last).filter("_is_last")
                   .select(*g, (F.col("_offset_cnt") + F.col("_cnt")).alias("points"),
                           (F.col("_offset_km") + F.col("_boundary") + F.col("_inner_km")).alias("km")))
