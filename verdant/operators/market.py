"""Ad market: counters from the views log, expiry, daily views and reach.

The views log is by far the largest table and one ad can hold a large share
of it.  Distinct counts are therefore computed in two aggregation steps: first
over ``(ad, viewer-or-view)`` keys, which spreads a hot ad over many shuffle
partitions, then per ad over already-deduplicated keys.  No task ever holds all
of a hot ad's raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.core import ts_lit
from verdant.operators.sequencing import number_within

AD_LIFETIME = "INTERVAL 30 DAYS"


def distinct_viewer_keys(views: DataFrame) -> DataFrame:
    """``(ad_id, anonymous, key)``: a viewing nursery, or a view id when anonymous.

    Each nursery counts once per ad and each anonymous view once; repeated
    deliveries of a view collapse onto the same key.
    """
    anon = F.col("nursery_id").isNull()
    return (views.select("ad_id", anon.alias("anonymous"),
                         F.when(anon, F.col("view_id")).otherwise(F.col("nursery_id")).alias("key"))
                 .distinct())


def view_counts(views: DataFrame) -> DataFrame:
    """``(ad_id, views)`` for every ad with at least one view."""
    return (distinct_viewer_keys(views).groupBy("ad_id")
            .agg(F.count(F.lit(1)).alias("views")))


def ad_counters(ads: DataFrame, views: DataFrame) -> DataFrame:
    """View count per ad in ``ads``; 0 without views; views of unknown ads ignored."""
    counts = view_counts(views)
    return (ads.select("ad_id").join(counts, "ad_id", "left")
               .select("ad_id", F.coalesce(F.col("views"), F.lit(0).cast("bigint")).alias("views")))


def ad_stats_refresh(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Recomputed view counter against the stored one for every ad."""
    counts = view_counts(views)
    j = ads.select("ad_id", "view_count").join(counts, "ad_id", "left")
    fresh = F.coalesce(F.col("views"), F.lit(0).cast("bigint"))
    return j.select("ad_id", fresh.alias("view_count"),
                    F.col("view_count").alias("stored_view_count"),
                    (fresh != F.col("view_count").cast("bigint")).alias("changed"))


def refreshed_ads(ads: DataFrame, refresh: DataFrame) -> DataFrame:
    """The ads table with refreshed ``view_count`` values."""
    r = refresh.select("ad_id", F.col("view_count").alias("_fresh"))
    j = ads.join(r, "ad_id", "left")
    return j.select(*[F.coalesce(F.col("_fresh").cast("int"), F.col(c)).alias(c) if c == "view_count"
                      else F.col(c) for c in ads.columns])


def effective_ad_status(as_of):
    """``EXPIRED`` for ads exactly ``PUBLISHED`` more than 30 days before ``as_of``."""
    s = F.col("status")
    expired = (s == "PUBLISHED") & ((F.col("published_at") + F.expr(AD_LIFETIME)) < ts_lit(as_of))
    return F.when(F.coalesce(expired, F.lit(False)), F.lit("EXPIRED")).otherwise(s)


def ad_expiry(ads: DataFrame, as_of) -> DataFrame:
    return ads.select("ad_id", "status", effective_ad_status(as_of).alias("effective_status"))


def daily_ad_views(views: DataFrame) -> DataFrame:
    """Per ad and calendar day of ``viewed_at``: views, viewers and anonymous views.

    Views are shuffled by ad, day and viewer (an anonymous view is its own
    viewer), which spreads a hot ad over all shuffle partitions.  There, one sort
    finds both each viewer's first row and repeats of a view, which share its
    rank; a second shuffle adds up one row per ad and day from every task.
    """
    viewer, anonymous = F.coalesce("nursery_id", "view_id"), F.col("nursery_id").isNull()
    by_viewer = Window.partitionBy("ad_id", "day", "viewer", "nursery_id").orderBy("view_id")
    ranked = (views.select("ad_id", F.to_date("viewed_at").alias("day"), "nursery_id", "view_id")
                   .repartition("ad_id", "day", viewer).withColumn("viewer", viewer)
                   .select("ad_id", "day", "nursery_id", F.row_number().over(by_viewer).alias("n"),
                           F.rank().over(by_viewer).alias("rank")))
    not_repeated = F.col("n") == F.col("rank")
    return (ranked.groupBy("ad_id", "day")
            .agg(F.count_if(not_repeated).alias("views"),
                 F.count_if(~anonymous & (F.col("n") == 1)).alias("viewers"),
                 F.count_if(anonymous & not_repeated).alias("anonymous")))


def approx_ad_reach(views: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct viewing nurseries per ad (HyperLogLog).

    Sketches merge partially before the shuffle, so cost per ad is bounded by
    the sketch size whatever the ad's volume.  A sketch starts as a short list of
    viewers, so the many ads with few views take little memory.  Anonymous views
    are not counted.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))  # log2 of the registers for this error
    return (views.groupBy("ad_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("nursery_id", size)).alias("reach")))


def nursery_activity(nurseries: DataFrame, quotations: DataFrame, orders: DataFrame,
                     ads: DataFrame, views: DataFrame) -> DataFrame:
    """One activity row per nursery: quotations issued, orders sold, ads, views.

    A view belongs to exactly one ad, so distinct views per nursery are the
    sum over its ads of distinct views per ad: the views log is reduced to one
    row per ad before it meets the ads table.
    """
    zero = F.lit(0).cast("bigint")
    q = quotations.groupBy("nursery_id").agg(F.count(F.lit(1)).alias("quotations"))
    o = (orders.select(F.coalesce("nursery_id", "seller_nursery_id").alias("nursery_id"))
               .groupBy("nursery_id").agg(F.count(F.lit(1)).alias("orders")))
    a = ads.groupBy("nursery_id").agg(F.count(F.lit(1)).alias("ads"))
    per_ad = (views.select("ad_id", "view_id").distinct()
                   .groupBy("ad_id").agg(F.count(F.lit(1)).alias("n")))
    v = (ads.select("ad_id", "nursery_id").join(per_ad, "ad_id")
            .groupBy("nursery_id").agg(F.sum("n").cast("bigint").alias("views")))
    out = (nurseries.select("nursery_id")
           .join(q, "nursery_id", "left").join(o, "nursery_id", "left")
           .join(a, "nursery_id", "left").join(v, "nursery_id", "left"))
    return out.select("nursery_id", *[F.coalesce(F.col(c), zero).alias(c)
                                      for c in ("quotations", "orders", "ads", "views")])


def ad_digest(ads: DataFrame, views: DataFrame, as_of, size: int = 10) -> DataFrame:
    """Up to ``size`` live ads for each nursery, unseen and on the plants it looks at most.

    A nursery's interest in a plant is the number of distinct ads with that
    plant it viewed before ``as_of``.  Live ads of other nurseries rank by
    interest, then newest first, then by id.

    Live ads are numbered per plant, newest first.  A nursery can have seen or
    posted only so many of them, so its best ``size`` lie within that many more
    places from the top: only those are looked up, and a popular plant's ads
    are never paired with everyone interested in it.
    """
    t = ts_lit(as_of)
    seen = (views.filter(F.col("nursery_id").isNotNull() & (F.col("viewed_at") < t))
                 .select("nursery_id", "ad_id").distinct())
    known = ads.filter(F.col("plant_id").isNotNull())
    interest = (seen.join(known.select("ad_id", "plant_id"), "ad_id")
                    .groupBy("nursery_id", "plant_id").agg(F.count(F.lit(1)).alias("interest")))
    live = (known.filter((F.col("status") == "PUBLISHED") & (F.col("published_at") <= t)
                         & (t <= F.col("published_at") + F.expr(AD_LIFETIME)))
                 .select("ad_id", "plant_id", "published_at", F.col("nursery_id").alias("_poster")))
    newest_first = [F.col("published_at").desc(), F.col("ad_id")]
    placed = number_within(live, ["plant_id"], newest_first, F.date_diff(t, "published_at"), name="_place")
    own = live.groupBy(F.col("_poster").alias("nursery_id"), "plant_id").agg(F.count(F.lit(1)).alias("_own"))
    supply = live.groupBy("plant_id").agg(F.count(F.lit(1)).alias("_live"))
    depth = F.least(F.col("_live"), F.col("interest") + F.coalesce("_own", F.lit(0)) + size)
    wanted = (interest.join(supply, "plant_id").join(own, ["nursery_id", "plant_id"], "left")
                      .select("nursery_id", "plant_id", "interest",
                              F.explode(F.sequence(F.lit(1).cast("bigint"), depth)).alias("_place")))
    unseen = (wanted.join(placed, ["plant_id", "_place"])
                    .filter(~F.col("_poster").eqNullSafe(F.col("nursery_id")))
                    .join(seen, ["nursery_id", "ad_id"], "left_anti"))
    w = Window.partitionBy("nursery_id").orderBy(F.col("interest").desc(), *newest_first)
    return (unseen.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= size)
                  .select("nursery_id", "ad_id", "position", "interest"))
