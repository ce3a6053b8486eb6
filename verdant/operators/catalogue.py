"""Plant catalogue, showcases, sourcing posts and promotional pricing.

Inputs are the catalogue tables (plants, categories, images, care guides,
translated names), nursery showcases, sourcing posts with photos and
responses, and promos, each passed as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.days import blocks_of_day, blocks_of_range
from verdant.functions.core import clean_status, money
from verdant.operators.sequencing import number_within
from verdant.sources.storage import write_snapshot

SHOWCASE_SIZE = 20


def plant_catalogue(plants: DataFrame, mappings: DataFrame, categories: DataFrame,
                    images: DataFrame, guides: DataFrame) -> DataFrame:
    """Active plants with their category names, primary image and care guide.

    ``mappings``: ``plant_id, category_id``; ``categories``: ``category_id,
    name``; ``images``: ``plant_id, url, is_primary, display_order``;
    ``guides``: ``plant_id, guide`` (the least guide text wins when a plant
    has several).  A plant without a flagged primary image takes its first
    image in display order.
    """
    cats = (mappings.join(categories.select("category_id", F.col("name").alias("category")), "category_id")
                    .groupBy("plant_id").agg(F.array_sort(F.collect_set("category")).alias("categories")))
    pick = F.min(F.struct((~F.coalesce(F.col("is_primary"), F.lit(False))).alias("_not_primary"),
                          "display_order", "url"))
    primary = images.groupBy("plant_id").agg(pick["url"].alias("primary_image"))
    guide = guides.groupBy("plant_id").agg(F.min("guide").alias("care_guide"))
    active = plants.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    out = (active.select("plant_id", "scientific_name", "common_name")
                 .join(cats, "plant_id", "left").join(primary, "plant_id", "left").join(guide, "plant_id", "left"))
    empty = F.array().cast("array<string>")
    return out.select("plant_id", "scientific_name", "common_name",
                      F.coalesce(F.col("categories"), empty).alias("categories"), "primary_image", "care_guide")


def plant_localize(plants: DataFrame, names: DataFrame, language: str) -> DataFrame:
    """Each plant's name in ``language``, else its common name, else its scientific name.

    ``names``: ``plant_id, language, name``; blank names do not count.
    """
    def usable(c):
        return F.when(F.trim(c) != "", c)

    local = (names.filter(F.lower("language") == language.lower())
                  .groupBy("plant_id").agg(F.min(usable(F.col("name"))).alias("_local")))
    j = plants.select("plant_id", "common_name", "scientific_name").join(local, "plant_id", "left")
    source = (F.when(F.col("_local").isNotNull(), F.lit("translation"))
               .when(usable(F.col("common_name")).isNotNull(), F.lit("common"))
               .otherwise(F.lit("scientific")))
    return j.select("plant_id",
                    F.coalesce(F.col("_local"), usable(F.col("common_name")), F.col("scientific_name")).alias("name"),
                    source.alias("source"))


def featured_plants(featured: DataFrame, plants: DataFrame, limit: int = SHOWCASE_SIZE) -> DataFrame:
    """Each nursery's active showcase in display order, at most ``limit`` entries.

    ``featured``: ``nursery_id, plant_id, display_order, is_active``.  Slots
    are not unique; ties go to the lower plant id.  Inactive entries and
    inactive plants are skipped before the showcase is cut.
    """
    live = (featured.filter(F.coalesce(F.col("is_active"), F.lit(False)))
                    .join(plants.filter(F.coalesce(F.col("is_active"), F.lit(False)))
                                .select("plant_id", "common_name"), "plant_id"))
    w = Window.partitionBy("nursery_id").orderBy("display_order", "plant_id")
    return (live.withColumn("position", F.row_number().over(w))
                .filter(F.col("position") <= limit)
                .select("nursery_id", "position", "plant_id", "common_name", "display_order"))


def sourcing_feed(posts: DataFrame, photos: DataFrame, post_type: str) -> DataFrame:
    """Open, undeleted posts of one type (``NEED`` or ``AVAILABLE``), newest first.

    ``photos``: ``post_id, url, display_order``; photos are nested in display
    order (a post holds a handful).  The feed is sorted newest first, ties by
    post id.
    """
    live = posts.filter((clean_status("post_type") == post_type.upper()) & (clean_status("status") == "OPEN")
                        & F.col("deleted_at").isNull())
    pics = (photos.groupBy("post_id")
                  .agg(F.array_sort(F.collect_list(F.struct("display_order", "url"))).alias("_p")))
    return (live.join(pics, "post_id", "left")
                .select("post_id", "nursery_id", "plant_id", "quantity", "created_at",
                        F.coalesce(F.transform("_p", lambda p: p["url"]), F.array().cast("array<string>"))
                         .alias("photos"))
                .orderBy(F.col("created_at").desc(), "post_id"))


def request_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses, offered quantity and shortfall per plant request or sourcing post.

    ``requests``: ``request_id, quantity``; ``responses``: ``request_id,
    responder_nursery_id, offered_quantity``.  The shortfall never drops
    below zero.
    """
    per = (responses.groupBy("request_id")
                    .agg(F.count(F.lit(1)).alias("responses"),
                         F.countDistinct("responder_nursery_id").alias("responders"),
                         F.coalesce(F.sum("offered_quantity"), F.lit(0)).alias("offered")))
    j = requests.select("request_id", "quantity").join(per, "request_id", "left")
    offered = F.coalesce(F.col("offered"), F.lit(0))
    return j.select("request_id", "quantity",
                    F.coalesce(F.col("responses"), F.lit(0).cast("bigint")).alias("responses"),
                    F.coalesce(F.col("responders"), F.lit(0).cast("bigint")).alias("responders"),
                    offered.alias("offered"),
                    F.greatest(F.col("quantity") - offered, F.lit(0)).alias("shortfall"))


def promo_pricing(purchases: DataFrame, promos: DataFrame) -> DataFrame:
    """Best active promo for each subscription purchase, and the price after it.

    ``purchases``: ``purchase_id, purchased_at, plan_id, billing_cycle,
    price``; ``promos``: ``promo_id, starts_on, ends_on (dates, inclusive),
    plan_ids, cycles (arrays; empty or null means all), percent_off,
    amount_off, max_discount, max_uses, is_active``.

    Purchases meet promos in an equi-join on blocks of days (``functions.days``),
    so a promo takes a few rows however long it runs, and only pairs whose dates
    fit are formed.  Purchases are served in the order they were made: each takes
    the largest discount (ties to the lower promo id) among the promos with
    uses left, and only the promo it takes loses a use.  A discount is capped by ``max_discount``
    and never exceeds the price; a purchase without a price takes no promo
    and uses none up.
    """
    days = (promos.filter(F.coalesce(F.col("is_active"), F.lit(False)))
                  .select("*", F.explode(blocks_of_range("starts_on", "ends_on")).alias("_block")))
    p = purchases.withColumn("_day", F.to_date("purchased_at")).select("*", F.explode(blocks_of_day("_day")).alias("_block"))
    j = p.join(days.drop("starts_on", "ends_on", "is_active"), "_block")

    def matches(arr, value):
        return arr.isNull() | (F.size(arr) == 0) | F.coalesce(F.array_contains(arr, value), F.lit(False))

    j = j.filter(matches(F.col("plan_ids"), F.col("plan_id")) & matches(F.col("cycles"), F.col("billing_cycle"))
                 & F.col("price").isNotNull())
    raw = F.coalesce(F.col("price") * F.col("percent_off") / 100, F.lit(0)) + F.coalesce(F.col("amount_off"), F.lit(0))
    capped = F.least(raw, F.coalesce(F.col("max_discount"), raw), F.col("price"))
    j = j.withColumn("discount", money(capped))
    offers = (j.filter(F.col("max_uses").isNull() | (F.col("max_uses") > 0))
               .select("purchase_id", "purchased_at", "promo_id", "max_uses", "discount"))
    best = _taken(offers)
    out = purchases.join(best, "purchase_id", "left")
    discount = F.coalesce(F.col("_b.discount"), F.lit(0))
    return out.select("purchase_id", (-F.col("_b._neg")).alias("promo_id"), money(discount).alias("discount"),
                      money(F.col("price") - discount).alias("final_price"))


def _taken(offers: DataFrame) -> DataFrame:
    """The offer each purchase takes: ``purchase_id`` and ``_b`` (``discount, _neg``).

    Every purchase picks its best offer at once.  Where a promo is picked more
    often than it may be used, the earliest purchases keep it, and everyone
    after the last of them loses that offer and picks again.  Nobody who lost an
    offer could have had it when served in turn, so the last picks are those of
    serving purchases one by one.  After each pass at least one more promo keeps its
    final purchases (first the one that runs out first), so there is at most one
    pass for each promo that runs out, and one more.
    """
    turn = F.struct("purchased_at", "purchase_id")
    offers = write_snapshot(offers, "promo_offers", area="work")
    while True:
        pick = F.max(F.struct("discount", (-F.col("promo_id")).alias("_neg"), "purchased_at", "max_uses")).alias("_b")
        picks = write_snapshot(offers.groupBy("purchase_id").agg(pick), "promo_picks", area="work")
        limited = (picks.filter(F.col("_b.max_uses").isNotNull())
                        .select("purchase_id", "_b.purchased_at", "_b.max_uses", (-F.col("_b._neg")).alias("promo_id")))
        placed = number_within(limited, ["promo_id"], ["purchased_at", "purchase_id"], F.to_date("purchased_at"),
                               name="_use")
        overdrawn = placed.groupBy("promo_id").agg(
            F.max(F.when(F.col("_use") == F.col("max_uses"), turn)).alias("_last"),
            F.max(F.col("_use") > F.col("max_uses")).alias("_over")).filter("_over")
        overdrawn = write_snapshot(overdrawn.select("promo_id", "_last"), "promo_limits", area="work")
        if overdrawn.isEmpty():
            return picks
        offers = write_snapshot(offers.join(overdrawn, "promo_id", "left")
                                      .filter(F.col("_last").isNull() | (turn <= F.col("_last")))
                                      .drop("_last"), "promo_offers", area="work")
