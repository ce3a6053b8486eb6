"""New quotations from the requests that the app sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.lifecycle import DRAFT_OF_TYPE
from verdant.operators.sequencing import number_within
from verdant.operators.writes import CodeColumn, assign_ids, counter_resync, format_code

PREFIX = "QUO"
ORDER = ["received_at", "request_id"]


def _blank(column: str) -> Column:
    return F.coalesce(F.trim(column) == "", F.lit(True))


def _fault() -> Column:
    """Why a request creates no quotation; null for one that does."""
    incomplete = F.exists("items", lambda i: i.isNull() | i["plant_id"].isNull() | i["quantity"].isNull())
    return (F.when(~F.col("quotation_type").isin(*DRAFT_OF_TYPE), F.lit("bad_type"))
             .when(F.col("created_by_user_id").isNull(), F.lit("no_creator"))
             .when((F.col("quotation_type") == "CUSTOMER") & _blank("recipient_name") & _blank("recipient_mobile"),
                   F.lit("no_recipient"))
             .when(F.coalesce(incomplete, F.lit(False)), F.lit("incomplete_item")))


def judged_requests(requests: DataFrame) -> DataFrame:
    """Each request once, with its type (``CUSTOMER`` if none is given) and ``reason``,
    the fault that keeps it from becoming a quotation."""
    return (requests.dropDuplicates(["request_id"])
                    .withColumn("quotation_type", F.coalesce("quotation_type", F.lit("CUSTOMER")))
                    .withColumn("reason", _fault()))


def _price(item: Column) -> Column:
    """What a line costs, rounded half up; nothing for a line without a price."""
    return F.round(F.coalesce(item["quantity"] * item["unit_price"], F.lit(0)), 2).cast("decimal(38,2)")


def new_quotations(judged: DataFrame, quotations: DataFrame) -> DataFrame:
    """Quotations in their draft status for the requests without a fault, with
    ``request_id``, ``items`` and ``lines``, their number.

    ``quotations`` holds all quotations there are (``quotation_id,
    quotation_code``).  Codes are numbered by day of receipt, in the order of
    ``received_at`` and ``request_id``, after the greatest number in use that day.
    """
    good = judged.filter(F.col("reason").isNull())
    minute, day = F.date_trunc("minute", "received_at"), F.to_date("received_at")
    used = counter_resync([CodeColumn(quotations, "quotation_code", PREFIX, True)]).select(
        F.col("day").alias("_day"), F.col("counter").alias("_start"))
    numbered = number_within(good.withColumn("_day", day), ["_day"], ORDER, minute, starts=used, name="_number")
    known = assign_ids(numbered, quotations, "quotation_id", ORDER, minute, name="quotation_id")
    status = F.when(F.col("quotation_type") == "CUSTOMER", F.lit(DRAFT_OF_TYPE["CUSTOMER"])) \
              .otherwise(F.lit(DRAFT_OF_TYPE["INTERNAL"]))
    zero = F.lit(0).cast("decimal(38,2)")
    total = F.aggregate(F.transform("items", _price), zero, lambda a, b: (a + b).cast("decimal(38,2)"))
    return known.select(
        "request_id", "quotation_id", format_code(PREFIX, F.col("_number"), 4, F.col("_day")).alias("quotation_code"),
        "quotation_type", status.alias("status"), "nursery_id", "created_by_user_id", "recipient_name",
        "recipient_mobile", "valid_until", F.coalesce(total, zero).alias("total_amount"),
        F.coalesce(F.when(F.col("items").isNotNull(), F.size("items")), F.lit(0)).cast("bigint").alias("lines"), "items",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


def new_quotation_lines(created: DataFrame, items: DataFrame) -> DataFrame:
    """The lines of new quotations, as rows of ``items``.

    Their ids follow the greatest one in ``items``, and a plant gets the
    scientific name that earlier lines give it.
    """
    lines = (created.select("quotation_id", "created_at", F.posexplode("items").alias("_line", "i"))
                    .select("quotation_id", "created_at", "_line", "i.plant_id", "i.quantity", "i.unit_price",
                            F.when(F.col("i.unit_price").isNotNull(), _price(F.col("i"))).alias("total_price")))
    names = items.groupBy("plant_id").agg(F.min("scientific_name").alias("scientific_name"))
    numbered = assign_ids(lines, items, "quotation_item_id", ["created_at", "quotation_id", "_line"],
                          F.date_trunc("minute", "created_at"), name="quotation_item_id")
    return numbered.join(names, "plant_id", "left").select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in items.schema])
