"""Driver positions: cleaning, latest position, traces and daily distance.

Pings repeat (the same ``location_id`` delivered twice), arrive late and
sometimes carry impossible coordinates.  Paths are shuffled once, by driver and
day or by dispatch and day, so one very active driver or very long trip is
split across tasks: what stays whole is a day of one driver or trip, which
doesn't grow with the log.  ``verdant.operators.sequencing`` orders the pings
there and drops repeats on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.geo import valid_coordinates
from verdant.operators.sequencing import ordered_path, path_length

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
PING_COLUMNS = ("location_id", "driver_id", "dispatch_id", "latitude", "longitude", "recorded_at")


def clean_pings(pings: DataFrame, owner: str, period: Column) -> DataFrame:
    """Valid pings (coordinates in range), those of one ``owner`` and ``period`` in the same partition.

    Repeats are still there; they agree in every column, so they share a partition too.
    """
    return (pings.filter(valid_coordinates("latitude", "longitude"))
                 .select(*PING_COLUMNS).repartition(owner, period))


def latest_location(pings: DataFrame) -> DataFrame:
    """Newest valid position per driver: greatest ``recorded_at``, ties to greatest id.

    A max over a struct per driver: partial maxima per partition, then one
    small merge per driver, so a chatty driver costs no more than a quiet one.
    """
    newest = F.max(F.struct("recorded_at", "location_id", "latitude", "longitude"))
    return (pings.filter(valid_coordinates("latitude", "longitude"))
                 .groupBy("driver_id").agg(newest.alias("p"))
                 .select("driver_id", "p.location_id", "p.latitude", "p.longitude", "p.recorded_at"))


def trip_trace(pings: DataFrame, bucket_unit: str = "day") -> DataFrame:
    """Ordered route per dispatch: ``seq``, leg length and running distance.

    Most trips end on the day they began, so few carry distances from day to day.
    """
    bucket = F.date_trunc(bucket_unit, "recorded_at")
    p = clean_pings(pings, "dispatch_id", bucket).filter(F.col("dispatch_id").isNotNull())
    out = ordered_path(p, ["dispatch_id"], ["recorded_at", "location_id"], bucket)
    return out.select("dispatch_id", "location_id", "seq", "leg_km", "running_km")


def driver_daily_distance(pings: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Pings and kilometres travelled per driver and calendar day."""
    day = F.to_date("recorded_at")
    p = clean_pings(pings, "driver_id", day).withColumn("day", day)
    out = path_length(p, ["driver_id", "day"], ["recorded_at", "location_id"],
                      F.date_trunc(bucket_unit, "recorded_at"))
    return out.select("driver_id", "day", F.col("points").alias("pings"), "km")


def latest_dispatch_location(pings: DataFrame) -> DataFrame:
    """Newest valid position per dispatch, whichever driver sent it; ties to the greatest id."""
    newest = F.max(F.struct("recorded_at", "location_id", "driver_id", "latitude", "longitude"))
    return (pings.filter(F.col("dispatch_id").isNotNull() & valid_coordinates("latitude", "longitude"))
                 .groupBy("dispatch_id").agg(newest.alias("p"))
                 .select("dispatch_id", "p.driver_id", "p.location_id", "p.latitude", "p.longitude",
                         "p.recorded_at"))


def driver_utilisation(pings: DataFrame) -> DataFrame:
    """Hours on trips and between trips per driver and day.

    A trip spans all pings of one driver and dispatch.  From the start of the
    driver's first trip to the latest end of any, each moment is on a trip
    (overlapping trips count once) or between trips.  Days without a trip are
    included; a trip of a single ping counts but takes no time.

    Pings are reduced to one row per trip before anything is ordered, and trips
    are cut at midnight, so ordering happens within one driver's day.
    """
    trips = (pings.filter(F.col("dispatch_id").isNotNull())
                  .groupBy("driver_id", "dispatch_id")
                  .agg(F.min("recorded_at").alias("start"), F.max("recorded_at").alias("end")))

    def by_day(spans: DataFrame) -> DataFrame:
        """Spans cut at midnight, with start and end as microseconds into the day."""
        days = F.explode(F.sequence(F.to_date("start"), F.to_date("end"), F.expr("INTERVAL 1 DAY")))
        midnight = F.col("day").cast("timestamp_ntz")
        return spans.withColumn("day", days).select(
            "driver_id", "day",
            F.greatest(F.timestamp_diff("MICROSECOND", midnight, F.col("start")), F.lit(0)).alias("from"),
            F.least(F.timestamp_diff("MICROSECOND", midnight, F.col("end")), F.lit(DAY_MICROS)).alias("to"))

    whole = trips.groupBy("driver_id").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    earlier = (Window.partitionBy("driver_id", "day").orderBy("from", "to")
                     .rowsBetween(Window.unboundedPreceding, -1))
    covered_to = F.greatest(F.col("from"), F.coalesce(F.max("to").over(earlier), F.lit(0)))
    on_trips = (by_day(trips).withColumn("_new", F.greatest(F.col("to") - covered_to, F.lit(0)))
                .groupBy("driver_id", "day")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("_new").alias("_busy")))
    out = by_day(whole).join(on_trips, ["driver_id", "day"], "left")
    busy, total = F.coalesce(F.col("_busy"), F.lit(0)), F.col("to") - F.col("from")
    return out.select("driver_id", "day", F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"),
                      (busy / HOUR_MICROS).alias("trip_hours"), ((total - busy) / HOUR_MICROS).alias("between_hours"),
                      F.when(total > 0, busy / total).alias("utilisation"))
