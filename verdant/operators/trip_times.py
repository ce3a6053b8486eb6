"""How long deliveries take, learned from finished ones.

A trip lasts about as long as its distance plus a few kilometres for loading and
parking, times a pace.  The pace differs by the hour of departure, the vehicle
and the driver.  Everything is learned by medians, which deliveries marked as
completed days late don't move, and the model is a small table of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.core import ts_lit
from verdant.functions.geo import haversine_km, valid_coordinates
from verdant.sources.storage import write_snapshot

FACTORS = ("hour", "vehicle", "driver")
MODEL = "part string, level string, effect double, trips bigint"
UNTRAINED = {"extra_km": 10.0, "usual_km": 40.0, "log_pace": math.log(2.5)}
"""What is taken where no trip tells: kilometres added to a trip, its distance, and minutes a kilometre (as logarithm)."""
CAUTION = 2
"""A level's effect is drawn towards none as if this many trips without one belonged to it."""


def described_trips(dispatches: DataFrame, nurseries: DataFrame, users: DataFrame) -> DataFrame:
    """The dispatches that have started, with ``km``, ``hour``, ``vehicle`` and
    ``driver`` (each null if unknown) and ``took``, the minutes until completion.

    ``took`` is null for trips that haven't finished or ended before they began.
    Of several accounts of a driver the one with the smallest ``user_id`` counts.
    """
    starts = (nurseries.filter(valid_coordinates("latitude", "longitude")).groupBy("nursery_id")
                       .agg(F.min(F.struct("latitude", "longitude")).alias("_from")))
    vehicles = (users.filter(F.col("driver_id").isNotNull()).groupBy("driver_id")
                     .agg(F.min(F.struct("user_id", "vehicle_type"))["vehicle_type"].alias("vehicle")))
    known = valid_coordinates("destination_latitude", "destination_longitude")
    km = haversine_km("_from.latitude", "_from.longitude", "destination_latitude", "destination_longitude")
    minutes = F.timestamp_diff("MICROSECOND", F.col("trip_started_at"), F.col("completed_at")) / 60_000_000
    return (dispatches.filter(F.col("trip_started_at").isNotNull())
                      .join(starts, "nursery_id", "left").join(vehicles, "driver_id", "left")
                      .select("dispatch_id", "trip_started_at", "completed_at", "deleted_at",
                              F.when(known, km).alias("km"), F.hour("trip_started_at").cast("string").alias("hour"),
                              "vehicle", F.col("driver_id").cast("string").alias("driver"),
                              F.when(minutes > 0, minutes).alias("took")))


def _median(c: Column | str) -> Column:
    return F.percentile_approx(c, 0.5)


def _line(trips: DataFrame) -> dict[str, float]:
    """The base of the model, from the line through the middle of the shortest
    third of the trips and that of the longest."""
    thirds = trips.select(F.percentile_approx("km", [1 / 3, 1 / 2, 2 / 3])).first()[0]
    if thirds is None:
        return UNTRAINED
    short, usual, long = thirds
    near, far = F.col("km") <= short, F.col("km") >= long
    x0, y0, x1, y1 = trips.select(*[_median(F.when(third, F.col(c))) for third in (near, far) for c in ("km", "took")]).first()
    minutes_a_km = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
    extra = y0 / minutes_a_km - x0 if minutes_a_km > 0 else 0.0
    extra = extra if extra > 0 else UNTRAINED["extra_km"]
    pace = trips.select(_median(F.log(F.col("took") / (F.col("km") + extra)))).first()[0]
    return {"extra_km": extra, "usual_km": usual, "log_pace": pace}


def learn_trip_times(trips: DataFrame, until) -> DataFrame:
    """The model (``part, level, effect, trips``) of the trips completed before ``until``.

    The base has three rows.  Every hour, vehicle and driver has a row with the
    logarithm of its factor: the median of what the base and the factors before
    it leave unexplained.  Trips of unknown distance teach nothing.
    """
    spark = trips.sparkSession
    known = write_snapshot(trips.filter((F.col("completed_at") < ts_lit(until)) & F.col("took").isNotNull() & F.col("km").isNotNull())
                                .select("km", "took", *FACTORS), "finished_trips", area="work")
    base = _line(known)
    model = spark.createDataFrame([("base", level, effect, None) for level, effect in base.items()], MODEL)
    rest = known.withColumn("_rest", F.log(F.col("took") / (F.col("km") + base["extra_km"])) - base["log_pace"])
    for part in FACTORS:
        count = F.count(F.lit(1))
        effects = write_snapshot(
            rest.filter(F.col(part).isNotNull()).groupBy(F.col(part).alias("level"))
                .agg((_median("_rest") * count / (count + CAUTION)).alias("effect"), count.alias("trips"))
                .select(F.lit(part).alias("part"), "level", "effect", "trips"), f"{part}_effects", area="work")
        rest = _with_effect(rest, effects, part).withColumn("_rest", F.col("_rest") - F.col("_effect")).drop("_effect")
        model = model.union(effects)
    return model


def _with_effect(trips: DataFrame, model: DataFrame, part: str) -> DataFrame:
    """Add ``_effect``, 0 for a level that the model doesn't know."""
    effects = model.filter(F.col("part") == part).select(F.col("level").alias(part), F.col("effect").alias("_known"))
    return trips.join(effects, part, "left").withColumn("_effect", F.coalesce("_known", F.lit(0.0))).drop("_known")


def expected_times(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``minutes``, how long each trip is expected to last, and ``expected_at``.

    Neither is ever null: a trip of unknown distance is taken to be as long as
    usual, an unknown driver or vehicle to be like the others.
    """
    base = {r["level"]: r["effect"] for r in model.filter("part = 'base'").collect()}  # three rows
    timed = trips.withColumn("_log", F.log(F.coalesce("km", F.lit(base["usual_km"])) + base["extra_km"]) + base["log_pace"])
    for part in FACTORS:
        timed = _with_effect(timed, model, part).withColumn("_log", F.col("_log") + F.col("_effect")).drop("_effect")
    seconds = (F.col("minutes") * 60).cast("decimal(18,6)")
    return (timed.withColumn("minutes", F.exp("_log")).drop("_log")
                 .withColumn("expected_at", F.col("trip_started_at") + F.make_dt_interval(secs=seconds)))


def estimate_error(timed: DataFrame) -> DataFrame:
    """One row: the finished trips and the median of their relative error."""
    error = F.abs(F.col("minutes") - F.col("took")) / F.col("took")
    return timed.filter(F.col("took").isNotNull()).agg(F.count(F.lit(1)).alias("trips"), _median(error).alias("median_error"))
