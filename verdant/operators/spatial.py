"""Nearest points and mutual radius matches, on grids that follow density and reach.

Places are cells of a cubic grid around the unit sphere (``functions.geo``), so
candidates meet in an equi-join.  One fixed cell width would pair everything in
a dense city with everything else there.  ``nearest_points`` therefore splits
crowded cells into smaller ones and looks only into those that can hold one of
an origin's nearest points; ``radius_match`` keeps a grid for each range of
radii, so that a party with a very large radius widens nobody else's cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, neighbour_cells, unit_vector
from verdant.sources.storage import write_snapshot

LEVELS = 8
"""Grids of ``nearest_points``; the cells of each are a quarter as wide as those of the one before."""
CROWDED = 16
"""A cell with more points than this is split, down to the last level."""
SLACK = 1e-12
"""Rounding of distances on the unit sphere."""


def _level(cell: Column, level: int) -> Column:
    return F.struct(F.lit(level).alias("level"), cell["cx"].alias("cx"), cell["cy"].alias("cy"), cell["cz"].alias("cz"))


def _parent(cell: Column) -> Column:
    return F.struct((cell["level"] - 1).alias("level"), *[F.shiftright(cell[c], 2).alias(c) for c in ("cx", "cy", "cz")])


def _bounds(cell: Column, radius_km: float) -> tuple[Column, Column]:
    """Least and greatest straight-line distance of the origin ``x, y, z`` from a cell."""
    width = F.lit(radius_km / EARTH_RADIUS_KM) / F.pow(F.lit(4.0), cell["level"])
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in "xyz":
        low = cell[f"c{axis}"] * width - F.col(axis)
        near += F.pow(F.greatest(low, -low - width, F.lit(0.0)), 2)
        far += F.pow(F.greatest(F.abs(low), F.abs(low + width)), 2)
    return F.sqrt(near), F.sqrt(far)


def _within_reach(cells: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Drop the cells that lie farther from their origin than ``k`` points surely do."""
    near, far = _bounds(F.col("cell"), radius_km)
    mine = Window.partitionBy("origin_id")
    counted = F.sum("n").over(mine.orderBy("_far").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    enough = F.min(F.when(F.col("_counted") >= k, F.col("_far"))).over(mine)
    limit = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM / 2, math.pi / 2))
    return (cells.withColumns({"_near": near, "_far": far}).withColumn("_counted", counted)
                 .withColumn("_enough", F.least(enough, F.lit(limit)))
                 .filter(F.col("_near") <= F.col("_enough") + SLACK)
                 .drop("_near", "_far", "_counted", "_enough"))


def candidate_pairs(origins: DataFrame, points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Pairs that hold each origin's ``k`` nearest points within ``radius_km``:
    ``origin_id, o_lat, o_lon, point_id, p_lat, p_lon``.

    Of points at the very same place only the ``k`` first by id can count.  The
    others are counted per cell of every level.  Starting from the widest cells
    around an origin, crowded ones are replaced by the cells within them, one
    level at a time, and cells out of reach are dropped, so an origin meets the
    points of a few cells however many there are in its city.
    """
    place = Window.partitionBy("lat", "lon").orderBy("point_id")
    first = points.withColumn("_place", F.row_number().over(place)).filter(F.col("_place") <= k)
    levels = F.array(*[_level(grid_cell("lat", "lon", radius_km / 4 ** n), n) for n in range(LEVELS)])
    index = write_snapshot(first.select("point_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"),
                                        F.explode(levels).alias("cell")), "point_cells", area="work")
    counts = write_snapshot(index.groupBy("cell").agg(F.count(F.lit(1)).alias("n")), "cell_counts", area="work")
    crowded = counts.filter((F.col("n") > CROWDED) & (F.col("cell.level") < LEVELS - 1))
    deepest = crowded.agg(F.max("cell.level")).first()[0]

    x, y, z = unit_vector("lat", "lon")
    around = F.transform(neighbour_cells("lat", "lon", radius_km), lambda c: _level(c, 0))
    cells = (origins.select("origin_id", F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), x.alias("x"),
                            y.alias("y"), z.alias("z"), F.explode(around).alias("cell"))
                    .join(counts, "cell"))
    if deepest is not None:
        split = counts.select(_parent(F.col("cell")).alias("_from"), "cell", "n").join(
            crowded.select(F.col("cell").alias("_from")), "_from", "left_semi")
        kept = counts.join(crowded.select("cell"), "cell", "left_anti").select(F.col("cell").alias("_from"), "cell", "n")
        steps = write_snapshot(split.unionByName(kept), "cell_steps", area="work")
        for _ in range(deepest + 1):
            cells = (_within_reach(cells, k, radius_km).withColumnRenamed("cell", "_from").drop("n")
                     .join(steps, "_from").drop("_from"))
    return (_within_reach(cells, k, radius_km).select("origin_id", "o_lat", "o_lon", "cell").join(index, "cell")
            .drop("cell"))


def nearest_points(origins: DataFrame, points: DataFrame, k: int, radius_km: float) -> DataFrame:
    """The ``k`` closest points to each origin within ``radius_km``.

    ``origins``: ``origin_id, lat, lon``; ``points``: ``point_id, lat, lon``.
    Returns ``origin_id, point_id, rank, distance_km``, ranked by distance and
    then point id.
    """
    d = haversine_km("o_lat", "o_lon", "p_lat", "p_lon")
    near = (candidate_pairs(origins, points, k, radius_km).select("origin_id", "point_id", d.alias("distance_km"))
            .filter(F.col("distance_km") <= radius_km))
    w = Window.partitionBy("origin_id").orderBy("distance_km", "point_id")
    return (near.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
                .select("origin_id", "point_id", "rank", "distance_km"))


def _on_grids(parties: DataFrame, prefix: str) -> DataFrame:
    """Each party on the grid of its own radius and on all finer ones.  The cells
    of grid n are 2**n km wide; ``_own`` marks the party's own grid."""
    own = F.greatest(F.ceil(F.log2(F.greatest(F.col("radius_km").cast("double"), F.lit(1.0)))), F.lit(0)).cast("int")
    return (parties.filter(F.col("radius_km") >= 0)
            .select(f"{prefix}_id", F.col("lat").alias(f"_{prefix}_lat"), F.col("lon").alias(f"_{prefix}_lon"),
                    F.col("radius_km").alias(f"_{prefix}_radius"), "lat", "lon",
                    own.alias("_level"), F.explode(F.sequence(F.lit(0), own)).alias("grid"))
            .withColumn("_own", F.col("grid") == F.col("_level")).drop("_level")
            .withColumn("_width", F.pow(F.lit(2.0), F.col("grid"))))


def radius_match(requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Pairs of requester and supplier within both parties' radius.

    ``requests``: ``requester_id, lat, lon, radius_km``; ``suppliers``:
    ``supplier_id, lat, lon, radius_km``.  Returns ``requester_id, supplier_id,
    distance_km``.  A requester never matches itself; a party without a radius
    matches nobody.

    Two parties are no farther apart than the smaller radius, so they meet once,
    on the grid of the party with the smaller one.
    """
    seeking = _on_grids(requests, "requester").select(
        "requester_id", "_requester_lat", "_requester_lon", "_requester_radius", "grid",
        (~F.col("_own")).alias("smaller_only"), F.explode(neighbour_cells("lat", "lon", F.col("_width"))).alias("cell"))
    both = F.when(F.col("_own"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    offering = _on_grids(suppliers, "supplier").select(
        "supplier_id", "_supplier_lat", "_supplier_lon", "_supplier_radius", "grid",
        grid_cell("lat", "lon", F.col("_width")).alias("cell"), F.explode(both).alias("smaller_only"))
    d = haversine_km("_requester_lat", "_requester_lon", "_supplier_lat", "_supplier_lon")
    return (seeking.join(offering, ["grid", "smaller_only", "cell"])
            .filter(F.col("requester_id") != F.col("supplier_id"))
            .withColumn("distance_km", d)
            .filter(F.col("distance_km") <= F.least("_requester_radius", "_supplier_radius"))
            .select("requester_id", "supplier_id", "distance_km"))
