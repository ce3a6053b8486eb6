"""Great-circle distance and a 3-D grid for spatial equi-joins.

Coordinates are stored as ``decimal(10,7)`` degrees; trigonometry runs on
doubles.  Distances use a sphere of mean Earth radius, which differs from a
spheroid by at most about half a percent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.functions.core import ColumnLike, col

EARTH_RADIUS_KM = 6371.0088


def valid_coordinates(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; null when unknown."""
    la, lo = col(lat), col(lon)
    return la.between(-90, 90) & lo.between(-180, 180)


def haversine_km(lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres by the haversine formula."""
    p1 = F.radians(col(lat1).cast("double"))
    p2 = F.radians(col(lat2).cast("double"))
    dp = p2 - p1
    dl = F.radians(col(lon2).cast("double") - col(lon1).cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def unit_vector(lat: ColumnLike, lon: ColumnLike) -> tuple[Column, Column, Column]:
    la = F.radians(col(lat).cast("double"))
    lo = F.radians(col(lon).cast("double"))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def grid_cell(lat: ColumnLike, lon: ColumnLike, cell_km: float) -> Column:
    """Cell of a point in a cubic grid over the unit-sphere embedding.

    Two points closer than ``cell_km`` along the surface are closer than
    ``cell_km / R`` in straight-line distance, so their cells differ by at most
    one step on every axis.  Working in 3-D needs no special case at the
    date line or the poles, unlike latitude/longitude boxes.
    """
    size = cell_km / EARTH_RADIUS_KM
    x, y, z = unit_vector(lat, lon)
    return F.struct(F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"),
                    F.floor(z / size).alias("cz"))


def neighbour_cells(lat: ColumnLike, lon: ColumnLike, cell_km: float) -> Column:
    """The 27 cells around a point's cell (itself included), as an array."""
    cell = grid_cell(lat, lon, cell_km)
    steps = [-1, 0, 1]
    return F.array(*[
        F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                 (cell["cz"] + dz).alias("cz"))
        for dx in steps for dy in steps for dz in steps])


def cell_size_for(radius_km: float) -> float:
    """Grid cell edge for a search radius (the radius itself, floored at 1 m)."""
    return max(float(radius_km), 0.001) if not math.isnan(radius_km) else 1.0
