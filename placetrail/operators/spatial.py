"""Radius join of points on the sphere through a cube grid, without a cross join."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km, unit_xyz_km

# The 27 neighbouring cells of a cube, the cell itself included.
_NEIGHBOUR_OFFSETS = [list(o) for o in itertools.product((-1, 0, 1), repeat=3)]

# The radius is made a hair longer so that floating-point rounding of
# ``floor(x / side)`` can never hide a neighbouring cell.
_CELL_MARGIN = 1.0 + 1e-6
# The radius join's cells are this many radii long, so that most points reach few cells beside their own.
CELL_RADII = 4


def grid_cells(points: DataFrame, side_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Adds integer cube coordinates ``cx, cy, cz`` of each point for a cell side in km."""
    x, y, z = unit_xyz_km(lat, lon)
    return points.withColumns({
        "cx": F.floor(x / side_km), "cy": F.floor(y / side_km), "cz": F.floor(z / side_km)})


def expand_to_neighbours(cells: DataFrame) -> DataFrame:
    """Replaces each row's cell by each of its 27 neighbouring cells (27 rows per input row)."""
    offsets = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in _NEIGHBOUR_OFFSETS]))
    return (cells.withColumn("_off", offsets)
            .withColumns({"cx": F.col("cx") + F.col("_off")[0],
                          "cy": F.col("cy") + F.col("_off")[1],
                          "cz": F.col("cz") + F.col("_off")[2]})
            .drop("_off"))


def cells_between(low: Column, high: Column, side: float) -> Column:
    """One row for each cell of length ``side`` on an axis that the range from ``low`` to ``high`` touches."""
    return F.explode(F.sequence(F.floor(low / side), F.floor(high / side)))


def radius_pairs(points: DataFrame, km: float, id_col: str = "user_id", same: Sequence[str] = ()) -> DataFrame:
    """All unordered pairs of points at most ``km`` apart by great-circle distance.

    ``points`` has one row per id with non-NULL ``lat`` and ``lon``.  Each
    point is put in a cube of several radii in 3-D space; a chord is never
    longer than its arc, so a point finds all its neighbours in the cubes
    that its radius touches.  One side is sent to those cubes, about three on
    average, and equi-joined on the cube, then the exact haversine test is
    applied.  No pair is lost at the poles or across the antimeridian.

    With ``same``, ``points`` has one row per id and value of these columns,
    and only points equal in them meet: a pair gets a row for each value it
    shares, and neighbours that share none cost nothing.

    Returns ``left, right, distance_km`` and the columns ``same``, with
    ``left < right`` as compared by the id column's type (text ids compare as
    strings).
    """
    side, reach = km * CELL_RADII, km * _CELL_MARGIN
    left = grid_cells(points.select(id_col, "lat", "lon", *same), side).select(
        F.col(id_col).alias("left"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), "cx", "cy", "cz", *same)
    right = points.select(F.col(id_col).alias("right"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *same)
    for cell, at in zip(("cx", "cy", "cz"), unit_xyz_km("lat2", "lon2")):
        right = right.withColumn(cell, cells_between(at - reach, at + reach, side))
    dist = haversine_km("lat1", "lon1", "lat2", "lon2")
    return (left.join(right, [*same, "cx", "cy", "cz"])
            .where(F.col("left") < F.col("right"))
            .select("left", "right", dist.alias("distance_km"), *same)
            .where(F.col("distance_km") <= F.lit(km)))
