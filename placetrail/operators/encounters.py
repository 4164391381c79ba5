"""Users who were at the same place at the same time, found through a grid in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km, unit_xyz_km
from placetrail.operators.spatial import cells_between

# Grid cells are this many times as long as the limits, in space and in time.  An event then reaches
# few cells beside its own: about 4 in all, where cells as long as the limits would take 54.
CELL_LIMITS = 4
# Reach added to the radius so that rounding never hides a neighbouring cell.
_MARGIN = 1.0 + 1e-6


def encounter_pairs(events: DataFrame, km: float = 0.1, minutes: float = 30) -> DataFrame:
    """Pairs of users with two events at most ``km`` and ``minutes`` apart, both limits included.

    Timed and located events of known users count, whatever their type.
    Positions are compared as points in space, so midnight, the antimeridian
    and the poles are no borders.  The earlier event of an encounter is sent
    to all cells that it can reach and meets the later one in that one's own
    cell.  An encounter's time is the earlier of its two.

    Returns user_left < user_right (as text), days with an encounter, and the
    first and last encounter time.
    """
    reach, cell_km, span = km * _MARGIN, km * CELL_LIMITS, round(minutes * 60_000_000)
    x, y, z = unit_xyz_km("lat", "lon")
    points = (events.where("user_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
              .select("user_id", "ts", "lat", "lon").distinct()
              .withColumns({"x": x, "y": y, "z": z, "at": F.unix_micros(F.col("ts").cast("timestamp"))}))
    cell_time = max(span * CELL_LIMITS, 1)
    later = points.select(
        F.col("user_id").alias("other"), F.col("at").alias("other_at"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        *(F.floor(F.col(axis) / cell_km).alias(f"c{axis}") for axis in "xyz"), F.floor(F.col("at") / cell_time).alias("ct"))
    earlier = points.withColumn("ct", cells_between(F.col("at"), F.col("at") + span, cell_time))
    for axis in "xyz":
        earlier = earlier.withColumn(f"c{axis}", cells_between(F.col(axis) - reach, F.col(axis) + reach, cell_km))
    met = (earlier.join(later, ["cx", "cy", "cz", "ct"])
           .where((F.col("user_id") != F.col("other")) & F.col("other_at").between(F.col("at"), F.col("at") + span))
           .where(haversine_km("lat", "lon", "lat2", "lon2") <= km))
    # Days first: repeated encounters of a pair shrink before and after the shuffle.
    by_day = met.groupBy(F.least("user_id", "other").alias("user_left"), F.greatest("user_id", "other").alias("user_right"),
                         F.to_date("ts").alias("day")).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return by_day.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("days"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
