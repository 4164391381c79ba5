"""Accounts that move faster than any traveller could."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import haversine_km
from placetrail.operators.positions import RUN_BUCKET
from placetrail.operators.runs import consecutive_rows
from placetrail.operators.timeline import located_timed


def implausible_moves(events: DataFrame, min_km: float = 100, max_kmh: float = 1000,
                      bucket: str = RUN_BUCKET) -> DataFrame:
    """Users with a move of at least ``min_km`` at more than ``max_kmh``, a sign of shared or forged accounts.

    A move leads from one of a user's distinct (time, position) rows to the
    next.  A long move that takes no time counts.  Returns the user's number of
    moves and of implausible ones, the longest of these, and when the first ended.
    """
    steps = consecutive_rows(located_timed(events), "user_id", ["ts", "lat", "lon"], F.date_trunc(bucket, "ts"))
    hours = F.timestamp_diff("MICROSECOND", "before.ts", "after.ts") / 3.6e9
    moves = steps.select("user_id", F.col("after.ts").alias("ts"), hours.alias("hours"),
                         haversine_km("before.lat", "before.lon", "after.lat", "after.lon").alias("km"))
    bad = (F.col("km") >= min_km) & (F.col("km") > max_kmh * F.col("hours"))
    return moves.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(bad).alias("implausible"),
        F.max(F.when(bad, F.col("km"))).alias("longest_km"),
        F.min(F.when(bad, F.col("ts"))).alias("first_ts")).where("implausible > 0")
