"""Marts for past run dates, each as the feed stood then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.operators.social import FRIEND_RADIUS_KM
from placetrail.operators.timeline import HOME_MIN_DAYS
from placetrail.plans.layout import by_user
from placetrail.plans.marts import build_marts, enrich
from placetrail.sources.tables import read_table, replace_table


def backfill_marts(events: DataFrame, cities: DataFrame, run_dates: Iterable[dt.date], out_dir: str, work_path: str,
                   min_days: int = HOME_MIN_DAYS, km: float = FRIEND_RADIUS_KM) -> DataFrame:
    """Build all marts for every run date and return a history of the cities across the runs.

    A run sees the rows whose load date is on or before its date, so a late row
    counts from its load date on.  Events are tagged with their city and laid
    out by user once, at ``work_path``, as every run groups them by user.  The marts of a date replace only that date's, in
    ``out_dir/<date>/user``, ``zone`` and ``friend``.
    """
    spark, base = events.sparkSession, out_dir.rstrip("/")
    replace_table(by_user(enrich(events, cities).drop("channel_id", "distance_km")), work_path)
    enriched, runs = read_table(spark, work_path), []
    for day in sorted(set(run_dates)):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        build_marts(enriched.where(F.col("date") <= F.lit(day)), cities, f"{base}/{day}", midnight, min_days, km)
        runs.append(city_summary(*(read_table(spark, f"{base}/{day}/{name}") for name in ("user", "zone", "friend")))
                    .select(F.lit(day).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, runs)


def city_summary(user: DataFrame, zone: DataFrame, friend: DataFrame) -> DataFrame:
    """Per city of three marts of one run: residents, users present, registrations and friend suggestions."""
    counts = ("residents", "present", "registrations", "suggestions")

    def part(mart: DataFrame, city: str, name: str, value=F.lit(1)) -> DataFrame:
        return mart.select(F.col(city).alias("city_name"), *((value if c == name else F.lit(0)).cast("bigint").alias(c) for c in counts))

    parts = [part(user, "home_city", "residents"), part(user, "act_city", "present"),
             part(zone, "zone_id", "registrations", F.col("week_user")), part(friend, "zone_id", "suggestions")]
    return reduce(DataFrame.unionAll, parts).groupBy("city_name").agg(*(F.sum(c).alias(c) for c in counts))
