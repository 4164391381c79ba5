"""Reports over the marts and intermediate tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.sources.events import is_located
from placetrail.functions.times import ntz_literal
from placetrail.operators.positions import MESSAGE_ORDER, timed_messages
from placetrail.plans.marts import stored_mart_input, user_mart


def city_population_summary(mart: DataFrame) -> DataFrame:
    """Per city: residents (home), present (current), residents away, and visitors present."""
    home = mart.select(F.col("home_city").alias("city_name"), F.lit(1).alias("r"), F.lit(0).alias("p"),
                       (F.col("act_city") != F.col("home_city")).cast("int").alias("a"),
                       F.lit(0).alias("v"))
    here = mart.select(F.col("act_city").alias("city_name"), F.lit(0).alias("r"), F.lit(1).alias("p"),
                       F.lit(0).alias("a"),
                       (F.col("act_city") != F.col("home_city")).cast("int").alias("v"))
    return (home.unionByName(here).where(F.col("city_name").isNotNull()).groupBy("city_name").agg(
        *[F.sum(c).cast("bigint").alias(n) for c, n in
          (("r", "residents"), ("p", "present"), ("a", "away"), ("v", "visitors"))]))


def travelers_away_from_home(mart: DataFrame, home: DataFrame, current: DataFrame) -> DataFrame:
    """Users whose current city is not their home, with days since their home stay ended."""
    away = mart.where(F.col("act_city") != F.col("home_city"))
    return (away.join(home.select("user_id", "end_date"), "user_id")
            .join(current.select("user_id", "ts"), "user_id")
            .select("user_id", "home_city", "act_city", "local_time",
                    F.datediff(F.to_date("ts"), F.col("end_date")).cast("int").alias("days_away")))


def city_stay_stats(stays: DataFrame, min_days: int = 27) -> DataFrame:
    """Per city: number of stays and users, mean and longest stay, stays long enough for a home."""
    return stays.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("user_id").alias("users"),
        F.avg("days").alias("avg_days"), F.max("days").cast("int").alias("max_days"),
        F.count_if(F.col("days") >= min_days).cast("bigint").alias("long_stays"))


def top_travelers(transitions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users who entered a different city most often (ties by id as text).

    ``orderBy().limit(k)`` plans as a take-ordered step that keeps ``k`` rows
    per partition before merging, so only ``k`` rows per task move.
    """
    counts = transitions.groupBy("user_id").agg(F.count(F.lit(1)).alias("travel_count"),
                                                F.count_distinct("city_name").alias("distinct_cities"))
    order = [F.col("travel_count").desc(), F.col("user_id").asc()]
    # At most k rows remain; numbering them in one partition is bounded.
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "travel_count", "distinct_cities")


def intercity_message_flows(enriched: DataFrame, current: DataFrame) -> DataFrame:
    """Direct messages per month from the sender's city to the recipient's current city."""
    m = enriched.where((F.col("event_type") == "message") & F.col("ts").isNotNull()
                       & is_located() & F.col("message_from").isNotNull()
                       & F.col("message_to").isNotNull())
    to = current.select(F.col("user_id").alias("_to"), F.col("act_city").alias("to_city"))
    joined = m.withColumn("_to", F.col("message_to").cast("string")).join(to, "_to", "left")
    return joined.groupBy(F.trunc(F.to_date("ts"), "month").alias("month"),
                          F.col("city_name").alias("from_city"), "to_city").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("message_from").alias("senders"))


def user_city_changes_between(enriched: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Users whose current city at ``t2`` differs from the one at ``t1`` (NULL before any message)."""
    def city_at(t: dt.datetime) -> Column:
        return F.max(F.when(F.col("ts") < ntz_literal(t), F.struct(*MESSAGE_ORDER, "city_name")))
    messages = timed_messages(enriched).where(is_located() & (F.col("ts") < ntz_literal(max(t1, t2))))
    cities = messages.groupBy("user_id").agg(city_at(t1).alias("old"), city_at(t2).alias("new"))
    return (cities.where(F.col("new").isNotNull())
            .select("user_id", F.col("old.city_name").alias("old_city"), F.col("new.city_name").alias("new_city"))
            .where(~F.col("old_city").eqNullSafe(F.col("new_city"))))


def user_mart_as_of(enriched: DataFrame, cutoff: dt.datetime, min_days: int = 27) -> DataFrame:
    """The user mart over events timed before ``cutoff`` only."""
    return user_mart(stored_mart_input(enriched.where(F.col("ts") < ntz_literal(cutoff))), min_days)
