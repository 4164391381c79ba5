"""A learned home city for users without a long stay.

A logistic regression judges each city that a user was seen in by the user's
activity there.  It learns from the users whose home is known from a long stay.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.logistic import fit_logistic, with_score
from placetrail.functions.times import utc_to_local
from placetrail.operators.timeline import city_stays, home_city, located_timed

FEATURES = ["event_share", "day_share", "night_share", "weekend_share", "months_since"]
# One user in so many is held out when the model is tested.
TEST_PART = 5


def daily_activity(enriched: DataFrame) -> DataFrame:
    """``daily_presence`` with the events at night (21 to 7 o'clock) and at weekends, by the city's own clock."""
    local = utc_to_local("ts", "city_timezone")
    return (located_timed(enriched).groupBy("user_id", "city_name", F.to_date("ts").alias("day"))
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
                 F.count_if((F.hour(local) < 7) | (F.hour(local) >= 21)).alias("night"),
                 F.count_if(F.weekday(local) >= 5).alias("weekend")))


def city_features(daily: DataFrame) -> DataFrame:
    """Per user and city: the share of the user's activity that falls there, and how long ago they were last seen there."""
    user = Window.partitionBy("user_id")  # a row per city
    cities = daily.groupBy("user_id", "city_name").agg(
        F.sum("events").alias("event"), F.count(F.lit(1)).alias("day"), F.sum("night").alias("night"),
        F.sum("weekend").alias("weekend"), F.max("day").alias("last_day"))
    shares = [F.coalesce(F.try_divide(c, F.sum(c).over(user)), F.lit(0.0)).alias(f"{c}_share")
              for c in ("event", "day", "night", "weekend")]
    return cities.select("user_id", "city_name", *shares,
                         (F.datediff(F.max("last_day").over(user), "last_day") / 30).alias("months_since"))


def fit_home_model(features: DataFrame, homes: DataFrame) -> PipelineModel | None:
    """The model learned from users with a known ``home_city``; None when they do not tell cities apart."""
    known = features.join(homes.select("user_id", "home_city"), "user_id")
    return fit_logistic(known.withColumn("label", (F.col("city_name") == F.col("home_city")).cast("double")), FEATURES)


def predict_homes(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(user_id, home_city, score): each user's most likely city, ties by name.

    Without a model the score is the city's share of the user's events.
    """
    scored = features.withColumn("score", F.col("event_share")) if model is None else with_score(features, model)
    best = scored.groupBy("user_id").agg(F.min(F.struct((-F.col("score")).alias("k"), "city_name")).alias("b"))
    return best.select("user_id", F.col("b.city_name").alias("home_city"), (-F.col("b.k")).alias("score"))


def predict_missing_homes(daily: DataFrame) -> DataFrame:
    """Predicted homes of the users without a long stay, from rows of :func:`daily_activity`."""
    features, homes = city_features(daily), home_city(city_stays(daily))
    return predict_homes(features.join(homes, "user_id", "left_anti"), fit_home_model(features, homes))


def held_out_accuracy(daily: DataFrame) -> DataFrame:
    """One row: held-out users with a known home, and the share of right answers by the model and two simple rules.

    The rules take the city with most of the user's events, and the most
    frequent home of all other users.
    """
    features, homes = city_features(daily), home_city(city_stays(daily)).select("user_id", "home_city")
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(TEST_PART)) == 0
    model, test = fit_home_model(features, homes.where(~held_out)), features.where(held_out)
    common = homes.where(~held_out).agg(F.mode("home_city", True)).first()[0]
    answers = (homes.where(held_out).withColumnRenamed("home_city", "home")
               .join(predict_homes(test, model).select("user_id", F.col("home_city").alias("model")), "user_id")
               .join(predict_homes(test, None).select("user_id", F.col("home_city").alias("busiest")), "user_id")
               .withColumn("common", F.lit(common).cast("string")))
    return answers.agg(F.count(F.lit(1)).alias("users"), *(
        F.avg((F.col(c) == F.col("home")).cast("double")).alias(f"{c}_accuracy") for c in ("model", "busiest", "common")))
