"""Next-city prediction from the city transitions of all users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def transition_counts(transitions: DataFrame) -> DataFrame:
    """How often users moved from ``from_city`` to ``to_city`` (rows of ``city_transitions``)."""
    return (transitions.where(F.col("prev_city").isNotNull())
            .groupBy(F.col("prev_city").alias("from_city"), F.col("city_name").alias("to_city"))
            .agg(F.count(F.lit(1)).alias("moves")))


def next_city_model(counts: DataFrame) -> DataFrame:
    """Per origin city: the most frequent destination (ties by name) and its share of moves.

    A first-order frequency model.  Its windows run per origin over at most
    one row per destination city, so they are bounded by the city list.
    """
    per_origin = Window.partitionBy("from_city")
    ranked = Window.partitionBy("from_city").orderBy(F.col("moves").desc(), F.col("to_city").asc())
    return (counts.withColumn("probability", F.col("moves") / F.sum("moves").over(per_origin))
            .withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") == 1)
            .select("from_city", F.col("to_city").alias("next_city"), "probability"))


def predict_next_city(transitions: DataFrame, model: DataFrame | None = None) -> DataFrame:
    """Each user's predicted next city from the city they last entered.

    ``next_city`` is NULL when nobody has ever left that city.
    """
    model = model if model is not None else next_city_model(transition_counts(transitions))
    last = (transitions.groupBy("user_id").agg(F.max(F.struct("seq", "city_name")).alias("l"))
            .select("user_id", F.col("l.city_name").alias("last_city")))
    return (last.join(model.withColumnRenamed("from_city", "last_city"), "last_city", "left")
            .select("user_id", "last_city", "next_city", "probability"))


def held_out_accuracy(transitions: DataFrame) -> DataFrame:
    """Fit on all but each user's last move, predict that move, report accuracy.

    Returns one row: users evaluated, correct predictions, accuracy, and the
    accuracy of always predicting the most common destination overall.
    """
    last_seq = transitions.groupBy("user_id").agg(F.max("seq").alias("_last"))
    t = transitions.join(last_seq, "user_id")
    train = t.where(F.col("seq") < F.col("_last"))
    test = t.where((F.col("seq") == F.col("_last")) & F.col("prev_city").isNotNull())
    model = next_city_model(transition_counts(train))
    scored = test.join(model.withColumnRenamed("from_city", "prev_city"), "prev_city", "left")
    # The single most common destination, as a literal for the baseline.
    top = (transition_counts(train).groupBy("to_city").agg(F.sum("moves").alias("m"))
           .orderBy(F.col("m").desc(), F.col("to_city")).limit(1).collect())
    top_city = F.lit(top[0]["to_city"] if top else None).cast("string")
    hit = F.col("next_city") == F.col("city_name")
    return scored.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(hit).cast("bigint").alias("correct"),
        (F.count_if(hit) / F.count(F.lit(1))).alias("accuracy"),
        (F.count_if(top_city == F.col("city_name")) / F.count(F.lit(1))).alias("baseline_accuracy"))
