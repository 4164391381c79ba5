"""How likely two users are to exchange their first message, learned from earlier contacts.

A logistic regression over the pair's shared channels, common contacts and
numbers of contacts, as they stood before a date, learns which pairs got in
contact after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.logistic import fit_logistic, with_score
from placetrail.functions.times import ntz_literal
from placetrail.operators.social import contact_pairs, shared_channels_of_pairs, subscriptions

PAIR = ["user_left", "user_right"]
# What the scores read of the flat events.
EVENT_COLUMNS = ["user_id", "event_type", "ts", "lat", "lon", "message_id", "message_from", "message_to", "subscription_channel"]
FEATURES = ["channels", "common", "closeness", "reach"]
# New contacts in one group of the draw of strangers.
DRAW_GROUP = 10_000


def pair_features(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """``pairs`` (user_left, user_right) with the pair's FEATURES by ``events``; users without contacts count 0."""
    contacts = contact_pairs(events).select(*PAIR)
    links = contacts.toDF("user_id", "channel_id").unionAll(contacts.select("user_right", "user_left"))
    degree = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    # A contact in common is counted like a channel in common.
    found = (pairs.join(shared_channels_of_pairs(pairs, subscriptions(events)), PAIR, "left")
             .join(shared_channels_of_pairs(pairs, links).withColumnRenamed("shared_channels", "shared_contacts"), PAIR, "left")
             .join(degree.toDF("user_left", "nl"), "user_left", "left").join(degree.toDF("user_right", "nr"), "user_right", "left")
             .fillna(0, ["shared_channels", "shared_contacts", "nl", "nr"]))
    return found.select(*pairs.columns, F.log1p("shared_channels").alias("channels"), F.log1p("shared_contacts").alias("common"),
                        (F.col("shared_contacts") / F.sqrt((F.col("nl") + 1) * (F.col("nr") + 1))).alias("closeness"),
                        (F.log1p("nl") + F.log1p("nr")).alias("reach"))


def link_examples(events: DataFrame, since: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Pairs with FEATURES as of ``since`` and ``label``: 1 for first contacts from then on (before ``until``), 0 for strangers.

    Strangers are drawn by joining the left user of each new contact with the
    right user of another one, so both labels hold equally active users.
    """
    first = contact_pairs(events)
    new = first.where(F.col("first_ts") >= ntz_literal(since))
    if until is not None:
        new = new.where(F.col("first_ts") < ntz_literal(until))
    new = new.select(*PAIR).checkpoint()
    order = F.xxhash64(*PAIR)
    drawn = Window.partitionBy(F.pmod(order, F.lit(new.count() // DRAW_GROUP + 1))).orderBy(order, *PAIR)
    other = new.select("user_left", F.lag("user_right").over(drawn).alias("other")).where(F.col("user_left") != F.col("other"))
    strangers = (other.select(F.least("user_left", "other").alias("user_left"), F.greatest("user_left", "other").alias("user_right"))
                 .distinct().join(first, PAIR, "left_anti"))
    pairs = new.withColumn("label", F.lit(1.0)).unionAll(strangers.withColumn("label", F.lit(0.0))).checkpoint()
    return pair_features(pairs, events.where(F.col("ts") < ntz_literal(since))).checkpoint()


def fit_link_model(examples: DataFrame) -> PipelineModel | None:
    """The model learned from :func:`link_examples`; None when they do not show both labels."""
    return fit_logistic(examples, FEATURES)


def score_pairs(pairs: DataFrame, events: DataFrame, since: dt.datetime) -> DataFrame:
    """(user_left, user_right, score) of ``pairs``, by a model of the contacts made from ``since`` on.

    Without any such contacts there is nothing to learn from, and scores are NULL.
    """
    model = fit_link_model(link_examples(events, since))
    if model is None:
        return pairs.select(*PAIR, F.lit(None).cast("double").alias("score"))
    return with_score(pair_features(pairs.select(*PAIR), events), model).select(*PAIR, "score")
