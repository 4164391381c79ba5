"""Latest messages and current cities: where each user is now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.operators.runs import run_starts
from placetrail.sources.events import is_located, is_message

# Tie order of one user's messages: time, then message id, then position,
# NULL lowest.  ``max`` of a struct in this field order picks the latest.
MESSAGE_ORDER = ["ts", "message_id", "lat", "lon"]

# Width of the time buckets that split a user's sequence for run detection.
RUN_BUCKET = "hour"


def timed_messages(events: DataFrame) -> DataFrame:
    """Messages with a known sender and a readable time."""
    return events.where(is_message() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def latest_message(events: DataFrame) -> DataFrame:
    """Each user's newest timed message: ``user_id, ts, lat, lon, message_id``.

    Taken even when unlocated; an older located message never replaces it.
    An aggregation (with a map-side partial step) rather than a per-user
    window, so a very active user does not land whole in one task.
    """
    best = timed_messages(events).groupBy("user_id").agg(
        F.max(F.struct(*MESSAGE_ORDER)).alias("m"))
    return best.select("user_id", "m.ts", "m.lat", "m.lon", "m.message_id")


def current_city(enriched: DataFrame) -> DataFrame:
    """City and zone of each user's newest *located* message: ``user_id, act_city, act_timezone, ts``."""
    located = timed_messages(enriched).where(is_located())
    best = located.groupBy("user_id").agg(
        F.max(F.struct(*MESSAGE_ORDER, "city_name", "city_timezone")).alias("m"))
    return best.select("user_id", F.col("m.city_name").alias("act_city"),
                       F.col("m.city_timezone").alias("act_timezone"), "m.ts")


def daily_current_city(enriched: DataFrame) -> DataFrame:
    """Per user and UTC day with a located message: the city of that day's last message."""
    located = timed_messages(enriched).where(is_located())
    per_day = located.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.max(F.struct(*MESSAGE_ORDER, "city_name")).alias("m"),
        F.count(F.lit(1)).alias("messages"))
    return per_day.select("user_id", "day", F.col("m.city_name").alias("city_name"), "messages")


def current_city_history(enriched: DataFrame, bucket: str = RUN_BUCKET) -> DataFrame:
    """Slowly changing history of each user's current city, one row per period.

    A period starts at a user's first located message and at every message
    whose city differs from the previous one.  ``valid_to`` is the start of
    the next period; the last period is open and current.
    """
    located = timed_messages(enriched).where(is_located()).select(
        "user_id", *MESSAGE_ORDER, "city_name")
    starts = run_starts(located, "user_id", MESSAGE_ORDER, "city_name",
                        F.date_trunc(bucket, "ts"), seq_col="seq")
    periods = starts.select("user_id", "seq", "city_name", F.col("ts").alias("valid_from"))
    following = periods.select("user_id", (F.col("seq") - 1).alias("seq"),
                               F.col("valid_from").alias("valid_to"))
    return (periods.join(following, ["user_id", "seq"], "left")
            .select("user_id", "city_name", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def inherit_message_position(events: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Every non-message row takes the position of its user's latest message.

    Messages keep their own position.  All other rows, of any type and even
    when they carry a position, take the latest message's position, even if
    that message is later or unlocated.  Rows without a user, or whose user
    has no timed message, end up unlocated.
    """
    latest = latest if latest is not None else latest_message(events)
    cols = events.columns
    msgs = events.where(is_message())
    others = (events.where(~is_message() | F.col("event_type").isNull()).drop("lat", "lon")
              .join(latest.select("user_id", "lat", "lon"), "user_id", "left"))
    return msgs.select(*cols).unionByName(others.select(*cols))
