"""Zone activity: weekly and monthly counts per city zone, and related profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.times import month_start, utc_to_local, week_start
from placetrail.operators.nearest import with_nearest_city
from placetrail.operators.positions import MESSAGE_ORDER, timed_messages
from placetrail.sources.events import is_located, is_message

COUNT_TYPES = ("message", "reaction", "subscription")


def zone_tagged(events: DataFrame) -> DataFrame:
    """Rows of ``inherit_message_position`` plus ``zone_id``, from events whose
    message rows carry their ``city_name``.

    Messages keep their own position and city.  Every other row takes its
    user's latest-message position and that message's city, through one
    equi-join on the user (adaptive execution splits the partition of a very
    active user); rows without a user or a timed message get NULL.
    """
    cols = [c for c in events.columns if c not in ("city_name", "city_timezone", "distance_km",
                                                     "city_lat", "city_lon", "day")]
    latest = (timed_messages(events).groupBy("user_id")
              .agg(F.max(F.struct(*MESSAGE_ORDER, "city_name")).alias("m"))
              .select("user_id", F.col("m.lat").alias("_ilat"), F.col("m.lon").alias("_ilon"),
                      F.col("m.city_name").alias("_izone")))
    own = F.coalesce(is_message(), F.lit(False))
    inherited = {"lat": F.when(own, F.col("lat")).otherwise(F.col("_ilat")),
                 "lon": F.when(own, F.col("lon")).otherwise(F.col("_ilon")),
                 "zone_id": F.when(own, F.col("city_name")).otherwise(F.col("_izone"))}
    joined = events.withColumn("city_name", F.when(own, F.col("city_name"))).join(latest, "user_id", "left")
    return joined.select(*[inherited.get(c, F.col(c)).alias(c) for c in cols],
                         inherited["zone_id"].alias("zone_id"))


def zoned_events(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Events at their inherited positions, tagged with the zone (city name) there.

    The city search runs only on message rows (other rows enter it without a
    position); every other row borrows the city of its user's latest message.
    """
    own = F.coalesce(is_message(), F.lit(False))
    probe = events.withColumns({"_mlat": F.when(own, F.col("lat")), "_mlon": F.when(own, F.col("lon"))})
    tagged = with_nearest_city(probe, cities, lat="_mlat", lon="_mlon").drop(
        "_mlat", "_mlon", "city_timezone", "distance_km")
    return zone_tagged(tagged)


def with_calendar(zoned: DataFrame) -> DataFrame:
    """Timed rows with their UTC day, the Monday of that week and the first of the month."""
    day = F.to_date("ts")
    return zoned.where(F.col("ts").isNotNull()).withColumns(
        {"day": day, "week": week_start(day), "month": month_start(day)})


def _type_counts() -> list:
    """``messages``, ``reactions`` and ``subscriptions``: rows of exactly that type."""
    t = F.col("event_type")
    return [F.count_if(t == k).cast("bigint").alias(f"{k}s") for k in COUNT_TYPES]


def zone_weekly_counts(zoned: DataFrame) -> DataFrame:
    """Per (month, week, zone): messages, reactions, subscriptions and registrations.

    A week that crosses a month boundary gives one row per month.  Rows of
    unknown type count in no type column.  One pass: rows are first reduced
    to (month, week, zone, user) groups holding the type counts and the
    group's earliest time.  The earliest group of a user (then the smallest
    non-NULL zone) is where the user registered.  A user has at most one group
    per zone and week, so even a very active one is a small window.
    """
    groups = with_calendar(zoned).groupBy("month", "week", "zone_id", "user_id").agg(
        *_type_counts(), F.min("ts").alias("first_ts"))
    in_order = Window.partitionBy("user_id").orderBy("first_ts", F.col("zone_id").asc_nulls_last(), "month", "week")
    registered = F.col("user_id").isNotNull() & (F.row_number().over(in_order) == 1)
    return groups.withColumn("registrations", registered.cast("bigint")).groupBy("month", "week", "zone_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "reactions", "subscriptions", "registrations")])


def zone_monthly_counts(weekly: DataFrame) -> DataFrame:
    """Per (month, zone): the weekly counts summed; exact because month is in the weekly key."""
    return weekly.groupBy("month", "zone_id").agg(
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("messages", "reactions", "subscriptions", "registrations")])


def zone_mart_rows(weekly: DataFrame) -> DataFrame:
    """The zone mart layout: each week row repeats its month's totals.

    The month totals come from a window over (month, zone), whose partitions
    hold at most six week rows.
    """
    month = Window.partitionBy("month", "zone_id")
    names = {"messages": "message", "reactions": "reaction", "subscriptions": "subscription",
             "registrations": "user"}
    cols = [F.col(src).alias(f"week_{dst}") for src, dst in names.items()]
    cols += [F.sum(src).over(month).cast("bigint").alias(f"month_{dst}") for src, dst in names.items()]
    return weekly.select("month", "zone_id", "week", *cols)


def zone_weekly_active_users(zoned: DataFrame) -> DataFrame:
    """Distinct active users and distinct message senders per (month, week, zone)."""
    cal = with_calendar(zoned).where(F.col("user_id").isNotNull())
    sender = F.when(is_message(), F.col("user_id"))
    return cal.groupBy("month", "week", "zone_id").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(sender).alias("senders"))


def approx_zone_monthly_distinct_users(zoned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (month, zone)."""
    cal = with_calendar(zoned).where(F.col("user_id").isNotNull())
    return cal.groupBy("month", "zone_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_est"))


def zone_local_daily_counts(enriched: DataFrame) -> DataFrame:
    """Counts per city and local calendar day, each event at its own position and zone."""
    rows = enriched.where(F.col("ts").isNotNull() & is_located())
    local_date = F.to_date(utc_to_local("ts", "city_timezone"))
    return rows.groupBy("city_name", local_date.alias("local_date")).agg(
        F.count(F.lit(1)).alias("events"), *_type_counts(),
        F.count_distinct("user_id").alias("users"))


def zone_local_hourly_activity(local_times: DataFrame) -> DataFrame:
    """Events by local weekday (1 = Monday) and hour per city, with each cell's share."""
    rows = local_times.where(F.col("local_ts").isNotNull())
    weekday = ((F.dayofweek("local_ts") + 5) % 7 + 1).cast("int")
    cells = rows.groupBy("city_name", weekday.alias("weekday"),
                         F.hour("local_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "message").cast("bigint").alias("messages"))
    # At most 7 x 24 cells per city.
    per_city = Window.partitionBy("city_name")
    return cells.withColumn("share", F.col("events") / F.sum("events").over(per_city))
