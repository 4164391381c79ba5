"""Per-user histories: day grid, stays, home city, transitions, routes and local clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrail.sources.events import is_located
from placetrail.functions.geo import haversine_km
from placetrail.functions.times import month_start, utc_to_local
from placetrail.operators.runs import BUCKET, dealt, run_starts

# A stay of at least this many calendar days makes a city the user's home.
HOME_MIN_DAYS = 27
# Width of the time buckets that split a user's route.  A bucket costs a row of its own, so it holds
# several events of an ordinary user, and a small part of those of a very active one.
ROUTE_BUCKET = "week"


def located_timed(enriched: DataFrame) -> DataFrame:
    """Events of known users with a readable time and a nearest city, of every type."""
    return enriched.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                          & is_located())


def daily_presence(enriched: DataFrame) -> DataFrame:
    """Distinct (user, city, UTC day) with the last time seen there and the row count.

    This aggregation shrinks a user's history to at most one row per city
    and day before any per-user ordering happens.
    """
    return (located_timed(enriched)
            .groupBy("user_id", "city_name", F.to_date("ts").alias("day"))
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events")))


def daily_presence_on_route(enriched: DataFrame, bucket: str = ROUTE_BUCKET) -> DataFrame:
    """:func:`daily_presence` without the row count, from the rows as :func:`city_transitions` deals them.

    A query that needs both then shuffles its events once.  ``bucket`` holds whole days.
    """
    places = dealt(route_places(enriched), "user_id", F.date_trunc(bucket, "ts"))
    return (places.groupBy("user_id", BUCKET, "city_name", F.to_date("ts").alias("day"))
            .agg(F.max("ts").alias("last_ts")).drop(BUCKET))


def local_daily_presence(enriched: DataFrame) -> DataFrame:
    """Distinct (user, city, day) with the last time seen there, by the calendar of each event's own city."""
    return (located_timed(enriched)
            .groupBy("user_id", "city_name", F.to_date(utc_to_local("ts", "city_timezone")).alias("day"))
            .agg(F.max("ts").alias("last_ts")))


def city_stays(presence: DataFrame) -> DataFrame:
    """Runs of active days in one city, with their calendar length.

    Rows are ordered by day, then last time seen, then city.  A row opens a
    stay when it is the user's first or its city differs from the previous
    row's.  The stay number is the count of openings up to and including the
    row's day (a RANGE frame over the day), so all cities of one day share a
    number and a multi-city day never extends the earlier stay.  Silent days
    do not break a stay.  The per-user window runs over day rows, at most
    days x cities per user.
    """
    ordered = Window.partitionBy("user_id").orderBy("day", "last_ts", "city_name")
    by_day = (Window.partitionBy("user_id").orderBy(F.unix_date("day"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("city_name").over(ordered)
    opens = F.when(prev.isNull() | (prev != F.col("city_name")), 1).otherwise(0)
    numbered = (presence.withColumn("_open", opens)
                .withColumn("stay_no", F.sum("_open").over(by_day).cast("bigint")))
    return (numbered.groupBy("user_id", "city_name", "stay_no")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"))
            .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int")))


def home_city(stays: DataFrame, min_days: int = HOME_MIN_DAYS) -> DataFrame:
    """City of each user's most recent stay of at least ``min_days`` (not the longest).

    Equal end dates go to the smaller city name.
    """
    pick = F.min(F.struct((-F.unix_date("end_date")).alias("k"), "city_name",
                          "start_date", "end_date", "days"))
    best = stays.where(F.col("days") >= min_days).groupBy("user_id").agg(pick.alias("s"))
    return best.select("user_id", F.col("s.city_name").alias("home_city"),
                       "s.start_date", "s.end_date", "s.days")


def route_places(enriched: DataFrame, *extra: str) -> DataFrame:
    """What a route is made of: user, time and city of each located event."""
    return located_timed(enriched).select("user_id", "ts", "city_name", *extra)


def city_transitions(enriched: DataFrame, bucket: str = ROUTE_BUCKET,
                     keep_centre: bool = False) -> DataFrame:
    """The events at which each user entered a different city, first city included.

    Ordered by time, then city name.  ``seq`` numbers the entries from 1 and
    ``prev_city`` is the city left behind.  Returning to a city counts again.
    """
    extra = ["city_lat", "city_lon"] if keep_centre else []
    return transitions_of(route_places(enriched, *extra), bucket)


def transitions_of(places: DataFrame, bucket: str = ROUTE_BUCKET) -> DataFrame:
    """The rows of ``places`` (user_id, ts, city_name and any others) at which a user entered a different city."""
    starts = run_starts(places, "user_id", ["ts", "city_name"], "city_name",
                        F.date_trunc(bucket, "ts"), seq_col="seq", prev_col="prev_city")
    first = ["user_id", "seq", "ts", "city_name", "prev_city"]
    return starts.select(*first, *(c for c in places.columns if c not in first))


def user_routes(transitions: DataFrame) -> DataFrame:
    """Each user's ordered list of cities entered, and its length."""
    route = F.sort_array(F.collect_list(F.struct("seq", "city_name")))
    return (transitions.groupBy("user_id")
            .agg(route.alias("_r"))
            .select("user_id", F.size("_r").cast("bigint").alias("travel_count"),
                    F.transform("_r", lambda s: s["city_name"]).alias("travel_array")))


def last_event_local_time(enriched: DataFrame) -> DataFrame:
    """Wall-clock time of each user's last located event, in that event's own city."""
    best = located_timed(enriched).groupBy("user_id").agg(
        F.max(F.struct("ts", "city_name", "city_timezone")).alias("e"))
    return best.select("user_id", F.col("e.city_name").alias("city_name"), F.col("e.ts").alias("ts"),
                       utc_to_local("e.ts", "e.city_timezone").alias("local_time"))


def event_local_times(enriched: DataFrame) -> DataFrame:
    """Each event's wall-clock time and date in its nearest city's zone."""
    local = utc_to_local("ts", "city_timezone")
    return enriched.select("user_id", "event_type", "ts", "city_name", "city_timezone",
                           local.alias("local_ts"), F.to_date(local).alias("local_date"))


def user_travel_distance(enriched_with_centre: DataFrame, bucket: str = ROUTE_BUCKET) -> DataFrame:
    """Kilometres travelled along each user's city route, centre to centre.

    Input must carry ``city_lat, city_lon`` of the nearest city row (so that
    cities sharing a name keep their own centre).  Consecutive entries are
    paired by an equi-join on ``seq``, not by a per-user window.
    """
    t = city_transitions(enriched_with_centre, bucket, keep_centre=True)
    nxt = t.select("user_id", (F.col("seq") - 1).alias("seq"),
                   F.col("city_lat").alias("lat2"), F.col("city_lon").alias("lon2"))
    legs = t.join(nxt, ["user_id", "seq"], "left").select(
        "user_id", haversine_km("city_lat", "city_lon", "lat2", "lon2").alias("km"),
        F.col("lat2").isNotNull().alias("is_leg"))
    return legs.groupBy("user_id").agg(
        F.count_if("is_leg").cast("bigint").alias("legs"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("travel_km"))


def user_activity_summary(enriched: DataFrame) -> DataFrame:
    """Per user: first and last seen, counts by type, active days, cities and unlocated rows."""
    t = F.col("event_type")
    return (enriched.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(t == "message").cast("bigint").alias("messages"),
        F.count_if(t == "reaction").cast("bigint").alias("reactions"),
        F.count_if(t == "subscription").cast("bigint").alias("subscriptions"),
        F.count_if(t.isNull() | ~t.isin("message", "reaction", "subscription"))
        .cast("bigint").alias("other_events"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
        F.count_distinct("city_name").alias("cities"),
        F.count_if(F.col("lat").isNull()).cast("bigint").alias("unlocated")))


def user_registrations(zoned: DataFrame) -> DataFrame:
    """Each user's first timed event: when, on which day, of which type and in which zone.

    Among events at the earliest time, the zone is the smallest non-NULL one
    and the type the smallest non-NULL one, chosen independently.  Both come
    from one aggregation: the minimum of (time, NULL flag, value).
    """
    timed = zoned.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    agg = timed.groupBy("user_id").agg(
        F.min(F.struct("ts", F.col("zone_id").isNull().alias("n"), "zone_id")).alias("z"),
        F.min(F.struct("ts", F.col("event_type").isNull().alias("n"), "event_type")).alias("t"))
    return agg.select("user_id", F.col("z.ts").alias("reg_ts"), F.to_date("z.ts").alias("reg_date"),
                      F.col("t.event_type").alias("reg_type"), F.col("z.zone_id").alias("zone_id"))


def registration_retention(registrations: DataFrame, events: DataFrame) -> DataFrame:
    """Of the users who registered in a month and zone, how many are active in each later month.

    ``registrations`` as from :func:`user_registrations`.  A user is active in
    a month with any timed event.  Everyone is active in the month of their
    registration, so that row also gives the size of the group.
    """
    months = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("user_id", F.to_date(F.date_trunc("month", "ts")).alias("month")).distinct())
    cohorts = registrations.select("user_id", month_start("reg_date").alias("reg_month"), "zone_id")
    after = F.round(F.months_between("month", "reg_month")).cast("int")
    active = (months.join(cohorts, "user_id").groupBy("reg_month", "zone_id", after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    registered = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("reg_month", "zone_id"))
    return (active.withColumn("registered", registered)
            .select("reg_month", "zone_id", "months_after", "registered", "active",
                    (F.col("active") / F.col("registered")).alias("share")))
