"""Channels, contacts and friend suggestions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.functions.times import ntz_literal, utc_to_local
from placetrail.operators.nearest import with_nearest_city
from placetrail.operators.positions import latest_message
from placetrail.operators.spatial import radius_pairs
from placetrail.sources.events import is_message
from placetrail.sources.tables import stored_once

# Friend suggestions: users whose latest messages lie at most this far apart.
FRIEND_RADIUS_KM = 1.0
# A user is a hub when their contacts times their channels exceed this.
HUB_SIZE = 1_000_000
# Pairs sharing a channel are counted between groups of users, in tasks of about this many pairs.
USER_GROUPS = 64
PAIRS_PER_TASK = 2_000_000


def subscriptions(events: DataFrame) -> DataFrame:
    """Distinct (user_id, channel_id) of subscription rows with a user and a channel."""
    return (events.where((F.col("event_type") == "subscription") & F.col("user_id").isNotNull()
                         & F.col("subscription_channel").isNotNull())
            .select("user_id", F.col("subscription_channel").alias("channel_id"))
            .distinct())


def channel_subscriber_counts(events: DataFrame) -> DataFrame:
    """Per channel: subscription rows, distinct subscribers and the pairs they would form."""
    subs = events.where((F.col("event_type") == "subscription")
                        & F.col("subscription_channel").isNotNull())
    counts = subs.groupBy(F.col("subscription_channel").alias("channel_id")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("user_id").alias("subscribers"))
    n = F.col("subscribers")
    return counts.withColumn("pairs", F.shiftright(n * (n - 1), 1))


def shared_channel_pairs(events: DataFrame, leave_out: DataFrame | None = None) -> DataFrame:
    """All unordered pairs of different users sharing a channel, with the count of shared channels.

    Pairs in ``leave_out`` (``user_left``, ``user_right``) are not returned.

    A channel of ``n`` subscribers yields ``n(n-1)/2`` pairs, so pairs are made
    only in the task that counts them and never shuffled.  Users are dealt into
    groups, and each task gets all pairs between certain groups: for each
    channel, the list of its subscribers in either group.  So a subscription
    is sent to at most one task per group, however large its channel.
    """
    subs = stored_once(subscriptions(events), "subscriptions")
    lists = (subs.repartition("channel_id").groupBy("channel_id", _user_group("user_id").alias("group"))
             .agg(F.collect_list("user_id").alias("users")))
    meetings = (lists.toDF("channel_id", "group_a", "users_a").hint("merge")
                .join(lists.toDF("channel_id", "group_b", "users_b"), "channel_id")
                .where((F.col("group_a") < F.col("group_b"))
                       | ((F.col("group_a") == F.col("group_b")) & (F.size("users_a") > 1)))
                .select("group_a", "group_b", "users_a", "users_b", F.lit(True).alias("meet")))
    if leave_out is not None:
        meetings = meetings.unionAll(leave_out.select(
            _user_group("user_left"), _user_group("user_right"), F.array("user_left"), F.array("user_right"),
            F.lit(None).cast("boolean")))

    low, high = F.least("group_a", "group_b"), F.greatest("group_a", "group_b")
    a, b = F.col("a"), F.col("b")
    pairs = (meetings.withColumn("groups", (F.shiftright(high * (high + 1), 1) + low).cast("int"))
             .repartitionById(_pair_tasks(subs), "groups")
             .select("groups", "group_a", "group_b", "users_b", "meet", F.explode("users_a").alias("a"))
             .select("groups", "group_a", "group_b", "meet", "a", F.explode("users_b").alias("b"))
             .where((F.col("group_a") != F.col("group_b")) | (a < b))
             .groupBy("groups", F.least(a, b).alias("user_left"), F.greatest(a, b).alias("user_right")))
    if leave_out is None:
        counted = pairs.agg(F.count(F.lit(1)).alias("shared_channels"))
    else:
        counted = (pairs.agg(F.count("meet").alias("shared_channels"), F.count(F.lit(1)).alias("rows"))
                   .where(F.col("shared_channels") == F.col("rows")))
    return counted.select("user_left", "user_right", "shared_channels")


def _user_group(user: str) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(USER_GROUPS)).cast("int")


def _pair_tasks(subs: DataFrame) -> int:
    """Number of tasks that keeps the pairs of one task in memory; a task has the pairs of two groups at least."""
    n = F.col("count")
    pairs = subs.groupBy("channel_id").count().agg(F.sum(F.shiftright(n * (n - 1), 1))).first()[0] or 0
    cores = subs.sparkSession.sparkContext.defaultParallelism
    return min(max(pairs // PAIRS_PER_TASK + 1, cores), USER_GROUPS * (USER_GROUPS + 1) // 2)


def contact_messages(events: DataFrame) -> DataFrame:
    """Message rows with both ends known and different, ends as decimal text."""
    m = events.where(is_message() & F.col("message_from").isNotNull()
                     & F.col("message_to").isNotNull()
                     & (F.col("message_from") != F.col("message_to")))
    return m.select(F.col("message_from").cast("string").alias("sender"),
                    F.col("message_to").cast("string").alias("recipient"), "ts")


def contact_pairs(events: DataFrame) -> DataFrame:
    """Unordered pairs that exchanged a direct message, with message count and first time.

    Ends are ordered as strings.  ``least``/``greatest`` skip NULLs, so rows
    without a recipient are removed first (a message with no recipient
    contacts nobody).
    """
    m = contact_messages(events)
    return m.groupBy(F.least("sender", "recipient").alias("user_left"),
                     F.greatest("sender", "recipient").alias("user_right")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"))


def uncontacted_channel_pairs(events: DataFrame) -> DataFrame:
    """Shared-channel pairs that never exchanged a message.

    Contacts are left out where the pairs are counted; an anti join would
    shuffle all pairs again.
    """
    return shared_channel_pairs(events, leave_out=contact_pairs(events))


def without_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs that never exchanged a message (left anti join on the pair)."""
    return pairs.join(contacts.select("user_left", "user_right"),
                      ["user_left", "user_right"], "left_anti")


def latest_positions(events: DataFrame) -> DataFrame:
    """Each user's latest-message position, for users whose latest message is located."""
    return latest_message(events).where(F.col("lat").isNotNull()).select("user_id", "lat", "lon")


def nearby_user_pairs(events: DataFrame, km: float = FRIEND_RADIUS_KM) -> DataFrame:
    """Pairs of users whose latest-message positions are at most ``km`` apart."""
    pairs = radius_pairs(latest_positions(events), km, id_col="user_id")
    return pairs.select(F.col("left").alias("user_left"), F.col("right").alias("user_right"),
                        "distance_km")


def shared_channels_of_pairs(pairs: DataFrame, subs: DataFrame) -> DataFrame:
    """Number of common channels for each given pair; pairs with none are dropped.

    Each pair probes with the user who has fewer channels, so a user
    subscribed everywhere never multiplies the work by all its channels.
    Work is the sum over pairs of the smaller channel count.
    """
    degree = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    with_deg = (pairs.join(degree.select(F.col("user_id").alias("user_left"), F.col("n").alias("nl")),
                           "user_left")
                .join(degree.select(F.col("user_id").alias("user_right"), F.col("n").alias("nr")),
                      "user_right"))
    probe_left = F.col("nl") <= F.col("nr")
    oriented = with_deg.select(
        "user_left", "user_right",
        F.when(probe_left, F.col("user_left")).otherwise(F.col("user_right")).alias("probe"),
        F.when(probe_left, F.col("user_right")).otherwise(F.col("user_left")).alias("other"))
    probe_ch = oriented.join(subs.select(F.col("user_id").alias("probe"), "channel_id"), "probe")
    common = probe_ch.join(subs.select(F.col("user_id").alias("other"), "channel_id"),
                           ["other", "channel_id"])
    return common.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("shared_channels"))


def friend_candidates(events: DataFrame, cities: DataFrame, km: float = FRIEND_RADIUS_KM) -> DataFrame:
    """Nearby pairs that share a channel and never talked, with distance, shared channels and zone.

    The radius join runs within each channel, over its subscribers' latest
    positions, and is followed by the anti join against contacts.  So neither
    all pairs of a channel are made nor all neighbours of a crowded place,
    whose number grows with the square of the users there.  ``zone_id`` is the
    city of the left user's latest position.
    """
    positions = latest_positions(events)
    near = radius_pairs(subscriptions(events).join(positions, "user_id"), km, same=["channel_id"])
    shared = near.groupBy(F.col("left").alias("user_left"), F.col("right").alias("user_right")).agg(
        F.min("distance_km").alias("distance_km"), F.count(F.lit(1)).alias("shared_channels"))
    keep = without_contacts(shared, contact_pairs(events))
    zones = with_nearest_city(positions, cities).select(
        F.col("user_id").alias("user_left"), F.col("city_name").alias("zone_id"),
        F.col("city_timezone").alias("zone_timezone"))
    return (keep.join(zones, "user_left", "left")
            .select("user_left", "user_right", "zone_id", "zone_timezone", "distance_km", "shared_channels"))


def friend_mart_rows(candidates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stamps suggestions with the run time and the run time in the left user's zone."""
    run = ntz_literal(as_of)
    return candidates.select("user_left", "user_right", run.alias("processed_dttm"), "zone_id",
                             utc_to_local(run, F.col("zone_timezone")).alias("local_time"))


def top_friend_suggestions(scored: DataFrame, k: int = 5) -> DataFrame:
    """Each user's first ``k`` suggestions: most shared channels, then nearest, then id.

    ``row_number() <= k`` plans as a window group limit, which keeps only
    the top rows per user before and after the shuffle.
    """
    both = scored.select(F.col("user_left").alias("user_id"), F.col("user_right").alias("suggested_id"),
                         "shared_channels", "distance_km").unionByName(
        scored.select(F.col("user_right").alias("user_id"), F.col("user_left").alias("suggested_id"),
                      "shared_channels", "distance_km"))
    w = Window.partitionBy("user_id").orderBy(F.col("shared_channels").desc(),
                                              F.col("distance_km").asc(), F.col("suggested_id").asc())
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "suggested_id", "shared_channels",
                    "distance_km"))


def friend_recommendation_counts(mart: DataFrame) -> DataFrame:
    """Suggestions per zone and the number of distinct users receiving one."""
    pairs = mart.groupBy("zone_id").agg(F.count(F.lit(1)).alias("pairs"))
    ends = mart.select("zone_id", F.explode(F.array("user_left", "user_right")).alias("u"))
    users = ends.groupBy("zone_id").agg(F.count_distinct("u").alias("users"))
    return pairs.join(users, pairs["zone_id"].eqNullSafe(users["zone_id"])).select(
        pairs["zone_id"], "pairs", "users")


def channel_city_audience(events: DataFrame, current: DataFrame) -> DataFrame:
    """Subscribers per channel and current city (NULL city for users without one), with shares."""
    subs = subscriptions(events)
    placed = subs.join(current.select("user_id", F.col("act_city").alias("city_name")),
                       "user_id", "left")
    cells = placed.groupBy("channel_id", "city_name").agg(F.count(F.lit(1)).alias("subscribers"))
    # A channel has at most one row per city plus one for no city.
    per_channel = Window.partitionBy("channel_id")
    return cells.withColumn("share", F.col("subscribers") / F.sum("subscribers").over(per_channel))


def top_channels_per_city(audience: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channels with most current subscribers in each city (ties by channel id)."""
    w = Window.partitionBy("city_name").orderBy(F.col("subscribers").desc(), F.col("channel_id").asc())
    return (audience.where(F.col("city_name").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("city_name", F.col("rank").cast("int"), "channel_id", "subscribers"))


def contact_degree(events: DataFrame) -> DataFrame:
    """Per user: distinct recipients, distinct senders and distinct contacts.

    The three counts come from one union and one aggregation instead of
    joins of three per-user tables.
    """
    m = contact_messages(events).select("sender", "recipient").distinct()
    pairs = m.select(F.least("sender", "recipient").alias("a"),
                     F.greatest("sender", "recipient").alias("b")).distinct()
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (m.select(F.col("sender").alias("user_id"), one.alias("s"), zero.alias("r"), zero.alias("c"))
             .unionByName(m.select(F.col("recipient").alias("user_id"), zero.alias("s"),
                                   one.alias("r"), zero.alias("c")))
             .unionByName(pairs.select(F.col("a").alias("user_id"), zero.alias("s"), zero.alias("r"),
                                       one.alias("c")))
             .unionByName(pairs.select(F.col("b").alias("user_id"), zero.alias("s"), zero.alias("r"),
                                       one.alias("c"))))
    return parts.groupBy("user_id").agg(
        F.sum("s").alias("sent_to"), F.sum("r").alias("received_from"), F.sum("c").alias("contacts"))


def channel_suggestions(events: DataFrame, top: int = 5, min_contacts: int = 2,
                        hub_size: int = HUB_SIZE) -> DataFrame:
    """The ``top`` channels that most of a user's contacts follow and the user does not.

    At least ``min_contacts`` contacts must follow a channel.  Ties go to the
    channel with more followers, then to the smaller id.

    A hub is a contact of many users who follows many channels; pairing all
    of these would take a row per user and channel.  The channels of hubs are
    counted once for all users who know the same hubs, and a user meets those
    counts only where another contact follows the channel, and at the head of
    the list: as many places as the user follows channels, plus ``top``.
    """
    count = F.count(F.lit(1))
    subs = stored_once(subscriptions(events), "subscriptions")
    pairs = stored_once(contact_pairs(events).select("user_left", "user_right"), "contacts")
    links = pairs.toDF("user_id", "contact").unionAll(pairs.select("user_right", "user_left"))
    follows = subs.groupBy("user_id").agg(count.alias("follows"))
    followers = subs.groupBy("channel_id").agg(count.alias("followers"))
    of_contact = subs.withColumnRenamed("user_id", "contact")
    # Few by definition: the sizes of all hubs together are bounded by the numbers of links and subscriptions.
    hubs = F.broadcast(links.groupBy("contact").agg(count.alias("known_by"))
                       .join(follows.withColumnRenamed("user_id", "contact"), "contact")
                       .where(F.col("known_by") * F.col("follows") > hub_size).select("contact"))
    known = links.join(hubs, "contact").groupBy("user_id").agg(F.sort_array(F.collect_list("contact")).alias("hubs"))
    by_hubs = (known.select("hubs").distinct().select("hubs", F.explode("hubs").alias("contact"))
               .join(of_contact, "contact").groupBy("hubs", "channel_id").agg(count.alias("by_hubs")))

    by_others = (links.join(hubs, "contact", "left_anti").join(of_contact, "contact")
                 .groupBy("user_id", "channel_id").agg(count.alias("by_others")))
    mixed = (by_others.join(known, "user_id", "left").join(by_hubs, ["hubs", "channel_id"], "left")
             .select("user_id", "channel_id", (F.col("by_others") + F.coalesce("by_hubs", F.lit(0))).alias("contacts")))
    in_list = Window.partitionBy("hubs").orderBy(F.col("by_hubs").desc(), F.col("followers").desc(), "channel_id")
    listed = (by_hubs.where(F.col("by_hubs") >= min_contacts).join(followers, "channel_id")
              .select("hubs", "channel_id", "by_hubs", F.row_number().over(in_list).cast("bigint").alias("place")))
    heads = known.join(follows, "user_id", "left").select(
        "user_id", "hubs", F.explode(F.sequence(F.lit(1).cast("bigint"), F.coalesce("follows", F.lit(0)) + top)).alias("place"))
    followed = (mixed.unionAll(heads.join(listed, ["hubs", "place"]).select("user_id", "channel_id", "by_hubs"))
                .groupBy("user_id", "channel_id").agg(F.max("contacts").alias("contacts"))
                .where(F.col("contacts") >= min_contacts))
    best = Window.partitionBy("user_id").orderBy(F.col("contacts").desc(), F.col("followers").desc(), "channel_id")
    return (followed.join(subs, ["user_id", "channel_id"], "left_anti").join(followers, "channel_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("user_id", F.col("rank").cast("int"), "channel_id", "contacts", "followers"))


def friend_mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs in exactly one of two friend marts: ``added`` or ``withdrawn``, with the zone of the mart that holds them."""
    keys = ["user_left", "user_right"]
    added = after.join(before, keys, "left_anti").select(*keys, F.lit("added").alias("change"), "zone_id")
    return added.unionAll(before.join(after, keys, "left_anti").select(*keys, F.lit("withdrawn"), "zone_id"))
