"""Reading the raw event feed and turning it into flat, typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.functions.geo import valid_position
from placetrail.functions.times import parse_utc_timestamp
from placetrail.sources.schemas import EVENT_PAYLOAD_FIELDS, RAW_EVENT_SCHEMA, RAW_FLAT_COLUMNS

KNOWN_EVENT_TYPES = ("message", "reaction", "subscription")


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The nested feed under the declared schema, values exactly as stored.

    Fields missing from a file read as NULL; fields not declared are not read.
    No filter is applied, so every job sees the full history.
    """
    return spread(spark.read.schema(RAW_EVENT_SCHEMA).parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Parallelism floor for the per-row work that follows a scan.

    Parquet splits at row-group boundaries, so a feed stored as one large
    row group is read by one task, and time parsing and city search would
    then run on one core.  When a scan yields fewer partitions than the
    cluster has cores, its rows are spread round-robin over that many
    partitions.  A feed of many files already yields enough partitions and
    is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def raw_event_columns(raw: DataFrame) -> DataFrame:
    """The nested feed with each payload field lifted to an ``ev_<field>`` column."""
    return raw.select(
        "event_type", "lat", "lon", "date",
        *[F.col(f"event.{name}").alias(f"ev_{name}") for name, _ in EVENT_PAYLOAD_FIELDS])


def nest_raw_columns(flat_raw: DataFrame) -> DataFrame:
    """Inverse of :func:`raw_event_columns`: back to the nested feed layout."""
    return flat_raw.select(
        "event_type", "lat", "lon", "date",
        F.struct(*[F.col(f"ev_{name}").alias(name) for name, _ in EVENT_PAYLOAD_FIELDS]
                 ).alias("event"))


def actor_id(user="event.user", reaction_from="event.reaction_from",
             subscription_user="event.subscription_user",
             message_from="event.message_from") -> Column:
    """First non-NULL actor field as text, whatever the event type.

    Every input is cast to string before ``coalesce``; under ANSI rules a
    mixed coalesce would otherwise become numeric and fail on text ids.
    """
    return F.coalesce(*[F.col(c).cast("string")
                        for c in (user, reaction_from, subscription_user, message_from)])


def flat_actor_id() -> Column:
    """:func:`actor_id` over the ``ev_`` columns of :func:`raw_event_columns`."""
    return actor_id("ev_user", "ev_reaction_from", "ev_subscription_user", "ev_message_from")


def flatten_events(raw: DataFrame) -> DataFrame:
    """One flat, typed row per raw row: actor id, UTC time and a checked position.

    Positions are kept only when both coordinates are present, not NaN and in
    range; otherwise both become NULL and the row is unlocated.  Repeated raw
    rows stay repeated.

    The derived columns leave through a one-row generator: a later filter on
    them (``ts IS NOT NULL``, ``user_id IS NOT NULL``) stays above it instead
    of being pushed down with a copy of the time parser inlined, while
    filters on stored columns still reach the Parquet scan.
    """
    located = valid_position("lat", "lon")
    derived = F.struct(
        actor_id().alias("user_id"),
        parse_utc_timestamp(F.col("event.datetime")).alias("ts"),
        F.when(located, F.col("lat")).alias("lat"),
        F.when(located, F.col("lon")).alias("lon"))
    stored = [F.col("event_type"), F.col("date"),
              F.col("event.message_from").alias("message_from"),
              F.col("event.message_to").alias("message_to"),
              F.col("event.channel_id").alias("channel_id"),
              F.col("event.subscription_channel").alias("subscription_channel"),
              F.col("event.message_id").alias("message_id")]
    return raw.select(*stored, F.inline(F.array(derived))).select(
        "user_id", "event_type", "ts", "lat", "lon", "date", "message_from", "message_to",
        "channel_id", "subscription_channel", "message_id")


def parse_event_times(raw: DataFrame) -> DataFrame:
    """The time text of each raw row with its parsed UTC value and a readability flag."""
    ts = parse_utc_timestamp(F.col("event.datetime"))
    return raw.select(F.col("event.datetime").alias("raw"), ts.alias("ts"),
                      ts.isNotNull().alias("ok"))


def sample_raw_events(spark: SparkSession, path: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Independent sample of the feed's rows (not users); every row is kept when ``fraction >= 1``.

    A row is drawn by a hash of the seed, its file and its place in the file,
    so the same seed gives the same rows however the scan is split, and
    repeated rows are drawn independently.
    """
    rows = spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)
    if fraction < 1.0:
        # Below the table's folder: one write gives its files the same name in every partition folder.
        file = F.substring_index("_metadata.file_path", path.rstrip("/").rsplit("/", 1)[-1], -1)
        draw = F.pmod(F.xxhash64(F.lit(seed), file, "_metadata.row_index"), F.lit(1 << 40))
        rows = rows.where(draw < F.lit(int(max(fraction, 0.0) * (1 << 40))))
    return spread(rows)


def dedupe_raw_events(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, all fields compared, NULL equal to NULL.

    Spark's grouping normalises NaN, so NaN equals NaN too.  The distinct runs
    as a hash aggregate with a map-side partial step, so many copies of one
    row collapse before the shuffle.
    """
    return raw_event_columns(raw).distinct().select(*RAW_FLAT_COLUMNS)


def is_message() -> Column:
    """Case-sensitive test for message rows."""
    return F.col("event_type") == F.lit("message")


def is_located() -> Column:
    """True for rows with a checked position.

    Operators test the position columns rather than the nearest-city
    columns: a filter on a derived column is pushed below the projection
    that derives it, which would copy the nearest-city search into the
    filter.  With a validated, non-empty city list the two tests agree.
    """
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()
