"""The streaming jobs: enrichment, running counts, latest positions, registrations,
contacts, travel routes, delivery merging and quality monitoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.operators.nearest import with_nearest_city
from placetrail.operators.positions import MESSAGE_ORDER, RUN_BUCKET, timed_messages
from placetrail.operators.quality import QUALITY_ISSUES, issue_flags, issues_per_date
from placetrail.operators.social import contact_messages
from placetrail.operators.timeline import located_timed, transitions_of
from placetrail.plans.store import merge_delivery_rows, read_raw_store
from placetrail.sources.events import flatten_events, raw_event_columns
from placetrail.sources.schemas import RAW_FLAT_COLUMNS
from placetrail.sources.tables import read_table
from placetrail.streaming.core import publish_changes, raw_event_stream, read_current, read_current_groups, run_to_end


def _start(df: DataFrame, checkpoint: str, mode: str = "update", batch_fn=None, sink: str | None = None,
           partition_by: list[str] | None = None):
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        return writer.outputMode(mode).foreachBatch(batch_fn).start()
    writer = writer.outputMode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(sink)


def _one_feed(spark: SparkSession, sources: list[str]) -> DataFrame:
    """The raw rows of several folders as one stream."""
    return reduce(DataFrame.unionByName, [raw_event_stream(spark, source) for source in sources])


def stream_enrich_events(spark: SparkSession, source: str, cities: DataFrame, sink: str,
                         checkpoint: str) -> DataFrame:
    """Tag streamed raw events with their nearest city and append them to a Parquet table.

    The city list is validated before the stream starts (``cities`` comes
    from ``load_cities``).  The file sink commits each micro-batch once
    through its own log, so after a restart no row is lost or repeated.
    Late rows are enriched like any other.  Partitioned by load date.
    """
    enriched = with_nearest_city(flatten_events(raw_event_stream(spark, source)), cities)
    run_to_end(_start(enriched, checkpoint, sink=sink, partition_by=["date"]))
    return read_table(spark, sink).select(*enriched.columns)


def stream_zone_daily_counts(spark: SparkSession, source: str, cities: DataFrame, table: str,
                             checkpoint: str) -> DataFrame:
    """Running counts per UTC day and city (each event at its own position).

    The counts are a streaming aggregation whose state lives in the
    checkpoint; each micro-batch publishes the changed (day, city) rows.
    """
    events = with_nearest_city(flatten_events(raw_event_stream(spark, source)), cities)
    t = F.col("event_type")
    counts = (events.where(F.col("ts").isNotNull())
              .groupBy(F.to_date("ts").alias("day"), "city_name")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(t == "message").cast("bigint").alias("messages"),
                   F.count_if(t == "reaction").cast("bigint").alias("reactions"),
                   F.count_if(t == "subscription").cast("bigint").alias("subscriptions")))
    run_to_end(_start(counts, checkpoint, batch_fn=publish_changes(table)))
    return read_current(spark, table, ["day", "city_name"])


def stream_latest_positions(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Each user's latest message (same order and ties as ``latest_message``), kept current.

    A later-arriving message with an older time does not replace a newer
    one; ``max`` over (ts, message_id, lat, lon) is order-independent.
    """
    msgs = timed_messages(flatten_events(raw_event_stream(spark, source)))
    latest = (msgs.groupBy("user_id").agg(F.max(F.struct(*MESSAGE_ORDER)).alias("m"))
              .select("user_id", "m.ts", "m.lat", "m.lon", "m.message_id"))
    run_to_end(_start(latest, checkpoint, batch_fn=publish_changes(table)))
    return read_current(spark, table, ["user_id"])


def stream_user_registrations(spark: SparkSession, source: str, cities: DataFrame, table: str,
                              checkpoint: str) -> DataFrame:
    """Each user's first timed event, corrected when an earlier one arrives late.

    The city (at the event's own position) and type at the earliest time
    are the smallest non-NULL ones, each kept as the minimum of
    (time, NULL flag, value) in the user's state.
    """
    events = with_nearest_city(flatten_events(raw_event_stream(spark, source)), cities)
    timed = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    regs = (timed.groupBy("user_id").agg(
        F.min(F.struct("ts", F.col("city_name").isNull().alias("n"), "city_name")).alias("c"),
        F.min(F.struct("ts", F.col("event_type").isNull().alias("n"), "event_type")).alias("t"))
        .select("user_id", F.col("c.ts").alias("reg_ts"), F.col("c.city_name").alias("city_name"),
                F.col("t.event_type").alias("reg_type")))
    run_to_end(_start(regs, checkpoint, batch_fn=publish_changes(table)))
    return read_current(spark, table, ["user_id"])


def stream_contact_pairs(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """The set of pairs in contact, with message counts and first time, kept current."""
    m = contact_messages(flatten_events(raw_event_stream(spark, source)))
    pairs = m.groupBy(F.least("sender", "recipient").alias("user_left"),
                      F.greatest("sender", "recipient").alias("user_right")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"))
    run_to_end(_start(pairs, checkpoint, batch_fn=publish_changes(table)))
    return read_current(spark, table, ["user_left", "user_right"])


def stream_city_transitions(spark: SparkSession, sources: list[str], cities: DataFrame, table: str,
                            checkpoint: str) -> DataFrame:
    """Every user's city transitions (as ``city_transitions``), repaired when an event arrives late.

    The state in the checkpoint holds the distinct (time, city) pairs of a
    user's hour, so no event is too late to take its place, repeats change
    nothing, and no state grows with a user's whole history.  A batch publishes
    the runs of the hours it touched; the routes of the users it touched are
    then joined up from their hours and replaced as a whole.
    """
    events = located_timed(with_nearest_city(flatten_events(_one_feed(spark, sources)), cities))
    seen = F.sort_array(F.collect_set(F.struct("ts", "city_name")))
    hours = (events.groupBy("user_id", F.date_trunc(RUN_BUCKET, "ts").alias("hour")).agg(seen.alias("seen"))
             .select("user_id", "hour", F.filter("seen", lambda e, i: ~F.get("seen", i - 1)["city_name"].eqNullSafe(
                 e["city_name"])).alias("runs")))

    def update_routes(batch: DataFrame, batch_id: int) -> None:
        publish_changes(f"{table}/hours")(batch, batch_id)
        session, touched = batch.sparkSession, batch.select("user_id").distinct()
        runs = read_current(session, f"{table}/hours", ["user_id", "hour"], touched).select("user_id", F.inline("runs"))
        publish_changes(f"{table}/routes")(transitions_of(runs), batch_id)

    run_to_end(_start(hours, checkpoint, batch_fn=update_routes))
    return read_current_groups(spark, f"{table}/routes", "user_id")


def stream_merge_deliveries(spark: SparkSession, sources: list[str], store: str,
                            checkpoint: str) -> DataFrame:
    """Ingest deliveries as one stream into a store that holds each distinct raw row once.

    The store itself remembers what was delivered: each micro-batch keeps
    only rows not already stored (an anti join on all columns) and adds
    them as one new delivery folder, renamed into place in one step.  A
    batch replayed after a restart finds its rows stored and adds nothing,
    however far apart two copies arrive; no unbounded streaming state is
    needed.
    """
    feed = _one_feed(spark, sources)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        merge_delivery_rows(batch.sparkSession, store, raw_event_columns(batch))

    run_to_end(_start(feed, checkpoint, mode="append", batch_fn=add_batch))
    return read_raw_store(spark, store)


def stream_quality_monitor(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Running data-quality counts per load date, the same as ``event_quality_report``.

    State: for every distinct raw row a digest of all its columns, its date
    and issue flags, and the number of its copies, so a repeat is any copy
    after the first, whenever it arrives.  The report is summed from the
    published digests; the rows' own content is never kept.
    """
    flagged = issue_flags(raw_event_columns(raw_event_stream(spark, source)))
    # Adding 0.0 turns -0.0 into 0.0, which counts as the same position.
    content = [F.col(c) + F.lit(0.0) if c in ("lat", "lon") else F.col(c) for c in RAW_FLAT_COLUMNS]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(c) for v, c in zip(content, RAW_FLAT_COLUMNS)])), 256))
    issues = [i for i in QUALITY_ISSUES if i != "repeat"]
    copies = flagged.groupBy(digest.alias("digest"), "date", *issues).agg(F.count(F.lit(1)).alias("copies"))
    run_to_end(_start(copies, checkpoint, batch_fn=publish_changes(table)))
    return issues_per_date(read_current(spark, table, ["digest"]))
