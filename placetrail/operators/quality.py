"""Data-quality accounting of the raw feed: issues per load date, quarantine, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import valid_position
from placetrail.functions.times import parse_utc_timestamp
from placetrail.sources.events import (KNOWN_EVENT_TYPES, flat_actor_id, flatten_events,
                                       nest_raw_columns, raw_event_columns)
from placetrail.sources.schemas import RAW_FLAT_COLUMNS

# Row-level issues, in report order; 'repeat' counts each extra copy of a row.
QUALITY_ISSUES = ("no_actor", "bad_time", "unlocated", "bad_position", "unknown_type", "late", "repeat")


def issue_flags(flat_raw: DataFrame) -> DataFrame:
    """Adds one boolean column per row-level issue to rows of :func:`raw_event_columns`.

    The parsed time is produced once, through a one-row generator, so the
    two flags that use it do not each carry a copy of the parser.
    """
    t = F.col("event_type")
    both = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    parsed = flat_raw.select("*", F.inline(F.array(F.struct(
        parse_utc_timestamp(F.col("ev_datetime")).alias("_ts")))))
    return parsed.withColumns({
        "no_actor": flat_actor_id().isNull(),
        "bad_time": F.col("_ts").isNull(),
        "unlocated": ~valid_position("lat", "lon"),
        "bad_position": both & ~valid_position("lat", "lon"),
        "unknown_type": t.isNull() | ~t.isin(*KNOWN_EVENT_TYPES),
        "late": F.col("_ts").isNotNull() & (F.to_date("_ts") < F.col("date")),
    }).drop("_ts")


def event_quality_report(raw: DataFrame) -> DataFrame:
    """Rows affected by each issue per load date, with their share of the date's rows.

    Identical rows are first grouped with their copy count (a map-side
    partial aggregation collapses hot copies before the shuffle); issues are
    evaluated once per distinct row and weighted by the count, and each copy
    after the first is a repeat.  Only issues with affected rows appear.
    """
    distinct = raw_event_columns(raw).groupBy(*RAW_FLAT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    return issues_per_date(issue_flags(distinct))


def issues_per_date(flagged: DataFrame) -> DataFrame:
    """The report from distinct raw rows: their ``date``, issue flags and number of ``copies``."""
    n = F.col("copies")
    per_date = flagged.groupBy("date").agg(
        F.sum(n).alias("_total"),
        *[F.sum(F.when(F.col(i), n).otherwise(0)).alias(i) for i in QUALITY_ISSUES if i != "repeat"],
        F.sum(n - 1).alias("repeat"))
    stacked = per_date.select(
        "date", "_total",
        F.explode(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("rows"))
                            for i in QUALITY_ISSUES])).alias("x"))
    return (stacked.where(F.col("x.rows") > 0)
            .select("date", "x.issue", "x.rows", (F.col("x.rows") / F.col("_total")).alias("share")))


def quarantine_reason(flat_raw: DataFrame) -> DataFrame:
    """Adds ``reason``: the first of no_actor, bad_time, unknown_type that applies, else NULL."""
    f = issue_flags(flat_raw)
    reason = (F.when(F.col("no_actor"), "no_actor").when(F.col("bad_time"), "bad_time")
              .when(F.col("unknown_type"), "unknown_type"))
    return f.withColumn("reason", reason).select(*RAW_FLAT_COLUMNS, "reason")


def late_arrival_report(main_events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Per source ('main', 'late') and load date: timed rows, late rows, largest lag, early rows."""
    tagged = (main_events.select(F.lit("main").alias("source"), "date", "ts")
              .unionByName(late_events.select(F.lit("late").alias("source"), "date", "ts")))
    lag = F.datediff("date", F.to_date("ts"))
    return (tagged.where(F.col("ts").isNotNull()).withColumn("lag_days", lag)
            .groupBy("source", "date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("lag_days") > 0).cast("bigint").alias("late_rows"),
                F.max(F.greatest(F.col("lag_days"), F.lit(0))).cast("int").alias("max_lag_days"),
                F.count_if(F.col("lag_days") < 0).cast("bigint").alias("early_rows")))


def flat_events_of(flat_raw: DataFrame) -> DataFrame:
    """:func:`flatten_events` for rows already in the ``ev_`` layout."""
    return flatten_events(nest_raw_columns(flat_raw))
