"""The event store: enriched events written once, late deliveries merged in, marts refreshed."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placetrail.plans.layout import by_event_day
from placetrail.plans.marts import USER_MART_COLUMNS, USER_MART_INPUT, stored_mart_input, user_mart
from placetrail.sources.events import dedupe_raw_events, raw_event_columns
from placetrail.sources.schemas import EVENT_PAYLOAD_FIELDS, RAW_EVENT_SCHEMA, RAW_FLAT_COLUMNS
from placetrail.sources.tables import (COMPRESSION, current_version, move_in, read_table, remove_own_folder,
                                       replace_table)

# Partition column that keeps the deliveries of a raw store apart.
DELIVERY = "delivery"
# Partition column within a delivery: the load date as text.
LOAD_DAY = "load_day"
# Keys over which the events of one user are dealt in a join.
SPREAD = 32
_STORE_SCHEMA = T.StructType([
    *(f for f in RAW_EVENT_SCHEMA if f.name != "event"),
    *(T.StructField(f"ev_{name}", kind) for name, kind in EVENT_PAYLOAD_FIELDS),
    T.StructField(DELIVERY, T.StringType()), T.StructField(LOAD_DAY, T.StringType())])


def write_enriched_store(enriched: DataFrame, path: str) -> DataFrame:
    """Persist enriched events partitioned by UTC event day and read them back.

    Writing again replaces the whole table; a stopped write leaves the
    previous table readable (see :func:`replace_table`).
    """
    replace_table(by_event_day(enriched), path, partition_by=["day"])
    cols = enriched.columns + ["day"]
    return read_table(enriched.sparkSession, path).select(*cols)


def read_raw_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a raw store (the ``ev_`` layout), deliveries together."""
    return _stored(spark, current_version(spark, path)).select(*RAW_FLAT_COLUMNS)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORE_SCHEMA).parquet(folder)


def _by_load_day(rows: DataFrame) -> DataFrame:
    """Rows with the partition column LOAD_DAY, large days cut over several tasks and small ones merged."""
    return rows.hint("rebalance", "date").withColumn(LOAD_DAY, F.coalesce(F.col("date").cast("string"), F.lit("none")))


def _row_equal(left: DataFrame, right: DataFrame):
    """Null-safe equality of all raw columns; grouping and join keys treat NaN as equal to NaN."""
    cond = None
    for c in RAW_FLAT_COLUMNS:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def merge_delivery(spark: SparkSession, store_path: str, delivery_raw: DataFrame) -> int:
    """Add the distinct rows of a raw delivery that the store does not hold yet; returns rows added."""
    return merge_delivery_rows(spark, store_path, raw_event_columns(delivery_raw))


def merge_delivery_rows(spark: SparkSession, store_path: str, rows: DataFrame) -> int:
    """Add distinct rows (``ev_`` layout) that the store does not hold yet; returns rows added.

    The store is a Parquet table of delivery folders, each partitioned by load
    day.  Equal rows have equal load dates, so only the days that occur in
    ``rows`` are read to find the new ones, with a left anti join on all
    columns (NULL equal to NULL).  These are written in full to a staging
    folder, then renamed into the store's current version in one step, so a
    merge stopped midway leaves the store as it was and can simply be rerun.
    Merging the same rows again adds nothing.
    """
    version = current_version(spark, store_path)
    if not version:
        _start_store(store_path, rows.select(*RAW_FLAT_COLUMNS).limit(0))
        version = current_version(spark, store_path)
    days = [r[0] for r in _by_load_day(rows.select("date").distinct()).select(LOAD_DAY).collect()]  # a few at most: calendar days
    incoming = rows.select(*RAW_FLAT_COLUMNS).distinct()
    stored = _stored(spark, version).where(F.col(LOAD_DAY).isin(days)).select(*RAW_FLAT_COLUMNS)
    fresh = _by_load_day(incoming.join(stored, _row_equal(incoming, stored), "left_anti"))
    stamp = uuid.uuid4().hex[:16]
    staging = f"{store_path.rstrip('/')}/_staging-{stamp}"
    fresh.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(LOAD_DAY).parquet(staging)
    added = _stored(spark, staging).count()
    if added:
        move_in(spark, staging, f"{version}/{DELIVERY}={stamp}")
    else:
        remove_own_folder(spark, staging)
    return added


def _start_store(store_path: str, rows: DataFrame) -> None:
    _write_store(store_path, _by_load_day(rows))


def _write_store(store_path: str, rows: DataFrame) -> None:
    replace_table(rows.withColumn(DELIVERY, F.lit("initial")), store_path, partition_by=[DELIVERY, LOAD_DAY])


def replace_raw_store(store_path: str, rows: DataFrame) -> None:
    """Replace the store as a whole with the given rows (``ev_`` layout), repeats included."""
    _start_store(store_path, rows.select(*RAW_FLAT_COLUMNS))


def filter_raw_store(spark: SparkSession, store_path: str, keep: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the store as a whole with the rows that ``keep`` leaves of it.

    ``keep`` only drops rows and does not move them between tasks.  Each file
    read holds one load day, so the rows are written where they are, without
    a shuffle, and no more files are written than were read.
    """
    _write_store(store_path, keep(_stored(spark, current_version(spark, store_path))).select(*RAW_FLAT_COLUMNS, LOAD_DAY))


def create_raw_store(spark: SparkSession, store_path: str, feed_raw: DataFrame) -> None:
    """Start a store from a feed, one row per distinct raw row, replacing any store at the path."""
    _start_store(store_path, dedupe_raw_events(feed_raw).select(*RAW_FLAT_COLUMNS))


def upsert_user_mart(stored_mart: DataFrame, refreshed: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored rows of untouched users plus recomputed rows of touched users."""
    keep = stored_mart.join(touched, "user_id", "left_anti")
    return keep.select(*USER_MART_COLUMNS).unionByName(refreshed.select(*USER_MART_COLUMNS))


def refresh_touched_users(enriched_all: DataFrame, touched: DataFrame, min_days: int = 27) -> DataFrame:
    """User mart rows recomputed for ``touched`` users only, over their full history.

    A left semi join restricts the history to touched users before any
    per-user work, so the cost grows with the delivery's users, not the feed.
    Each user's events are dealt over SPREAD keys, as one account alone makes
    a tenth of the feed, and the events found are stored for the mart.
    """
    part = F.pmod(F.hash("ts", "lat", "lon"), F.lit(SPREAD))
    keys = touched.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    events = enriched_all.select(*USER_MART_INPUT).withColumn("_part", part)
    return user_mart(stored_mart_input(events.join(keys, ["user_id", "_part"], "left_semi")), min_days)
