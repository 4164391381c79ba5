"""Erasing users from the stored feed and from everything built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.operators.quality import flat_events_of
from placetrail.plans.marts import rebuild_marts
from placetrail.plans.store import filter_raw_store, read_raw_store, replace_raw_store
from placetrail.sources.tables import remove_replaced_versions

# Fields of a raw row that name a user, as sender, recipient or actor.
USER_FIELDS = ("ev_user", "ev_reaction_from", "ev_subscription_user", "ev_message_from", "ev_message_to")
# Requests up to this number are sent to every task; more are joined through a shuffle.
BROADCAST_REQUESTS = 1_000_000


def without_users(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` (``ev_`` layout) that name none of the requested users in any field.

    ``requests`` has user_id as text, compared exactly; numeric fields compare
    as decimal text.  Repeated rows and rows without any user stay.
    """
    asked = _asked(requests)
    return _without(rows, F.broadcast(asked) if _few(asked) else asked)


def _asked(requests: DataFrame) -> DataFrame:
    return requests.where("user_id IS NOT NULL").select(F.col("user_id").cast("string").alias("_asked")).distinct()


def _few(asked: DataFrame) -> bool:
    return asked.limit(BROADCAST_REQUESTS + 1).count() <= BROADCAST_REQUESTS


def _without(rows: DataFrame, asked: DataFrame) -> DataFrame:
    for field in USER_FIELDS:
        rows = rows.join(asked, F.col(field).cast("string") == F.col("_asked"), "left_anti")
    return rows


def erase_users(spark: SparkSession, store_path: str, marts_dir: str, cities: DataFrame, requests: DataFrame,
                as_of: dt.datetime) -> list[str]:
    """Remove every row that names a requested user from the raw store, and rebuild all marts from the rest.

    Each table is replaced as a whole.  Earlier versions that this run wrote
    are deleted; the folders of those that other runs wrote are returned, for
    the storage's own deletion, as they still hold the users' data.  Erasing
    the same users again changes nothing.
    """
    asked = _asked(requests)
    if _few(asked):
        filter_raw_store(spark, store_path, lambda rows: _without(rows, F.broadcast(asked)))
    else:
        replace_raw_store(store_path, _without(read_raw_store(spark, store_path), asked))
    rebuild_marts(flat_events_of(read_raw_store(spark, store_path)), cities, marts_dir, as_of)
    tables = [store_path, *(f"{marts_dir.rstrip('/')}/{name}" for name in ("enriched", "user", "zone", "friend"))]
    return [folder for path in tables for folder in remove_replaced_versions(spark, path)]
