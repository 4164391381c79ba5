"""Physical layout of written event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_event_day(enriched: DataFrame) -> DataFrame:
    """Enriched events with their UTC event ``day``, laid out for a day-partitioned write.

    The rebalance hint lets adaptive execution cut each day into tasks of
    the advisory size: a large day is split over many tasks and small days
    are merged, so there is neither one task per day nor one file per task
    and day.
    """
    return enriched.withColumn("day", F.to_date("ts")).hint("rebalance", "day")


def by_user(enriched: DataFrame) -> DataFrame:
    """Enriched events with each user's rows together, in time order.

    Worth its shuffle when many aggregations per user follow: each task then
    reduces whole users before it sends anything, and sorted rows compress
    well.  A very active user is split over several tasks.
    """
    return enriched.hint("rebalance", "user_id").sortWithinPartitions("user_id", "ts")
