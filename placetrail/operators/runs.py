"""Neighbours and runs in long per-key sequences without putting a whole key in one task.

A user's events, ordered by time, form runs of equal city.  A plain
``lag`` over ``Window.partitionBy(user)`` would send all of one user's
events to one task; one account alone makes a tenth of the feed.  Here the
sequence is cut into time buckets: neighbours are found inside each (key,
bucket) window, and buckets are stitched with their first and last rows.
Only bucket-level rows (bounded by the time span) are ever windowed by key
alone.  Both functions read their input once: the rows are dealt by (key,
bucket) first, and the window and the stitching share that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def dealt(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """Rows with a key and a bucket, dealt over the tasks by both; equal calls in one query share their shuffle."""
    return (df.withColumn(BUCKET, bucket).where(F.col(key).isNotNull() & F.col(BUCKET).isNotNull())
            .repartition(key, BUCKET))


def run_starts(df: DataFrame, key: str, order: list[str], value: str, bucket: Column,
               seq_col: str = "seq", prev_col: str = "prev_value") -> DataFrame:
    """Rows of ``df`` that start a run of equal ``value`` in each key's ordered sequence.

    ``order`` gives the sequence order within a key; ``bucket`` must be
    non-decreasing along it (a time truncation of the leading timestamp).
    ``value`` must be non-NULL.  Adds ``seq_col`` (1-based number of the run)
    and ``prev_col`` (value of the previous run, NULL for the first).
    """
    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*order)
    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    # The join below needs both keys; said here, it holds for both branches, which can then share the shuffle.
    starts = (dealt(df, key, bucket)
              .withColumn("_prev", F.lag(value).over(in_bucket))
              .where(F.col("_prev").isNull() | (F.col(value) != F.col("_prev")))
              .withColumn("_run", F.row_number().over(in_bucket)))
    # Whole rows are compared, so that this branch needs the columns of the other one and shares its shuffle.
    row, place = F.struct(*df.columns), F.struct(*order)
    goes_on = (F.col("_first") == F.col("_before")).eqNullSafe(True).cast("int")
    buckets = (starts.groupBy(key, BUCKET)
               .agg(F.min_by(row, place)[value].alias("_first"), F.max_by(row, place)[value].alias("_last"),
                    F.count(F.lit(1)).alias("_runs"))
               .withColumn("_before", F.lag("_last").over(by_bucket))
               .withColumn("_goes_on", goes_on)
               .withColumn("_offset", F.coalesce(F.sum(F.col("_runs") - F.col("_goes_on")).over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_goes_on"))
               .select(key, BUCKET, "_before", "_goes_on", "_offset"))
    return (starts.join(buckets, [key, BUCKET]).where(F.col("_run") > F.col("_goes_on"))
            .select(*df.columns, (F.col("_offset") + F.col("_run")).cast("bigint").alias(seq_col),
                    F.coalesce("_prev", "_before").alias(prev_col)))


def consecutive_rows(df: DataFrame, key: str, order: list[str], bucket: Column) -> DataFrame:
    """(key, before, after): each two neighbours in a key's sequence of distinct ``order`` values, as structs.

    ``bucket`` as in :func:`run_starts`.  Repeated rows count once.
    """
    in_bucket = Window.partitionBy(key, BUCKET).orderBy("after")
    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    rows = (df.select(key, F.struct(*order).alias("after"), bucket.alias(BUCKET)).repartition(key, BUCKET))
    inside = rows.withColumn("before", F.lag("after").over(in_bucket)).where(F.col("before") != F.col("after"))
    across = (rows.groupBy(key, BUCKET).agg(F.min("after").alias("after"), F.max("after").alias("_last"))
              .withColumn("before", F.lag("_last").over(by_bucket)).where(F.col("before").isNotNull()))
    return inside.select(key, "before", "after").unionAll(across.select(key, "before", "after"))
