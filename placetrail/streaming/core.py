"""Stream sources, tables of changed rows and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placetrail.sources.schemas import RAW_EVENT_SCHEMA
from placetrail.sources.tables import child_folders, current_version, replace_table

_BATCH = "_batch"
_CHANGES = "changes-"


def raw_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw nested feed as a stream of Parquet files under the declared schema.

    ``path`` is a folder (or glob) that new feed files land in.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def file_glob(path: str) -> str:
    """A glob matching exactly one stored file, so that a single file can be streamed."""
    base = path.rstrip("/")
    return f"{base[:-1]}[{base[-1]}]"


def publish_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's changed rows to the table at ``path``.

    A batch holds the current state of the keys it touched, and only those
    are written, to a folder of the batch's own.  A batch that is replayed
    after a restart publishes a new version of its folder, so it counts once.
    The table belongs to the stream with one checkpoint.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.withColumn(_BATCH, F.lit(batch_id).cast("bigint")), f"{path}/{_CHANGES}{batch_id:019d}")
    return apply


def read_current(spark: SparkSession, path: str, keys: list[str], only: DataFrame | None = None) -> DataFrame:
    """The newest row of every key in a table of :func:`publish_changes`; with ``only``, of the keys that it names."""
    folders = [current_version(spark, f"{path}/{name}") for name in child_folders(spark, path, _CHANGES)]
    rows = spark.read.parquet(*filter(None, folders))
    found = rows if only is None else rows.join(only, only.columns, "left_semi")
    newest = found.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), _BATCH).alias("row"))
    return newest.select("row.*").drop(_BATCH)


def read_current_groups(spark: SparkSession, path: str, key: str) -> DataFrame:
    """All rows that the newest batch of every ``key`` published, where a batch holds a key's rows as a whole."""
    folders = [current_version(spark, f"{path}/{name}") for name in child_folders(spark, path, _CHANGES)]
    rows = spark.read.parquet(*filter(None, folders))
    return rows.join(rows.groupBy(key).agg(F.max(_BATCH).alias(_BATCH)), [key, _BATCH]).drop(_BATCH)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
