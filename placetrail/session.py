"""Session helpers: the settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct and scalable results.  UTC is the
# only time zone the feed uses; adaptive execution re-plans joins and splits
# skewed partitions at runtime (one account makes a tenth of all rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Stages whose generated method would exceed the JVM's JIT limit (8000
    # bytes of bytecode) fall back to split, compiled expressions instead of
    # running interpreted; the nearest-city expression needs this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings a job applies to whatever session it is given.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "placetrail",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Apply the job settings: UTC session time (every time in the feed is UTC)
    and the code-generation size limit (see :data:`RECOMMENDED_CONF`)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder for lineage cuts and job outputs that every executor can reach.

    The cluster names it in ``spark.checkpoint.dir``.  In local mode a fresh
    temporary folder is made and registered when the setting is absent; on a
    cluster the setting is required, since a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        # setCheckpointDir adds a random sub-folder under the folder it was given.
        base = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage")
        base = tempfile.mkdtemp(prefix="placetrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
