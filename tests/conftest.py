"""Shared fixtures: one local Spark session and the test tables.

The folder holding the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from placetrail.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]", app_name="placetrail-tests", shuffle_partitions=8,
        extra_conf={"spark.ui.enabled": "false", "spark.driver.memory": "4g",
                    "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placetrail-tests-"))
    yield session


def normalise(value):
    """Comparable form of a result value: floats rounded, sequences as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def rows_match(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both row lists hold the same rows (floats within tolerance), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(normalise(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(normalise(v) for v in r) for r in right), key=_sort_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return f"rows differ: {x} vs {y}"
            elif u != v:
                return f"rows differ: {x} vs {y}"
    return None


@pytest.fixture(scope="session")
def odd_events_dir(tmp_path_factory) -> str:
    """The odd event tables (nulls, repeats, repeated keys) with a valid city list.

    The odd city list itself is invalid on purpose; jobs must refuse it.
    """
    root = data_root()
    folder = tmp_path_factory.mktemp("odd-events")
    for name in ("geo_events", "geo_events_late"):
        os.symlink(f"{root}/odd/{name}.parquet", folder / f"{name}.parquet")
    os.symlink(f"{root}/sf0.001/geo_cities.parquet", folder / "geo_cities.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def dataset_dirs(odd_events_dir) -> dict[str, str]:
    return {"odd-events": odd_events_dir, "sf0.001": f"{data_root()}/sf0.001"}
