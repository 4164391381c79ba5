"""Reading embedding vectors into matrices inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` and ``embedding`` of all rows whose vector is there and holds finite numbers only.

    All vectors must have one length: that of the least vec_id counts, and rows
    with another length are left out too.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = embeddings.select(*columns, "embedding").where(F.col("embedding").isNotNull() & finite)
    first = kept.agg(F.min_by(F.size("embedding"), F.struct("vec_id", F.size("embedding")))).first()[0]
    return kept.where(F.size("embedding") == (first or 0))


def scaled_integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(vectors), -1)
