"""Connected components of any graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.session import shared_dir


def _attach_to_smallest(edges: DataFrame) -> DataFrame:
    """One contraction step over edges (hi, lo), hi > lo.

    First every node sends its larger neighbours to the smallest node it
    knows, then every node and its smaller neighbours do the same.  Both
    halves keep the components as they are.  The smallest neighbour is an
    aggregation joined back to the edges, so the neighbours of one node are
    never gathered in one place.
    """
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    outward = (both.join(low, "u").where(F.col("v") > F.col("u"))
               .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
    low = outward.groupBy("hi").agg(F.min("lo").alias("m"))
    inward = outward.join(low, "hi").where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return inward.unionByName(low.select("hi", F.col("m").alias("lo"))).distinct()


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node with an edge; component is its smallest node.

    Steps of :func:`_attach_to_smallest` repeat until the edges no longer
    change; then each component is a star around its smallest node.  Long
    chains shrink geometrically, so a few dozen steps suffice for any graph.
    Each step is cut off with ``checkpoint()`` in the shared folder.  Edges
    with a NULL end and self-loops are ignored.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    current = pairs.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    state = None
    while True:
        current = current.checkpoint()
        before, state = state, current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        current = _attach_to_smallest(current)
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def connected_components(edges: DataFrame, src: str = "user_left", dst: str = "user_right") -> DataFrame:
    """Label every node with the smallest node id (as text) of its component, and the size."""
    labels = component_labels(edges, src, dst)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")
