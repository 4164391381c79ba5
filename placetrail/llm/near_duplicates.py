"""Near-duplicate documents: bands of minimum hashes find candidates, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.fingerprints import in_groups, word_shingles
from placetrail.operators.graph import component_labels
from placetrail.session import shared_dir

# Sixteen sorted orders whose neighbours share at least three leading hashes miss a pair
# of similarity 0.8 with probability (1 - 0.8**3) ** 16, about one in 100,000.
ORDERS = 16
MIN_DEPTH = 3
LABEL_HASHES = 4
# A group compared in one task holds at most about this many shingles and sets.
TASK_SHINGLES = 2_000_000
TASK_SETS = 1500


def _sketcher(width: int):
    """Arrow function: (doc_id, text) to (doc_id, set digest, set size, forest labels)."""
    factors = np.random.default_rng(7).integers(1, 2**62, ORDERS * LABEL_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, labels = [], [], []
            texts = [(t or b"").lower() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for _, group in in_groups(texts):
                for shingles in word_shingles(group, width):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        digests.append(None)
                        labels.append(None)
                        continue
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    low = np.full(len(factors), 2**64 - 1, np.uint64)
                    for at in range(0, len(shingles), 4096):  # bounds memory for very long texts
                        low = np.minimum(low, (shingles[at:at + 4096, None] * factors).min(axis=0))
                    labels.append((low >> np.uint64(32)).astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(labels, pa.binary())], ["doc_id", "node", "n_shingles", "labels"])

    return sketch


def _link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours of a sorted run that share the leading MIN_DEPTH hashes.

    Rows (region, node) come sorted.  Every row links to the first row of its
    region in this partition.  Regions that may go on in the next partition
    leave their first node with the region's name, to be joined across it.
    """
    region = head = opening = None
    for batch in batches:
        a, b, open_region = [], [], []
        for key, node in zip(batch.column("region").to_pylist(), batch.column("node").to_pylist()):
            if key != region:
                region, head = key, node
                if opening is None:
                    opening = key
                    a, b, open_region = a + [node], b + [node], open_region + [key]
            elif node != head:
                a.append(head)
                b.append(node)
                open_region.append(None)
        yield _links(a, b, open_region)
    if region is not None and region != opening:
        yield _links([head], [head], [region])


def _links(a: list, b: list, region: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (a, b, region)], ["a", "b", "region"])


def forest_links(sketches: DataFrame) -> DataFrame:
    """Candidate links (a, b) between shingle sets that share a region in any sorted order.

    Each order sorts all distinct sets by its own sequence of minimum hashes.
    Sets with the same first MIN_DEPTH hashes form a region, and all of them
    are linked to its first.  The orders are cut into
    ranges by sampled splitters, so that even a region holding a large part
    of all sets spreads over many tasks.
    """
    sets = sketches.where("node IS NOT NULL").groupBy("node").agg(F.first("labels").alias("labels"))
    size = 4 * LABEL_HASHES
    rows = sets.select("node", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)),
        lambda k: F.substring("labels", k * size + 1, F.lit(size)))).alias("tree", "label"))
    ordered = rows.withColumn("region", F.concat(
        F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.substring("label", 1, 4 * MIN_DEPTH)))
    ordered = (ordered.repartitionByRange("region", "label", "node")
               .sortWithinPartitions("region", "label", "node").select("region", "node"))
    links = ordered.mapInArrow(_link_neighbours, "a binary, b binary, region binary").checkpoint()
    ends = links.where("region IS NOT NULL").select("region", "a")
    across = ends.join(ends.groupBy("region").agg(F.min("a").alias("b")), "region").where("a != b")
    return links.where("region IS NULL").select("a", "b").unionByName(across.select("a", "b"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all the sets with each other."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, name, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(name, kind="stable")
    name, owner = name[order], owner[order]
    shared = np.zeros((n, n), np.int64)
    common = uses >= 16
    column = np.cumsum(common) - 1
    for at in range(0, int(common.sum()), 2048):
        here = common[name] & (column[name] >= at) & (column[name] < at + 2048)
        table = np.zeros((n, 2048), np.float32)
        table[owner[here], column[name[here]] - at] = 1
        shared += (table @ table.T).astype(np.int64)
    rare = ~common[name]
    name, owner = name[rare], owner[rare]
    for step in range(1, 16):
        same = name[step:] == name[:-step]
        pairs = np.bincount(owner[:-step][same] * n + owner[step:][same], minlength=n * n).reshape(n, n)
        shared += pairs + pairs.T
    return shared


def _confirmer(width: int, percent: int):
    """Arrow function over one group of candidate texts: a link from each confirmed set to its component's first."""

    def confirm(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        texts = [t.lower() for t in table.column("text").cast(pa.binary()).to_pylist()]
        sets = [s for _, group in in_groups(texts) for s in word_shingles(group, width)]
        shared, sizes = _overlaps(sets), np.array([len(s) for s in sets])
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        left, a, b = np.ones(len(sets), bool), [], []
        for i in range(len(sets)):
            if not left[i]:
                continue
            left[i] = False
            edge = np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & left)
                left[edge] = False
                a += [nodes[i]] * len(edge)
                b += [nodes[j] for j in edge]
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return confirm


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % similar.

    Similarity is intersection over union of the distinct shingles of the
    whole text, with A-Z in lower case and words split at white space.  Texts
    with equal sets are one node from the start.  Sets that the forest links
    form clusters; each cluster's full sets are compared exactly, in blocks
    of bounded size when the cluster is large, and only confirmed links join
    components.

    Returns per input row: doc_id, n_shingles, component_id (smallest doc_id
    of the component) and kept (doc_id = component_id).  A text without words
    (or NULL) has no shingles and stays alone.  Rows with a NULL doc_id take
    part; a component of such rows only has a NULL component_id and keeps
    them.  Repeated rows get equal results.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketch = _sketcher(width)
    sketches = docs.mapInArrow(
        sketch, f"doc_id {id_type}, node binary, n_shingles bigint, labels binary").checkpoint()
    clusters = component_labels(forest_links(sketches), "a", "b")
    weights = sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.max("n_shingles").alias("weight"), F.min("doc_id").alias("doc_id"))
    members = clusters.join(weights, "node")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("weight") / TASK_SHINGLES), F.ceil(F.count(F.lit(1)) / TASK_SETS)).alias("blocks"))
    dealt = (clusters.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "component", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    texts = docs.where("text IS NOT NULL").mapInArrow(_with_node(width), "node binary, text string")
    wanted = texts.join(clusters.select("node"), "node").groupBy("node").agg(F.first("text").alias("text"))
    links = wanted.join(dealt, "node").groupBy("component", "low", "high").applyInArrow(
        _confirmer(width, percent), "a binary, b binary")
    found = component_labels(links, "a", "b")
    placed = (sketches.drop("labels").join(found, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    firsts = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return placed.join(firsts, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _with_node(width: int):
    """Arrow function: (doc_id, text) to (set digest, text) for texts with words."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            texts = [t.lower() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for _, group in in_groups(texts):
                digests += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                            for s in word_shingles(group, width)]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), batch.column("text")], ["node", "text"])

    return name


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest doc_id stays.

    All columns of ``docs`` are kept.  Rows count as one document when doc_id
    and text agree, so a doc_id that occurs with different texts loses none of
    them, and a NULL doc_id (smaller than any other) is an id like the rest.
    """
    key = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), width, percent)
    kept = groups.where("kept").select(F.col("doc_id").alias("key"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
