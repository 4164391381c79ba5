"""Short codes for vectors: product quantisation with codebooks fitted by Lloyd's rounds over cover trees.

Each Arrow batch of vectors gets a cover tree for every part of the vectors.
A node covers a run of points in tree order, so cumulative sums give the total
of any subtree.  In a round, a subtree whose centre is so much nearer to one
codebook entry than to all others that the triangle inequality settles every
point below it is assigned whole; only ambiguous nodes descend, down to exact
comparisons in the leaves.  Trees are built once and read again in each round.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.vectors import scaled_integers, usable_vectors
from placetrail.session import shared_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# A node with at most this many points is a leaf.
LEAF_POINTS = 24


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(2)


@dataclass
class CoverTree:
    """Points in tree order; node k covers start[k] to end[k], its centre first, and its children lie side by side."""

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Children are centres more than half their parent's radius apart, each with the points that near to it."""
        order = np.arange(len(points))
        nodes = [[0, len(points), float(np.sqrt(_squares(points, points[:1]).max())), 0, 0]]
        for node in nodes:  # grows while it is read
            start, end, radius = node[:3]
            if end - start <= LEAF_POINTS or radius == 0:
                continue
            rest, groups, node[3] = order[start:end], [], len(nodes)
            while len(rest):
                away = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(1))
                near = away <= radius / 2
                nodes.append([start, start + int(near.sum()), float(away[near].max()), 0, 0])
                start = nodes[-1][1]
                groups.append(rest[near])
                rest = rest[~near]
            order[node[0]:end], node[4] = np.concatenate(groups), len(groups)
        start, end, radius, child, children = (np.array(x) for x in zip(*nodes))
        return cls(order, points[order], start, end, radius, child, children)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first place, last place + 1, nearest entry) of runs that cover all points; ties go to the lower entry."""
        nodes, runs = np.zeros(1, np.int64), []
        while len(nodes):
            away = np.sqrt(_squares(self.points[self.start[nodes]], entries))
            nearest = away.argmin(1)
            least = away[np.arange(len(nodes)), nearest]
            away[np.arange(len(nodes)), nearest] = np.inf
            # The margin is far above any rounding error and far below the distance of different whole numbers.
            clear = away.min(1) - least > 2 * self.radius[nodes] + 1e-6
            runs.append((self.start[nodes[clear]], self.end[nodes[clear]], nearest[clear]))
            nodes = nodes[~clear]
            leaves = nodes[self.children[nodes] == 0]
            places = _ranges(self.start[leaves], self.end[leaves])
            runs.append((places, places + 1, _squares(self.points[places], entries).argmin(1)))
            inner = nodes[self.children[nodes] > 0]
            nodes = _ranges(self.child[inner], self.child[inner] + self.children[inner])
        return tuple(np.concatenate(x) for x in zip(*runs))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def plant_trees(vectors: DataFrame) -> DataFrame:
    """A row for each Arrow batch of ``vectors`` (vec_id, label, embedding): its ids, labels and the trees of all parts."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = np.split(scaled_integers(batch.column("embedding"), SCALE), PARTS, axis=1)
                trees = pickle.dumps([CoverTree.build(part) for part in parts])
                ids, labels = (pa.ListArray.from_arrays([0, batch.num_rows], batch.column(name)) for name in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([trees], pa.binary())], ["vec_id", "label", "trees"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(plant, f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary")


def _next_codebooks(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The floor of the mean of the parts nearest to each entry; entries without any stay as they are."""
    shared, size = trees.sparkSession.sparkContext.broadcast(codebooks), codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, len(shared.value[0]), size + 1), np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, (tree, entries) in enumerate(zip(pickle.loads(packed.as_py()), shared.value)):
                    start, end, nearest = tree.assign(entries)
                    total = np.cumsum(np.pad(tree.points, ((1, 0), (0, 0))), axis=0)
                    np.add.at(sums[part], nearest, np.column_stack([total[end] - total[start], end - start]))
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    totals = trees.select("trees").mapInArrow(add_up, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros((PARTS, len(codebooks[0]), size + 1), np.int64)
    for place, total in totals:
        sums.flat[place] = total
    return [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), old) for s, old in zip(sums, codebooks)]


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """Per usable vector: vec_id, code, error, label_error and codebooks_sha256.

    Components count as ``floor(256 * x)``.  Vectors are cut into PARTS equal
    parts, whose codebooks start as the parts of the ENTRIES least vec_ids and
    are refitted ROUNDS times.  code: the nearest entries as two hex digits
    each; error: the squared distances to them; label_error: the errors of all
    vectors with the same label, NULL included.  Rows whose vector is NULL,
    holds a NULL or non-finite number, or differs in length from that of the
    least vec_id are left out; repeated rows count as often as they occur.
    Lengths must be multiples of PARTS and components below 2 ** 20.
    """
    vectors = usable_vectors(embeddings, "vec_id", "label")
    shared_dir(embeddings.sparkSession)
    first = [r.embedding for r in vectors.orderBy("vec_id", "embedding").limit(ENTRIES).collect()]
    codebooks = np.split(np.floor(SCALE * np.array(first or [[0.0] * PARTS])).astype(np.int64), PARTS, axis=1)
    trees = plant_trees(vectors).checkpoint()
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(trees, codebooks)
    shared = embeddings.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, packed in zip(*batch.columns):
                codes, errors = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, (tree, entries) in enumerate(zip(pickle.loads(packed.as_py()), shared.value)):
                    start, end, nearest = tree.assign(entries)
                    places, chosen = _ranges(start, end), np.repeat(nearest, end - start)
                    rows = tree.order[places]
                    codes[rows, part] = chosen
                    errors[rows] += ((tree.points[places] - entries[chosen]) ** 2).sum(1)
                digits = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], pa.string()),
                     pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = trees.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
