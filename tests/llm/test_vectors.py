"""Vector codes against plain Lloyd rounds, and whitening against a library's eigenvectors."""

import hashlib
import random

import numpy as np

from placetrail.llm import vector_codes as vc
from placetrail.llm.whitening import pivoted_cholesky, rotate_columns, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, n int"


def made_vectors(count, size, seed):
    """Made-up rows in clusters, some exact copies, with broken vectors among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (9, size))
    rows = [(i * 7 % 10_007, (centres[i % 9] + rng.normal(0, 0.03, size)).astype(np.float32).tolist(), None if i % 5 == 0 else i % 3, "x", 1)
            for i in range(count)]
    rows += [(90_000 + i, rows[0][1], 1, "x", 1) for i in range(300)]
    broken = [None, [], [None] + [0.1] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.5] * (size + 16)]
    return rows, [(-1 if v is None else 95_000 + i, v, 1, "x", 1) for i, v in enumerate(broken)]


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    parts = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(int).reshape(len(rows), 16, -1).transpose(1, 0, 2)
    books = [p[:64].copy() for p in parts]
    for step in range(3):
        away = [((p[:, None] - b[None]) ** 2).sum(2) for p, b in zip(parts, books)]
        codes = [a.argmin(1) for a in away]
        if step < 2:
            for p, b, c in zip(parts, books, codes):
                for k in set(c.tolist()):
                    b[k] = p[c == k].sum(0) // (c == k).sum()
    errors = sum(a.min(1) for a in away)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, r in enumerate(rows)}, digest


def test_codes_equal_plain_rounds(spark):
    for count, size in ((2_000, 32), (20, 16)):
        rows, broken = made_vectors(count, size, count)
        want, digest = plain_codes(rows)
        labels = {r[0]: r[2] for r in rows}
        sums = {}
        for vec_id, (_, error) in want.items():
            sums[labels[vec_id]] = sums.get(labels[vec_id], 0) + error
        mixed = rows + broken
        random.Random(1).shuffle(mixed)
        got = vc.vector_codes(spark.createDataFrame(mixed, SCHEMA).repartition(3)).collect()
        assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
        assert all(r.label_error == sums[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in got)
    assert vc.vector_codes(spark.createDataFrame(broken[:1], SCHEMA)).collect() == []


def test_tree_settles_whole_subtrees():
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [500, 0], [0, 500]])
    points = centres[rng.integers(0, 3, 3_000)] + rng.integers(-9, 9, (3_000, 2))
    start, end, nearest = vc.CoverTree.build(points).assign(centres)
    assert (end - start).sum() == 3_000 and len(start) < 20 and set(nearest) == {0, 1, 2}


def test_whitening_equals_library(spark):
    rows, broken = made_vectors(700, 24, 3)
    got = whiten(spark.createDataFrame(rows + broken, SCHEMA).repartition(3)).collect()
    ids, x = [r[0] for r in rows], np.floor(1024 * np.array([r[1] for r in rows], np.float64)) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    n, exact = len(x), x.astype(np.int64)
    deviations = dict(zip(ids, ((n * exact - exact.sum(0)) ** 2).sum(1).tolist()))
    assert len(got) == 8 * n
    for component in range(1, 9):
        want = dict(zip(ids, (x - x.mean(0)) @ vectors[:, -component] / np.sqrt(values[-component])))
        mine = [r for r in got if r.component == component]
        sign = np.sign(mine[0].whitened * want[mine[0].vec_id])
        assert max(abs(r.whitened - sign * want[r.vec_id]) for r in mine) < 1e-6
        assert all(abs(r.explained - values[-component] / values.sum()) < 1e-9 for r in mine)
    assert all(r.n == n and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-6 for r in got)


def test_whitening_without_variance(spark):
    same = [(i, [0.25] * 16, 1, "x", 1) for i in range(4)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).collect() == []
    line = same[:2] + [(9, [0.5] + [0.25] * 15, 1, "x", 1)]
    assert {(r.vec_id, r.component) for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {(0, 1), (1, 1), (9, 1)}
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_factors():
    rng = np.random.default_rng(2)
    half = rng.normal(size=(12, 7))
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    turned = rotate_columns(factor)
    assert factor.shape == (12, 7) and np.allclose(factor @ factor.T, matrix) and np.allclose(turned @ turned.T, matrix)
    assert np.allclose(turned.T @ turned, np.diag((turned ** 2).sum(0)), atol=1e-9)
