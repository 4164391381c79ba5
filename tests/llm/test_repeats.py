"""Repeated strings against a brute-force search over all windows."""

import hashlib
import random
from collections import Counter

import numpy as np

from placetrail.llm import repeats


def brute_force(rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((doc, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages, rows = [prose(n) for n in (190, 199, 200, 201, 207, 230, 400, 900)], []
    for i in range(120):
        parts = [prose(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            p = list(rng.choice(passages))
            if rng.random() < 0.5:
                p[rng.randrange(len(p))] = "X"
            cut = rng.randrange(30)
            parts += ["".join(p)[cut:], prose(rng.choice([0, 1, 5, 250]))]
        rows.append((i, "".join(parts)))
    return rows + [(120, None), (121, ""), (122, "a" * 500), (123, "ab" * 400), (124, passages[6]), (125, passages[6]),
                   (None, passages[6]), (125, passages[6]), (126, prose(500) * 2), (127, "x" * 199)]


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, owner int").repartition(5)
    assert sorted(map(tuple, repeats.removal_report(docs).collect()), key=str) == brute_force(rows)
    assert repeats.removal_report(docs.limit(0)).collect() == []


def test_multikey_order():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 5, 50_000), rng.integers(-9, 9, 50_000), rng.integers(0, 1000, 50_000)]
    rows = np.stack(columns, axis=1)
    assert (rows[repeats.multikey_order(columns)] == rows[np.lexsort(columns[::-1])]).all()
