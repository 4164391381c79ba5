"""Greedy tiling against a plain search, and planted benchmark passages."""

import random
import tracemalloc

import numpy as np

from placetrail.llm import decontaminate as dc


def plain_tiles(item, text):
    """Lengths of the tiles when the longest unmarked common run is marked again and again."""
    a, b, sizes = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] is not None and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < dc.MIN_RUN:
            return sizes
        sizes.append(n)
        a[-i:n - i], b[-j:n - j] = [None] * n, [None] * n


def test_tiles_equal_a_plain_search():
    rng = random.Random(8)
    for _ in range(60):
        item = [rng.randrange(1, 40) for _ in range(40)]
        cuts = sorted(rng.sample(range(40), 3))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, 40])]
        rng.shuffle(parts)
        text = [w for p in parts for w in [*p, rng.randrange(40, 50)]]
        tiles = dc.tile(np.array(item, np.uint64), np.array(text, np.uint64))
        assert all(item[a:a + n] == text[b:b + n] for a, b, n in tiles)
        assert sum(n for *_, n in tiles) >= sum(plain_tiles(item, text)) > 0
        assert len({i for a, _, n in tiles for i in range(a, a + n)}) == sum(n for *_, n in tiles)


def test_planted_passages(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(12)] + [(90, None), (91, ""), (92, "too short"), (None, "a b c d e f")]

    def around(text):
        return " ".join(rng.choices(words, k=50)) + " " + text + " " + " ".join(rng.choices(words, k=50))

    halves = items[1][1].split()
    rows = [(0, around(items[0][1].upper().replace(" ", ", "))), (1, around(" ".join(halves[15:] + ["x"] + halves[:15]))),
            (2, around(" ".join(items[2][1].split()[:10]))), (3, around("")), (4, None), (5, ""), (None, around(items[5][1])),
            (6, "a b c d e f " * 20_000), (0, "clean text")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {(0, 0), (1, 1), (None, 5), (6, None)}
    assert {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, benchmark).collect()} == want
    monkeypatch.setattr(dc, "BLOCK_WORDS", 70)
    assert {(r.doc_id, r.item_id) for r in dc.benchmark_matches(docs, benchmark).collect()} == want
    clean = dc.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in clean.collect()) == sorted((i, t or "") for i, t in [*rows[2:6], rows[8]])
    assert dc.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert dc.benchmark_matches(docs.limit(0), benchmark).collect() == []


def test_repeated_words_need_little_memory():
    item, text = np.ones(200, np.uint64), np.ones(100_000, np.uint64)
    tracemalloc.start()
    tiles = dc.tile(item, text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tiles == [(0, 0, 200)] and peak < 300 << 20


def test_columns_with_clashing_names(spark):
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words, 1, 2, 3), (2, "clean", 4, 5, 6)], "doc_id bigint, text string, _text int, digest int, row int")
    benchmark = spark.createDataFrame([(9, words)], "item_id bigint, text string")
    assert [tuple(r) for r in dc.drop_contaminated(docs, benchmark).collect()] == [(2, "clean", 4, 5, 6)]
