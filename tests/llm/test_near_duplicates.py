"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from placetrail.llm import near_duplicates as nd


def brute_force(rows, width):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    groups = {}
    for (doc, _), r in zip(rows, root):
        groups.setdefault(r, []).append(doc)
    return {(doc, len(s), min(groups[r])) for (doc, _), s, r in zip(rows, sets, root)}


def corpus():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, base = [], [rng.choices(vocabulary, k=120) for _ in range(6)]
    for i in range(90):
        words = list(base[i % 6])
        for _ in range(rng.choice([0, 1, 3, 6, 20])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    return rows + [(90, None), (91, ""), (92, " \n\t"), (93, "One two"), (94, "one  TWO"), (95, "Éa b"), (96, "éa b")]


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for width in (4, 5):
        got = nd.near_duplicate_groups(docs, width).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(rows, width)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "TASK_SETS", 4)
    rows = corpus()
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(rows, 4)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, node string, component string"
    assert nd.near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f", "x", None), (3, "a b c d e f", "x", None), (3, "a b c d e f", "x", None),
            (None, "z", None, None), (9, "word " * 50_000, None, "c")]
    got = sorted(map(tuple, nd.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (None, 1, None, True),
                          (9, 1, 9, True)], key=str)
    kept = nd.keep_one_per_group(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "node", "component"]
    assert sorted((r.doc_id or 0, r.text[:1]) for r in kept.collect()) == [(0, "a"), (0, "z"), (9, "w")]
