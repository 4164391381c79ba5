"""Quality statistics against plain Python, and the verdict on separable made-up text."""

import math
import random
import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from placetrail.llm import quality

LABELS = "doc_id bigint, quality int, toxic int"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one two", "é # | &\n\nx\nx\n x", "a " * 7, "a " * 8, "a " * 9, "a b c d e f g h " * 2,
             "w " * 30_000, "a\u00a0b \x0bc\x1cd"]
    for _ in range(60):
        texts.append(" ".join(rng.choices("abc", k=rng.randrange(60)) + rng.choices("xyz\n", k=30)))
    rows = list(enumerate(texts)) + [(None, "z"), (3, "one two")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = quality.word_statistics(docs).select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:] == expected(r.text), r.text


def test_verdict_and_columns(spark):
    rng = random.Random(4)
    good, junk = [f"word{i}" for i in range(300)], [f"buy{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(good if i % 4 else junk, k=80)), "x", "y") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bucket string, words string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)] + [(None, 1, 0), (3, 1, 0), (5, None, None)], LABELS)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 4}
    without = quality.keep_good(docs, spark.createDataFrame([], LABELS))
    assert without.count() == 200
    assert quality.keep_good(spark.createDataFrame([], docs.schema), labels).count() == 0


def ngram_hashes(text):
    """Words and word pairs as the 64-bit hashes that Spark gives them; the last word stands alone once more."""
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    one = [xxhash.xxh64_intdigest(struct.pack("<Q", w), 42) for w in words]
    return words + [xxhash.xxh64_intdigest(struct.pack("<Q", b), a) for a, b in zip(one, words[1:])] + one[-1:]


def test_ratios_equal_plain_python(spark):
    rng = random.Random(6)
    words = ["über", "a", "#", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, [1 + i % (2 + d % 3) for i in range(63)], k=rng.randrange(90))) for d in range(60)] + [None, ""]
    good = set(range(0, 62, 3))
    count = quality.MIN_BUCKETS
    buckets = [[h % count for h in ngram_hashes(t)] for t in texts]
    raw, trusted = Counter(b for x in buckets for b in x), Counter(b for i in good for b in buckets[i])
    share = trusted.total() / raw.total()
    ratio = {b: math.log((trusted[b] + 5) / (n * share + 5)) for b, n in raw.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i in good), 0) for i in range(62)], LABELS)
    for r in quality.judge_quality(docs, labels).collect():
        want = sum(ratio[b] for b in buckets[r.doc_id]) / max(1, len(buckets[r.doc_id]))
        assert abs(r.llr - want) < 1e-3
        assert r.kept == (not r.base_failed and r.llr >= quality.MIN_RATIO)


def test_junk_is_found_among_many_distinct_words(spark):
    """Made-up documents with four million different words and pairs; a hundred junk ones share a vocabulary."""
    docs = spark.range(0, 10_100, 1, 8).selectExpr("id AS doc_id", """array_join(transform(sequence(1, 200), i ->
        if(id < 100, concat('buy', pmod(xxhash64(id, i), 2000)), concat('own', id, '_', i))), ' ') AS text""")
    labels = docs.selectExpr("doc_id", "int(doc_id >= 100) AS quality", "0 AS toxic")
    kept = quality.judge_quality(docs, labels).groupBy((F.col("doc_id") < 100).alias("junk"), "kept").count().collect()
    assert {tuple(r) for r in kept} == {(True, False, 100), (False, True, 10_000)}
