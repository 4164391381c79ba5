"""Quality rules: word statistics of whole texts, and a log-likelihood ratio against trusted text.

Everything here is built-in column expressions and aggregations.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.session import shared_dir, use_utc

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
# Characters of trusted text for every hash bucket of the model: about 40 words and word pairs.
CHARS_PER_BUCKET = 128
MIN_BUCKETS = 1 << 16
# A counting task reads at most about this many characters.
TASK_CHARS = 1 << 27
# The trusted model learns from at most this many labelled good documents.
MAX_TRUSTED = 50_000
# Added to the trusted count and to the count expected from the raw corpus.
SMOOTHING = 5.0
# A document is rejected when its mean log-likelihood ratio per n-gram lies below this.
MIN_RATIO = -0.1
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "llr", "kept")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _ngrams(words: Column) -> Column:
    """Fingerprints of a text's words and word pairs."""
    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda h: F.concat(h, F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))))


def _repeated_words(ngrams: Column) -> Column:
    """Number of words inside windows of REPEAT_WINDOW words that occur at least twice, from a text's :func:`_ngrams`.

    Windows are compared by a fingerprint of their word pairs.  A repeated
    window repeats all its pairs, so texts with fewer repeated pairs have
    none.  Only texts with an equal pair of windows pay for the sort that finds
    the places; neighbouring windows overlap, so each covers the words up to
    the next repeated window, and at most its own.
    """
    n = REPEAT_WINDOW

    def covered(places: Column) -> Column:
        return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum")), lambda acc, p: F.struct(
            (p + n).alias("end"), (acc["sum"] + p + n - F.greatest(p, acc["end"])).alias("sum")))["sum"]

    def places(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ranked, lambda r: F.sort_array(F.transform(
            F.filter(r, lambda x, i: (x["h"] == F.get(r, i - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(r, i + 1)["h"]).eqNullSafe(True)), lambda x: x["i"])))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(places(w)))

    words = F.shiftright(F.size(ngrams), 1)
    pairs = F.slice(ngrams, words + 1, words)
    windows = F.transform(F.sequence(words, 2 * words - n), lambda i: F.xxhash64(*(F.get(ngrams, i + k) for k in range(0, n, 2))))
    return F.when((words <= n) | (words - F.size(F.array_distinct(pairs)) < n - 1), 0).otherwise(_let(windows, count)).cast("bigint")


def word_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` plus words and ngrams (arrays), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A NULL text counts as empty.  base_failed: fewer than 20 words, or more
    than 30 % of the words inside repeated windows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (docs.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .withColumn("ngrams", _ngrams(F.col("words")))
            .withColumns({
                "n_words": F.size("words").cast("bigint"),
                "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
                "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
                "n_repeat_words": _repeated_words(F.col("ngrams"))})
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))


def _bucket(ngram: Column, count: int) -> Column:
    """The hash bucket of an n-gram, 0 to count - 1; ``count`` is a power of two."""
    return ngram.bitwiseAND(F.lit(count - 1).cast("bigint"))


def _bucket_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(bucket, raw, trusted): the n-grams of all documents and of the trusted ones by bucket, a row for every bucket.

    Trusted are the documents that ``labels`` marks with quality 1, the first
    MAX_TRUSTED in order of a hash of their id.  A task counts as much text as
    keeps all cores busy, up to TASK_CHARS: the more it reads, the more equal
    n-grams it sums up before the shuffle.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    trusted = F.broadcast(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
                          .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED).withColumn("good", F.lit(1)))
    marked = docs.select("doc_id", "text").join(trusted, "doc_id", "left").select("text", F.coalesce("good", F.lit(0)).alias("good"))
    length = F.coalesce(F.length("text"), F.lit(0))
    chars, good = marked.agg(F.sum(length), F.sum(length * F.col("good"))).first()
    count = max(MIN_BUCKETS, 1 << ((good or 0) // CHARS_PER_BUCKET).bit_length())
    tasks = max(spark.sparkContext.defaultParallelism, (chars or 0) // TASK_CHARS)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    found = (marked.coalesce(tasks).select("good", F.explode(_ngrams(words)).alias("ngram"))
             .select(_bucket(F.col("ngram"), count).alias("bucket"), F.lit(1).alias("raw"), F.col("good").alias("trusted")))
    every = spark.range(0, count, 1, 1).select(F.col("id").alias("bucket"), F.lit(0), F.lit(0))
    return found.unionAll(every).groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).checkpoint()


def ratio_model(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row with ``ratios``: by bucket, the log ratio of trusted to raw frequency in thousandths.

    Raw counts cover all documents and are scaled to the size of the trusted
    ones; SMOOTHING added to both keeps rare n-grams near 0.  Without any
    trusted document every ratio is 0.  The buckets grow with the trusted
    text, so a bucket holds equally many n-grams whatever the corpus, and
    MAX_TRUSTED bounds the row.
    """
    counts = _bucket_counts(docs, labels)
    share = counts.agg(F.try_divide(F.sum("trusted"), F.sum("raw"))).first()[0] or 0.0
    ratio = F.log((F.col("trusted") + SMOOTHING) / (F.col("raw") * share + SMOOTHING))

    def in_order(key: str, value: str) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value])

    parts = (counts.select("bucket", F.round(ratio * 1000).cast("smallint").alias("ratio"))
             .groupBy(F.shiftright("bucket", 12).alias("part")).agg(in_order("bucket", "ratio").alias("ratios")))
    return parts.agg(F.flatten(in_order("part", "ratios")).alias("ratios"))


def judge_quality(docs: DataFrame, labels: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with the word statistics, the length-normalised log-likelihood ratio, and the verdict ``kept``.

    ``llr`` is the mean, over a text's words and word pairs, of the log ratio
    between trusted and raw frequency; 0 for a text without words.  kept is
    false when a base rule fails or ``llr`` lies below ``min_ratio``.  Every
    text is scored in its own row: the model reaches the tasks as a constant.
    """
    use_utc(docs.sparkSession)  # its limit on generated methods keeps these long expressions compiled
    spark, name = docs.sparkSession, f"ratios_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} array<smallint>")
    spark.sql(f"SET VAR {name} = (SELECT ratios FROM {{model}})", model=ratio_model(docs, labels))
    model, count = F.expr(name), spark.sql(f"SELECT size({name})").first()[0]
    total = F.aggregate("ngrams", F.lit(0).cast("bigint"), lambda acc, x: acc + F.get(model, _bucket(x, count)))
    judged = (word_statistics(docs)
              .withColumn("llr", F.when(F.col("n_words") == 0, 0.0).otherwise(total / (2000 * F.col("n_words"))))
              .drop("words", "ngrams").withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= min_ratio)))
    spark.sql(f"DROP TEMPORARY VARIABLE {name}")
    # The results leave through a generator: a filter on them would else be pushed down with copies of all the work.
    found = [c for c in judged.columns if c in STATISTICS]
    return judged.select(*(c for c in judged.columns if c not in found), F.inline(F.array(F.struct(*found))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns only."""
    judged = judge_quality(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), labels)
    return judged.where("kept").select("row.*")
