"""Benchmark decontamination by greedy string tiling.

A document contains a benchmark item when matching runs of words, laid over
the item without overlap, cover enough of it.  The runs may stand in any
order, so passages with moved sentences are found too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest matching run in words; also the length of the seeds that select candidates.
MIN_RUN = 5
# Pairs of equal seeds that are compared at once; bounds the memory that repetitive texts take.
SEED_PAIRS = 1 << 20
# Share of an item's words that must be covered.
MIN_COVERAGE = 0.5
# Benchmark items are compared in blocks of at most about this many words.
BLOCK_WORDS = 1_000_000
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(words: np.ndarray) -> np.ndarray:
    """Karp-Rabin values of every run of MIN_RUN word numbers."""
    total = np.zeros(max(0, len(words) - MIN_RUN + 1), np.uint64)
    for k in range(MIN_RUN):
        total = total * _BASE + words[k:k + len(total)]
    return total


def _joined(i: np.ndarray, j: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal seeds (start in item, start in text, seeds) with those that follow each other on a diagonal made one."""
    order = np.lexsort((i, j - i))
    i, j, seeds = i[order], j[order], seeds[order]
    new = np.r_[True, (np.diff(j - i) != 0) | (i[1:] != i[:-1] + seeds[:-1])] if len(i) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return i[starts], j[starts], np.add.reduceat(seeds, starts) if len(starts) else seeds


def _matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs of equal seeds, found in stretches of the text with about SEED_PAIRS pairs each."""
    order = np.argsort(left, kind="stable")
    low, high = np.searchsorted(left[order], right, "left"), np.searchsorted(left[order], right, "right")
    pairs, runs = np.cumsum(high - low), []
    cuts = np.searchsorted(pairs, np.arange(SEED_PAIRS, pairs[-1] if len(pairs) else 0, SEED_PAIRS))
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(right)]):
        some = high[a:b] - low[a:b]
        within = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        i, j = order[np.repeat(low[a:b], some) + within], np.repeat(np.arange(a, b), some)
        runs.append(_joined(i, j, np.ones(len(i), np.int64)))
    return _joined(*(np.concatenate(x) for x in zip(*runs)))


def tile(item: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (start in item, start in text, length), longest first.

    Equal seeds on one diagonal join into maximal matches.  The longest match
    is marked in both sequences; what is left of a partly marked match goes
    back to wait for its turn.
    """
    i, j, seeds = _matches(_rolling(item), _rolling(text))
    waiting = list(zip((1 - MIN_RUN - seeds).tolist(), i.tolist(), j.tolist()))
    heapq.heapify(waiting)
    marked_item, marked_text, tiles = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while waiting and not marked_item.all():
        size, a, b = heapq.heappop(waiting)
        size = -size
        marked = marked_item[a:a + size] | marked_text[b:b + size]
        if not marked.any():
            marked_item[a:a + size] = marked_text[b:b + size] = True
            tiles.append((a, b, size))
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, marked, True].astype(np.int8)))
        for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if e - s >= MIN_RUN:
                heapq.heappush(waiting, (s - e, a + s, b + s))
    return tiles


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark's (item_id, words) in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        words = _WORD.findall(row.text.lower())
        block.append((row.item_id, words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _finder(shared):
    """Arrow function: (doc_id, text) to the items of one block that each text contains."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = zip(*shared.value) if shared.value else ((), ())
        numbers = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        items = [np.array([numbers[w] for w in t], np.uint64) for t in texts]
        seeds = [_rolling(t) for t in items]
        owner = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        seeds, owner = seeds[order], owner[order]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = _WORD.findall((text or "").lower())
                words = np.fromiter((numbers.get(w, 0) for w in found), np.uint64, len(found))
                here = np.unique(_rolling(words))
                low, high = np.searchsorted(seeds, here, "left"), np.searchsorted(seeds, here, "right")
                for k in sorted({int(o) for a, b in zip(low[high > low], high[high > low]) for o in owner[a:b]}):
                    tiles = tile(items[k], words)
                    covered = sum(size for *_, size in tiles)
                    if covered >= MIN_COVERAGE * len(items[k]):
                        rows.append((doc, names[k], len(items[k]), covered, len(tiles)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("doc_id").type), pa.array(columns[1]).cast(pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])], ["doc_id", "item_id", "item_words", "covered_words", "tiles"])

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, item_words, covered_words, tiles, coverage) of every item found in a document.

    Words are runs of letters and digits in lower case.  An item counts as
    found when runs of MIN_RUN words or more cover MIN_COVERAGE of it.  Items
    with fewer words than MIN_RUN, and NULL texts, match nothing.  Repeated
    rows give repeated matches.  The benchmark is sent to the tasks in blocks
    of bounded size, one pass over the documents for each.
    """
    docs = docs.select("doc_id", "text")
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    found = None
    for block in _blocks(benchmark):
        part = docs.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(block)), (
            f"doc_id {id_type}, item_id string, item_words bigint, covered_words bigint, tiles bigint"))
        found = part if found is None else found.unionByName(part)
    return found.withColumns({"item_id": F.col("item_id").cast(item_type),
                              "coverage": F.col("covered_words") / F.col("item_words")})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    digest = F.md5(F.coalesce("text", F.lit("")))
    found = benchmark_matches(docs.select(digest.alias("doc_id"), "text"), benchmark).select("doc_id").distinct()
    rows = docs.select(digest.alias("digest"), F.struct(*docs.columns).alias("row"))
    return rows.join(found.withColumnRenamed("doc_id", "digest"), "digest", "left_anti").select("row.*")
