"""Exact removal of long repeated strings, over suffixes of all texts at once.

A window is a string of WIDTH bytes; it repeats if the same bytes start at
any other place of the corpus.  Looking at every window is not affordable, so
neighbouring windows are judged together, in ever smaller sets, as far as
needed:

1. All windows that share the same smallest GRAM form a block.  Equal windows
   choose the same gram, so only blocks with equal grams can share windows.
2. Blocks whose whole content occurs twice are settled.  Others with a shared
   gram are cut into cells of CELL windows, counted from the gram, and the
   cells are judged in the same way by the bytes common to their windows.
3. The suffixes still open are dealt to buckets by sampled splitters on their
   leading bytes.  Each bucket is sorted by multikey quicksort; equal
   neighbours, also across the bounds of buckets, are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.fingerprints import RangeHasher
from placetrail.session import shared_dir

WIDTH = 200
GRAM = 64
CELL = 8
_ROWS = "core bigint, whole bigint, owner bigint, at bigint"
_SIGN = np.uint64(1 << 63)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, by doubling."""
    least, span = values, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - span:width - span + count])


def _blocks_of(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gram, content, place) of every block; place packs gram start, windows before it and windows - 1."""
    ranges = RangeHasher(data)
    grams, parts = ranges.windows(GRAM), []
    reach = WIDTH - GRAM + 1
    for base in range(0, len(data) - WIDTH + 1, 1 << 22):
        here = grams[base:base + (1 << 22) + reach - 1]
        low = np.uint64((1 << 24) - 1)
        least = _least_in_windows((here & ~low) | np.arange(len(here), dtype=np.uint64), reach)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        starts, ends = np.r_[0, cuts] + base, np.r_[cuts, len(least)] + base
        places = (least[starts - base] & low).astype(np.int64) + base
        parts.append((grams[places], ranges(starts, ends + WIDTH - 1),
                      places << 16 | (places - starts) << 8 | (ends - starts - 1)))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _key(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _rows(parts: list[tuple], names: str) -> pa.RecordBatch:
    """A batch of 64-bit columns from a list of column tuples."""
    columns = [np.concatenate(c).astype(np.uint64, copy=False).view(np.int64) for c in zip(*parts)] or [
        np.zeros(0, np.int64)] * len(names.split())
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def _emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of all texts; copies within a batch count as two at most, which is all that matters."""
    for batch in batches:
        copies: dict[bytes, int] = {}
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            if text and len(text) >= WIDTH:
                copies[text] = copies.get(text, 0) + 1
        parts = []
        for text, count in copies.items():
            core, whole, at = _blocks_of(np.frombuffer(text, np.uint8))
            parts += [(core, whole, np.full(len(core), _key(text), np.int64).view(np.uint64), at)] * min(count, 2)
            if len(parts) >= 2000:
                yield _rows(parts, "core whole owner at")
                parts = []
        yield _rows(parts, "core whole owner at")


def _judge(rows: DataFrame) -> DataFrame:
    """(owner, at, repeated, open) of all rows whose core occurs twice.

    repeated: the whole content occurs twice, so all its windows repeat.
    open: its windows have to be looked at one by one, for their own sake or
    because they may equal a window of another row.
    """
    return rows.selectExpr(
        "core", "whole", "owner", "at", "count(*) OVER (PARTITION BY core, whole) AS same",
        "row_number() OVER (PARTITION BY core, whole ORDER BY owner, at) AS place").selectExpr(
        "owner", "at", "same > 1 AS repeated", "place", "count(*) OVER (PARTITION BY core) AS sharing",
        "min(same) OVER (PARTITION BY core) AS least").where("sharing > 1").selectExpr(
        "owner", "at", "repeated", "least = 1 AND place = 1 AS open").where("repeated OR open")


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Maximal runs (start, end) of the union of byte ranges."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]]) if len(starts) else np.zeros(0, int)
    return np.stack([starts[new], ends[np.r_[new[1:], len(starts)] - 1] if len(new) else starts], axis=1).reshape(-1, 2)


def _result(text: bytes, runs: np.ndarray) -> tuple[int, int, int, str]:
    """(n_bytes, n_removed, n_spans, kept_sha256) of a text without its runs."""
    kept, at = hashlib.sha256(), 0
    for start, end in runs.tolist():
        kept.update(text[at:start])
        at = end
    kept.update(text[at:])
    return len(text), int((runs[:, 1] - runs[:, 0]).sum()), len(runs), kept.hexdigest()


_SETTLED = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(_key, texts), pa.int64()), pa.array(map(len, texts), pa.int64()),
             pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())], ["doc_id", "owner", "size", "packed"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    codec = pa.Codec("zstd")
    for packed, size in zip(batch.column("packed").to_pylist(), batch.column("size").to_pylist()):
        yield codec.decompress(packed, size, asbytes=True) if size else b""


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the texts that blocks decide; keep the others, and those that others are compared with."""
    served: set[int] = set()
    for batch in batches:
        results, packed, runs, opens = [], [], [], []
        for k, (text, owner, marks) in enumerate(zip(
                _unpacked(batch), batch.column("owner").to_pylist(), batch.column("marks").to_pylist())):
            at = np.array([m["at"] for m in marks or ()], np.int64)
            repeated, open_ = (np.array([m[c] for m in marks or ()], bool) for c in ("repeated", "open"))
            start = (at >> 16) - (at >> 8 & 255)
            found = _runs(start[repeated], (start + (at & 255) + WIDTH)[repeated])
            undecided = bool((open_ & ~repeated).any())
            needed = undecided or (bool(open_.any()) and owner not in served)
            if needed:
                served.add(owner)
            results.append((len(text), None, None, None) if undecided else _result(text, found))
            packed.append(batch.column("packed")[k].as_py() if needed else None)
            runs.append(found.ravel().tolist() if undecided else None)
            opens.append(at[open_].tolist() if needed else None)
        columns = list(zip(*results)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
             batch.column("size"), pa.array(packed, pa.binary()), pa.array(runs, pa.list_(pa.int64())),
             pa.array(opens, pa.list_(pa.int64()))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "size", "packed", "runs", "opens"])


def _emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the open blocks; ``at`` packs the first window and the number of windows - 1."""
    for batch in batches:
        parts = []
        for text, owner, opens in zip(_unpacked(batch), batch.column("owner").to_pylist(), batch.column("opens").to_pylist()):
            ranges, at = RangeHasher(np.frombuffer(text, np.uint8)), np.array(opens, np.int64)
            gram, most = at >> 16, at >> 8 & 255  # windows of a block start most, most - 1, ... bytes before the gram
            least = most - (at & 255)
            cells = most // CELL - least // CELL + 1
            block = np.repeat(np.arange(len(at)), cells)
            cell = least[block] // CELL + np.arange(len(block)) - np.repeat(np.cumsum(cells) - cells, cells)
            first = gram[block] - np.minimum(most[block], cell * CELL + CELL - 1)
            last = gram[block] - np.maximum(least[block], cell * CELL)
            inner = gram[block] - cell * CELL
            parts.append((ranges(inner, inner - CELL + 1 + WIDTH), ranges(first, last + WIDTH),
                          np.full(len(first), owner, np.int64).view(np.uint64), first << 8 | (last - first)))
        yield _rows(parts, "core whole owner at")


def _emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the open cells: leading 8 bytes in sorting order, fingerprint, owner and start."""
    for batch in batches:
        parts = []
        for text, owner, opens in zip(_unpacked(batch), batch.column("owner").to_pylist(), batch.column("opens").to_pylist()):
            data, at = np.frombuffer(text, np.uint8), np.array(opens, np.int64)
            count = (at & 255) + 1
            start = np.unique(np.repeat((at >> 8) - np.cumsum(count) + count, count) + np.arange(count.sum()))
            lead = np.ascontiguousarray(data[start[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)
            parts.append((lead ^ _SIGN, RangeHasher(data)(start, start + WIDTH),
                          np.full(len(start), owner, np.int64).view(np.uint64), start))
        yield _rows(parts, "lead tail owner start")


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several columns: three-way quicksort that moves to the next column on equal values."""
    order, waiting = np.arange(len(columns[0])), [(0, len(columns[0]), 0)]
    while waiting:
        low, high, depth = waiting.pop()
        if high - low < 2 or depth == len(columns):
            continue
        part = order[low:high]
        if len(part) <= 4096:
            order[low:high] = part[np.lexsort([c[part] for c in columns[:depth - 1 if depth else None:-1]])]
            continue
        values = columns[depth][part]
        pivot = np.sort(values[::len(values) // 64])[32]
        less, equal = values < pivot, values == pivot
        order[low:high] = np.concatenate([part[less], part[equal], part[~less & ~equal]])
        a, b = low + int(less.sum()), low + int(less.sum() + equal.sum())
        waiting += [(low, a, depth), (a, b, depth + 1), (b, high, depth)]
    return order


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of a bucket with an equal neighbour, and those at its ends, which may have one in another bucket."""
    table = pa.Table.from_batches(list(batches), pa.schema([(c, pa.int64()) for c in ("lead", "tail", "owner", "start")]))
    lead, tail, owner, start = (table.column(c).to_numpy() for c in table.column_names)
    order = multikey_order([lead, tail])
    lead, tail, owner, start = lead[order], tail[order], owner[order], start[order]
    same = (lead[1:] == lead[:-1]) & (tail[1:] == tail[:-1])
    repeated = np.r_[False, same] | np.r_[same, False] if len(lead) else np.zeros(0, bool)
    end = np.zeros(len(lead), bool)
    end[:1] = end[-1:] = True
    keep = repeated | end
    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (lead, tail, owner, start, repeated, end)],
                                     ["lead", "tail", "owner", "start", "repeated", "at_end"])


def _repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """(owner, start) of every suffix whose leading WIDTH bytes occur more than once."""
    buckets = suffixes.repartitionByRange("lead", "tail", "owner", "start").mapInArrow(
        _compare_bucket, "lead bigint, tail bigint, owner bigint, start bigint, repeated boolean, at_end boolean").checkpoint()
    ends = buckets.where("at_end")
    across = ends.groupBy("lead", "tail").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return buckets.where("repeated").select("owner", "start").unionByName(
        ends.where("NOT repeated").join(across, ["lead", "tail"]).select("owner", "start"))


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for text, runs, more in zip(_unpacked(batch), batch.column("runs").to_pylist(), batch.column("more").to_pylist()):
            at, known = np.array(more or (), np.int64), np.array(runs, np.int64).reshape(-1, 2)
            starts = np.r_[known[:, 0], at >> 8]
            results.append(_result(text, _runs(starts, np.r_[known[:, 1], (at >> 8) + (at & 255) + WIDTH])))
        columns = list(zip(*results)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def removal_report(docs: DataFrame) -> DataFrame:
    """What is left of every text without its repeated strings of WIDTH bytes.

    Texts are UTF-8 bytes, NULL is empty.  A byte goes if a string of WIDTH
    bytes around it also starts anywhere else, in the same text or another;
    all strings are judged on the input.  Returns per row doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256 (digest of the
    remaining bytes).  Shorter texts lose nothing; exact copies all lose
    everything.  Rows may repeat, and other columns are ignored.  Equality is
    that of 64-bit fingerprints within equal grams.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    blocks = _judge(docs.mapInArrow(_emit_blocks, _ROWS))
    marks = blocks.groupBy("owner").agg(F.collect_set(F.struct("at", "repeated", "open")).alias("marks"))
    texts = docs.mapInArrow(_pack_texts, f"{kind}, owner bigint, size bigint, packed binary")
    held = texts.join(marks, "owner", "left").mapInArrow(
        _settle, f"{kind}, {_SETTLED}, size bigint, packed binary, runs array<bigint>, opens array<bigint>").checkpoint()
    held = held.withColumn("owner", F.monotonically_increasing_id())
    cells = _judge(held.where("opens IS NOT NULL").select("owner", "size", "packed", "opens")
                   .mapInArrow(_emit_cells, _ROWS)).checkpoint()
    closer = cells.where("open").groupBy("owner").agg(F.collect_list("at").alias("opens"))
    suffixes = (held.where("opens IS NOT NULL").select("owner", "size", "packed").join(closer, "owner")
                .mapInArrow(_emit_suffixes, "lead bigint, tail bigint, owner bigint, start bigint"))
    more = cells.where("repeated").select("owner", "at").unionByName(
        _repeated_suffixes(suffixes).select("owner", F.shiftleft("start", 8).alias("at")))
    undecided = held.where("kept_sha256 IS NULL").select("doc_id", "owner", "size", "packed", "runs")
    finished = undecided.join(more.groupBy("owner").agg(F.collect_list("at").alias("more")), "owner", "left").mapInArrow(
        _finish, f"{kind}, {_SETTLED}")
    return held.where("kept_sha256 IS NOT NULL").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").unionByName(finished)
