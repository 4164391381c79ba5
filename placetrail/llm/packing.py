"""Token packing: whole texts as fixed-length rows of token ids, ready to be stacked into a matrix."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from placetrail.llm.bpe import WORDS

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces are packed in blocks of about this many tokens, which bounds a task's memory.
BLOCK_TOKENS = 4_000_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; its special tokens are ordinary text."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:  # a run so long that the library's own pattern gives up on it
        return np.array([i for word in WORDS.findall(text) for i in encoding._encode_single_piece(word)])


class _Capacities:
    """Open rows by remaining capacity: a segment tree over 0..length finds the tightest fit."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, capacity: int, row: int) -> None:
        self._rows.setdefault(capacity, []).append(row)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) of the row with the least capacity of ``need`` or more."""
        node, count = need + self._leaves, self._count
        while not count[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._change(capacity, -1)
        return capacity, self._rows[capacity].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Best-fit decreasing: the pieces in each row of ``length``; every size is 1..length."""
    rows: list[list[int]] = []
    free = _Capacities(length)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        capacity, row = free.take(sizes[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.add(capacity - sizes[piece], row)
    return rows


def pack_tokens(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 50256) -> DataFrame:
    """Rows of exactly ``length`` token ids that together hold every whole text once.

    ``ranks`` is the content of a tiktoken rank file.  Each text (NULL counts
    as empty) is encoded and closed by ``end_id``.  A longer one is cut into
    pieces of ``length``, none lost.  Pieces fill rows best-fit decreasing
    within blocks of about BLOCK_TOKENS; the rest of a row is ``end_id``.
    Nothing is shuffled: every task packs what it reads.  Repeated rows are
    packed as often as they occur; other columns are ignored.

    Columns: row_id; input_ids and position_ids, binary, ``length``
    little-endian unsigned 16-bit integers each (ids must lie below 65,536),
    positions starting from 0 in every segment and in the padding;
    cu_seqlens, the bounds of the segments (first 0, last the used length);
    and per segment doc_ids and doc_offsets, the place of its first token in
    its document.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def emit(pieces: list[tuple], first: int) -> pa.RecordBatch:
        packed = best_fit([len(p[2]) for p in pieces], length)
        ids, positions, bounds, owners, offsets = [], [], [], [], []
        count = np.arange(length, dtype="<u2")
        for row in packed:
            sizes = [len(pieces[i][2]) for i in row]
            fill = length - sum(sizes)
            ids.append(b"".join([*(pieces[i][2].tobytes() for i in row), np.full(fill, end_id, "<u2").tobytes()]))
            positions.append(b"".join(count[:n].tobytes() for n in [*sizes, fill]))
            bounds.append(np.cumsum([0, *sizes]).tolist())
            owners.append([pieces[i][0] for i in row])
            offsets.append([pieces[i][1] for i in row])
        return pa.RecordBatch.from_pydict({
            "row_id": pa.array(range(first, first + len(packed)), pa.int64()), "input_ids": pa.array(ids, pa.binary()),
            "position_ids": pa.array(positions, pa.binary()), "cu_seqlens": pa.array(bounds, pa.list_(pa.int32())),
            "doc_ids": pa.array(owners), "doc_offsets": pa.array(offsets, pa.list_(pa.int64()))})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = _encoding(shared.value), np.array([end_id], "<u2")
        pieces, held, row_id = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for owner, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([token_ids(encoding, text or "").astype("<u2"), end])
                pieces += [(owner, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield (block := emit(pieces, row_id))
                    pieces, held, row_id = [], 0, row_id + block.num_rows
        if pieces:
            yield emit(pieces, row_id)

    return docs.mapInArrow(pack, f"row_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
                                 f"doc_ids array<{kind}>, doc_offsets array<bigint>")
