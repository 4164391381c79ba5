"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus's frequent words are encoded once and compiled into a minimal
acyclic automaton: words share prefixes and suffixes, and the counts summed
along a word's edges give its number, which leads to its token ids.  Tasks
map the automaton into memory.  Every other word is merged by the tokenizer's
rules when it first occurs, so ids never depend on the lexicon.  Both look at
all new words of a batch that have the same length at once.
"""

from __future__ import annotations

import json
import mmap
import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEXICON_WORDS = 50_000
# A word belongs to the candidates of the lexicon where it makes up this share of a batch's words.
FREQUENT_SHARE = 1e-5
# Words kept ready per Python worker.
MEMO_WORDS = 300_000
# Documents that a Python worker holds as words or token ids at once.
SLICE_ROWS = 250
# Words of more bytes are merged one by one, in a time that grows with their length.
LONG_WORD = 100
# How byte-level tokenizers cut text before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """The merge rules and tokens of a tokenizer file's text."""

    def __init__(self, description: str):
        spec, letters = json.loads(description), _byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        rules = spec["model"]["merges"]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in reversed(list(enumerate(rules)))}
        self.made = [vocabulary[a + b] for a, b in rules]
        pairs = sorted((a << 32 | b, rank) for (a, b), rank in self.ranks.items())
        self._pairs, self._pair_ranks = np.array([*pairs, (1 << 62, len(rules))], np.int64).T.copy()
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair with the earliest rule merges first, the leftmost of equals."""
        ids, rank, end = [self.byte_ids[b] for b in word], self.ranks.get, len(word)
        before, after = list(range(-1, end)), list(range(1, end + 2))
        waiting = [(r, at) for at, pair in enumerate(zip(ids, ids[1:])) if (r := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            least, at = heappop(waiting)
            gone = after[at]
            if gone >= end or rank((ids[at], ids[gone])) != least:
                continue  # one of the two has merged with another since
            ids[at], ids[gone], after[at] = self.made[least], None, after[gone]
            before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (r := rank((ids[left], ids[after[left]]))) is not None:
                    heappush(waiting, (r, left))
        return [i for i in ids if i is not None]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], len(self.made))

    def merge_all(self, letters: np.ndarray) -> list[bytes]:
        """:meth:`merge` for words of one length, a row of bytes each; ids are packed as 32-bit integers.

        Each step merges one pair in every word that still has one, so all rows shrink alike.
        """
        made, out = np.array(self.made, np.int64), [b""] * len(letters)
        ids, rows = np.array(self.byte_ids, np.int64)[letters], np.arange(len(letters))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), len(made))
            more = least < len(made)
            for row, word in zip(rows[~more].tolist(), ids[~more].astype(np.int32)):
                out[row] = word.tobytes()
            ids, ranks, rows, at, least = (x[more] for x in (ids, ranks, rows, at, least))
            every = np.arange(len(rows))
            ids[every, at] = made[least]
            ids = ids[np.arange(ids.shape[1]) != at[:, None] + 1].reshape(len(rows), ids.shape[1] - 1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), max(ranks.shape[1] - 1, 0))
            for left in (at - 1, at):
                some = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
                left = left[some]
                ranks[some, left] = self._rank(ids[some, left], ids[some, left + 1])
        return out


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The minimal acyclic automaton of the words, with their ids, as one block of bytes."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def freeze(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in register:
            register[key] = len(nodes)
            nodes.append(key)
        return register[key]

    path: list[list] = [[False, []]]  # the open nodes along the last word
    last = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            closed = freeze(*path.pop())
            path[-1][1].append((last[len(path) - 1], closed))
        for _ in word[shared:]:
            path.append([False, []])
        path[-1][0] |= bool(word)
        last = word
    root = freeze(*path[0])

    reached = [0] * len(nodes)  # words that end at or below each node; children come first
    edges_out, targets, before = [], [], []
    for i, (final, edges) in enumerate(nodes):
        reached[i] = int(final)
        for label, target in edges:
            edges_out.append(i << 8 | label)
            targets.append(target)
            before.append(reached[i])
            reached[i] += reached[target]
    ids = [entries[w] for w in words]
    parts = [[*edges_out, len(nodes) << 8], targets, before, [int(final) for final, _ in nodes],
             np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
    return np.concatenate([np.asarray(p, np.int64) for p in ([root, *map(len, parts)], *parts)]).tobytes()


class Lexicon:
    """A compiled lexicon, mapped from a nameless temporary file of this worker."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            mapped = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int64)
        self._root = mapped[0]
        self._edges, self._targets, self._before, self._final, self._bounds, self._ids = np.split(
            mapped[7:], np.cumsum(mapped[1:6]))

    def get_all(self, letters: np.ndarray) -> list[bytes | None]:
        """The ids of words of one length, a row of bytes each, as packed 32-bit integers; None outside the lexicon."""
        rows, out = np.arange(len(letters)), [None] * len(letters)
        node, number = np.full(len(letters), self._root), np.zeros(len(letters), np.int64)
        for column in letters.T:
            wanted = node << 8 | column[rows]
            edge = np.searchsorted(self._edges, wanted)
            known = self._edges[edge] == wanted
            rows, edge = rows[known], edge[known]
            node, number = self._targets[edge], number[known] + self._before[edge]
        ends = self._final[node] == 1
        for row, n in zip(rows[ends].tolist(), number[ends].tolist()):
            out[row] = self._ids[self._bounds[n]:self._bounds[n + 1]].astype(np.int32).tobytes()
        return out


class _Memo(dict):
    """Packed ids by word, found in the lexicon or by merging."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        self._tokenizer, self._lexicon = tokenizer, lexicon

    def learn(self, words: set[str]) -> None:
        """Have all ``words`` ready; beyond MEMO_WORDS, words of earlier calls are forgotten."""
        new = words.difference(self)
        if len(self) + len(new) > MEMO_WORDS:
            kept = {w: self[w] for w in words.difference(new)}
            self.clear()
            self.update(kept)
        lengths = defaultdict(list)
        for word in new:
            lengths[len(word.encode())].append(word)
        for length, group in lengths.items():
            if length > LONG_WORD:
                self.update((w, np.array(self._tokenizer.merge(w.encode()), np.int32).tobytes()) for w in group)
                continue
            letters = np.frombuffer("".join(group).encode(), np.uint8).reshape(-1, length)
            self.update(zip(group, self._lexicon.get_all(letters)))
            rest = [i for i, w in enumerate(group) if self[w] is None]
            self.update(zip([group[i] for i in rest], self._tokenizer.merge_all(letters[rest])))


@lru_cache(maxsize=2)
def _tokenizer(description: str) -> Tokenizer:
    return Tokenizer(description)


@lru_cache(maxsize=2)
def _memo(description: str, lexicon: bytes) -> _Memo:
    return _Memo(_tokenizer(description), Lexicon(lexicon))


def _cut(text: str, special: regex.Pattern) -> Iterator[tuple[str, str]]:
    """(ordinary text, special token after it) in order; the last token is empty."""
    at = 0
    for m in special.finditer(text):
        yield text[at:m.start()], m[0]
        at = m.end()
    yield text[at:], ""


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def frequent_words(docs: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, ``count`` at most.

    Every batch of documents reports the words that reach FREQUENT_SHARE in
    it.  A word with that share of the corpus reaches it in some batch.  Only
    those are then cut as the tokenizer cuts them, each with a blank before it.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column("text"):
                seen.update((text.as_py() or "").split())
            least, often = max(2, FREQUENT_SHARE * seen.total()), Counter()
            for run, n in seen.items():
                if n >= least:
                    for word in WORDS.findall(f" {run}"):
                        often[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(often, pa.string()), pa.array(often.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(count).collect()]


def build_lexicon(description: str, words: Iterable[str]) -> bytes:
    merge = Tokenizer(description).merge
    return compile_lexicon({w.encode(): merge(w.encode()) for w in words})


def encode_texts(docs: DataFrame, description: str, lexicon: bytes | None = None) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, ids): the token ids of every whole text.

    ``description`` is the text of a tokenizer file.  Its special tokens are
    recognised in the text; none are added.  A NULL or empty text has no ids.
    The lexicon is compiled from the frequent words of ``docs`` unless given.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(
        (description, build_lexicon(description, frequent_words(docs)) if lexicon is None else lexicon))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memo = _tokenizer(shared.value[0]), _memo(*shared.value)
        special = {"": b""} | {t: np.int32(i).tobytes() for t, i in tokenizer.special.items()}
        for batch in _slices(batches):
            texts = [[(WORDS.findall(part), special[token]) for part, token in _cut(text or "", tokenizer.cut)]
                     for text in batch.column("text").to_pylist()]
            memo.learn(set().union(*(words for text in texts for words, _ in text)))
            packed = [b"".join(b"".join(map(memo.__getitem__, words)) + token for words, token in text) for text in texts]
            bounds = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, description: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``: the tokens' bytes, read as UTF-8.  NULL ids give an empty text."""
    encoded = encoded.select("doc_id", "ids")
    shared = encoded.sparkSession.sparkContext.broadcast(description)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(shared.value).token_bytes
        for batch in _slices(batches):
            ids = batch.column("ids")
            flat, bounds = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
            texts = [b"".join(map(known.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
                     for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def token_digests(docs: DataFrame, description: str) -> DataFrame:
    """Per document: n_tokens, and SHA-256 digests of its comma-joined ids and of the decoded text."""
    return decode_ids(encode_texts(docs, description), description).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
