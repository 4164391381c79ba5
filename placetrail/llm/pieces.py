"""SentencePiece encoding and decoding for vocabularies built by merging.

All adjacent symbol pairs that form a piece wait in an agenda ordered by
score; the best pair merges, and its new neighbours join the agenda.  No piece
has a blank behind another letter, so the words of a text merge apart from each
other, and each distinct word only once per worker.
"""

from __future__ import annotations

import codecs
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

BLANK = "▁"  # stands for a space inside pieces
# Words kept ready per Python worker.
MEMO_WORDS = 300_000
# Longer words are merged one by one.
LONG_WORD = 100
NEVER = 1 << 40  # rank of a pair that is no piece
# Documents that a Python worker holds as words or token ids at once.
SLICE_ROWS = 250

codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceModel:
    """Pieces and scores of a model file, and the token ids of words met so far.

    A symbol is a piece or a single letter; letters that occur in no piece
    count from the number of symbols on.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        byte_ids = [i for i in ids if self.library.is_byte(i)]
        if len(byte_ids) != 256 or any(self.library.is_unused(i) for i in ids):
            raise ValueError("the model needs a piece for every byte and none marked as unused")
        pieces = {self.library.id_to_piece(i): i for i in ids if i not in special and not self.library.is_byte(i)}
        self._byte_ids = np.array(sorted(byte_ids, key=self.library.id_to_piece), np.int32)
        self._special = special
        self._piece_bytes = {i: piece.replace(BLANK, " ").encode() for piece, i in pieces.items()}
        self._piece_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())}
        self._piece_bytes |= {i: " \u2047 ".encode() if self.library.is_unknown(i) else b"" for i in special}
        self._blank_first = {i for piece, i in pieces.items() if piece.startswith(BLANK)}
        apart = not any(regex.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces)
        self._words = regex.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if apart else r"(?s).+")

        symbols = {text: n for n, text in enumerate(pieces | dict.fromkeys(letter for piece in pieces for letter in piece))}
        # Letters of one byte need no piece to have one id.
        self._ids = np.concatenate([[pieces.get(text, -1) for text in symbols], self._byte_ids[:128]]).astype(np.int32)
        self._texts = list(symbols)
        self._letter_symbols = np.arange(0x110000) + len(symbols)
        for text, n in symbols.items():
            if len(text) == 1:
                self._letter_symbols[ord(text)] = n
        ranks = {score: n for n, score in enumerate(sorted({self.library.get_score(i) for i in pieces.values()}, reverse=True))}
        self._pairs = {(symbols[piece[:k]], symbols[piece[k:]]): (ranks[self.library.get_score(i)], symbols[piece])
                       for piece, i in pieces.items() for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols}
        table = sorted((a << 32 | b, *found) for (a, b), found in self._pairs.items())
        self._keys, self._ranks, self._made = np.array([*table, (1 << 62, NEVER, 0)], np.int64).T.copy()
        self._known: dict[str, bytes] = {}

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one word, with its agenda as a heap: the time grows little faster than the word."""
        end, known = len(symbols), self._pairs.get
        before, after = list(range(-1, end)), list(range(1, end + 2))
        agenda = [(found[0], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if (found := known(pair))]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            gone = after[at]
            if gone >= end or (symbols[at], symbols[gone]) != pair:
                continue  # one of the two has merged with another since
            symbols[at], symbols[gone], after[at] = known(pair)[1], None, after[gone]
            before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (found := known(pair := (symbols[left], symbols[after[left]]))):
                    heappush(agenda, (found[0], left, pair))
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_all(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length, a row each; yields (rows, their symbols) as they come to an end.

        Every row has its agenda beside it, the ranks of its adjacent pairs.
        Each step merges the best pair of every row, so all rows shrink alike.
        """
        rows, columns = np.arange(len(symbols)), symbols.shape[1]
        ranks, made = self._look_up(symbols[:, :-1], symbols[:, 1:])
        while len(rows) and columns > 1:
            at = ranks.argmin(1)
            more = ranks[np.arange(len(rows)), at] < NEVER
            yield rows[~more], symbols[~more]
            rows, symbols, ranks, made, at = (x[more] for x in (rows, symbols, ranks, made, at))
            every, columns = np.arange(len(rows)), columns - 1
            symbols[every, at] = made[every, at]
            symbols = symbols[np.arange(columns + 1) != at[:, None] + 1].reshape(len(rows), columns)
            stay = np.arange(columns) != at[:, None]
            ranks, made = (x[stay].reshape(len(rows), columns - 1) for x in (ranks, made))
            for left in (at - 1, at):
                some = np.flatnonzero((left >= 0) & (left < columns - 1))
                left = left[some]
                ranks[some, left], made[some, left] = self._look_up(symbols[some, left], symbols[some, left + 1])
        yield rows, symbols

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = left << 32 | right
        at = np.searchsorted(self._keys, wanted)
        return np.where(self._keys[at] == wanted, self._ranks[at], NEVER), self._made[at]

    def _packed(self, symbols: np.ndarray) -> list[bytes]:
        """The token ids of each row of symbols as 32-bit integers; letters without a piece become their bytes."""
        known, width = len(self._ids), 4 * symbols.shape[1]
        ids = np.where(symbols < known, self._ids[np.minimum(symbols, known - 1)], -1)
        block = ids.tobytes()
        out = [block[at:at + width] for at in range(0, len(block), width)]
        for row in np.flatnonzero(ids.min(1) < 0).tolist():
            texts = [self._texts[n] if n < len(self._texts) else chr(n - len(self._texts)) for n in symbols[row].tolist()]
            out[row] = b"".join(self._byte_ids[list(text.encode())].tobytes() if i < 0 else i.tobytes()
                                for text, i in zip(texts, ids[row]))
        return out

    def _learn(self, words: set[str]) -> None:
        """Have all ``words`` ready; beyond MEMO_WORDS, words of earlier calls are forgotten."""
        new = words.difference(self._known)
        if len(self._known) + len(new) > MEMO_WORDS:
            self._known = {w: self._known[w] for w in words.difference(new)}
        lengths = defaultdict(list)
        for word in new:
            lengths[len(word)].append(word)
        for length, group in lengths.items():
            letters = self._letter_symbols[np.frombuffer("".join(group).encode("utf-32-le"), np.uint32)].reshape(-1, length)
            merged = (([row], np.array([self._merge_one(word)])) for row, word in enumerate(letters.tolist())) \
                if length > LONG_WORD else self._merge_all(letters)
            for rows, symbols in merged:
                if len(rows):
                    self._known.update(zip([group[row] for row in rows], self._packed(symbols)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of every text, packed as 32-bit integers."""
        cut = [self._words.findall(text) for text in self.library.normalize(texts)]
        self._learn(set().union(*cut))
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, without the blank that encoding puts first."""
        runs = [ids] if self._special.isdisjoint(ids) else [list(run) for _, run in groupby(ids, self._special.__contains__)]
        text = "".join(b"".join(map(self._piece_bytes.__getitem__, run)).decode("utf-8", "each-byte") for run in runs)
        first = next((i for i in ids if self._piece_bytes[i]), None)
        return text[1:] if first in self._blank_first else text


@lru_cache(maxsize=1)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, ids): the token ids of every whole text, without begin or end ids.

    ``model`` is the content of a model file.  A NULL or empty text has no
    ids.  Repeated rows give equal rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in _slices(batches):
            packed = pieces.encode([text or "" for text in batch.column("text").to_pylist()])
            bounds = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the decoded text.  NULL ids give an empty text."""
    encoded = encoded.select("doc_id", "ids")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in _slices(batches):
            ids = batch.column("ids")
            flat, bounds = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
            texts = [pieces.decode(flat[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def library_differences(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents whose ids or decoded text differ from those of the sentencepiece library: (doc_id, ids, text).

    Each Arrow batch goes through the library once more, to check a new model file before it is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        for batch in _slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            own = [np.frombuffer(p, np.int32).tolist() for p in pieces.encode(texts)]
            decoded = [pieces.decode(ids) for ids in own]
            wrong = [ids != want or text != pieces.library.decode(want)
                     for ids, text, want in zip(own, decoded, pieces.library.encode(texts, num_threads=1))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "text"]).filter(pa.array(wrong, pa.bool_()))

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(check, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: n_tokens, and SHA-256 digests of its comma-joined ids and of the text decoded from them."""
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared.value)
        names = [str(i) for i in range(pieces.library.vocab_size())]
        for batch in _slices(batches):
            counts, digests = [], []
            for packed in pieces.encode([text or "" for text in batch.column("text").to_pylist()]):
                ids = np.frombuffer(packed, np.int32).tolist()
                counts.append(len(ids))
                digests.append([hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(names.__getitem__, ids)), pieces.decode(ids))])
            columns = zip(*digests) if digests else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(c, pa.string()) for c in columns)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
