"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of signs.  The vectors of three
neighbouring letters, each permuted by its place, are bound by multiplication
into the vector of that n-gram; a text is the sum of its n-gram vectors.  A
language's prototype is the sum over its labelled texts, and a text gets the
language whose prototype has the smallest angle to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1024
# N-gram vectors kept ready per Python worker.
MEMO_GRAMS = 30_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, otherwise 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[not chr(p).isalpha() for p in range(0x110000)]] = 0
    return points


@lru_cache(maxsize=4096)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng(point).integers(0, 2, SIZE, dtype=np.int8) * 2 - 1


def letter_grams(text: str) -> np.ndarray:
    """Codes of the text's letter triples in lower case; anything else between words counts as one blank."""
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    points = points[np.r_[True, (points[1:] != 0) | (points[:-1] != 0)]]
    if len(points) < 3:
        return np.zeros(0, np.uint64)
    return points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]


class _Vectors:
    """Sums of n-gram vectors, with the vectors of n-grams seen so far kept in one table."""

    def __init__(self):
        self._table, self._rows = np.empty((MEMO_GRAMS, SIZE), np.float32), {}

    def _row(self, gram: int) -> int:
        row = self._rows.get(gram)
        if row is None:
            row = self._rows[gram] = len(self._rows)
            a, b, c = (_letter_vector(gram >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            self._table[row] = np.roll(a, 2) * np.roll(b, 1) * c
        return row

    def total(self, grams: np.ndarray) -> np.ndarray:
        names, counts = np.unique(grams, return_counts=True)
        total = np.zeros(SIZE, np.float32)
        for at in range(0, len(names), 4096):
            part = names[at:at + 4096].tolist()
            if len(self._rows) + len(part) > MEMO_GRAMS:
                self._rows.clear()
            total += counts[at:at + 4096].astype(np.float32) @ self._table[[self._row(g) for g in part]]
        return total


@lru_cache(maxsize=1)
def _vectors() -> _Vectors:
    return _Vectors()


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language of ``labelled`` (text, lang); rows with a NULL in either are ignored.

    Tasks sum vectors per language, so one vector per language and task is
    shuffled, and one per language comes to the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                sums[lang] = sums.get(lang, 0) + _vectors().total(letter_grams(text)).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array([v.tolist() for v in sums.values()],
                                                                                pa.list_(pa.float64()))], ["lang", "sums"])

    rows = (labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(bundle, "lang string, sums array<double>")
            .select("lang", F.posexplode("sums").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("sums")).collect())
    vectors = {r.lang: np.array([x.value for x in r.sums]) for r in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; score is the cosine to the prototype, 0 at least.

    A text that is NULL or has no letters gets UNKNOWN with score 0, as does
    every text when there are no prototypes.  Equal cosines go to the first
    language in alphabetical order.
    """
    docs = docs.select("doc_id", "text")
    names, table = list(prototypes), np.array(list(prototypes.values()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                grams = letter_grams(text or "")
                total = _vectors().total(grams).astype(np.float64) if names and len(grams) else np.zeros(SIZE)
                if not total.any():
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = table @ total / np.linalg.norm(total)
                found.append(names[int(cosines.argmax())])
                scores.append(float(np.clip(cosines.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, by its id, is kept out of learning; a NULL id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict every document."""
    prototypes = learn_prototypes(docs.where(~is_held_out() & F.col("doc_id").isNotNull()))
    return identify(docs, prototypes).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
