"""Piece encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from placetrail.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "   ", "\n", "a  b", " lead", "trail ", "▁x ▁", "\0a\r\n\t", "é é ﬁ １ 𝒳𝒳", "<s> </s> <unk> <0x41>",
             "word " * 5_000, "x" * 50_000, "   z", "नमस्ते दुनिया 你好,世界", " " * 3_000, "…" * 300]
    letters = "aeinrst  .,!'\n0é▁я你🙂"
    return texts + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(spark, model):
    library, texts = SentencePieceProcessor(model_proto=model), odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "twice", 0)] * 2, "doc_id bigint, text string, ids int")
    encoded = pieces.encode_texts(docs, model)
    rows = pieces.decode_ids(encoded, model).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        want = library.encode("twice" if r.doc_id is None else texts[r.doc_id] or "")
        assert (r.ids, r.text) == (want, library.decode(want))
    assert pieces.library_differences(docs, model).collect() == []
    digest = {r.doc_id: r for r in pieces.piece_digests(docs, model).collect()}[5]
    ids = library.encode(texts[5])
    assert tuple(digest)[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                 hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert pieces.piece_digests(docs.limit(0), model).collect() == []


def test_any_ids_decode_as_in_the_library(model):
    rng, own = random.Random(1), pieces.PieceModel(model)
    for n in range(3000):
        ids = [rng.randrange(32_000) if n % 2 else rng.choice([0, 1, 2, *range(3, 259)]) for _ in range(rng.randrange(7))]
        assert own.decode(ids) == own.library.decode(ids)
