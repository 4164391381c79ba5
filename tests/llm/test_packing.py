"""Packed rows give back every text; best fit equals a plain search."""

import os
import random

import numpy as np
import pytest

from placetrail.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_best_fit_equals_a_plain_search():
    rng = random.Random(1)
    for length in (1, 7, 8, 100):
        sizes = [rng.randint(1, length) for _ in range(300)]
        free, want = [], []
        for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
            fits = [f for f in free if f >= sizes[i]]
            if fits:
                free.remove(min(fits))
                free.append(min(fits) - sizes[i])
            else:
                free.append(length - sizes[i])
        got = packing.best_fit(sizes, length)
        assert sorted(i for row in got for i in row) == list(range(300))
        assert sorted(length - sum(sizes[i] for i in row) for row in got) == sorted(free)


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")
def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 500)
    with open(PATH, "rb") as file:
        ranks = file.read()
    texts = [None, "", "short", "é 漢字 🙂", "a long text " * 400, "short"] + [f"number {i} " * (i % 40) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = packing.pack_tokens(docs, ranks, length=64).collect()
    assert len({r.row_id for r in rows}) == len(rows)
    pieces = {}
    for r in rows:
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and r.cu_seqlens[0] == 0
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, {})[at] = ids[a:b].tolist()
        assert (ids[r.cu_seqlens[-1]:] == 50256).all()
    decode = packing._encoding(ranks).decode
    for doc, text in enumerate(texts):
        ids = [i for _, piece in sorted(pieces[doc].items()) for i in piece]
        assert ids[-1] == 50256 and decode(ids[:-1]) == (text or "")
    empty = packing.pack_tokens(spark.createDataFrame([], "doc_id string, text string, row_id int"), ranks)
    assert empty.collect() == []


def test_a_million_blanks(spark):
    with open(PATH, "rb") as file:
        ranks = file.read()
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "end"), (2, "short")], "doc_id bigint, text string")
    rows = packing.pack_tokens(docs, ranks).collect()
    encoding = packing._encoding(ranks)
    texts = {1: {}, 2: {}}
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u2")
        for a, b, owner, at in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_offsets):
            texts[owner][at] = [i for i in ids[a:b].tolist() if i != 50256]
    for owner, text in {1: " " * 1_000_000 + "end", 2: "short"}.items():
        assert encoding.decode([i for at in sorted(texts[owner]) for i in texts[owner][at]]) == text
