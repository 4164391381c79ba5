"""Token ids and decoded text against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from placetrail.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR is not set")


def description():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def odd_texts():
    rng = random.Random(1)
    letters = "ab'sdtLé ñ漢字🙂 \n\t\r\x0b\x0c\x1c\x85  　١٢3½-#_́‍\x00"
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(400)]
    return texts + ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|", "x" * 3000,
                    "It's  we'll\n\n\n  end   ", "the quick " * 20_000, "", None]


def test_equals_the_tokenizers_library(spark):
    rows = list(enumerate(odd_texts())) + [(None, "the"), (0, "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    encoded = bpe.encode_texts(docs, description())
    got = [(r.doc_id, r.ids, r.text) for r in bpe.decode_ids(encoded, description()).collect()]
    library = Tokenizer.from_file(PATH)
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_lexicon_returns_each_words_ids():
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randrange(1, 9))).encode(): [rng.randrange(9) for _ in range(rng.randrange(1, 5))]
             for _ in range(3000)}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(words))

    def get(word, lexicon=lexicon):
        return lexicon.get_all(np.frombuffer(word, np.uint8).reshape(1, -1))[0]

    assert all(np.frombuffer(get(w), np.int32).tolist() == ids for w, ids in words.items())
    assert get(b"") is None and get(b"abcabcabcabc") is None and get(b"z") is None
    assert get(b"a", bpe.Lexicon(bpe.compile_lexicon({}))) is None


def test_words_merged_together_equal_words_merged_alone():
    rng, tokenizer = random.Random(5), bpe.Tokenizer(description())
    for length in (1, 2, 3, 7, 30):
        words = ["".join(rng.choices(" aeinrstho'1", k=length)).encode() for _ in range(300)]
        together = tokenizer.merge_all(np.frombuffer(b"".join(words), np.uint8).reshape(-1, length))
        assert [np.frombuffer(ids, np.int32).tolist() for ids in together] == [tokenizer.merge(w) for w in words]


def test_very_long_word(spark):
    text = "".join(random.Random(7).choices("aeinrsthoé", k=200_000))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    library = Tokenizer.from_file(PATH)
    assert bpe.encode_texts(docs, description(), bpe.compile_lexicon({})).first().ids == library.encode(text).ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, ids string")
    assert bpe.token_digests(docs, description()).collect() == []
