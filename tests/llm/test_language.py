"""Language identification on made-up languages, by held-out accuracy."""

import random

from placetrail.llm import language


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    syllables = {"aa": "the and ing ion er".split(), "bb": "der sch ein ung ö".split(), "cc": "que ción el ñ os".split()}
    rows = []
    for i in range(600):
        lang = "abc"[i % 3] * 2
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(30)]
        rows.append((i, " ".join(words), lang if i % 7 else None, "x"))
    rows += [(600, None, "aa", None), (601, "12 !?", "aa", None), (602, "", None, None), (None, "the and", "bb", None),
             (604, "que el " * 40_000, "cc", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert len(got) == len(rows)
    held = [i for i in range(600) if got[i].held_out]
    assert 150 < len(held) < 250
    assert sum(got[i].lang_pred == "abc"[i % 3] * 2 for i in held) > 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (600, 601, 602, None, 604)] == ["und", "und", "und", "aa", "cc"]
    empty = spark.createDataFrame([], docs.schema)
    assert language.identify_languages(empty).collect() == []


def test_sums_do_not_depend_on_the_kept_vectors(monkeypatch):
    grams = language.letter_grams("Some words, and then some other words.")
    want = language._Vectors().total(grams)
    monkeypatch.setattr(language, "MEMO_GRAMS", len(set(grams.tolist())))
    few = language._Vectors()
    few.total(language.letter_grams("quite different letters"))
    assert (few.total(grams) == want).all()
