"""Licence texts that differ only in ways that do not matter are found, others are not."""

from placetrail.llm.licence_texts import LICENCES, full_licences
from placetrail.llm.licences import find_licences, known_licences

MIT = LICENCES[1][1]


def test_variants(spark):
    rows = [
        (1, MIT), (2, MIT.upper().replace("LICENSE", "LICENCE").replace(",", " ,\n")),
        (3, MIT.replace("\n\n", "\n\nCopyright (c) 2020 Some One\n\n", 1)), (4, MIT.replace("free of charge", "for a fee")),
        (5, "Some text\n  * released under the MIT licence\nmore"), (6, "We like the MIT License."), (7, None), (8, ""), (9, "...\n--"),
        (None, "Licensed under CC BY-NC 4.0."), (5, "x\nLicensed under the Apache License, Version 2.0"), (10, "word\n" * 30_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, licence string, line int")
    got = sorted(map(tuple, find_licences(docs, known_licences(spark)).collect()), key=str)
    assert got == sorted([(1, "MIT", 0), (2, "MIT", 0), (3, "MIT", 0), (5, "MIT", 2), (None, "CC-BY-NC-4.0", 0),
                          (5, "Apache-2.0", 2)], key=str)
    assert find_licences(docs.limit(0), known_licences(spark)).collect() == []
    assert find_licences(docs, known_licences(spark).limit(0)).collect() == []


def test_long_licences_are_found_whole(spark):
    names = {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"}
    texts = full_licences()
    assert names <= {name for name, _ in texts}
    rows = [(i, "Copyright (c) 2020 Some One\n\n" + text.replace("\n\n", "\n\n\n").upper()) for i, (_, text) in enumerate(texts)]
    got = find_licences(spark.createDataFrame(rows, "doc_id bigint, text string"), known_licences(spark)).where("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_blank_lines_do_not_hide_a_licence(spark):
    docs = spark.createDataFrame([(1, MIT.replace("\n\n", "\n. \n" * 60_000))], "doc_id bigint, text string")
    assert [tuple(r) for r in find_licences(docs, known_licences(spark)).collect()] == [(1, "MIT", 0)]
