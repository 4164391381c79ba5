"""Secret spans against a plain regular-expression scan.  All credentials here are made up for the test."""

import hashlib
import re

from placetrail.llm import secrets

ROWS = [
    (1, 'é password = "hunter22" and token: abc, secret=token: abcdefgh'),
    (2, "key AKIA" + "A1B2" * 5 + " and AKIAshort, AKIAAKIA" + "Z" * 13),
    (3, "0123456789abcdef" * 2 + " x " + "ab" * 11 + "\n" + "f" * 24),
    (4, "nothing to see"), (5, None), (6, ""),
    (7, "ApI_KeY='" + "0a" * 20 + "' 🙂 API-KEY=zzzzzz apikey:/a+b=c-"),
    (8, "-----BEGIN RSA PRIVATE KEY-----\nMIIabc\n-----END RSA PRIVATE KEY----- ftp://me:pass1@host"),
    (9, "token=abcdef " * 3000),
    (1, 'é password = "hunter22" and token: abc, secret=token: abcdefgh'), (None, "token=abcdef"),
]


def expected(text):
    text, found = text or "", []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    counts = tuple(sum(rank == k for _, rank, _ in found) for k in range(3))
    return counts + (hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest(),)


def test_base_spans_equal_a_plain_scan(spark):
    got = secrets.secret_report(spark.createDataFrame(ROWS, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, *r[1:5]) for r in got) == sorted((i or 0, *expected(t)) for i, t in ROWS)
    more = {r.doc_id: r.spans for r in got}
    assert "private_key:0:" in more[8] and "url_login:" in more[8] and more[4] == more[5] == ""


def test_ledger_skips_known_texts(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    first = sorted(map(str, secrets.secret_report(docs, ledger).collect()))
    size = spark.read.parquet(ledger).count()
    assert size == len({t for _, t in ROWS if t})
    more = docs.unionByName(spark.createDataFrame([(20, "secret: 123456")], docs.schema))
    assert len(secrets.secret_report(more, ledger).collect()) == len(ROWS) + 1
    assert spark.read.parquet(ledger).count() == size + 1
    assert sorted(map(str, secrets.secret_report(docs, ledger).collect())) == first


def test_redaction(spark):
    schema = "doc_id bigint, text string, n_chars bigint, blob string, spans string"
    rows = [(1, "a token=abcdef b", 16, "x", None), (2, None, None, None, None), (3, "ok", 2, None, "y"),
            (4, "token=" + "0a" * 20 + ".z password=zzzzzz", 0, None, None)]
    got = {r.doc_id: tuple(r)[1:] for r in secrets.redact_secrets(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: ("a [secret] b", 12, "x", None), 2: (None, None, None, None), 3: ("ok", 2, None, "y"),
                   4: ("[secret] [secret]", 17, None, None)}
    assert secrets.redact_secrets(spark.createDataFrame([], schema)).collect() == []


def test_whole_private_keys_are_redacted(spark):
    """The keys are made up: their bodies are no real keys."""
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIabc+/" * 8
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    rows = [
        ('{"key": "' + "\\n".join([begin, body, body, end]) + '\\n", "id": 1}', '{"key": "[secret]\\n", "id": 1}'),
        (f"a {begin}\n{header}{body}\n{body}\n{end} b", "a [secret] b"),
        (f"> {begin}\n> {body}\n> {end}\n> b", "> [secret]\n> b"),
        (f"a {begin}\n{header}{body}\n{body}", "a [secret]"),
        (f"a {begin}\\n{body}\\n{body}... {begin}\n{body}\n{end} b", "a [secret]... [secret] b"),
        (f"{begin}. " * 2_000 + "-" * 500_000, "[secret]. " * 2_000 + "-" * 500_000),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    for i, (_, want) in enumerate(rows):
        assert got[i] == want, i


def test_redaction_of_rows_that_hold_earlier_findings(spark):
    """The password is made up for this test."""
    docs = spark.createDataFrame([(1, "password = abcdef123 end", 24, "x"), (2, None, 0, "y")],
                                 "doc_id bigint, text string, n_chars bigint, _merged string")
    once = secrets.find_secrets(docs)
    again = secrets.redact_secrets(once)
    assert again.columns == once.columns
    assert {r.doc_id: (r.text, r.n_chars, r._merged) for r in again.collect()} == {1: ("[secret] end", 12, "x"), 2: (None, 0, "y")}
