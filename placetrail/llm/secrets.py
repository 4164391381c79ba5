"""Credentials in texts, scanned once per distinct text and rule version.

Every text is addressed by its content.  A ledger table remembers which
texts were scanned under which version of the rules, so a later run reads
only new texts, or all of them once when the rules change.  Everything here
is built-in column expressions, joins and aggregations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from placetrail.session import run_folder


class Rule(NamedTuple):
    """Spans of one kind: leftmost non-overlapping matches whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A key reaches to its END line whatever stands between.  A key that is cut off, with no END line before the next
# key, reaches over its header lines and base64 text; line breaks may be written as escapes.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+[A-Z][A-Za-z-]*+: [^\n\\]*+)*+[A-Za-z0-9+/=\s\\]*)")
MORE_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("service_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
    Rule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
)
RULES = BASE_RULES + MORE_RULES
RULES_VERSION = "2"
LEDGER_SCHEMA = "blob binary, version string, spans array<struct<start:int,rank:int,end:int>>"


def _scan(blobs: DataFrame) -> DataFrame:
    """(blob, spans) of every blob with a finding; spans are (start, rank of the rule, end), sorted.

    The pieces between matches and the matches themselves alternate, so a
    running sum of their lengths places each match.  The sum runs over
    exploded rows, which keeps it linear for texts with many matches.
    """
    hits = blobs.where(F.col("text").rlike("|".join(f"(?:{r.pattern})" for r in RULES))).select(
        "blob", F.explode(F.array(*(F.struct(
            F.lit(rank).alias("rank"), F.lit(rule.least).alias("least"),
            F.transform(F.split("text", rule.pattern, -1), lambda p: F.length(p)).alias("gaps"),
            F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), lambda m: F.length(m)).alias("sizes"),
            F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), lambda m: F.length(m)).alias("cores"),
        ) for rank, rule in enumerate(RULES)))).alias("found")).where("size(found.sizes) > 0")
    matches = hits.select("blob", "found.rank", "found.least", F.posexplode(
        F.arrays_zip("found.gaps", "found.sizes", "found.cores")).alias("at", "m"))
    end = F.expr("sum(m.gaps + coalesce(m.sizes, 0)) OVER (PARTITION BY blob, rank ORDER BY at)").cast("int")
    return (matches.withColumn("end", end).where("m.cores >= least").groupBy("blob")
            .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("m.sizes")).alias("start"), "rank", "end")))
                 .alias("spans")))


def find_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with ``secret_spans`` (an earlier column of that name is replaced): all findings as (start, rank, end), sorted; NULL where there is none.

    Places count code points, ends are exclusive, and rank is the place of
    the rule in RULES.  ``ledger`` is the folder of the ledger table; texts
    recorded there under RULES_VERSION are not scanned again.  Without it a
    new ledger starts in the shared folder.  A NULL text counts as empty.
    """
    spark = docs.sparkSession
    ledger = ledger or run_folder(spark, "secret-ledger")
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = docs.select("text").where("text <> ''").withColumn("blob", blob).groupBy("blob").agg(F.first("text").alias("text"))
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        texts = texts.join(known.where(F.col("version") == RULES_VERSION).select("blob"), "blob", "left_anti")
    except AnalysisException:
        pass  # no ledger yet: every text is new
    _record(texts, ledger)
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where((F.col("version") == RULES_VERSION) & F.col("spans").isNotNull())
             .dropDuplicates(["blob"]).select(F.col("blob").alias("_blob"), F.col("spans").alias("secret_spans")))
    return docs.drop("secret_spans").withColumn("_blob", blob).join(found, "_blob", "left").drop("_blob")


def _record(texts: DataFrame, ledger: str) -> None:
    """Scan the texts and append them to the ledger, those without findings too."""
    spans = _scan(texts)
    rows = texts.select("blob").join(spans, "blob", "left").select("blob", F.lit(RULES_VERSION).alias("version"), "spans")
    rows.write.mode("append").parquet(ledger)


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Findings per document: counts of the base kinds, and the spans as ``kind:start:end`` lists.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    base spans' list) and spans (all of them).  A document without findings
    has zeros, the digest of the empty string and an empty list.
    """
    names = F.array(*(F.lit(r.kind) for r in RULES))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    spans = F.coalesce("secret_spans", F.array().cast("array<struct<start:int,rank:int,end:int>>"))
    found = find_secrets(docs.select("doc_id", "text"), ledger).select("doc_id", spans.alias("found"))

    def count(rank):
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("bigint")

    counts = [count(rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)]
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping findings become one mark.

    ``n_chars``, where ``docs`` has it, follows the new text.
    """
    found = find_secrets(docs.select("text", F.struct(*docs.columns).alias("row")), ledger)
    merged = F.expr("""aggregate(secret_spans, cast(array() as array<struct<start:int,end:int>>), (acc, s) ->
        CASE WHEN size(acc) > 0 AND s.start < element_at(acc, -1).end
             THEN concat(slice(acc, 1, size(acc) - 1), array(struct(element_at(acc, -1).start AS start,
                                                                    greatest(element_at(acc, -1).end, s.end) AS end)))
             ELSE concat(acc, array(struct(s.start AS start, s.end AS end))) END)""")
    pieces = F.expr("""transform(concat(_merged, array(struct(length(text) AS start, length(text) AS end))),
        (s, i) -> substring(text, coalesce(get(_merged, i - 1).end, 0) + 1, s.start - coalesce(get(_merged, i - 1).end, 0)))""")
    text = F.array_join(pieces, mark)
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    clean = found.withColumn("_merged", merged).select(F.when(F.col("_merged").isNull(), F.col("row")).otherwise(row).alias("row"))
    return clean.select("row.*")
