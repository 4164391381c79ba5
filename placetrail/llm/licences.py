"""Licence texts by canonical digest.

A text and every known licence are brought to one canonical form, in which
case, punctuation, copyright lines and equivalent spellings no longer differ.
Equal forms have equal digests, so the search is a hash join of digests.
Everything here is built-in column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.llm.licence_texts import LICENCES, full_licences

# Spellings that licence texts use for one another; the first stands for the second.
SPELLINGS = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("copyright owner", "copyright holder"),
    ("favour", "favor"), ("fulfil ", "fulfill "), ("https ", "http "), ("licence", "license"), ("merchantibility", "merchantability"),
    ("noninfringement", "non infringement"), ("organisation", "organization"), ("per cent", "percent"),
    ("sub license", "sublicense"), ("whilst", "while"), ("wilful", "willful"),
)


def _plain(text: Column) -> Column:
    """Lower-case words, blanks and line breaks, without copyright lines."""
    kept = F.regexp_replace(F.lower(text), r"(?m)^[^a-z\n]*(?:copyright (?:\(c\)|©|[0-9])|\(c\)|©|all rights reserved)[^\n]*$", " ")
    return F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " ")


def _canonical(plain: Column) -> Column:
    """Plain text in one spelling, with one blank between words."""
    form = F.trim(F.regexp_replace(plain, r"\s+", " "))
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, form)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and licence notices that come with this package."""
    return spark.createDataFrame([*LICENCES, *full_licences()], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence, line) for every known text that a document is or has as a line.

    ``line`` is the number of the line, from 1, and 0 where the whole document
    is the licence.  ``known`` has licence and text.  Forms without a word
    match nothing; a NULL text has no match.  Known texts with equal forms
    are all reported.  Repeated rows give repeated matches.
    """
    digests = known.select("licence", _canonical(_plain(F.col("text"))).alias("form")).where("form <> ''").select(
        "licence", F.md5("form").alias("digest"), F.length("form").alias("size")).distinct()
    # No spelling doubles a text's length, so a part twice as long as every known form equals none of them.
    longest = 2 * (digests.agg(F.max("size")).first()[0] or 0)
    plain = docs.select("doc_id", _plain(F.col("text")).alias("plain"))
    lines = F.transform(F.split("plain", "\n"), lambda part, i: F.struct((i + 1).alias("line"), part.alias("part")))
    whole = F.array(F.struct(F.lit(0).alias("line"), F.regexp_replace("plain", r"\s+", " ").alias("part")))
    parts = plain.select("doc_id", F.inline(F.filter(
        F.when(F.contains("plain", F.lit("\n")), F.concat(whole, lines)).otherwise(whole),
        lambda p: F.length(p["part"]).between(1, longest))))
    forms = parts.select("doc_id", "line", F.md5(_canonical(F.col("part"))).alias("digest"))
    return forms.join(digests, "digest").select("doc_id", "licence", "line")
