"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as Parquet.  Jobs that need a tokenizer take the folder of its files, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placetrail.llm import (bpe, decontaminate, language, licences, near_duplicates as nd, packing, page_text, pieces, quality,
                            repeats, secrets, vector_codes as codes, whitening)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return packing.pack_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur more than once."""
    return repeats.removal_report(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.extract_pages(table(spark, data_dir, "pages"))


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    return licences.find_licences(table(spark, data_dir, "documents"), licences.known_licences(spark))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return language.identify_languages(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of documents over four-word shingles."""
    return nd.near_duplicate_groups(table(spark, data_dir, "documents"), width=4, percent=80)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    judged = quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "llr")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    description = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    return bpe.token_digests(table(spark, data_dir, "documents"), description)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secrets.secret_report(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_digests(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error."""
    return codes.vector_codes(table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight strongest components, with unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))
