"""The corpus operators bound to a folder of Parquet tables.

Every function takes ``(spark, source_dir)``. The folder holds ``documents``
(doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding, label). Results that would repeat whole texts or
token lists are given as SHA-256 digests.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (byte_bpe, collocations, decontamination, embedding_dedup, language_id,
                          license_scan, quality_classifier, secret_scan, simhash)
from basketry.llm import personal_data as personal_data_field

BENCHMARK_WINDOW_WORDS = 10
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_BITS = 3
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    found = decontamination.contamination(
        read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"),
        BENCHMARK_WINDOW_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def bpe_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BPE_RANKS_FILE))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of each document, with digests of its tokens and of the text decoded from them."""
    ranks = bpe_ranks()
    encoded = read(spark, source_dir, "documents").select(
        "doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")


def span_summary(documents: DataFrame, kinds: tuple[str, ...],
                 by_pattern: Callable[[Column], Column] = lambda span: F.lit(True)) -> DataFrame:
    """Per document: a count for each base kind, a digest of their spans, and all spans.

    Counts and digest cover only spans for which ``by_pattern`` holds.
    """
    def spans_of(*wanted: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*wanted) & by_pattern(span))

    return documents.select(
        "doc_id", *[F.size(spans_of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(span_list(spans_of(*kinds)), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"))


def secret_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, access keys, long hexadecimal strings and checksummed tokens per document."""
    return span_summary(read(spark, source_dir, "documents").select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found")),
        ("assign", "access", "hex"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training (about a quarter are)."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    documents = read(spark, source_dir, "documents")
    model = language_id.fit(documents.filter(~held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        language_id.predict(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document by SimHash fingerprint."""
    groups = simhash.near_duplicate_groups(
        read(spark, source_dir, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers per document."""
    documents = read(spark, source_dir, "documents")
    field = personal_data_field.fit(documents)
    return span_summary(documents.select(
        "doc_id", personal_data_field.personal_data_spans(F.col("text"), field).alias("found")),
        personal_data_field.KINDS, by_pattern=lambda span: ~span["inferred"])


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding, compared within its label."""
    found = embedding_dedup.near_duplicate_vectors(read(spark, source_dir, "embeddings"), 0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices found in each document."""
    return license_scan.find_licenses(read(spark, source_dir, "documents"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two and three words of each language."""
    return collocations.find_collocations(read(spark, source_dir, "documents"))


def quality_held_out(doc_id: Column) -> Column:
    """Whether a document's quality label is kept out of training (about a third are)."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from labels that are not held out."""
    documents, held_out = read(spark, source_dir, "documents"), quality_held_out(F.col("doc_id"))
    good = read(spark, source_dir, "labels").filter(F.col("quality") == 1)
    model = quality_classifier.fit(documents.filter(~held_out), good.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
