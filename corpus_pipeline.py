"""From raw documents to tokenised training text.

Each stage takes ``(spark, docs, source_dir)`` and returns a table that is written as
Parquet and read again for the next stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, decontamination, language_id, secret_scan, simhash
from basketry.llm import queries
from basketry.session import scratch_path

#: A row's file and its place in it.
ROW_KEY = ["_file", "_place"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without any letters, which have no language, and name missing languages.

    Documents without a ``lang`` get the predicted one; given ones stay. A model learned from
    unlabelled documents knows no language; a text with letters stays even then, without a name.
    """
    model = language_id.fit(docs.filter(~queries.held_out(F.col("doc_id"))))
    found = docs.withColumn("_language", F.nullif(
        language_id.predict(F.col("text"), model)["language"], F.lit(language_id.UNDETERMINED)))
    lettered = F.col("text").rlike(r"\p{L}")
    return (found.filter(F.col("_language").isNotNull() | lettered)
            .withColumn("lang", F.coalesce("lang", "_language")).select(docs.columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the columns of ``ROW_KEY``, which tell apart rows whose ``doc_id`` is null or repeated."""
    return docs.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_place"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the smallest ``doc_id``, nulls last."""
    keyed = with_row_key(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    groups = simhash.near_duplicate_groups(
        keyed.select("text", rank.alias("rank")), queries.SIMHASH_SHINGLE_WORDS,
        queries.SIMHASH_MAX_BITS, id_column="rank")
    first = [F.col(f"rank.{name}") == F.col(f"component_id.{name}") for name in ROW_KEY]
    kept = groups.filter(first[0] & first[1]).select("rank.*").select(ROW_KEY)
    return keyed.join(kept.hint("merge"), ROW_KEY, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    keyed = with_row_key(docs)
    found = decontamination.contamination(
        keyed.select("text", F.struct(*ROW_KEY).alias("key")),
        queries.read(spark, source_dir, "benchmark"), queries.BENCHMARK_WINDOW_WORDS, id_column="key")
    leaks = found.filter(F.col("n_hit") > 0).select("key.*")
    return keyed.join(leaks, ROW_KEY, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    found = docs.withColumn("_spans", secret_scan.secret_spans(F.col("text")))
    return (found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_spans")))
                 .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to the same text."""
    ranks = queries.bpe_ranks()
    encoded = docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), ranks))
    same = byte_bpe.decode(F.col("token_ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("n_tokens", F.size("token_ids")).withColumn("round_trip", same)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's table."""
    docs = queries.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
