"""Queries that run the corpus operators on a data directory with default settings.

Each query takes ``(spark, data_dir)``. The directory contains ``documents`` and, where needed,
``labels``, ``benchmark`` and ``conversations`` as Parquet tables.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    chat,
    class_lm,
    decontamination,
    language,
    sharding,
    simhash,
    substrings,
    toxicity,
    winnowing,
)
from tillhouse.llm.corpus import doc_id, in_fold, read_documents, read_table
from tillhouse.sources.scratch import materialize


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return winnowing.fingerprint_documents(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its near-duplicate group's minimum id and size."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    round_trip_df = bpe.Codec(spark, tokenizer_path).round_trip(
        read_documents(spark, data_dir)
    )
    decoded_hash = F.sha2("decoded", 256).alias("decoded_sha256")
    return round_trip_df.select("doc_id", "n_tokens", "ids_sha256", decoded_hash)


def labelled_toxicity_model(
    docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a classifier chain on the ``labels`` table, predicting ``junk`` and then ``toxic``."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    targets_df = labels_df.select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic"
    )
    return toxicity.fit_toxicity(docs_df, targets_df, ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs_df = read_documents(spark, data_dir)
    return toxicity.score_toxicity(docs_df, labelled_toxicity_model(docs_df, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and their positions."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark_df
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation rendered with the chat template, along with the spans to train on."""
    return chat.format_reply_trees(
        chat.turns_to_messages(read_table(spark, data_dir, "conversations"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, with 25% of documents ``held_out`` from training."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions_df = language.identify_languages(
        docs_df, language.fit_languages(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "proportions"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping first occurrences and reporting removals."""
    return substrings.find_repeated_passages(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return a manifest of size-balanced shards: each document's size, checksum, shard and slot.

    Balancing by bytes gives no guarantee about assignments if the shard count later grows, so
    ``grown_shard`` is null.
    """
    manifest_df = read_table(spark, data_dir, "documents").select(
        doc_id(),
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.text_shuffle_key().alias("key"),
    )
    manifest_df = materialize(manifest_df, "manifest")
    sharded_df = sharding.assign_shards(
        manifest_df, shards, F.col("key"), F.col("size")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents under a class-based language model, with 10% ``held_out`` from training."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(0, folds=10)
    model = class_lm.fit_class_model(docs_df.filter(~held_out))
    return class_lm.score_documents(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _crc32_sql(text_expr: str) -> str:
    """Build SQL for the bitwise CRC-32 of an ASCII string, since DuckDB has no built-in CRC-32."""
    bits = f"flatten([[ascii(c) >> b & 1 FOR b IN range(8)] FOR c IN string_split({text_expr}, '')])"
    reducer = "lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)"
    return f"xor(list_reduce(list_prepend(4294967295, {bits}), {reducer}), 4294967295)"


# DuckDB query for the columns of perplexity_scores that do not depend on the clustering.
UNIGRAM_SCORES_SQL = rf"""
WITH folded AS (
    SELECT doc_id, {_crc32_sql("doc_id::VARCHAR")} % 10 = 0 AS held_out,
           translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^ \t-\r]+') || ['']) AS word
    FROM folded),
counts AS (SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.1) / (SELECT coalesce(sum(n + 0.1), 0) + 0.1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id, held_out"""
