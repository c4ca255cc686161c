"""Filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All stages
except the last preserve their input columns. Null text is treated as empty, IDs may be null or
duplicated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, decontamination, simhash, substrings, toxicity
from tillhouse.llm.corpus import read_documents, read_table
from tillhouse.llm.queries import labelled_toxicity_model
from tillhouse.session import get_session
from tillhouse.sources.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones. Blank documents are kept."""
    return toxicity.drop_toxic(docs, labelled_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster. Blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents that become empty, and recompute ``n_chars``."""
    deduplicated_df = substrings.drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE.

    Returns ``doc_id``, ``n_tokens``, ``token_ids``, and hashes of the token IDs and decoded text.
    """
    round_trip_df = bpe.Codec(spark).round_trip(docs)
    return round_trip_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
