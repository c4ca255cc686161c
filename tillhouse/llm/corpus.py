"""Corpus table readers and shared column expressions for document ids, text and join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import ensure_min_partitions

MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its file layout would leave cores idle."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key. Documents with a null id sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def whole_text(name: str = "text") -> Column:
    """Sanitize a text column for Python: nulls become empty and invalid UTF-8 is replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def text_key() -> Column:
    """Hash the text to distinguish documents sharing an id. Retry-safe, unlike a row number."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_join_keys(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add :func:`doc_sort_key` and :func:`text_key` as join keys, and also return their names."""
    join_keys = [unique_column_name(docs, name) for name in ("order", "text_key")]
    return (
        docs.withColumns(dict(zip(join_keys, (doc_sort_key(), text_key())))),
        join_keys,
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the decimal id's CRC-32 modulo ``folds`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
