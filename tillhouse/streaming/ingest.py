"""Streaming ingestion of raw sales files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from tillhouse.functions.parsing import loose_date
from tillhouse.operators import cleaning
from tillhouse.operators.frames import (
    empty_strings_to_null,
    null_nans,
    create_small_df,
    ensure_broken_record_column,
)
from tillhouse.schemas import (
    CORRUPT_RECORD_COLUMN,
    DATE,
    DOUBLE,
    RAW_SALES_SCHEMA,
    TEXT,
    extend_schema,
    build_schema,
)
from tillhouse.streaming.batch_log import BatchLog, deduplicate_batch
from tillhouse.streaming.runtime import FileStreamSource, start

_INGESTED_SCHEMA = extend_schema(
    RAW_SALES_SCHEMA, order_date=DATE, quantity=DOUBLE, digest=BinaryType()
)
_QUARANTINE_SCHEMA = extend_schema(RAW_SALES_SCHEMA, **{CORRUPT_RECORD_COLUMN: TEXT})


def _get_ingested_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/sales", _INGESTED_SCHEMA, "order_date")


def _get_quarantine_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(spark, f"{output_dir}/bad_dates", _QUARANTINE_SCHEMA, "order_id")


def read_ingested_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sales rows ingested so far."""
    return _get_ingested_log(spark, output_dir).read().drop("digest")


def read_quarantined_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined rows (invalid dates and corrupt CSV records) in their raw form."""
    return _get_quarantine_log(spark, output_dir).read()


def _hash_row() -> Column:
    """Return a SHA-256 row hash, which keeps rows distinguishable after nulls are filled."""
    # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
    columns = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in RAW_SALES_SCHEMA
    ]
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)
    )


def ingest_raw_sales(
    spark: SparkSession,
    source: FileStreamSource,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean incoming rows, quarantine invalid dates, drop duplicates and append the rest.

    Only cleaning steps that need no dataset-wide statistics are applied. Duplicates can arrive
    arbitrarily late, so streaming state could never be evicted. Rows are deduplicated against the
    stored table instead. Duplicates share an order date, so only the batch's dates are searched.
    """
    ingested_log = _get_ingested_log(spark, output_dir)
    quarantine_log = _get_quarantine_log(spark, output_dir)

    def quarantine_invalid_dates(raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine rows without a valid date and return the batch's distinct valid dates."""
        observation = Observation()
        invalid_df = (
            ensure_broken_record_column(raw_df)
            .withColumn("day", loose_date(F.col("order_date")))
            .observe(observation, F.collect_set("day").alias("days"))
            .filter(F.col("day").isNull())
        )
        if quarantine_log.has(batch_id):
            # A retried batch has nothing to write, but still needs an action to collect its dates.
            invalid_df.count()
        else:
            quarantine_log.append(invalid_df, batch_id)
        date_rows = [(day,) for day in observation.get["days"]]
        return create_small_df(
            spark, build_schema(order_date=DATE), date_rows
        ).coalesce(1)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        batch_dates = quarantine_invalid_dates(raw_df, batch_id)
        cleaned_df = (
            empty_strings_to_null(raw_df)
            .transform(null_nans)
            .transform(cleaning.extract_quantity)
            .transform(cleaning.repair_sign)
            .transform(cleaning.drop_invalid_dates)
            .withColumn("digest", _hash_row())
        )
        deduped_df = deduplicate_batch(
            cleaned_df,
            ingested_log.before(batch_id),
            "order_date",
            "digest",
            span=batch_dates,
        )
        ingested_log.append(cleaning.fill_constants(deduped_df), batch_id)

    return start(
        source.stream(spark, RAW_SALES_SCHEMA, strict=False),
        process_batch,
        output_dir,
        every,
    )
