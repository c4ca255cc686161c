"""Clean the raw point-of-sale (POS) extract into an analysis-ready table.

Step order matters. Deduplication runs after quantities and dates are normalized, so rows that
differ only by ``2 units`` versus ``-2`` count as one sale. It runs before nulls are imputed and
amounts recomputed, so rows that only become identical in those steps are all retained.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_weekend, weekday_name
from tillhouse.functions.money import coalesce_zero, round_cents
from tillhouse.functions.parsing import first_integer, loose_date
from tillhouse.operators.frames import (
    empty_strings_to_null,
    ensure_broken_record_column,
)
from tillhouse.operators.quantiles import approx_quantiles, exact_quantiles, iqr_fences
from tillhouse.schemas import (
    CORRUPT_RECORD_COLUMN,
    CLEAN_SALES_SCHEMA,
    RAW_SALES_SCHEMA,
)
from tillhouse.sources.scratch import materialize

RAW_COLUMNS = RAW_SALES_SCHEMA.names

# Placeholders for values missing from the source data.
UNKNOWN = "Unknown"
UNKNOWN_CUSTOMER = "Unknown Customer"
CONSTANT_FILLS = {
    "customer_name": UNKNOWN_CUSTOMER,
    "discount": 0.0,
    "payment_method": UNKNOWN,
}

# The source cost is unreliable, so cost is derived as this fraction of the list price.
COST_RATIO = 0.68


def extract_quantity(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Extract the first signed integer from the string, or null if there is none."""
    return df.withColumn(column, first_integer(F.col(column)))


def repair_sign(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Take the absolute value, treating negative quantities as data entry errors, not returns."""
    return df.withColumn(column, F.abs(column))


def drop_invalid_dates(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Parse year-month-day strings and drop rows that fail to parse."""
    return df.withColumn(column, loose_date(F.col(column))).filter(
        F.col(column).isNotNull()
    )


def drop_exact_duplicates(df: DataFrame, **count_conditions: Column) -> DataFrame:
    """Deduplicate on all extract columns, adding each row's occurrence count as ``copies``.

    Each keyword argument adds a count of the occurrences matching its condition. Partial
    aggregation runs before the shuffle, so a heavily duplicated row is shuffled once per task.
    """
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    grouped = ensure_broken_record_column(df).groupBy(
        *RAW_COLUMNS, CORRUPT_RECORD_COLUMN
    )
    return grouped.agg(F.count("*").alias("copies"), *count_exprs)


def fill_constants(
    df: DataFrame, values: Mapping[str, object] = CONSTANT_FILLS
) -> DataFrame:
    """Fill nulls in each named column with its constant."""
    return df.fillna(dict(values))


def _compute_group_modes(
    df: DataFrame, column: str, by: str, **count_conditions: Column
) -> DataFrame:
    """Compute each group's mode as ``commonest``, plus a row count for each condition."""
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    # Nulls get a count of zero, so the mode is null only when the whole group is null.
    value_counts = df.groupBy(by, column).agg(F.count(column).alias("n"), *count_exprs)
    mode = F.min_by(column, F.struct(-F.col("n"), column))
    totals = [F.sum(name).alias(name) for name in count_conditions]
    return materialize(
        value_counts.groupBy(by).agg(mode.alias("commonest"), *totals), "modes"
    )


def _fill_from_modes(
    df: DataFrame, modes: DataFrame, column: str, by: str, default: str
) -> DataFrame:
    filled = F.coalesce(column, "commonest", F.lit(default))
    return df.join(modes, by, "left").withColumn(column, filled).select(*df.columns)


def fill_group_mode(
    df: DataFrame, column: str = "city", by: str = "state", default: str = UNKNOWN
) -> DataFrame:
    """Fill nulls with the group's mode (smallest value on ties), falling back to ``default``."""
    return _fill_from_modes(
        df, _compute_group_modes(df, column, by), column, by, default
    )


def fill_median(
    df: DataFrame, column: str = "quantity", approximate: bool = False
) -> DataFrame:
    """Fill nulls with the median of the whole column, which may end in .5."""
    quantile_fn = approx_quantiles if approximate else exact_quantiles
    (median,) = quantile_fn(df, column, {"median": 0.5}).first()
    return df if median is None else df.fillna({column: median})


def recompute_sales(df: DataFrame) -> DataFrame:
    """Recompute ``sales_amount`` as quantity times net price, since the source can have typos."""
    net_amount = F.col("quantity") * F.col("unit_price") * (1 - F.col("discount"))
    return df.withColumn("sales_amount", round_cents(net_amount))


def cap_outliers_iqr(
    df: DataFrame,
    column: str = "sales_amount",
    by: str = "category",
    k: float = 1.5,
    floor: float = 0.0,
    approximate: bool = False,
) -> DataFrame:
    """Clip values to their group's IQR fences and flag the affected rows as ``capped``.

    Fences are per group because an ordinary price for a laptop is an outlier among groceries. A
    row with a null group key has no fences, and its value becomes null. If ``floor`` exceeds the
    upper fence, the two bounds are swapped.
    """
    quantile_fn = approx_quantiles if approximate else exact_quantiles
    quartiles = quantile_fn(df, column, {"q1": 0.25, "q3": 0.75}, [by])
    lower, upper = iqr_fences(F.col("q1"), F.col("q3"), k, floor)
    # Round off floating-point error from interpolation, which could affect later rounding to cents.
    bounds = F.round(lower, 6), F.round(upper, 6)
    fences = quartiles.withColumns(
        {"lower": F.least(*bounds), "upper": F.greatest(*bounds)}
    )

    value = F.col(column)
    can_clip = value.isNotNull() & F.col("upper").isNotNull()
    return (
        df.join(materialize(fences, "fences"), by, "left")
        .withColumn("capped", can_clip & ~value.between(F.col("lower"), F.col("upper")))
        .withColumn(
            column, F.when(can_clip, F.least(F.greatest(value, "lower"), "upper"))
        )
        .select(*df.columns, "capped")
    )


def derive_cost_profit(df: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Derive cost as a fraction of the list price, and profit as sales amount minus cost.

    Cost is not capped, so a line whose amount was capped can show a large loss.
    """
    cost = round_cents(F.col("quantity") * F.col("unit_price") * cost_ratio)
    profit = round_cents(F.col("sales_amount") - cost)
    return df.withColumns({"cost_amount": cost, "profit_amount": profit})


def add_calendar_features(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Add year, month, quarter, weekday and weekend columns derived from the date."""
    return df.withColumns(
        {
            "order_year": F.year(column),
            "order_month": F.month(column),
            "month_name": F.monthname(column),
            "order_quarter": F.quarter(column),
            "weekday_name": weekday_name(column),
            "is_weekend": is_weekend(column),
        }
    )


def _margin_pct() -> Column:
    return round_cents(F.try_divide("profit_amount", "sales_amount") * 100)


def add_margin(df: DataFrame) -> DataFrame:
    """Add profit as a percentage of the sales amount; 0 unless that amount is positive."""
    return df.withColumn(
        "margin_pct", F.when(F.col("sales_amount") > 0, _margin_pct()).otherwise(0.0)
    )


def _quality_metric_exprs() -> list[Column]:
    """Build quality metrics for the deduplicated rows; null counts are named after their column."""
    has_valid_date = F.col("order_date").isNotNull()
    copies = F.col("copies")
    return [
        F.sum(copies).alias("rows_in"),
        F.sum("negative_copies").alias("negative_quantities"),
        F.sum(F.when(~has_valid_date, copies)).alias("bad_dates"),
        F.sum(F.when(has_valid_date, copies - 1)).alias("duplicates_removed"),
        F.count_if(has_valid_date).alias("rows_out"),
        *(
            F.count_if(has_valid_date & F.col(name).isNull()).alias(name)
            for name in RAW_COLUMNS
        ),
    ]


def _repair_and_deduplicate(
    raw_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Normalize and deduplicate the extract, recording metrics in ``observation`` if given.

    This is the only scan and the only shuffle of the raw extract. Rows with an invalid date are
    retained with a null date so the report can count them. Corrupt records also have a null date.
    """
    repaired_df = (
        empty_strings_to_null(
            ensure_broken_record_column(raw_df).select(
                *RAW_COLUMNS, CORRUPT_RECORD_COLUMN
            )
        )
        .transform(extract_quantity)
        .withColumn("was_negative", F.col("quantity") < 0)
        .transform(repair_sign)
        .withColumn("order_date", loose_date(F.col("order_date")))
    )
    deduplicated_df = drop_exact_duplicates(
        repaired_df, negative_copies=F.col("was_negative")
    )
    if observation is not None:
        # Observe after the shuffle: in the write stage, a retried task is counted only once.
        deduplicated_df = deduplicated_df.observe(observation, *_quality_metric_exprs())
    return materialize(deduplicated_df, "distinct-rows")


def _aggregate_counters(
    df: DataFrame, counters: list[tuple[str, str, Column]]
) -> DataFrame:
    counter_structs = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(column).alias("column_name"),
            coalesce_zero(value).cast("long").alias("value"),
        )
        for step, column, value in counters
    ]
    return df.agg(F.array(*counter_structs).alias("rows")).select(F.inline("rows"))


@dataclass(frozen=True)
class Cleaning:
    """Intermediate results of a cleaning run, shared by the cleaned table and the quality report.

    The report needs no extra scan. ``counts`` is observed while the deduplicated rows are written,
    and ``states`` holds each state's most frequent city and its number of capped amounts.
    """

    distinct: DataFrame
    capped: DataFrame
    states: DataFrame
    counts: Mapping[str, int | None]
    cost_ratio: float

    @classmethod
    def of(
        cls,
        raw_df: DataFrame,
        cost_ratio: float = COST_RATIO,
        approximate: bool = False,
    ) -> Cleaning:
        """Deduplicate ``raw_df`` and compute the imputation values and outlier fences.

        ``approximate`` uses approximate instead of exact quantiles for the median and quartiles.
        """
        observation = Observation()
        deduplicated_df = _repair_and_deduplicate(raw_df, observation)
        valid_date_df = deduplicated_df.filter(F.col("order_date").isNotNull())
        filled_df = fill_median(fill_constants(valid_date_df), approximate=approximate)
        capped_df = cap_outliers_iqr(
            recompute_sales(filled_df), approximate=approximate
        )
        state_stats = _compute_group_modes(
            capped_df, "city", "state", outliers_capped=F.col("capped")
        )
        return cls(deduplicated_df, capped_df, state_stats, observation.get, cost_ratio)

    def table(self) -> DataFrame:
        """Return the 28-column cleaned table."""
        return (
            _fill_from_modes(self.capped, self.states, "city", "state", UNKNOWN)
            .transform(derive_cost_profit, self.cost_ratio)
            .transform(add_calendar_features)
            .transform(add_margin)
            .select(*CLEAN_SALES_SCHEMA.names)
        )

    def broken_records(self) -> DataFrame:
        """Return the corrupt CSV records, with their occurrence counts in ``copies``."""
        # Unlike dropna, this filter is pushed down to Parquet, which skips all-null row groups.
        return self.distinct.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
            CORRUPT_RECORD_COLUMN, "copies"
        )

    def report(self) -> DataFrame:
        """Return quality metrics as ``step, column_name, value``; ``*`` means all columns."""
        counts = self.counts
        non_imputed_columns = set(RAW_COLUMNS) - {*CONSTANT_FILLS, "city", "quantity"}
        remaining_nulls = sum(counts[name] for name in non_imputed_columns)
        # Quantities remain null only if all of them are null, leaving no median to impute.
        if counts["quantity"] == counts["rows_out"]:
            remaining_nulls += counts["quantity"]
        counters = [
            ("rows_in", "*", F.lit(counts["rows_in"])),
            ("columns_in", "*", F.lit(len(RAW_SALES_SCHEMA))),
            ("negative_quantities", "*", F.lit(counts["negative_quantities"])),
            ("bad_dates", "*", F.lit(counts["bad_dates"])),
            ("duplicates_removed", "*", F.lit(counts["duplicates_removed"])),
            *(("nulls_before_fill", name, F.lit(counts[name])) for name in RAW_COLUMNS),
            ("nulls_after_fill", "*", F.lit(remaining_nulls)),
            ("outliers_capped", "*", F.sum("outliers_capped")),
            ("rows_out", "*", F.lit(counts["rows_out"])),
            ("columns_out", "*", F.lit(len(CLEAN_SALES_SCHEMA))),
        ]
        report_df = _aggregate_counters(self.states, counters)
        return report_df.filter((F.col("column_name") == "*") | (F.col("value") > 0))


def clean_sales(raw_df: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Normalize, drop invalid dates, deduplicate, impute nulls, cap outliers and derive columns."""
    return Cleaning.of(raw_df, cost_ratio).table()


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Report row counts, repairs, drops, nulls and capped amounts for :func:`clean_sales`."""
    return Cleaning.of(raw_df).report()


def clean_sales_basic(raw_df: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Clean sales for exploration, without statistical imputation of city or quantity.

    The uncapped amount is retained as ``sales_recalc``, and an undefined margin stays null.
    """
    derived_columns = (
        "sales_recalc",
        "order_year",
        "order_month",
        "order_quarter",
        "weekday_name",
    )
    return (
        _repair_and_deduplicate(raw_df)
        .filter(F.col("order_date").isNotNull())
        .transform(fill_constants, {**CONSTANT_FILLS, "city": UNKNOWN})
        .transform(recompute_sales)
        .withColumn("sales_recalc", F.col("sales_amount"))
        .transform(cap_outliers_iqr)
        .transform(derive_cost_profit, cost_ratio)
        .transform(add_calendar_features)
        .select(*RAW_COLUMNS, *derived_columns, _margin_pct().alias("margin_pct"))
    )
