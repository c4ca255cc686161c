"""Write the tables for the exploratory data analysis charts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import exploration
from tillhouse.operators.distributions import correlation_matrix
from tillhouse.operators.frames import union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import read_clean_sales
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import store

Charts = Mapping[str, Callable[[DataFrame], DataFrame]]

STATISTICS: Charts = {
    "overview": exploration.eda_overview,
    "customer_spend_histogram": exploration.customer_spend_histogram,
    "profit_histogram": exploration.profit_histogram,
    "density_curves": exploration.density_curves,
    "margin_by_discount_band": exploration.margin_by_discount_band,
    "correlation_matrix": lambda df: correlation_matrix(
        df, exploration.NUMERIC_COLUMNS
    ),
}


def explore_extract(
    spark: SparkSession,
    extract_path: str,
    output_dir: str,
    include_stats: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite each revenue chart's table and return their union as ``chart, label, revenue``.

    If ``include_stats`` is set, also write the distributions and correlations. The CSV is parsed
    once and materialized, so each chart reads only the two or three columns it needs.
    """
    charts = {**exploration.REVENUE_CHARTS, **(STATISTICS if include_stats else {})}
    flat = read_clean_sales(spark, extract_path, multiline)
    flat = materialize(
        flat if include_stats else flat.select(*exploration.CHART_COLUMNS), "extract"
    )

    def write_chart_table(name: str) -> DataFrame:
        return store(charts[name](flat), output_dir, name).select(
            F.lit(name).alias("chart"), "*"
        )

    stored = dict(zip(charts, map_concurrently(spark, write_chart_table, charts)))
    return union_all(stored[name] for name in exploration.REVENUE_CHARTS)
