"""Core business measures for arbitrary groupings, and the reports built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import SPEND_TIERS, spend_tier
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import profit, ratio, revenue, units
from tillhouse.operators.frames import scalar_aggregate, union_all
from tillhouse.operators.ordering import top_n
from tillhouse.operators.profiling import SKETCH_BITS
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse, build_amount_aggregates

# Dimensions for the map, pie and bar charts, each with its top-N limit (None shows all labels).
BREAKDOWN_DIMENSIONS = {
    "store_region": None,
    "region": None,
    "state": None,
    "store_name": None,
    "product_name": 10,
}


def _core_measures(order_count: Column) -> dict[str, Column]:
    return {
        "total_revenue": revenue(),
        "total_profit": profit(),
        "total_orders": order_count,
        "total_units": units(),
        "avg_order_value": ratio(revenue(), order_count),
        "profit_margin": ratio(profit(), revenue()),
    }


def evaluate_measures(
    wh: Warehouse, by: Sequence[str] = (), measures: Sequence[str] = ()
) -> DataFrame:
    """Compute the requested core measures (all by default), grouped by any sales line columns.

    The measures are ``total_revenue``, ``total_profit``, ``total_orders``, ``total_units``,
    ``avg_order_value`` and ``profit_margin``. The last two are unrounded; margin is a fraction.
    """
    available = _core_measures(F.count("*"))
    if unknown := [name for name in measures if name not in available]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(available)}")
    agg_exprs = [available[name].alias(name) for name in measures or available]
    return wh.by_order_and(*by).groupBy(*by).agg(*agg_exprs)


def revenue_tier(
    wh: Warehouse, by: Sequence[str], thresholds: Mapping[str, int] = SPEND_TIERS
) -> DataFrame:
    """Assign a spend tier by revenue to each group, such as a city or a customer and year."""
    totals = evaluate_measures(wh, by, ["total_revenue"])
    return totals.withColumn("tier", spend_tier(F.col("total_revenue"), thresholds))


def measure_cube(wh: Warehouse) -> DataFrame:
    """Compute the core measures by customer region, store name and category, with all subtotals.

    An order has one region and one store but may span categories. Flagging one category per
    order makes both order counts additive, so the eight grouping sets expand a small
    pre-aggregated table instead of every sales line with its order ID.
    """
    dimensions = ("region", "store_name", "category")
    order_totals = wh.by_order_and(*dimensions)
    pre_aggregated = order_totals.groupBy(*dimensions).agg(
        *build_amount_aggregates(),
        F.count("*").alias("orders_with_category"),
        F.count_if("leads_order").alias("orders_counted_once"),
    )
    is_category_rollup = F.grouping("category") == 1
    order_count = F.when(is_category_rollup, F.sum("orders_counted_once")).otherwise(
        F.sum("orders_with_category")
    )
    measures = _core_measures(order_count)
    return pre_aggregated.cube(*dimensions).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def approx_distinct_orders(wh: Warehouse) -> DataFrame:
    """Estimate distinct orders and customers by month and category, with all subtotals.

    HLL sketches are built only at the finest grain and merged for subtotals, so an order or
    customer in several groups is still counted once.
    """
    month = month_start("order_date").alias("month")
    order_totals = wh.by_order_and("category")
    sketches = order_totals.groupBy(month, "category").agg(
        F.sum("line_items").alias("line_items"),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )
    return sketches.cube("month", "category").agg(
        F.sum("line_items").alias("line_items"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def revenue_breakdown(
    wh: Warehouse, dimensions: Mapping[str, int | None] = BREAKDOWN_DIMENSIONS
) -> DataFrame:
    """Compute revenue and its share per ``dimension`` and ``label`` in one pass over sales lines.

    A dimension with a limit returns only its top labels by revenue; their shares are still
    relative to total revenue.
    """
    dimension_columns = [F.col(name).cast("string").alias(name) for name in dimensions]
    unpivoted = wh.lines.unpivot(
        "sales_amount", dimension_columns, "dimension", "label"
    )
    totals = unpivoted.groupBy("dimension", "label").agg(revenue().alias("revenue"))
    totals = materialize(totals, "breakdown")

    by_dimension = {
        name: totals.filter(F.col("dimension") == name) for name in dimensions
    }
    breakdown = union_all(
        (
            by_dimension[name]
            if limit is None
            else top_n(by_dimension[name], limit, "revenue", "label")
        )
        for name, limit in dimensions.items()
    )
    total_revenue = scalar_aggregate(
        next(iter(by_dimension.values())), F.sum("revenue")
    )
    return breakdown.withColumn("share", ratio(F.col("revenue"), total_revenue))
