"""Filters shared by all pages of a BI report."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import DateLike
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Slicers:
    """Filter criteria for sales. An empty slicer applies no filter.

    The date range is inclusive, ``regions`` filters on customer region, and ``customer_search``
    is a case-insensitive substring match on the customer name.
    """

    start: DateLike | None = None
    end: DateLike | None = None
    regions: Collection[str] = ()
    stores: Collection[str] = ()
    categories: Collection[str] = ()
    customer_search: str | None = None


def _filter_by_values(df: DataFrame, column: str, values: Collection[str]) -> DataFrame:
    return df.filter(F.col(column).isin(*values)) if values else df


def slice_sales(wh: Warehouse, slicers: Slicers) -> Warehouse:
    """Return a warehouse filtered by ``slicers``, for use with any report or measure.

    Parent tables are filtered at scan time, and the joins then drop unmatched sales lines.
    """
    customers = _filter_by_values(wh.customers, "region", slicers.regions)
    if slicers.customer_search:
        search_term = F.lower(F.lit(slicers.customer_search))
        customers = customers.filter(F.lower("customer_name").contains(search_term))
    return wh.between(slicers.start, slicers.end).replace(
        customers=customers,
        stores=_filter_by_values(wh.stores, "store_name", slicers.stores),
        products=_filter_by_values(wh.products, "category", slicers.categories),
    )


def slice_stock(wh: Warehouse, slicers: Slicers) -> Warehouse:
    """Return a warehouse filtered to the selected stores and categories for inventory reports."""
    filtered_wh = slice_sales(
        wh, Slicers(stores=slicers.stores, categories=slicers.categories)
    )
    if not slicers.stores:
        return filtered_wh
    return filtered_wh.replace(
        inventory=wh.inventory.join(filtered_wh.stores, "store_id", "left_semi")
    )
