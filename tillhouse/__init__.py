"""Retail analytics on Spark: point-of-sale data cleaning, warehousing, reports and forecasts."""

from tillhouse.session import get_session
from tillhouse.sources.tables import open_warehouse, write_warehouse
from tillhouse.warehouse import Warehouse

__all__ = ["Warehouse", "get_session", "open_warehouse", "write_warehouse"]
