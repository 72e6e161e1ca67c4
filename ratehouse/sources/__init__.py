"""Readers for landed and warehouse tables, and the Parquet warehouse sink."""

from ratehouse.sources.tables import read_table
from ratehouse.sources.warehouse import Warehouse

__all__ = ["read_table", "Warehouse"]
