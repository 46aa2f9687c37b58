"""Warehouse catalog tables and their repeatable write operations."""

from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.table import Table, TableSpec

__all__ = ["Table", "TableSpec", "Warehouse"]
