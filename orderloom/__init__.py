"""Sync a warehouse's items, sales orders and work orders with an ERP using Spark."""

from orderloom.session import build_session
from orderloom.settings import Settings
from orderloom.sources.store import TableStore

__all__ = ["Settings", "TableStore", "build_session"]
