"""Supplier catalog ingestion, change capture and product matching on Spark."""

from skuloom.session import build_session
from skuloom.store import Store

__all__ = ["Store", "build_session"]
