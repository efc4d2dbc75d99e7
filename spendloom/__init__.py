"""Procurement analytics on Apache Spark: from raw purchasing extracts to validated data marts."""

from spendloom.plans.model import Model, open_model
from spendloom.session import build_session
from spendloom.settings import Settings
from spendloom.sources.warehouse import Warehouse

__all__ = ["Model", "Settings", "Warehouse", "build_session", "open_model"]
