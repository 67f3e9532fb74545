"""An air-traffic warehouse on PySpark: feeds, history, marts, metrics and data quality checks."""

from skyledger.models.warehouse import Warehouse
from skyledger.settings import Box, Settings
from skyledger.sources.landing import Landing
from skyledger.storage.lake import Lake

__all__ = ["Box", "Lake", "Landing", "Settings", "Warehouse"]
