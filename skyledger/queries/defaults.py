"""Default settings and inputs for the built-in queries."""

from pyspark.sql import SparkSession

from skyledger.models.warehouse import Warehouse
from skyledger.settings import Settings
from skyledger.sources.landing import Landing

# By default, queries report as of 2026-03-04 00:00:00 UTC.
DEFAULT_SETTINGS = Settings(as_of=1772582400)


def open_warehouse(
    spark: SparkSession, folder: str, settings: Settings, share_tally: bool = False
) -> Warehouse:
    """Return a warehouse backed by the raw tables in a landing folder."""
    return Warehouse(Landing(spark, folder), settings, share_tally)
