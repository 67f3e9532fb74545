"""Staging models and marts, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.settings import Settings


def stage_airports(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the worldwide catalogue, filtered to airports and with typed columns."""
    return open_warehouse(spark, folder, settings).stage_airports


def stage_live_states(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the aircraft states in the current snapshot that have a position."""
    return open_warehouse(spark, folder, settings).stage_live_states


def stage_state_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stored states that have a position, one row per aircraft and snapshot."""
    return open_warehouse(spark, folder, settings).stage_state_history


def stage_arrivals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return historical and live arrivals, deduplicated to one row per flight."""
    return open_warehouse(spark, folder, settings).stage_arrivals


def home_airports(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the airports in the home country."""
    return open_warehouse(spark, folder, settings).home_airports


def airport_distances(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pairwise distances between scheduled home airports."""
    return open_warehouse(spark, folder, settings).airport_distances


def labelled_distances(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pairwise distances with a dashboard display code for each airport."""
    return open_warehouse(spark, folder, settings).labelled_distances


def congestion_now(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current aircraft count near each scheduled home airport."""
    return open_warehouse(spark, folder, settings).congestion_now


def congestion_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the aircraft count near each scheduled home airport for every stored snapshot."""
    return open_warehouse(spark, folder, settings).congestion_history


def arrivals_7d(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return arrival counts per airport for the past week."""
    return open_warehouse(spark, folder, settings).arrivals_7d


def arrivals_daily(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return arrival counts per airport and local date."""
    return open_warehouse(spark, folder, settings).arrivals_daily


def arrival_origins(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily arrivals by origin."""
    return open_warehouse(spark, folder, settings).arrival_origins


def route_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the total flight count per route."""
    return open_warehouse(spark, folder, settings).route_totals
