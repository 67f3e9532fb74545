"""Queries that decode feed responses and report feed health."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import arrivals, catalog, charts, states
from skyledger.sources.landing import Landing


def decode_state_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the primary feed's mixed-type arrays into typed aircraft states."""
    return states.decode_state_vectors(Landing(spark, folder)["state_responses"])


def decode_radial_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the fallback feed's overlapping responses into one state per run and aircraft."""
    return states.decode_radial_feed(Landing(spark, folder)["state_responses"])


def decode_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Decode flights from arrival responses, skipping runs with a malformed response body."""
    return arrivals.decode_arrivals(Landing(spark, folder)["arrival_responses"])


def load_sample_states(spark: SparkSession, folder: str) -> DataFrame:
    """Load the offline sample snapshot, cast to the raw states schema."""
    return states.conform_sample(Landing(spark, folder)["sample_states"])


def arrival_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's expected one-day requests and their outcomes."""
    landing = Landing(spark, folder)
    return arrivals.audit_requests(
        landing["collector_runs"], landing["arrival_responses"]
    )


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs per day served by the primary feed, the fallback feed or neither."""
    return states.feed_health(Landing(spark, folder)["state_responses"])


def extract_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Extract data points from the valid charts in chat replies."""
    return charts.chart_points(Landing(spark, folder)["chat_replies"])


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the changes that loading the downloaded catalogue would make."""
    landing = Landing(spark, folder)
    downloaded = catalog.deduplicate_by_ident(
        catalog.parse_catalog_lines(landing["catalog_lines"])
    )
    return catalog.catalog_changes(landing["airport_catalog"], downloaded)
