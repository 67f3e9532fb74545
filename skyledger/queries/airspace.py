"""Queries over stored aircraft positions."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import airspace, anomalies, query_centres, sketches, unpolled
from skyledger.functions.geo import in_any_circle, in_box
from skyledger.models.airports import filter_scheduled
from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.settings import Settings

_POSITION_COLUMNS = ["icao24", "snapshot_ts", "latitude", "longitude"]


def _load_airports_and_positions(
    spark: SparkSession, folder: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Load scheduled airports worldwide and all stored positions."""
    warehouse = open_warehouse(spark, folder, settings)
    return filter_scheduled(warehouse.stage_airports), warehouse.positions


def positions_in_box(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return positions inside the home region's bounding box."""
    is_in_box = in_box("latitude", "longitude", settings.box)
    return (
        open_warehouse(spark, folder, settings)
        .positions.filter(is_in_box)
        .select(_POSITION_COLUMNS)
    )


def positions_in_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return positions inside the fallback feed's coverage circles."""
    is_covered = in_any_circle(
        "latitude", "longitude", settings.query_centres, settings.query_radius_km
    )
    return (
        open_warehouse(spark, folder, settings)
        .positions.filter(is_covered)
        .select(_POSITION_COLUMNS)
    )


def aircraft_near_airports(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each position to every scheduled airport within the configured radius, worldwide."""
    return airspace.find_nearby_aircraft(
        *_load_airports_and_positions(spark, folder, settings), settings.radius_km
    )


def world_congestion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each country's scheduled airports by congestion across all snapshots."""
    return airspace.world_congestion(
        *_load_airports_and_positions(spark, folder, settings), settings.radius_km
    )


def nearest_airport(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the nearest scheduled airport for each position, with no distance limit."""
    return airspace.assign_nearest_airport(
        *_load_airports_and_positions(spark, folder, settings)
    )


def catchment_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster airports with overlapping catchments and count deduplicated traffic per cluster."""
    return airspace.compute_catchment_clusters(
        *_load_airports_and_positions(spark, folder, settings), settings.radius_km
    )


def approx_aircraft_near_airports(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct aircraft observed near each scheduled airport."""
    return sketches.estimate_nearby_aircraft(
        *_load_airports_and_positions(spark, folder, settings), settings.radius_km
    )


def traffic_density_map(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a worldwide heat map of all stored positions at three zoom levels."""
    return airspace.build_density_map(open_warehouse(spark, folder, settings).positions)


def estimate_unpolled_arrivals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate arrivals at every scheduled airport worldwide from nearby positions."""
    warehouse = open_warehouse(spark, folder, settings)
    airports = filter_scheduled(warehouse.stage_airports)
    return unpolled.estimate_arrivals(airports, warehouse.positions, warehouse.flights)


def learn_query_centres(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the fallback feed's three query centres to cover the most aircraft."""
    positions = open_warehouse(spark, folder, settings).positions
    return query_centres.learn_query_centres(positions, settings)


def snapshot_health(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify stored snapshots as complete, partial or having an invalid timestamp."""
    states = open_warehouse(spark, folder, settings).latest_states
    return anomalies.assess_snapshot_health(states, settings)


def unusual_congestion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare congestion with each airport's baseline, distinguishing surges from outages."""
    warehouse = open_warehouse(spark, folder, settings)
    health = anomalies.assess_snapshot_health(warehouse.latest_states, settings)
    return anomalies.detect_congestion_anomalies(warehouse.congestion_history, health)
