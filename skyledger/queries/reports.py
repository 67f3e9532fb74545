"""Queries for dashboard tables, KPI cards and charts."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.reports import airports, arrivals, congestion, distances, headlines
from skyledger.settings import Settings
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import checkpoint


def airports_by_type(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return airport counts and bounding boxes by country and airport type."""
    return airports.airports_by_type(
        open_warehouse(spark, folder, settings).stage_airports
    )


def airport_directory(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the home airports formatted for display."""
    return airports.airport_directory(
        open_warehouse(spark, folder, settings).home_airports
    )


def country_distance_stats(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return distance statistics for scheduled airports, within and between countries."""
    return distances.country_distance_stats(
        open_warehouse(spark, folder, settings).stage_airports
    )


def distance_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five closest and five farthest home airport pairs, with statistics for all pairs."""
    return distances.distance_summary(
        open_warehouse(spark, folder, settings).airport_distances
    )


def paired_airport_names(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the airport names listed in the distance picker."""
    return distances.paired_airport_names(
        open_warehouse(spark, folder, settings).home_airports
    )


def distances_from_airport(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return distances from each airport in the picker to the other airports, nearest first."""
    return distances.distances_from(
        open_warehouse(spark, folder, settings).airport_distances
    )


def symmetric_distances(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every airport pair in both directions for the distance heat map."""
    return distances.symmetric_distances(
        open_warehouse(spark, folder, settings).labelled_distances
    )


def distance_matrix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the home airport distance matrix and save a pivoted copy with one column per code."""
    labelled_distances = open_warehouse(spark, folder, settings).labelled_distances
    matrix = checkpoint(distances.distance_matrix(labelled_distances))
    Lake.scratch(spark).save("reports/distance_matrix", distances.pivot_matrix(matrix))
    return matrix


def headline_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the KPIs for the dashboard's headline cards."""
    warehouse = open_warehouse(spark, folder, settings)
    return headlines.headline_kpis(
        warehouse.home_airports, warehouse.arrivals_7d, warehouse.congestion_now
    )


def run_metadata(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return refresh metadata: run time, whether arrivals exist and the snapshot source."""
    warehouse = open_warehouse(spark, folder, settings)
    live_states = warehouse.raw["live_states"]
    return headlines.run_metadata(live_states, warehouse.recent_flights, settings.as_of)


def top_congested(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten most congested home airports in the current snapshot."""
    return congestion.top_congested(
        open_warehouse(spark, folder, settings).congestion_now
    )


def congestion_peaks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return peak congestion per IATA code."""
    return congestion.congestion_peaks(
        open_warehouse(spark, folder, settings).congestion_history
    )


def active_congestion_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full congestion time series for every IATA code with recorded traffic."""
    return congestion.active_series(
        open_warehouse(spark, folder, settings).congestion_history
    )


def top_peak_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full congestion time series for the six IATA codes with the highest peaks."""
    return congestion.top_peak_series(
        open_warehouse(spark, folder, settings).congestion_history
    )


def full_day_arrivals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily arrivals, excluding the partial first and last days."""
    return arrivals.trim_edge_days(
        open_warehouse(spark, folder, settings).arrivals_daily
    )


def arrivals_detail(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the past week's arrivals with local times formatted for display."""
    recent_arrivals = open_warehouse(spark, folder, settings).arrivals_7d
    return arrivals.arrivals_detail(recent_arrivals, settings.zone)


def origin_split(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the domestic and international flight shares and the busiest route."""
    return arrivals.origin_split(open_warehouse(spark, folder, settings).route_totals)


def top_origins(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 15 origin airports by flight count."""
    return arrivals.top_origins(open_warehouse(spark, folder, settings).route_totals)


def flights_by_country(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank origin countries by flight count and flag the top 12 for the chart."""
    routes = open_warehouse(spark, folder, settings).route_totals
    return arrivals.flights_by_country(routes, settings.country)
