"""Queries for flight analysis, route networks and predictions."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    airlines,
    forecast,
    international,
    journeys,
    landings,
    routes,
    sketches,
)
from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.settings import DAY, Settings
from skyledger.sources.landing import Landing
from skyledger.storage.lake import Lake

_HOLDOUT_DAYS = 14


def departure_destinations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count flights from home airports by destination and departure date."""
    warehouse = open_warehouse(spark, folder, settings)
    return routes.count_departures_by_destination(
        warehouse.flights, warehouse.stage_airports, settings
    )


def congestion_vs_arrivals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate nearby aircraft counts with actual landings around each snapshot."""
    warehouse = open_warehouse(spark, folder, settings)
    return landings.correlate_congestion_with_landings(
        warehouse.congestion_history, warehouse.home_airports, warehouse.flights
    )


def arrival_peak_hours(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the 60-minute window with the most landings at each airport."""
    return landings.find_peak_hours(open_warehouse(spark, folder, settings).flights)


def arrivals_7d_backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill each day's seven-day arrival count using only data collected as of that day."""
    history = Landing(spark, folder)["arrival_history"]
    return landings.backfill_recent_arrivals(history, settings.recent_days)


def flight_positions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join stored positions to their flights and add the remaining distance and time."""
    warehouse = open_warehouse(spark, folder, settings)
    return journeys.flight_positions(
        warehouse.flights, warehouse.positions, warehouse.stage_airports
    )


def origins_from_previous_leg(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing origins from each aircraft's previous arrival airport."""
    return journeys.infer_origins(open_warehouse(spark, folder, settings).flights)


def turnaround_times(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute aircraft turnaround times at each airport."""
    warehouse = open_warehouse(spark, folder, settings)
    return journeys.turnaround_times(
        warehouse.flights, warehouse.raw["airport_catalog"]
    )


def overlapping_flights(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find overlapping flights of the same aircraft, which indicate duplicates or bad timestamps."""
    return journeys.overlapping_flights(open_warehouse(spark, folder, settings).flights)


def airline_shares(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each airline's share of arrivals and rank at each airport."""
    return airlines.airline_shares(open_warehouse(spark, folder, settings).flights)


def airport_rank(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each airport's PageRank in the observed route network."""
    warehouse = open_warehouse(spark, folder, settings)
    return routes.compute_airport_pagerank(
        routes.build_route_network(warehouse.flights, warehouse.stage_airports)
    )


def fewest_legs_to_hub(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the minimum number of legs from each airport to the busiest destination."""
    warehouse = open_warehouse(spark, folder, settings)
    return routes.compute_legs_to_hub(
        routes.build_route_network(warehouse.flights, warehouse.stage_airports)
    )


def flight_time_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit flight time as a function of distance for each destination."""
    warehouse = open_warehouse(spark, folder, settings)
    return routes.flight_time_model(warehouse.flights, warehouse.stage_airports)


def approx_arriving_aircraft(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct arriving aircraft at four aggregation levels from stored weekly sketches."""
    flights = open_warehouse(spark, folder, settings).flights
    weekly_sketches = sketches.build_weekly_aircraft_sketches(flights, settings.zone)
    stored_sketches = Lake.scratch(spark).save(
        "sketches/weekly_aircraft", weekly_sketches
    )
    return sketches.estimate_arriving_aircraft(stored_sketches)


def approx_flight_time_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate flight time quantiles for each route."""
    return sketches.estimate_flight_time_quantiles(
        open_warehouse(spark, folder, settings).flights
    )


def predict_international(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability that a flight is international, using the last 14 days as a test set."""
    warehouse = open_warehouse(spark, folder, settings)
    train_before = settings.as_of - _HOLDOUT_DAYS * DAY
    return international.predict_international(
        warehouse.flights, warehouse.stage_airports, settings.country, train_before
    )


def forecast_daily_arrivals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare forecast and actual daily arrivals for the last full calendar week before ``as_of``."""
    as_of_date = datetime.fromtimestamp(settings.as_of, UTC).date()
    week_start = as_of_date - timedelta(days=as_of_date.weekday() + 7)
    flights = open_warehouse(spark, folder, settings).flights
    return forecast.forecast_week(flights, settings.zone, week_start)
