"""Streaming jobs that each run in a new scratch lake until all landed files are processed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.defaults import DEFAULT_SETTINGS
from skyledger.settings import Settings
from skyledger.sources.landing import Landing
from skyledger.storage.history import STATES
from skyledger.storage.lake import Lake
from skyledger.streaming import views


def stream_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the monthly state history from a stream of collected states."""
    view = views.MonthlyHistory(Lake.scratch(spark), STATES)
    return view.catch_up(Landing(spark, folder).stream("state_history"))


def stream_arrival_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a stream of arrival responses into one row per flight."""
    view = views.DecodedFlights(Lake.scratch(spark))
    return view.catch_up(Landing(spark, folder).stream("arrival_responses"))


def stream_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Track each aircraft's latest valid position, retaining it through feed outages."""
    view = views.LatestPositions(Lake.scratch(spark))
    return view.catch_up(Landing(spark, folder).stream("state_history"))


def stream_congestion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the congestion time series, applying late-arriving and updated states."""
    landing = Landing(spark, folder)
    view = views.CongestionSeries(
        Lake.scratch(spark), landing["airport_catalog"], settings
    )
    return view.catch_up(landing.stream("state_history"))


def stream_arrivals_daily(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain daily arrival counts, applying late-arriving and updated flight records."""
    landing = Landing(spark, folder)
    view = views.DailyArrivals(
        Lake.scratch(spark), landing["airport_catalog"], settings
    )
    return view.catch_up(landing.stream("arrival_history"))


def stream_route_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain flight counts per route as origins are filled in or updated."""
    landing = Landing(spark, folder)
    view = views.RouteTotals(Lake.scratch(spark), landing["airport_catalog"], settings)
    return view.catch_up(landing.stream("arrival_history"))
