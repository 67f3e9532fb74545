"""Predefined metrics layer queries and one ad hoc SQL query."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.metrics import metric_cube, query_metrics
from skyledger.metrics.definitions import FACTS, METRICS
from skyledger.operators.joins import union_all
from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.settings import Settings

_BY_DESTINATION = ["airport", "metric_time"]
_DESTINATION_RENAMES = {"airport": "arrival_airport_icao"}

FLIGHT_DISTANCES_SQL = """
WITH routes AS (
    SELECT departure_airport_icao, arrival_airport_icao, count(*) AS flights
    FROM stage_arrivals
    GROUP BY ALL
),
measured AS (
    SELECT routes.*, haversine_km(o.latitude, o.longitude, d.latitude, d.longitude) AS km
    FROM routes
    JOIN stage_airports o ON o.ident = departure_airport_icao
    JOIN stage_airports d ON d.ident = arrival_airport_icao
)
SELECT
    arrival_airport_icao,
    sum(measured.flights) AS flights,
    sum(km * measured.flights) AS total_km,
    sum(km * measured.flights) / sum(measured.flights) AS mean_km,
    max(km) AS longest_km
FROM measured
WHERE km IS NOT NULL
GROUP BY arrival_airport_icao
"""


def metric_query(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count arrivals and distinct aircraft by airport name, ordered by arrivals descending."""
    return query_metrics(
        open_warehouse(spark, folder, settings),
        ["total_arrivals", "arriving_aircraft"],
        by=["airport__name"],
        order=["-total_arrivals"],
    )


def arrivals_rolling_7d(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each airport's rolling seven-day arrival count for every day in the date spine."""
    warehouse = open_warehouse(spark, folder, settings)
    metrics_df = query_metrics(warehouse, ["arrivals_rolling_7d"], _BY_DESTINATION)
    return metrics_df.withColumnsRenamed(_DESTINATION_RENAMES)


def arrivals_dod_change(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each airport's daily arrivals and the change from the previous calendar day."""
    warehouse = open_warehouse(spark, folder, settings)
    metrics_df = query_metrics(
        warehouse, ["total_arrivals", "arrivals_dod_change"], _BY_DESTINATION
    )
    return metrics_df.dropna(subset="metric_time").withColumnsRenamed(
        _DESTINATION_RENAMES
    )


def congestion_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return average and peak congestion by IATA code and day."""
    return query_metrics(
        open_warehouse(spark, folder, settings),
        ["avg_airport_congestion", "peak_airport_congestion"],
        by=["airport__iata_code", "metric_time"],
    )


def origin_metrics(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return known-origin counts and the domestic/international split by destination and week."""
    metrics = [
        "origin_flights_total",
        "international_arrivals",
        "domestic_arrivals",
        "international_share",
        "distinct_origin_airports",
    ]
    metrics_df = query_metrics(
        open_warehouse(spark, folder, settings), metrics, _BY_DESTINATION, "week"
    )
    return metrics_df.withColumnsRenamed(_DESTINATION_RENAMES)


def metrics_across_facts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return arrival, origin and congestion metrics in one table, by region and month."""
    metrics = [
        "total_arrivals",
        "arriving_aircraft",
        "origin_flights_total",
        "international_share",
        "avg_airport_congestion",
        "peak_airport_congestion",
    ]
    dimensions = ["airport__iso_region", "metric_time"]
    return query_metrics(
        open_warehouse(spark, folder, settings), metrics, dimensions, "month"
    )


def metric_requests_in_range(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all daily metrics for large home airports over the last full month, in long format."""
    warehouse = open_warehouse(spark, folder, settings)
    month_end = datetime.fromtimestamp(settings.as_of, UTC).date().replace(
        day=1
    ) - timedelta(days=1)

    def query_fact_metrics(fact: str) -> DataFrame:
        time_dimension = FACTS[fact].time_dimension
        metric_names = [name for name, metric in METRICS.items() if metric.fact == fact]
        metrics_df = query_metrics(
            warehouse,
            metric_names,
            by=[time_dimension],
            since=month_end.replace(day=1),
            until=month_end,
            where="airport__airport_type = 'large_airport'",
        )
        # Days with no fact rows appear only because of the rolling sum, so drop their null metrics.
        wide_df = metrics_df.select(
            F.lit(time_dimension).alias("time_dimension"),
            F.col(time_dimension).alias("day"),
            F.col(metric_names[0]).isNotNull().alias("has_rows"),
            *(F.col(name).cast("double") for name in metric_names),
        )
        long_df = wide_df.unpivot(wide_df.columns[:3], metric_names, "metric", "value")
        return long_df.filter("has_rows OR value IS NOT NULL").drop("has_rows")

    return union_all(map(query_fact_metrics, FACTS))


def arrival_metric_slices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cube of arrivals and distinct aircraft over month, airport type and origin."""
    return metric_cube(
        open_warehouse(spark, folder, settings),
        ["total_arrivals", "arriving_aircraft"],
        by={
            "metric_time": "T",
            "airport__airport_type": "A",
            "departure_airport_code": "D",
        },
        grain="month",
    )


def adhoc_sql_flight_distances(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate flight distances by arrival airport using SQL over the warehouse views."""
    open_warehouse(spark, folder, settings).create_views()
    return spark.sql(FLIGHT_DISTANCES_SQL)
