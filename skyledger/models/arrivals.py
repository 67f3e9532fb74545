"""The arrival marts.

Flights are pre-aggregated before they are joined to the airport catalogue. No join runs on
flight-level rows, so a hub with most of the traffic causes no data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import rounded_ratio
from skyledger.functions.time import epoch_to_timestamp, local_date
from skyledger.schemas import EXTRACTS, MARTS
from skyledger.settings import Settings

ARRIVAL_COUNT_DIMENSIONS = ("departure_airport_icao", "arrival_date", "is_recent")


def aggregate_arrivals(
    flights: DataFrame, settings: Settings, by: Sequence[str] = ARRIVAL_COUNT_DIMENSIONS
) -> DataFrame:
    """Count deduplicated flights per destination and ``by``, with first and last arrival times."""
    arrival_ts = F.col("last_seen")
    enriched = flights.withColumns(
        {
            "departure_airport_icao": F.col("est_departure_airport"),
            "arrival_date": local_date(epoch_to_timestamp(arrival_ts), settings.zone),
            "is_recent": arrival_ts >= settings.recent_since,
        }
    )
    return enriched.groupBy("arrival_airport_icao", *by).agg(
        F.count("*").alias("flights"),
        epoch_to_timestamp(F.min(arrival_ts)).alias("earliest_arrival"),
        epoch_to_timestamp(F.max(arrival_ts)).alias("latest_arrival"),
    )


def join_destination_airport(df: DataFrame, home_airports: DataFrame) -> DataFrame:
    """Left join home airports on ICAO code to add ``airport_name`` and ``iata_code``.

    Unmatched rows get nulls. A code shared by two airports produces a row for each.
    """
    destinations = home_airports.select(
        F.col("icao_code").alias("arrival_airport_icao"),
        F.col("name").alias("airport_name"),
        "iata_code",
    )
    return df.join(destinations, "arrival_airport_icao", "left")


def join_origin_airport(df: DataFrame, airports: DataFrame, country: str) -> DataFrame:
    """Add origin airport attributes, dropping rows whose departure code matches no ident."""
    origins = airports.select(
        F.col("ident").alias("origin_ident"),
        F.col("name").alias("origin_name"),
        F.col("iso_country").alias("origin_country"),
        F.col("municipality").alias("origin_municipality"),
        (F.col("iso_country") != country).alias("is_international"),
    )
    keyed = df.withColumnRenamed("departure_airport_icao", "origin_ident")
    return keyed.join(origins, "origin_ident")


def arrivals_7d(
    arrival_counts: DataFrame, home_airports: DataFrame, days: int
) -> DataFrame:
    """Count recent flights per destination, averaging over all ``days``, with or without data."""
    total_flights = F.sum("flights")
    return (
        join_destination_airport(arrival_counts.filter("is_recent"), home_airports)
        .groupBy("arrival_airport_icao", "airport_name", "iata_code")
        .agg(
            total_flights.alias("arrivals_7d"),
            rounded_ratio(total_flights, F.lit(days), scale=1).alias(
                "arrivals_per_day"
            ),
            F.min("earliest_arrival").alias("earliest_arrival"),
            F.max("latest_arrival").alias("latest_arrival"),
        )
    )


def arrivals_daily(arrival_counts: DataFrame, home_airports: DataFrame) -> DataFrame:
    """Count flights per destination and local date. Days without flights have no row."""
    return (
        join_destination_airport(arrival_counts, home_airports)
        .groupBy("arrival_airport_icao", "airport_name", "iata_code", "arrival_date")
        .agg(F.sum("flights").alias("arrivals"))
    )


def arrival_origins(
    arrival_counts: DataFrame,
    airports: DataFrame,
    home_airports: DataFrame,
    country: str,
) -> DataFrame:
    """Count flights per destination, local date and known origin."""
    routes = join_destination_airport(
        join_origin_airport(arrival_counts, airports, country), home_airports
    )
    renamed = routes.withColumnRenamed("airport_name", "arrival_airport_name")
    return _sum_flights(renamed, MARTS["arrival_origins"].names)


def route_totals(origins: DataFrame) -> DataFrame:
    """Sum flights per destination and origin over all dates."""
    return _sum_flights(origins, EXTRACTS["arrival_origins"].names)


def _sum_flights(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    group_cols = [name for name in columns if name != "flights"]
    return df.groupBy(group_cols).agg(F.sum("flights").alias("flights"))
