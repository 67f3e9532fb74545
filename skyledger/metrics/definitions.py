"""Definitions of the three fact tables and their eleven metrics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import period_start
from skyledger.models.calendar import FIRST_DAY, LAST_DAY
from skyledger.operators.joins import explode_range

TIME = "metric_time"
AIRPORT = "airport"

# Longest lookback of any metric, in days before the reporting date.
LOOK_BACK_DAYS = 6

# Home airport attributes, looked up by joining a fact's airport column to the airport ident.
AIRPORT_DIMENSIONS = {
    f"{AIRPORT}__{column}": column
    for column in (
        "name",
        "iata_code",
        "airport_type",
        "iso_region",
        "has_scheduled_service",
    )
}


@dataclass(frozen=True)
class Fact:
    """A model that metrics aggregate, with its airport and time columns and its own dimensions.

    ``time_dimension`` is the fact's alias for the shared ``metric_time`` dimension.

    If ``distinct`` names a column, the fact's metrics only count its distinct values or sum
    ``flights``, so rows can be pre-aggregated on that column.
    """

    model: str
    airport: str
    time: str
    time_dimension: str
    dimensions: Mapping[str, str]
    distinct: str | None = None

    def offers(self) -> list[str]:
        """Return the names of all dimensions the fact can be sliced by."""
        return [
            TIME,
            self.time_dimension,
            AIRPORT,
            *AIRPORT_DIMENSIONS,
            *self.dimensions,
        ]


@dataclass(frozen=True)
class Metric:
    """An aggregate over a fact.

    Rolling and day-over-day metrics also define ``across_days``, which takes the daily aggregated
    ``value``, the dimensions and the grain, and returns the ``value`` to report.
    """

    description: str
    fact: str
    aggregate: Callable[[], Column]
    across_days: Callable[[DataFrame, Sequence[str], str], DataFrame] | None = None


def _carry_forward(daily: DataFrame, days: int) -> DataFrame:
    """Replicate each row onto the next ``days`` dates, with the offset in days as ``age``."""
    return daily.withColumn("age", explode_range(0, days)).withColumn(
        TIME, F.date_add(TIME, "age")
    )


def trailing_week(daily: DataFrame, by: Sequence[str], grain: str) -> DataFrame:
    """Compute the rolling 7-day sum as of each period's first day, within the date spine."""
    day = F.col(TIME)
    is_report_date = day.between(FIRST_DAY, LAST_DAY) & (
        day == period_start(day, grain)
    )
    exploded = _carry_forward(daily, LOOK_BACK_DAYS).filter(is_report_date)
    return exploded.groupBy(*by).agg(F.sum("value").alias("value"))


def change_since_yesterday(
    daily: DataFrame, by: Sequence[str], grain: str
) -> DataFrame:
    """Compute each period's change from the same span a day earlier; null if that has no data."""
    current, previous = (
        F.sum(F.when(F.col("age") == age, F.col("value"))) for age in (0, 1)
    )
    exploded = _carry_forward(daily, 1).withColumn(
        TIME, period_start(F.col(TIME), grain)
    )
    deltas = exploded.groupBy(*by).agg(
        current.alias("now"), (current - previous).alias("value")
    )
    return deltas.filter(F.col("now").isNotNull()).drop("now")


def _sum_flights(international: bool | None = None) -> Column:
    if international is None:
        return F.sum("flights")
    return F.sum(
        F.when(F.col("is_international") == international, F.col("flights")).otherwise(
            0
        )
    )


FACTS = {
    "arrivals": Fact(
        model="stage_arrivals",
        airport="arrival_airport_icao",
        time="arrived_at",
        time_dimension="arrived_at",
        dimensions={"departure_airport_code": "departure_airport_icao"},
        distinct="icao24",
    ),
    "origins": Fact(
        model="arrival_origins",
        airport="arrival_airport_icao",
        time="arrival_date",
        time_dimension="arrival_date",
        dimensions={
            "origin_country": "origin_country",
            "is_international": "is_international",
        },
        distinct="origin_ident",
    ),
    "congestion": Fact(
        model="congestion_history",
        airport="ident",
        time="snapshot_at",
        time_dimension="observed_at",
        dimensions={},
    ),
}

METRICS = {
    "total_arrivals": Metric("Flights that landed.", "arrivals", _sum_flights),
    "arriving_aircraft": Metric(
        "Different aircraft that landed; doesn't add up across slices.",
        "arrivals",
        lambda: F.count_distinct("icao24"),
    ),
    "arrivals_rolling_7d": Metric(
        "Flights of a day and the six days before.",
        "arrivals",
        _sum_flights,
        trailing_week,
    ),
    "arrivals_dod_change": Metric(
        "Flights minus those of the day before.",
        "arrivals",
        _sum_flights,
        change_since_yesterday,
    ),
    "avg_airport_congestion": Metric(
        "Mean number of aircraft near an airport in a snapshot, zeros included.",
        "congestion",
        lambda: F.avg("aircraft_within_50km"),
    ),
    "peak_airport_congestion": Metric(
        "Most aircraft near one airport in one snapshot.",
        "congestion",
        lambda: F.max("aircraft_within_50km"),
    ),
    "origin_flights_total": Metric(
        "Flights whose origin is known.", "origins", _sum_flights
    ),
    "international_arrivals": Metric(
        "Flights known to come from abroad.",
        "origins",
        lambda: _sum_flights(international=True),
    ),
    "domestic_arrivals": Metric(
        "Flights known to come from a home airport.",
        "origins",
        lambda: _sum_flights(international=False),
    ),
    "international_share": Metric(
        "Fraction of the flights with a known origin that come from abroad.",
        "origins",
        lambda: F.try_divide(_sum_flights(international=True), _sum_flights()),
    ),
    "distinct_origin_airports": Metric(
        "Different airports that flights came from.",
        "origins",
        lambda: F.count_distinct("origin_ident"),
    ),
}
