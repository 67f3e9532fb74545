"""Approximate aggregations using fixed-size sketches, mergeable across tasks and time periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import epoch_to_timestamp, local_date, period_start
from skyledger.operators.spatial import radius_join

# 2^14 registers: at most 16 KB per HyperLogLog sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_AIRPORT = "arrival_airport_icao"
_WEEK = "week_start"


def build_weekly_aircraft_sketches(flights: DataFrame, zone: str) -> DataFrame:
    """Count ``flights`` and build an ``aircraft`` HLL sketch for each airport and local week."""
    week = period_start(
        local_date(epoch_to_timestamp(F.col("last_seen")), zone), "week"
    )
    return (
        flights.filter(F.col("icao24").isNotNull() & F.col("last_seen").isNotNull())
        .groupBy(_AIRPORT, week.alias(_WEEK))
        .agg(F.count("*").alias("flights"), _aircraft_sketch().alias("aircraft"))
    )


def estimate_arriving_aircraft(sketches: DataFrame) -> DataFrame:
    """Count flights and estimate distinct aircraft over a cube of airport and week."""
    by_airport = F.grouping(_AIRPORT) == 0
    by_week = F.grouping(_WEEK) == 0
    grouping_level = (
        F.when(by_airport & by_week, "airport_week")
        .when(by_airport, "airport")
        .when(by_week, "week")
        .otherwise("all")
    )
    slices = sketches.cube(_AIRPORT, _WEEK).agg(
        grouping_level.alias("slice_level"),
        F.sum("flights").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("approx_aircraft"),
    )
    return slices.select("slice_level", _AIRPORT, _WEEK, "flights", "approx_aircraft")


def estimate_nearby_aircraft(
    sites: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Count ``sightings`` of identified aircraft near each site and estimate distinct aircraft."""
    identified = positions.select("icao24", "latitude", "longitude").dropna(
        subset="icao24"
    )
    nearby = radius_join(
        identified, sites.select("ident", "latitude", "longitude"), radius_km
    )
    site_counts = nearby.groupBy("ident").agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_estimate(_aircraft_sketch()).alias("approx_aircraft"),
    )
    return sites.select("ident").join(site_counts, "ident", "left").fillna(0)


def estimate_flight_time_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile flight duration per route, in seconds."""
    seconds = F.try_subtract("last_seen", "first_seen")
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    routes = (
        flights.filter((seconds > 0) & F.col("est_departure_airport").isNotNull())
        .groupBy("est_departure_airport", _AIRPORT)
        .agg(
            F.count("*").alias("flights"),
            F.percentile_approx(
                seconds, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("all"),
        )
    )
    return routes.withColumns(
        {name: F.get("all", i) for i, name in enumerate(quantiles)}
    ).drop("all")


def _aircraft_sketch() -> Column:
    """Aggregate ``icao24`` into an HLL sketch, hashing first so empty strings aren't skipped."""
    return F.hll_sketch_agg(F.xxhash64("icao24"), _LOG_REGISTERS)
