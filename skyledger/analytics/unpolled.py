"""Estimate arrivals at unpolled airports from nearby aircraft positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null, total
from skyledger.operators.spatial import radius_join
from skyledger.storage.history import STATES
from skyledger.storage.scratch import checkpoint

_COORDINATE_COLUMNS = ["latitude", "longitude"]

# Additive smoothing for sighting counts, since zero sightings doesn't imply zero arrivals.
_PRIOR_SIGHTINGS = 0.5


def estimate_arrivals(
    sites: DataFrame, positions: DataFrame, flights: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Return each site's ``actual`` arrivals if polled, a naive ``baseline`` and an ``estimate``.

    An arriving aircraft spends time on or just above the airfield, so sightings are modelled as a
    Poisson count proportional to arrivals. Each position within ``radius_km`` is assigned only to
    its nearest site, so a hub's traffic isn't attributed to its neighbours. Arrivals per sighting
    are fitted on the polled sites, excluding the site being estimated (leave-one-out).
    """
    sites = checkpoint(sites.select("ident", "icao_code", *_COORDINATE_COLUMNS))
    locations = sites.select(
        *_COORDINATE_COLUMNS, F.struct(*_COORDINATE_COLUMNS).alias("spot")
    ).distinct()
    nearby = radius_join(
        positions.select(*STATES.key, *_COORDINATE_COLUMNS), locations, radius_km
    )
    nearest = nearby.groupBy(*STATES.grouping).agg(
        F.min(F.struct("distance_km", "spot")).alias("of")
    )
    sighting_counts = nearest.select("of.spot.*").groupBy(_COORDINATE_COLUMNS).count()

    airport_code = F.explode(
        F.array_distinct(F.array("ident", F.nullif("icao_code", F.lit(""))))
    )
    arrival_counts = flights.groupBy(
        F.col("arrival_airport_icao").alias("code")
    ).count()
    polled_sites = sites.select("ident", airport_code.alias("code")).join(
        arrival_counts, "code"
    )
    site_counts = checkpoint(
        sites.join(sighting_counts, _COORDINATE_COLUMNS, "left")
        .select("ident", (zero_if_null("count") + _PRIOR_SIGHTINGS).alias("seen"))
        .join(
            polled_sites.groupBy("ident").agg(F.sum("count").alias("actual")),
            "ident",
            "left",
        )
    )

    def leave_one_out_sum(value: Column) -> Column:
        polled_value = F.when(F.col("actual").isNotNull(), value)
        return site_counts.select(total(polled_value)).scalar() - zero_if_null(
            polled_value
        )

    def fit_arrival_rate(exposure: Column) -> Column:
        return zero_if_null(
            F.try_divide(
                leave_one_out_sum(F.col("actual")), leave_one_out_sum(exposure)
            )
        )

    return site_counts.select(
        "ident",
        "actual",
        fit_arrival_rate(F.lit(1)).alias("baseline"),
        (F.col("seen") * fit_arrival_rate(F.col("seen"))).alias("estimate"),
    )
