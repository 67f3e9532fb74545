"""Congestion marts: the number of aircraft near each scheduled airport.

Rows are counted, not distinct aircraft, and an aircraft counts towards every airport in range.
The column keeps its published name, ``aircraft_within_50km``, regardless of the radius.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null
from skyledger.models.airports import filter_scheduled
from skyledger.operators.joins import tiled_cross_join
from skyledger.operators.spatial import radius_join
from skyledger.schemas import MARTS


def congestion_now(
    airports: DataFrame, states: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per scheduled airport, with the max snapshot time and source of all states."""
    counts = _count_nearby(
        airports, states, radius_km, [], ["snapshot_at", "data_source"]
    )
    return counts.select(MARTS["congestion_now"].names)


def congestion_history(
    airports: DataFrame, states: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per scheduled airport for each snapshot with any position worldwide."""
    counts = _count_nearby(airports, states, radius_km, ["snapshot_at"], [])
    return counts.select(MARTS["congestion_history"].names)


def _count_nearby(
    airports: DataFrame,
    states: DataFrame,
    radius_km: float,
    by: Sequence[str],
    metadata_cols: Sequence[str],
) -> DataFrame:
    """Count nearby aircraft per airport and group, including zeros, in one pass over the states.

    The spatial join is a left join, which preserves groups with no aircraft in range. Each group
    is aggregated into one row with a map of its counts, which has at most one entry per airport
    regardless of traffic volume, and is then cross joined with all scheduled airports.
    """
    scheduled = filter_scheduled(airports)
    count_exprs = {
        "aircraft_within_50km": F.count("*"),
        "aircraft_on_ground": F.count_if(F.col("is_on_ground")),
        "aircraft_airborne": F.count_if(~F.col("is_on_ground")),
    }
    counts = F.struct(*(expr.alias(name) for name, expr in count_exprs.items()))
    metadata_aggs = [F.max(name).alias(name) for name in metadata_cols]

    positions = states.select(
        *by, *metadata_cols, "latitude", "longitude", "is_on_ground"
    )
    nearby = radius_join(
        positions, scheduled.select("ident", "latitude", "longitude"), radius_km, "left"
    )
    per_airport = nearby.groupBy(*by, "ident").agg(
        counts.alias("counts"), *metadata_aggs
    )
    entries = F.collect_list(
        F.when(F.col("ident").isNotNull(), F.struct("ident", "counts"))
    )
    groups = per_airport.groupBy(*by).agg(
        F.map_from_entries(entries).alias("by_site"),
        F.count("*").alias("seen"),
        *metadata_aggs
    )
    grid = tiled_cross_join(
        groups.filter(F.col("seen") > 0), scheduled.select("ident", "name", "iata_code")
    )
    airport_counts = F.try_element_at("by_site", "ident")
    return grid.withColumns(
        {name: zero_if_null(airport_counts[name]) for name in count_exprs}
    )
