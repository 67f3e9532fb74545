"""Track individual aircraft by matching positions to flights and linking consecutive legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import running_max, running_sums
from skyledger.operators.temporal import interval_join, join_previous_interval
from skyledger.settings import DAY, HOUR
from skyledger.storage.history import ARRIVALS, STATES
from skyledger.storage.scratch import materialize_to_parquet

# Whether a departure's origin matches the previous arrival airport, differs from it or is unknown.
_STAYED, _MOVED, _UNKNOWN = range(3)


def flight_positions(
    flights: DataFrame, positions: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the positions recorded during each flight, with the remaining time and distance."""
    flight_positions = interval_join(
        flights.select(*ARRIVALS.key, "last_seen"),
        positions.select(*STATES.key, "latitude", "longitude"),
        on=["icao24"],
        start="first_seen",
        end="last_seen",
        at="snapshot_ts",
        width=6 * HOUR,
    )
    destinations = airports.select("ident", "latitude", "longitude").toDF(
        "arrival_airport_icao", "goal_latitude", "goal_longitude"
    )
    return join_lookup(
        flight_positions, destinations, ["arrival_airport_icao"], "left"
    ).select(
        *ARRIVALS.key,
        "snapshot_ts",
        F.try_subtract("last_seen", "snapshot_ts").alias("seconds_to_go"),
        haversine_km("latitude", "longitude", "goal_latitude", "goal_longitude").alias(
            "km_to_go"
        ),
    )


def add_previous_legs(flights: DataFrame, predicate: Column | bool = True) -> DataFrame:
    """Return flights matching ``predicate`` with the previous leg's destination, end time and gap.

    Flights need a non-null ``icao24`` and ``first_seen <= last_seen``. ``previous_airport``,
    ``previous_end`` and ``gap_seconds`` are null if the aircraft has no landing before departure.
    """
    legs = flights.filter(
        F.col("icao24").isNotNull() & (F.col("first_seen") <= F.col("last_seen"))
    )
    legs = legs.select(*ARRIVALS.key, "last_seen", "est_departure_airport")
    with_previous = join_previous_interval(
        legs,
        ["icao24"],
        "first_seen",
        "last_seen",
        "arrival_airport_icao",
        DAY,
        predicate,
    )
    return with_previous.withColumnRenamed(
        "previous_label", "previous_airport"
    ).withColumn("gap_seconds", F.try_subtract("first_seen", "previous_end"))


def infer_origins(flights: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Return flights with a missing origin, imputing it from the previous leg's destination.

    Nothing is inferred if the gap exceeds ``max_gap`` seconds, as a leg may have gone unrecorded.
    """
    is_recent = F.col("gap_seconds") <= max_gap
    return add_previous_legs(flights, F.col("est_departure_airport").isNull()).select(
        *ARRIVALS.key,
        F.when(is_recent, F.col("previous_airport")).alias("inferred_origin"),
        F.when(is_recent, F.col("gap_seconds")).alias("gap_seconds"),
    )


def turnaround_times(flights: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate, per airport, the time between an aircraft's landing and its next departure.

    Each landing is paired only with the aircraft's next departure, with no limit on the gap. The
    pair is a turnaround if the origin matches the landing airport by ident or ICAO code. If the
    origin is another catalogue entry, a leg is missing and the pair is dropped. If the origin is
    unknown, the pair is counted separately as ``unconfirmed``.
    """
    origin = F.col("est_departure_airport")
    airport = F.col("previous_airport")
    airport_codes = catalog.select(
        F.col("ident").alias("est_departure_airport"), "icao_code"
    )
    leg_pairs = add_previous_legs(flights).filter(F.col("gap_seconds").isNotNull())
    is_same_airport = (airport != "") & (
        (origin == airport) | (F.col("icao_code") == airport)
    )
    # Break ties on departure time by origin status: _STAYED, then _MOVED, then _UNKNOWN.
    origin_status = F.when(is_same_airport, _STAYED).when(
        F.col("icao_code").isNotNull(), _MOVED
    )
    departure = F.struct(
        "gap_seconds", origin_status.otherwise(_UNKNOWN).alias("evidence")
    )
    turnarounds = (
        join_lookup(leg_pairs, airport_codes, ["est_departure_airport"], "left")
        .groupBy("previous_end", "icao24", airport.alias("airport"))
        .agg(F.min(departure).alias("next"))
        .select("airport", "next.*")
        .filter(F.col("evidence") != _MOVED)
    )
    confirmed_minutes, unconfirmed_minutes = (
        F.when(F.col("evidence") == status, F.col("gap_seconds") / 60)
        for status in (_STAYED, _UNKNOWN)
    )
    return turnarounds.groupBy("airport").agg(
        F.count(confirmed_minutes).alias("turnarounds"),
        F.count_if(confirmed_minutes <= 60).alias("within_an_hour"),
        F.min(confirmed_minutes).alias("shortest_minutes"),
        F.avg(confirmed_minutes).alias("mean_minutes"),
        F.count(unconfirmed_minutes).alias("unconfirmed"),
        F.avg(unconfirmed_minutes).alias("unconfirmed_mean_minutes"),
    )


def overlapping_flights(flights: DataFrame) -> DataFrame:
    """Return flights that overlap another flight of the same aircraft, with their overlap group.

    A sweep line avoids a self-join. Running counts of departures and landings use one global
    timeline, range-partitioned regardless of aircraft boundaries. A flight overlaps those that
    departed before it landed, minus those that had landed by its departure. A new group starts
    whenever no flight is in progress.
    """
    legs = flights.filter(
        F.col("icao24").isNotNull() & (F.col("first_seen") < F.col("last_seen"))
    )
    legs = materialize_to_parquet(legs.select(*ARRIVALS.key, "last_seen"))
    event_keys = ["icao24", "at"]
    events = legs.selectExpr(
        "icao24", "stack(2, first_seen, 1, last_seen, 0) AS (at, leaves)"
    )
    event_counts = events.groupBy(event_keys).agg(
        F.sum("leaves").alias("leaving"),
        F.count_if(F.col("leaves") == 0).alias("landing"),
    )
    cumulative = running_sums(
        event_counts, event_keys, departed=F.col("leaving"), landed=F.col("landing")
    )
    departed_before = F.col("departed") - F.col("leaving")
    cumulative = cumulative.select(
        *event_keys, "landed", departed_before.alias("departed_before")
    )
    group_marker = F.when(F.col("departed_before") == F.col("landed"), F.col("landed"))
    timeline = materialize_to_parquet(
        running_max(cumulative, event_keys, group_marker, "group")
    )
    at_start = timeline.select(
        "icao24", F.col("at").alias("first_seen"), "landed", "group"
    )
    at_end = timeline.select(
        "icao24", F.col("at").alias("last_seen"), "departed_before"
    )
    legs_with_group = legs.join(at_start, ["icao24", "first_seen"])
    overlapping = materialize_to_parquet(
        join_lookup(legs_with_group, at_end, ["icao24", "last_seen"])
        .withColumn("overlap_count", F.col("departed_before") - F.col("landed") - 1)
        .filter(F.col("overlap_count") > 0)
        .select(*legs.columns, "overlap_count", "group")
    )
    groups = overlapping.groupBy("group").agg(
        F.min("first_seen").alias("group_start"),
        F.max("last_seen").alias("group_end"),
        F.count("*").alias("group_flights"),
    )
    return join_lookup(overlapping, groups, ["group"]).drop("group")
