"""Staging models that cast, clean and deduplicate the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import require_int, to_number
from skyledger.functions.text import blank_to_null
from skyledger.functions.time import floor_div, epoch_to_timestamp
from skyledger.operators.joins import union_all
from skyledger.settings import DAY
from skyledger.storage.history import ARRIVALS

# Catalogue types treated as airports; excludes heliports, closed airfields and similar.
AIRPORT_TYPES = ("large_airport", "medium_airport", "small_airport")

# Deduplication keeps the flight version that sorts highest on these columns; nulls sort lowest.
_DEDUPE_ORDER = ["last_seen", "est_departure_airport", "callsign"]

# Departure days are bucketed modulo this value, capping the collected set at a few kilobytes.
_DAY_BUCKETS = 4096


def stage_airports(catalog: DataFrame) -> DataFrame:
    """Stage airports worldwide. An invalid id fails the job; other invalid numbers become null."""
    return catalog.filter(F.col("type").isin(*AIRPORT_TYPES)).select(
        require_int(F.col("id"), "airport id").alias("airport_id"),
        "ident",
        F.col("type").alias("airport_type"),
        "name",
        to_number(F.col("latitude_deg")).alias("latitude"),
        to_number(F.col("longitude_deg")).alias("longitude"),
        F.round(to_number(F.col("elevation_ft"))).try_cast("int").alias("elevation_ft"),
        "continent",
        "iso_country",
        "iso_region",
        "municipality",
        F.col("scheduled_service").eqNullSafe("yes").alias("has_scheduled_service"),
        "icao_code",
        "iata_code",
    )


def filter_with_coordinates(states: DataFrame) -> DataFrame:
    """Return the states with non-null latitude and longitude."""
    return states.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def stage_live_states(states: DataFrame) -> DataFrame:
    """Stage states that have coordinates. Duplicates are kept, as they count towards congestion."""
    return filter_with_coordinates(states).select(
        "icao24",
        blank_to_null(F.col("callsign")).alias("callsign"),
        "origin_country",
        "longitude",
        "latitude",
        F.col("baro_altitude").alias("baro_altitude_m"),
        F.col("on_ground").alias("is_on_ground"),
        F.col("velocity").alias("velocity_ms"),
        "snapshot_ts",
        epoch_to_timestamp(F.col("snapshot_ts")).alias("snapshot_at"),
        F.col("source").alias("data_source"),
    )


def stage_state_history(latest_states: DataFrame) -> DataFrame:
    """Stage the output of ``STATES.latest``: one row with coordinates per aircraft and snapshot.

    The latest version is selected first, so a correction without coordinates removes the state.
    """
    return stage_live_states(latest_states).drop(
        "origin_country", "baro_altitude_m", "velocity_ms"
    )


def union_flight_versions(history: DataFrame, live: DataFrame) -> DataFrame:
    """Union historical and live flight versions. Live rows have a null ``collected_at``."""
    common_cols = [name for name in ARRIVALS.schema.names if name != "collected_at"]
    return union_all([history.select(ARRIVALS.schema.names), live.select(common_cols)])


def deduplicate_flights(versions: DataFrame) -> DataFrame:
    """Deduplicate to one row per flight, keeping the raw column names.

    Only the most recently collected history row is considered. It is ranked against the live rows
    by ``last_seen``, origin and callsign. Both rules are applied in one aggregation. Each column
    is computed only from itself and the higher-priority columns, so column pruning lets a job
    that needs only timestamps skip the string columns.
    """

    def resolve_column(name: str) -> Column:
        order_cols = _DEDUPE_ORDER[: _DEDUPE_ORDER.index(name) + 1]
        sort_key = f"struct({', '.join(order_cols)})" if len(order_cols) > 1 else name
        history_expr = f"max_by({sort_key}, collected_at)"
        live_expr = f"max({sort_key}) FILTER (WHERE collected_at IS NULL)"
        resolved = F.expr(f"greatest({history_expr}, {live_expr})")
        return (resolved[name] if len(order_cols) > 1 else resolved).alias(name)

    cleaned = versions.withColumn("callsign", blank_to_null(F.col("callsign")))
    flights = cleaned.groupBy(*ARRIVALS.grouping).agg(
        *map(resolve_column, _DEDUPE_ORDER)
    )
    return flights.select(*ARRIVALS.key, *_DEDUPE_ORDER)


def _departure_day_filter(flights: DataFrame) -> Column:
    """Build a predicate matching the departure days in ``flights``, allowing false positives.

    Departure time is part of the flight key, so it matches all versions of a flight or none.
    """
    day = floor_div(F.col("first_seen"), DAY)
    bucket = F.coalesce(F.pmod(day, F.lit(_DAY_BUCKETS)), F.lit(-1))
    return F.array_contains(flights.select(F.collect_set(bucket)).scalar(), bucket)


def merge_live_flights(history: DataFrame, live: DataFrame) -> DataFrame:
    """Upsert live flights into an already deduplicated history using ``deduplicate_flights``.

    Only the departure days covered by the live fetch are shuffled; other rows pass through.
    """
    is_affected = _departure_day_filter(live)
    deduplicated = deduplicate_flights(
        union_flight_versions(history.filter(is_affected), live)
    )
    unaffected = history.filter(~is_affected).withColumn(
        "callsign", blank_to_null(F.col("callsign"))
    )
    return deduplicated.unionByName(unaffected.select(deduplicated.columns))


def flights_landed_since(versions: DataFrame, since: int) -> DataFrame:
    """Return deduplicated flights with ``last_seen >= since``, avoiding a full deduplication.

    Pre-filtering on ``last_seen`` could select a superseded version, but two other filters are
    safe. Batches collected before every recent version can't supersede one, so the scan skips their
    files. Of the rest, only departure days with a recent version are shuffled, which still helps
    when an outlier timestamp in an old batch makes the first filter ineffective.
    """
    is_recent = F.col("last_seen") >= since
    collected_at = F.col("collected_at")
    recent = versions.filter(is_recent)
    is_candidate = collected_at.isNull() | (
        collected_at >= recent.select(F.min(collected_at)).scalar()
    )
    return deduplicate_flights(
        versions.filter(is_candidate & _departure_day_filter(recent))
    ).filter(is_recent)


def stage_arrivals(flights: DataFrame) -> DataFrame:
    """Map deduplicated flights to warehouse columns, converting epoch seconds to timestamps."""
    return flights.select(
        "icao24",
        "callsign",
        F.col("est_departure_airport").alias("departure_airport_icao"),
        "arrival_airport_icao",
        epoch_to_timestamp(F.col("first_seen")).alias("departed_at"),
        epoch_to_timestamp(F.col("last_seen")).alias("arrived_at"),
    )
