"""Request planning and response parsing for the arrivals feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json import parse_list_document, string_struct_type
from skyledger.functions.numbers import zero_if_null, to_whole_number, total
from skyledger.functions.text import blank_to_null, strip
from skyledger.operators.joins import join_lookup
from skyledger.settings import DAY
from skyledger.sources.responses import (
    is_successful_response,
    collected_at,
    explode_items,
    repartition_for_parsing,
)
from skyledger.storage.scratch import materialize_to_parquet

DEFAULT_LOOKBACK_SECONDS = 7 * DAY
NO_FLIGHTS_STATUS = 404

# Flight fields to extract, as named by the feed.
_FLIGHT_FIELDS = ("icao24", "callsign", "estDepartureAirport", "firstSeen", "lastSeen")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into a ``listed`` array of flights.

    The array is empty for a failed request, and null for a successful one with a malformed body.
    """
    parsed_body = parse_list_document(
        F.col("body"), "array<{}>", string_struct_type(*_FLIGHT_FIELDS)
    )
    flights = (
        F.when(is_successful_response(), parsed_body)
        .otherwise(F.array())
        .alias("listed")
    )
    return repartition_for_parsing(responses).select(
        "response_id", "run_id", "fetched_at", "airport", flights
    )


def summarize_arrival_runs(parsed_responses: DataFrame) -> DataFrame:
    """Return each run's ``collected_at``, ``flights`` count and ``intact`` flag.

    A failed request only leaves a gap. A successful one with a malformed body invalidates its run.
    """
    with_flight_counts = parsed_responses.withColumn(
        "objects", F.array_size(F.array_compact("listed"))
    )
    return with_flight_counts.groupBy("run_id").agg(
        collected_at(),
        total("objects").alias("flights"),
        F.bool_and(F.col("objects").isNotNull()).alias("intact"),
    )


def decode_flights(parsed_responses: DataFrame, collected: Column) -> DataFrame:
    """Return one row per flight in each valid response, with ``collected`` as ``collected_at``.

    Each response is decoded regardless of whether its run is intact. The destination is the
    requested airport, not the feed's estimate.
    """
    flight = F.col("item")
    return explode_items(parsed_responses, "listed").select(
        "response_id",
        "item_no",
        "run_id",
        flight["icao24"].alias("icao24"),
        blank_to_null(strip(flight["callsign"])).alias("callsign"),
        flight["estDepartureAirport"].alias("est_departure_airport"),
        F.col("airport").alias("arrival_airport_icao"),
        to_whole_number(flight["firstSeen"]).alias("first_seen"),
        to_whole_number(flight["lastSeen"]).alias("last_seen"),
        collected.alias("collected_at"),
    )


def decode_arrivals(responses: DataFrame) -> DataFrame:
    """Return the flights of all intact runs, with the run's first fetch time as ``collected_at``.

    The bodies are parsed eagerly and materialized, so the result is cheap to reuse.
    """
    parsed_responses = materialize_to_parquet(parse_responses(responses))
    intact_runs = (
        summarize_arrival_runs(parsed_responses)
        .filter("intact")
        .select("run_id", "collected_at")
    )
    return decode_flights(
        join_lookup(parsed_responses, intact_runs, ["run_id"]), F.col("collected_at")
    )


def plan_requests(runs: DataFrame) -> DataFrame:
    """Split each run's lookback window into one-day ranges per airport.

    The feed rejects longer ranges. Ranges step back from the run's start time and share their
    boundaries; the oldest may be shorter than a day.
    """
    lookback = F.coalesce("lookback_s", F.lit(DEFAULT_LOOKBACK_SECONDS))
    window_start = F.col("started_at") - lookback
    return (
        runs.filter(lookback > 0)
        .withColumn("airport", F.explode(F.array_distinct(F.array_compact("airports"))))
        .withColumn(
            "range_end",
            F.explode(F.sequence("started_at", window_start + 1, F.lit(-DAY))),
        )
        .withColumn("range_begin", F.greatest(F.col("range_end") - DAY, window_start))
        .select("run_id", "airport", "range_begin", "range_end")
    )


def audit_requests(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each planned request's ``attempts`` and ``outcome``, to find gaps to refetch."""
    planned_requests = plan_requests(runs)
    outcome = (
        F.when(F.bool_or(is_successful_response()), "answered")
        .when(F.bool_or(F.col("status") == NO_FLIGHTS_STATUS), "no_flights")
        .otherwise("failed")
    )
    attempted_requests = responses.groupBy(planned_requests.columns).agg(
        F.count("*").alias("attempts"), outcome.alias("outcome")
    )
    return planned_requests.join(
        attempted_requests, planned_requests.columns, "left"
    ).withColumns(
        {
            "attempts": zero_if_null("attempts"),
            "outcome": F.coalesce("outcome", F.lit("missing")),
        }
    )
