"""Decode aircraft states from the primary feed, the fallback feed and the offline sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json import (
    parse_document,
    parse_list_document,
    string_struct_type,
)
from skyledger.functions.numbers import to_boolean, to_number, to_whole_number, total
from skyledger.functions.text import strip
from skyledger.functions.time import epoch_to_timestamp, local_date
from skyledger.operators.dedupe import least_per_key
from skyledger.operators.joins import (
    select_first_available,
    tiled_cross_join,
    join_lookup,
    union_all,
)
from skyledger.schemas import STATES
from skyledger.sources.responses import (
    is_successful_response,
    collected_at,
    explode_items,
    repartition_for_parsing,
    run_times,
)
from skyledger.storage.scratch import checkpoint, materialize_to_parquet

PRIMARY = "primary"
FALLBACK = "fallback"
SAMPLE = "sample"

# The fallback feed reports feet and knots.
METRES_PER_FOOT = 0.3048
METRES_PER_SECOND_PER_KNOT = 0.514444

# The primary feed's state vector fields, in positional order. The sensor list is dropped.
STATE_VECTOR_FIELDS = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": None,
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}


class NoStateSource(RuntimeError):
    """Raised when neither feed has states for a run and the offline sample is empty."""


def _cast_text(text: Column, dtype: str) -> Column:
    match dtype:
        case "double":
            return to_number(text)
        case "boolean":
            return to_boolean(text)
        case "int" | "bigint":
            return to_whole_number(text, dtype)
    return text


def decode_state_vectors(responses: DataFrame) -> DataFrame:
    """Decode the primary feed's successful responses into one typed row per state vector.

    Missing or wrongly typed fields become null. If the body has no timestamp, ``snapshot_ts``
    falls back to ``fetched_at``.
    """
    primary_responses = repartition_for_parsing(
        responses.filter((F.col("feed") == PRIMARY) & is_successful_response())
    )
    schema_template = "struct<time:string,states:array<{}>>"
    documents = primary_responses.withColumn(
        "document",
        parse_list_document(F.col("body"), schema_template, "array<string>", "states"),
    )
    reported_ts = F.nullif(to_whole_number(F.col("document.time")), F.lit(0))
    snapshots = documents.withColumn(
        "snapshot_ts", F.coalesce(reported_ts, "fetched_at")
    )
    vectors = explode_items(snapshots, "document.states")
    typed_columns = [
        _cast_text(F.get("item", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(STATE_VECTOR_FIELDS.items())
        if dtype
    ]
    return vectors.select(
        "response_id",
        "item_no",
        "run_id",
        *typed_columns,
        "snapshot_ts",
        F.lit(PRIMARY).alias("source"),
    )


def decode_radial_feed(responses: DataFrame) -> DataFrame:
    """Decode the fallback feed into one state per run and aircraft, in metric units.

    The feed's radius queries overlap, so aircraft are deduplicated by keeping the first observation
    with a latitude. A snapshot needs every query: a run with any failed or malformed response
    returns no rows.
    """
    body = F.col("body")
    order_columns = ["request_seq", "response_id", "item_no"]
    aircraft_schema = string_struct_type(
        "hex", "flight", "alt_baro", "gs", "lat", "lon"
    )
    parsed_aircraft = parse_list_document(
        body, "struct<ac:array<{}>>", aircraft_schema, "ac"
    )["ac"]
    empty_if_valid = F.when(parse_document(body, "struct<>").isNotNull(), F.array())
    aircraft = F.when(
        is_successful_response(), F.coalesce(parsed_aircraft, empty_if_valid)
    ).alias("aircraft")
    fallback_responses = repartition_for_parsing(
        responses.filter(F.col("feed") == FALLBACK)
    )
    fallback_responses = materialize_to_parquet(
        fallback_responses.select("run_id", "fetched_at", *order_columns[:2], aircraft)
    )
    complete_runs = (
        fallback_responses.groupBy("run_id")
        .agg(
            collected_at(), F.bool_and(F.col("aircraft").isNotNull()).alias("complete")
        )
        .filter("complete")
        .select("run_id", F.col("collected_at").alias("snapshot_ts"))
    )
    observations = (
        explode_items(
            join_lookup(fallback_responses, complete_runs, ["run_id"]), "aircraft"
        )
        .select("run_id", "snapshot_ts", *order_columns, "item.*")
        .filter(F.col("lat").isNotNull())
    )
    is_on_ground = F.col("alt_baro").eqNullSafe("ground")
    altitude = F.when(is_on_ground, 0.0).otherwise(
        to_number(F.col("alt_baro")) * METRES_PER_FOOT
    )
    return least_per_key(observations, ["run_id", "hex"], order_columns).select(
        "run_id",
        F.col("hex").alias("icao24"),
        F.coalesce(strip(F.col("flight")), F.lit("")).alias("callsign"),
        F.lit(None).cast("string").alias("origin_country"),
        to_number(F.col("lon")).alias("longitude"),
        to_number(F.col("lat")).alias("latitude"),
        altitude.alias("baro_altitude"),
        is_on_ground.alias("on_ground"),
        (to_number(F.col("gs")) * METRES_PER_SECOND_PER_KNOT).alias("velocity"),
        "snapshot_ts",
        F.lit(FALLBACK).alias("source"),
    )


def conform_sample(sample: DataFrame) -> DataFrame:
    """Cast the all-string offline sample to the ``STATES`` schema. Invalid values become null."""
    with_source = sample.withColumn("source", F.lit(SAMPLE))
    return with_source.select(
        [
            _cast_text(F.col(f.name), f.dataType.simpleString()).alias(f.name)
            for f in STATES
        ]
    )


def feed_states(responses: DataFrame) -> DataFrame:
    """Return each run's states from the primary feed or, if it has none, from the fallback feed."""
    feed_dfs = (
        decode(responses) for decode in (decode_state_vectors, decode_radial_feed)
    )
    return select_first_available(
        [df.select("run_id", *STATES.names) for df in feed_dfs], "run_id"
    )


def collected_states(responses: DataFrame) -> DataFrame:
    """Return ``feed_states`` with ``collected_at`` for the history, which excludes sample rows."""
    return join_lookup(feed_states(responses), run_times(responses), ["run_id"])


def states_by_run(responses: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``feed_states``, using the full offline sample for each run without feed data."""
    states = feed_states(responses)
    runs_without_states = checkpoint(
        run_times(responses)
        .select("run_id")
        .subtract(states.select("run_id").distinct())
    )
    if runs_without_states.isEmpty():
        return states
    if sample.isEmpty():
        raise NoStateSource(
            f"no source has aircraft states for run {runs_without_states.first().run_id}"
        )
    return states.unionByName(
        tiled_cross_join(runs_without_states, conform_sample(sample))
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count the runs served by each feed, the states and the failed responses per UTC day."""
    primary_count = F.col(PRIMARY)
    fallback_count = F.col(FALLBACK)
    responses_and_states = union_all(
        [
            responses.select(
                "run_id", "fetched_at", (~is_successful_response()).alias("failed")
            ),
            decode_state_vectors(responses).select("run_id", "source"),
            decode_radial_feed(responses).select("run_id", "source"),
        ]
    )
    run_stats = responses_and_states.groupBy("run_id").agg(
        collected_at(),
        F.count_if("failed").alias("failed"),
        *(
            F.count_if(F.col("source") == feed).alias(feed)
            for feed in (PRIMARY, FALLBACK)
        ),
    )
    run_date = local_date(epoch_to_timestamp(F.col("collected_at")), "UTC")
    return run_stats.groupBy(run_date.alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(primary_count > 0).alias("primary_runs"),
        F.count_if((primary_count == 0) & (fallback_count > 0)).alias("fallback_runs"),
        F.count_if(primary_count + fallback_count == 0).alias("unserved_runs"),
        total(F.when(primary_count > 0, primary_count).otherwise(fallback_count)).alias(
            "states"
        ),
        total("failed").alias("failed_responses"),
    )
