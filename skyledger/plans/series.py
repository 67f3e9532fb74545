"""Build the three time series from monthly history, recomputing only the periods that changed.

Counts are partitioned by event period and by a digest of all their inputs. A period is recomputed
if no partition matches its current digest, so it doesn't matter which job changed the history or
where an earlier run was interrupted.
"""

import hashlib
import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.concurrency import run_concurrently
from skyledger.functions.time import epoch_to_timestamp
from skyledger.models import arrivals, congestion, staging
from skyledger.models.airports import country_airports
from skyledger.schemas import MARTS, conform_to_schema, build_schema
from skyledger.settings import Settings
from skyledger.storage.history import ARRIVALS, PERIOD_COLUMN, STATES
from skyledger.storage.lake import Lake

_ROUTE_DAY_COLUMNS = {"departure_airport_icao": "string", "arrival_date": "date"}
_ARRIVAL_COUNTS_SCHEMA = build_schema(
    arrival_airport_icao="string", **_ROUTE_DAY_COLUMNS, flights="bigint"
)


def current_series(
    landing: Mapping[str, DataFrame], lake: Lake, settings: Settings
) -> dict[str, DataFrame]:
    """Return ``congestion_history``, ``arrivals_daily`` and ``arrival_origins`` for all history."""
    catalog_df = landing["airport_catalog"]
    home_airports_df = country_airports(catalog_df, settings.country)
    airports_df = staging.stage_airports(catalog_df)
    tasks = [
        lambda: _build_congestion_history(lake, home_airports_df, settings),
        lambda: _build_arrival_counts(lake, landing["live_arrivals"], settings),
    ]
    congestion_df, arrival_counts_df = run_concurrently(lake.spark, tasks)
    return {
        "congestion_history": congestion_df,
        "arrivals_daily": arrivals.arrivals_daily(arrival_counts_df, home_airports_df),
        "arrival_origins": arrivals.arrival_origins(
            arrival_counts_df, airports_df, home_airports_df, settings.country
        ),
    }


def _build_congestion_history(
    lake: Lake, home_airports_df: DataFrame, settings: Settings
) -> DataFrame:
    history = lake.history(STATES)
    shared_inputs = (
        home_airports_df.agg(_content_checksum(home_airports_df)).first()[0],
        settings.radius_km,
    )

    def compute_counts(periods: list[str]) -> DataFrame:
        positions_df = staging.stage_state_history(history.latest(periods))
        counts_df = congestion.congestion_history(
            home_airports_df, positions_df, settings.radius_km
        )
        return counts_df.withColumn(
            PERIOD_COLUMN, STATES.period_of(F.col("snapshot_at"))
        )

    inputs = {
        period: (folders, shared_inputs)
        for period, folders in history.periods().items()
    }
    return _materialize_by_period(
        lake, "congestion", MARTS["congestion_history"], inputs, compute_counts
    )


def _build_arrival_counts(
    lake: Lake, live_df: DataFrame, settings: Settings
) -> DataFrame:
    history = lake.history(ARRIVALS)
    departure_period = ARRIVALS.period_of(epoch_to_timestamp(F.col("first_seen")))
    stored_periods = history.periods()
    live_checksums = dict(
        live_df.groupBy(departure_period).agg(_content_checksum(live_df)).collect()
    )

    def compute_counts(periods: list[str]) -> DataFrame:
        filtered_live_df = live_df.filter(departure_period.isin(periods))
        flights_df = staging.merge_live_flights(
            history.latest(periods), filtered_live_df
        )
        with_period_df = flights_df.withColumn(PERIOD_COLUMN, departure_period)
        return arrivals.aggregate_arrivals(
            with_period_df, settings, [PERIOD_COLUMN, *_ROUTE_DAY_COLUMNS]
        )

    inputs = {
        p: (stored_periods.get(p), live_checksums.get(p), settings.zone)
        for p in stored_periods | live_checksums
    }
    return _materialize_by_period(
        lake, "arrivals", _ARRIVAL_COUNTS_SCHEMA, inputs, compute_counts
    )


def _content_checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    return F.sum(F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(38,0)"))


def _materialize_by_period(
    lake: Lake,
    name: str,
    schema: StructType,
    inputs: Mapping[str, tuple],
    compute_counts: Callable[[list[str]], DataFrame],
) -> DataFrame:
    """Materialize missing or stale periods, then return counts for all periods in ``inputs``."""
    table_schema = build_schema(schema, **{PERIOD_COLUMN: "string"}, made_from="string")
    table = lake.table(f"series/{name}", table_schema, [PERIOD_COLUMN, "made_from"])
    digests = {
        p: hashlib.sha256(repr(inputs[p]).encode()).hexdigest()[:16] for p in inputs
    }
    expected_partitions = {
        f"{PERIOD_COLUMN}={period}/made_from={digests[period]}": period
        for period in inputs
    }
    existing_partitions = table.folders().keys()
    if existing_partitions != expected_partitions.keys():
        stale_periods = sorted(
            expected_partitions[partition]
            for partition in expected_partitions.keys() - existing_partitions
        )
        digest = F.from_json(F.lit(json.dumps(digests)), "map<string,string>")[
            F.col(PERIOD_COLUMN)
        ]
        counts_df = conform_to_schema(
            compute_counts(stale_periods).withColumn("made_from", digest), table_schema
        )
        table.replace_partitions(
            counts_df.hint("rebalance", PERIOD_COLUMN),
            existing_partitions - expected_partitions.keys(),
        )
    return table.read().select(schema.names)
