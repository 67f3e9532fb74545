"""Data quality checks and schema contracts for the warehouse models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.functions.text import sql_string
from skyledger.models.staging import AIRPORT_TYPES
from skyledger.models.warehouse import MART_MODELS, MODELS, Warehouse
from skyledger.operators.joins import union_all
from skyledger.quality.checks import (
    Check,
    accepted_range,
    accepted_values,
    count_failures,
    is_icao_code,
    is_recent_epoch,
    not_null,
    run_checks,
    unique,
)
from skyledger.schemas import MARTS, require_schema
from skyledger.settings import Settings
from skyledger.sources.states import FALLBACK, PRIMARY, SAMPLE


def declared_checks(settings: Settings) -> dict[str, list[Check]]:
    """Return the 38 data quality checks, keyed by model name."""
    airport_key_checks = [
        make_check(key)
        for key in ("airport_id", "ident")
        for make_check in (unique, not_null)
    ]
    state_key_checks = [
        not_null("icao24"),
        is_recent_epoch("snapshot_ts", settings.as_of),
    ]
    return {
        "stage_airports": [
            *airport_key_checks,
            accepted_values("airport_type", AIRPORT_TYPES),
            not_null("latitude"),
            not_null("longitude"),
        ],
        "stage_live_states": [
            *state_key_checks,
            accepted_values("data_source", (PRIMARY, FALLBACK, SAMPLE)),
        ],
        "stage_state_history": [
            *state_key_checks,
            accepted_values("data_source", (PRIMARY, FALLBACK)),
        ],
        "stage_arrivals": [not_null("arrival_airport_icao")],
        "home_airports": [*airport_key_checks, not_null("name")],
        "airport_distances": [
            not_null("distance_km"),
            accepted_range("distance_km", 0, settings.max_domestic_km),
        ],
        "congestion_now": [
            unique("ident"),
            not_null("ident"),
            not_null("aircraft_within_50km"),
        ],
        "congestion_history": [
            not_null("ident"),
            not_null("snapshot_at"),
            not_null("aircraft_within_50km"),
        ],
        "arrivals_7d": [
            unique("arrival_airport_icao"),
            is_icao_code("arrival_airport_icao"),
        ],
        "arrivals_daily": [is_icao_code("arrival_airport_icao"), not_null("arrivals")],
        "arrival_origins": [
            is_icao_code("arrival_airport_icao"),
            is_icao_code("origin_ident"),
            not_null("arrival_airport_icao"),
            not_null("origin_ident"),
            not_null("origin_country"),
            not_null("is_international"),
            not_null("flights"),
        ],
    }


def quality_report(warehouse: Warehouse, names: Sequence[str] = MODELS) -> DataFrame:
    """Return the failure count of every declared check on the named models."""
    checks = declared_checks(warehouse.settings)
    models = warehouse.models(names).items()
    return union_all(run_checks(name, df, checks[name]) for name, df in models)


def not_null_checks(contract: StructType) -> list[Check]:
    """Return a ``not_null`` check for each non-nullable field in a contract."""
    return [not_null(field.name) for field in contract if not field.nullable]


def audit_contract(mart: str, df: DataFrame, contract: StructType) -> DataFrame:
    """Return one row per declared column with its null count and whether it violates the contract.

    Schema drift in column names or types raises ``SchemaMismatch`` before any data is read.
    """
    require_schema(df, contract, mart)
    null_counts_df = count_failures(df, [not_null(name) for name in contract.names])
    stack_args = ", ".join(
        f"'{field.name}', '{field.dataType.simpleString()}', {not field.nullable}, failures[{i}]"
        for i, field in enumerate(contract)
    )
    return null_counts_df.selectExpr(
        f"{sql_string(mart)} AS mart",
        f"stack({len(contract)}, {stack_args}) AS (column_name, data_type, required, null_rows)",
    ).selectExpr("*", "required AND null_rows > 0 AS violated")


def contract_report(warehouse: Warehouse) -> DataFrame:
    """Run ``audit_contract`` on every mart and union the results."""
    marts = warehouse.models(MART_MODELS).items()
    return union_all(audit_contract(name, df, MARTS[name]) for name, df in marts)
