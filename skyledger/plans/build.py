"""Build the marts from raw tables, with or without data quality gates."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.numbers import to_tenths, total
from skyledger.models.calendar import date_spine
from skyledger.models.warehouse import MART_MODELS, STAGING_MODELS, Warehouse
from skyledger.operators.joins import union_all
from skyledger.plans.export import export_extracts
from skyledger.quality.checks import count_failures
from skyledger.quality.suite import declared_checks, quality_report, not_null_checks
from skyledger.schemas import MARTS, SchemaMismatch
from skyledger.storage.lake import Lake

# Upstream dependencies of each model. Models in a layer are independent and built concurrently.
_LAYERS = (
    dict.fromkeys(STAGING_MODELS, ()),
    {"home_airports": ("stage_airports",)},
    {
        "airport_distances": ("home_airports",),
        "congestion_now": ("home_airports", "stage_live_states"),
        "congestion_history": ("home_airports", "stage_state_history"),
        "arrivals_7d": ("home_airports", "stage_arrivals"),
        "arrivals_daily": ("home_airports", "stage_arrivals"),
        "arrival_origins": ("home_airports", "stage_arrivals"),
    },
)


class ModelResult(NamedTuple):
    """Result of one model in a gated build. The counts are None if it was skipped or rejected."""

    model: str
    status: str
    failed_checks: int | None = None
    row_count: int | None = None


def publish_marts(
    warehouse: Warehouse, lake: Lake, names: Iterable[str] = MART_MODELS
) -> None:
    """Overwrite the named marts in the lake and point the warehouse at the stored tables."""

    def publish_mart(name: str) -> None:
        warehouse.use_stored(name, lake.mart(name).replace(warehouse.model(name)))

    run_concurrently(lake.spark, (partial(publish_mart, name) for name in names))


def build_marts(warehouse: Warehouse, lake: Lake) -> None:
    """Write the seven marts and the date spine, and register all models as views."""
    write_date_spine = partial(lake.date_spine().replace, date_spine(lake.spark))
    run_concurrently(
        lake.spark, [partial(publish_marts, warehouse, lake), write_date_spine]
    )
    warehouse.create_views()


def record_checks(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Run all data quality checks and store the results, whether they pass or fail."""
    return lake.check_results().replace(quality_report(warehouse))


def model_totals(warehouse: Warehouse) -> DataFrame:
    """Return each model's row count and control total, for reconciliation between builds."""
    control_columns: dict[str, Column | str] = {
        "airport_distances": to_tenths(F.col("distance_km")),
        "congestion_now": "aircraft_within_50km",
        "congestion_history": "aircraft_within_50km",
        "arrivals_7d": "arrivals_7d",
        "arrivals_daily": "arrivals",
        "arrival_origins": "flights",
    }

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        weight = F.lit(1)
        if name == "stage_arrivals":
            # Reuse this view's pre-aggregated counts to avoid deduplicating every flight again.
            df = warehouse.arrival_tally
            weight = F.col("flights")
        return df.agg(
            F.lit(name).alias("model"),
            F.lit("mart" if name in MARTS else "staging").alias("layer"),
            total(weight).alias("row_count"),
            total(control_columns.get(name, weight)).alias("control_total"),
        )

    return union_all(
        compute_totals(name, df) for name, df in warehouse.models().items()
    )


def gated_build(warehouse: Warehouse, lake: Lake) -> list[ModelResult]:
    """Build and check the models layer by layer, so that bad data blocks only downstream models.

    A model is ``skipped`` unless all its dependencies passed, ``rejected`` if it violates its
    contract, ``failed`` if a data check fails, and otherwise ``passed``. Skipped and rejected
    marts keep their previous table. The extracts are exported only if every model passed.
    """
    results: dict[str, ModelResult] = {}
    for layer in _LAYERS:
        ready_models = [
            name
            for name, dependencies in layer.items()
            if all(
                results[dependency].status == "passed" for dependency in dependencies
            )
        ]
        layer_results = run_concurrently(
            lake.spark,
            (partial(_build_and_check_model, warehouse, lake, n) for n in ready_models),
        )
        results |= {name: ModelResult(name, "skipped") for name in layer}
        results |= {result.model: result for result in layer_results}
    if all(result.status == "passed" for result in results.values()):
        export_extracts(warehouse, lake)
    return list(results.values())


def build_status_report(
    spark: SparkSession, results: Iterable[ModelResult]
) -> DataFrame:
    """Convert the results of a gated build to a DataFrame."""
    result_array = F.array(*(F.struct(*map(F.lit, result)) for result in results))
    array_type = "array<struct<model:string,status:string,failed_checks:bigint,row_count:bigint>>"
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(result_array.cast(array_type))
    )


def _build_and_check_model(warehouse: Warehouse, lake: Lake, name: str) -> ModelResult:
    """Check one model. A mart is written, then checked from its files to avoid recomputing it."""
    checks = declared_checks(warehouse.settings)[name]
    df, contract_checks = warehouse.model(name), []
    if name in MARTS:
        table = lake.mart(name)
        try:
            staged_load = table.write(df)
        except SchemaMismatch:
            return ModelResult(name, "rejected")
        df = table.preview(staged_load)
        contract_checks = not_null_checks(table.schema)
    row_count, failure_counts = count_failures(df, [*checks, *contract_checks]).first()
    if any(failure_counts[len(checks) :]):
        return ModelResult(name, "rejected")
    if name in MARTS:
        table.publish(staged_load)
        warehouse.use_stored(name, df)
    failed_checks = sum(count > 0 for count in failure_counts)
    return ModelResult(
        name, "failed" if failed_checks else "passed", failed_checks, row_count
    )


def history_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of totals for models built on optional inputs; missing inputs give zeros."""
    metrics = {
        "flights": warehouse.arrival_tally.select(F.sum("flights")),
        "recent_arrivals": warehouse.arrivals_7d.select(F.sum("arrivals_7d")),
        "daily_rows": warehouse.arrivals_daily.select(F.count("*")),
        "origin_flights": warehouse.arrival_origins.select(F.sum("flights")),
        "congestion_rows": warehouse.congestion_history.select(F.count("*")),
    }
    combined_df = union_all(df.toDF(name) for name, df in metrics.items())
    return combined_df.agg(
        *(total(name).alias(name) for name in metrics),
        (total("recent_arrivals") > 0).alias("arrivals_available"),
    )
