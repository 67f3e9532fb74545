"""Run the full refresh, from landed input to dashboard extracts."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.concurrency import run_concurrently
from skyledger.models.warehouse import Warehouse
from skyledger.plans import loads
from skyledger.plans.build import build_marts, record_checks
from skyledger.plans.collect import merge_landed_history
from skyledger.plans.export import export_extracts, extract_totals
from skyledger.settings import Settings
from skyledger.sources.landing import Landing
from skyledger.storage.history import DATASETS, Dataset
from skyledger.storage.lake import Lake


def load_raw_tables(landing: Landing, lake: Lake) -> None:
    """Refresh the five raw tables.

    The catalogue is parsed from landed download lines if there are any. History is loaded from
    the landed tables, via the lake's monthly history once the collector has created it.
    """

    def refresh_catalog() -> None:
        if landing.has("catalog_lines"):
            loads.load_catalog(lake, landing["catalog_lines"], one_per_ident=True)
        else:
            loads.replace_raw(lake, "airport_catalog", landing["airport_catalog"])

    def refresh_states() -> None:
        responses_df = landing["state_responses"]
        last_run_df = loads.filter_last_run(responses_df, responses_df)
        loads.load_live_states(lake, last_run_df, landing["sample_states"])

    def refresh_arrivals() -> None:
        loads.refresh_live_arrivals(
            lake, landing["arrival_responses"], landing["live_arrivals"]
        )

    def refresh_history(dataset: Dataset) -> None:
        if lake.history(dataset).table.exists():
            monthly_history = merge_landed_history(landing, lake, dataset)
            loads.replace_raw(lake, dataset.table, monthly_history.latest())
        else:
            loads.load_history(lake, dataset, landing[dataset.table])

    history_tasks = [partial(refresh_history, dataset) for dataset in DATASETS]
    run_concurrently(
        lake.spark, [refresh_catalog, refresh_states, refresh_arrivals, *history_tasks]
    )


def refresh(landing: Landing, lake: Lake, settings: Settings) -> DataFrame:
    """Load, build, check and export; return the ``extract_totals`` of the written extracts.

    Failed checks are recorded but non-blocking; use ``gated_build`` to enforce them. Every step
    overwrites its tables atomically, so an interrupted refresh is recovered by rerunning it.
    """
    load_raw_tables(landing, lake)
    warehouse = Warehouse.to_build(lake, settings)
    build_marts(warehouse, lake)
    final_steps = (record_checks, export_extracts)
    run_concurrently(
        lake.spark, (partial(step, warehouse, lake) for step in final_steps)
    )
    return extract_totals(lake)
