"""Batch jobs that each write to a new scratch lake and report on their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.models.warehouse import Warehouse
from skyledger.operators.joins import union_all
from skyledger.plans import briefing, build, changes, collect, export, loads
from skyledger.plans.refresh import refresh
from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.schemas import OPTIONAL_INPUTS
from skyledger.settings import Settings
from skyledger.sources.landing import Landing
from skyledger.storage.history import ARRIVALS, DATASETS, STATES
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import new_scratch_path

# Input tables that are missing at each stage of setting up an installation.
_ABSENT_TABLES = {
    "all": (),
    "live_only": ("state_history", "arrival_history"),
    "history_only": ("live_arrivals",),
    "none": OPTIONAL_INPUTS,
}


def elt_end_to_end(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a full refresh from landed downloads to extracts and return totals per extract."""
    return refresh(Landing(spark, folder), Lake.scratch(spark), settings)


def collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed responses into monthly history and report its growth."""
    return collect.collect_snapshots(Landing(spark, folder), Lake.scratch(spark))


def collect_and_rebuild(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge responses into history, rebuild both time series and return totals per airport."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        (
            partial(collect.merge_responses, landing, lake, dataset)
            for dataset in DATASETS
        ),
    )
    return collect.series_totals(collect.rebuild_series(landing, lake, settings))


def mart_change_feed(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply landed responses to the time-series marts and report inserts, updates and deletes."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    return changes.change_summary(
        changes.update_marts_incrementally(landing, lake, settings)
    )


def merge_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed responses into the monthly state history and return the result."""
    return collect.merge_responses(
        Landing(spark, folder), Lake.scratch(spark), STATES
    ).read()


def merge_arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed responses into the monthly arrival history and return the result."""
    return collect.merge_responses(
        Landing(spark, folder), Lake.scratch(spark), ARRIVALS
    ).read()


def migrate_history_to_months(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate both unpartitioned history tables to monthly partitions and reconcile row counts."""
    return collect.migrate_history(Landing(spark, folder), Lake.scratch(spark))


def load_airport_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the raw catalogue with the downloaded CSV and return the result."""
    return loads.load_catalog(
        Lake.scratch(spark), Landing(spark, folder)["catalog_lines"]
    )


def load_live_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's snapshot from the first successful source and store the latest snapshot."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    return loads.load_live_states(
        lake, landing["state_responses"], landing["sample_states"]
    )


def load_live_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Store the latest successful arrivals fetch and report which load was active after each run."""
    landing = Landing(spark, folder)
    initial_arrivals = landing["live_arrivals"]
    runs = loads.load_live_arrivals(
        Lake.scratch(spark), landing["arrival_responses"], initial_arrivals
    )
    return loads.arrival_load_log(runs, initial_arrivals.count())


def load_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw state history, deduplicated by aircraft and snapshot across all months."""
    return loads.load_history(
        Lake.scratch(spark), STATES, Landing(spark, folder)[STATES.table]
    )


def load_arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw arrival history, deduplicated by flight across all months."""
    return loads.load_history(
        Lake.scratch(spark), ARRIVALS, Landing(spark, folder)[ARRIVALS.table]
    )


def build_marts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the staging views, marts and date spine, and return totals per model."""
    warehouse = open_warehouse(spark, folder, settings, share_tally=True)
    build.build_marts(warehouse, Lake.scratch(spark))
    return build.model_totals(warehouse)


def gated_build(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build models in dependency order, gated by data quality checks, and return their statuses."""
    warehouse = open_warehouse(spark, folder, settings, share_tally=True)
    outcomes = build.gated_build(warehouse, Lake.scratch(spark))
    return build.build_status_report(spark, outcomes)


def build_without_optional_inputs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return warehouse totals with and without the live arrivals and history tables."""
    missing_path = new_scratch_path(spark, "absent")

    def compute_totals(scenario: str) -> DataFrame:
        landing = Landing(
            spark, folder, dict.fromkeys(_ABSENT_TABLES[scenario], missing_path)
        )
        totals = build.history_totals(Warehouse(landing, settings, share_tally=True))
        return totals.select(F.lit(scenario).alias("scenario"), "*")

    return union_all(
        run_concurrently(
            spark, (partial(compute_totals, scenario) for scenario in _ABSENT_TABLES)
        )
    )


def export_extracts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the dashboard CSV extracts, then read them back and return their totals."""
    warehouse = open_warehouse(spark, folder, settings, share_tally=True)
    lake = Lake.scratch(spark)
    export.export_extracts(warehouse, lake)
    return export.extract_totals(lake)


def chat_briefing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the extracts, write the chat briefing from those files and return its metrics."""
    warehouse = open_warehouse(spark, folder, settings, share_tally=True)
    lake = Lake.scratch(spark)
    export.export_extracts(warehouse, lake)
    return briefing.write_briefing(lake)
