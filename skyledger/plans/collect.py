"""Merge landed responses into the monthly history and rebuild the time series from it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.numbers import total
from skyledger.models.airports import filter_scheduled
from skyledger.models.warehouse import Warehouse
from skyledger.operators.joins import union_all
from skyledger.plans.build import publish_marts
from skyledger.plans.intake import IncrementalLoader
from skyledger.reports.congestion import AIRCRAFT_COUNT_COLUMN
from skyledger.schemas import conform_to_schema
from skyledger.settings import Settings
from skyledger.sources.arrivals import decode_arrivals
from skyledger.sources.landing import Landing
from skyledger.sources.states import collected_states
from skyledger.storage.history import (
    ARRIVALS,
    DATASETS,
    MONTH_COLUMN,
    STATES,
    Dataset,
    History,
    month_partition,
)
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import checkpoint

Tables = Mapping[str, DataFrame]

# The landed response table and decoder for each dataset. Failed fetches produce no rows.
_FEEDS = {
    STATES: ("state_responses", collected_states),
    ARRIVALS: ("arrival_responses", decode_arrivals),
}


class MigrationError(RuntimeError):
    """Raised when the monthly history is missing records from the flat history."""


def merge_landed_history(landing: Landing, lake: Lake, dataset: Dataset) -> History:
    """Merge newly landed history files into the lake's monthly history and return it."""
    history = lake.history(dataset)
    loader = IncrementalLoader(landing, lake, dataset.table)
    if loader.rows is not None:
        history.merge(loader.rows)
        loader.confirm()
    return history


def merge_responses(landing: Landing, lake: Lake, dataset: Dataset) -> History:
    """Merge one dataset's newly landed responses and history files into its monthly history.

    If there are no new files, no response body is read and no partition is rewritten.
    """
    _merge_new(landing, lake, dataset)
    return lake.history(dataset)


def collect_dataset(landing: Landing, lake: Lake, dataset: Dataset) -> DataFrame:
    """Merge new data as in ``merge_responses`` and return row counts per month.

    Landed history is counted in ``rows_before``.
    """
    history = lake.history(dataset)
    before_df = history.read()
    flat_df, incoming_df = _merge_new(landing, lake, dataset)
    if flat_df is not None:
        before_df = (
            union_all([before_df, _with_month(flat_df)])
            .select(*dataset.grouping, MONTH_COLUMN)
            .distinct()
        )
    incoming_df = (
        before_df.limit(0) if incoming_df is None else _with_month(incoming_df)
    )
    counts_df = _count_by_month(
        dataset,
        rows_before=before_df,
        rows_incoming=incoming_df,
        rows_after=history.read(),
    )
    return counts_df.withColumn("growth", F.col("rows_after") - F.col("rows_before"))


def _merge_new(
    landing: Landing, lake: Lake, dataset: Dataset
) -> tuple[DataFrame | None, DataFrame | None]:
    """Merge new history rows and decoded responses in one pass; return each, or None if absent."""
    response_table, decode = _FEEDS[dataset]
    loader_tasks = (
        partial(IncrementalLoader, landing, lake, name)
        for name in (dataset.table, response_table)
    )
    history_loader, response_loader = run_concurrently(lake.spark, loader_tasks)
    incoming_df = (
        None
        if response_loader.rows is None
        else conform_to_schema(decode(response_loader.rows), dataset.schema)
    )
    if new_dfs := [df for df in (history_loader.rows, incoming_df) if df is not None]:
        lake.history(dataset).merge(union_all(new_dfs))
        run_concurrently(lake.spark, [history_loader.confirm, response_loader.confirm])
    return history_loader.rows, incoming_df


def collect_snapshots(landing: Landing, lake: Lake) -> DataFrame:
    """Collect both datasets. If one fails, the other is still merged before the error is raised."""
    tasks = (partial(collect_dataset, landing, lake, dataset) for dataset in DATASETS)
    return union_all(run_concurrently(lake.spark, tasks))


def rebuild_series(landing: Tables, lake: Lake, settings: Settings) -> Warehouse:
    """Rebuild and overwrite the congestion and arrival series from all stored months."""
    raw_tables = {name: landing[name] for name in ("airport_catalog", "live_arrivals")}
    raw_tables |= {
        dataset.table: lake.history(dataset).latest() for dataset in DATASETS
    }
    warehouse = Warehouse(raw_tables, settings, compacted=True)
    publish_marts(warehouse, lake, ["congestion_history", "arrivals_daily"])
    return warehouse


def series_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate both series per scheduled home airport, with zeros where there is no data."""
    congestion_df = warehouse.congestion_history.groupBy("ident").agg(
        F.count("*").alias("snapshots"),
        F.sum(AIRCRAFT_COUNT_COLUMN).alias("aircraft_total"),
        F.max(AIRCRAFT_COUNT_COLUMN).alias("peak_aircraft"),
    )
    join_keys = ["icao_code", "name", "iata_code"]
    arrivals_df = (
        warehouse.arrivals_daily.groupBy(
            "arrival_airport_icao", "airport_name", "iata_code"
        )
        .sum("arrivals")
        .toDF(*join_keys, "arrivals")
    )
    return (
        filter_scheduled(warehouse.home_airports)
        .join(congestion_df, "ident", "left")
        .join(arrivals_df, join_keys, "left")
        .select(*congestion_df.columns, "arrivals")
        .fillna(0)
    )


def migrate_dataset(flat_df: DataFrame, history: History) -> DataFrame:
    """Merge a flat history into a monthly one, verify it and return reconciliation counts.

    ``rows_superseded`` counts the written rows whose key also appears in a later month.

    Raises:
        MigrationError: if any key's latest flat row is neither stored nor superseded.
    """
    dataset = history.dataset
    history.merge(flat_df)
    written_df = history.read()
    row_version = F.struct(*dataset.precedence)
    versions_df = union_all(
        [
            flat_df.select(*dataset.key, row_version.alias("flat")),
            written_df.select(*dataset.key, row_version.alias("stored")),
        ]
    )
    latest_versions_df = versions_df.groupBy(*dataset.grouping).agg(
        F.max("flat").alias("flat"), F.max("stored").alias("stored")
    )
    is_missing = F.col("stored").isNull() | (F.col("stored") < F.col("flat"))
    latest_counts_df = checkpoint(
        latest_versions_df.groupBy(
            month_partition(F.col("stored.collected_at")).alias(MONTH_COLUMN)
        ).agg(F.count("*").alias("newest"), F.count_if(is_missing).alias("lost"))
    )
    if missing_count := latest_counts_df.select(total("lost")).first()[0]:
        raise MigrationError(
            f"{missing_count} keys of {dataset.name} lack their latest row"
        )
    counts_df = _count_by_month(
        dataset, rows_read=_with_month(flat_df), rows_written=written_df
    )
    superseded_count = F.col("rows_written") - F.coalesce("newest", F.lit(0))
    return counts_df.join(latest_counts_df, MONTH_COLUMN, "left").select(
        *counts_df.columns, superseded_count.alias("rows_superseded")
    )


def migrate_history(landing: Landing, lake: Lake) -> DataFrame:
    """Migrate both landed flat histories and mark them as processed so later runs skip them."""

    def migrate(dataset: Dataset) -> DataFrame:
        loader = IncrementalLoader(landing, lake, dataset.table)
        report_df = migrate_dataset(landing[dataset.table], lake.history(dataset))
        loader.confirm()
        return report_df

    return union_all(
        run_concurrently(
            lake.spark, (partial(migrate, dataset) for dataset in DATASETS)
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, month_partition(F.col("collected_at")))


def _count_by_month(dataset: Dataset, **dfs: DataFrame) -> DataFrame:
    """Return one row per collection month, with a row count column for each DataFrame."""
    combined_df = union_all(
        df.select(MONTH_COLUMN, F.lit(1).alias(name)) for name, df in dfs.items()
    )
    counts_df = combined_df.groupBy(MONTH_COLUMN).agg(
        *(F.count(name).alias(name) for name in dfs)
    )
    return counts_df.select(F.lit(dataset.name).alias("dataset"), "*")
