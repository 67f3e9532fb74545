"""Refresh the raw tables. A failed or interrupted load leaves the previous data intact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordering import running_max
from skyledger.schemas import conform_to_schema
from skyledger.sources.arrivals import (
    summarize_arrival_runs,
    decode_flights,
    parse_responses,
)
from skyledger.sources.catalog import deduplicate_by_ident, parse_catalog_lines
from skyledger.sources.responses import get_last_run_id, run_times
from skyledger.sources.states import states_by_run
from skyledger.storage.history import Dataset
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import checkpoint

# Initial and maximum number of runs parsed per batch when searching for a successful run.
_FIRST_RUNS, _MOST_RUNS = 8, 4096


def replace_raw(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a raw table with ``df``, conformed to its schema, and return the stored rows."""
    table = lake.raw(name)
    return table.replace(conform_to_schema(df, table.schema))


def load_catalog(
    lake: Lake, lines_df: DataFrame, one_per_ident: bool = False
) -> DataFrame:
    """Overwrite the catalogue with a download, optionally keeping only each ident's first line."""
    catalog_df = parse_catalog_lines(lines_df)
    if one_per_ident:
        catalog_df = deduplicate_by_ident(catalog_df)
    return replace_raw(lake, "airport_catalog", catalog_df)


def filter_last_run(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter ``df`` to the last run in the position feeds' ``responses``."""
    return df.filter(F.col("run_id") == F.lit(get_last_run_id(run_times(responses))))


def load_live_states(
    lake: Lake, responses: DataFrame, sample_df: DataFrame
) -> DataFrame:
    """Store the last run's snapshot as the live states, and return the states of all runs."""
    states_df = states_by_run(responses, sample_df)
    replace_raw(lake, "live_states", filter_last_run(states_df, responses))
    return states_df


def load_live_arrivals(
    lake: Lake, responses: DataFrame, initial: DataFrame
) -> DataFrame:
    """Load as in ``refresh_live_arrivals``, but evaluate every run and return its ``outcome``."""
    outcomes_df = checkpoint(_get_run_outcomes(responses))
    _publish_live_arrivals(
        lake, responses, _get_last_successful_run(outcomes_df), initial
    )
    return outcomes_df


def refresh_live_arrivals(lake: Lake, responses: DataFrame, initial: DataFrame) -> None:
    """Store the flights of the last successful run.

    A successful run overwrites the whole table, so runs are parsed newest first, in growing
    batches, only until one is found. If there is none, the table is left unchanged, or is
    initialized from ``initial`` if it doesn't exist.
    """
    sort_keys = ["collected_at", "run_id"]
    pending_df = checkpoint(run_times(responses).select(sort_keys))
    batch_size = _FIRST_RUNS
    serving_run_id = None
    while serving_run_id is None and (
        batch := pending_df.orderBy(sort_keys, ascending=False).take(batch_size)
    ):
        batch_responses_df = responses.filter(
            F.col("run_id").isin([run.run_id for run in batch])
        )
        serving_run_id = _get_last_successful_run(_get_run_outcomes(batch_responses_df))
        oldest_run_key = F.struct(
            *(F.lit(batch[-1][name]).cast("long").alias(name) for name in sort_keys)
        )
        pending_df = pending_df.filter(F.struct(*sort_keys) < oldest_run_key)
        batch_size = min(8 * batch_size, _MOST_RUNS)
    _publish_live_arrivals(lake, responses, serving_run_id, initial)


def _get_run_outcomes(responses: DataFrame) -> DataFrame:
    is_successful = F.col("intact") & (F.col("flights") > 0)
    outcome = (
        F.when(is_successful, "replaced")
        .when(F.col("intact"), "empty")
        .otherwise("failed")
    )
    return summarize_arrival_runs(parse_responses(responses)).select(
        "run_id",
        "collected_at",
        outcome.alias("outcome"),
        F.when(is_successful, F.col("flights")).otherwise(0).alias("fetched_rows"),
    )


def _get_last_successful_run(outcomes_df: DataFrame) -> int | None:
    return get_last_run_id(outcomes_df.filter(F.col("outcome") == "replaced"))


def _publish_live_arrivals(
    lake: Lake, responses: DataFrame, run_id: int | None, initial: DataFrame
) -> None:
    if run_id is not None:
        parsed_df = parse_responses(responses.filter(F.col("run_id") == run_id))
        replace_raw(
            lake, "live_arrivals", decode_flights(parsed_df, F.col("fetched_at"))
        )
    elif not lake.raw("live_arrivals").exists():
        replace_raw(lake, "live_arrivals", initial)


def arrival_load_log(outcomes_df: DataFrame, initial_row_count: int) -> DataFrame:
    """Return the runs from ``load_live_arrivals``, each with the load that was active after it."""
    sort_keys = ["collected_at", "run_id"]
    successful_load = F.when(
        F.col("outcome") == "replaced", F.struct(*sort_keys, "fetched_rows")
    )
    return running_max(outcomes_df, sort_keys, successful_load, "serving").select(
        "run_id",
        "outcome",
        "fetched_rows",
        F.col("serving.run_id").alias("serving_run_id"),
        F.coalesce("serving.fetched_rows", F.lit(initial_row_count)).alias(
            "table_rows"
        ),
    )


def load_history(lake: Lake, dataset: Dataset, versions_df: DataFrame) -> DataFrame:
    """Overwrite a raw history table with the latest version of each key across all months."""
    return replace_raw(lake, dataset.table, dataset.latest(versions_df))
