"""Change data feed of the inserts, updates and deletes each collection makes to the time series.

A mart's changes are partitioned by the mart version they produce, and are published just before
that version. If a run fails between the two commits, the next run diffs against the same old
version and overwrites those changes. Readers see only changes for published versions, so none is
lost or duplicated. While the feed is in use, it must be the only job that writes these marts.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.operators.joins import union_all
from skyledger.plans.collect import merge_landed_history, merge_responses
from skyledger.plans.series import current_series
from skyledger.schemas import MARTS, build_schema
from skyledger.settings import Settings
from skyledger.sources.landing import Landing
from skyledger.storage.history import DATASETS
from skyledger.storage.lake import Lake
from skyledger.storage.table import Table

MART_KEYS = {
    "congestion_history": ("ident", "snapshot_at"),
    "arrivals_daily": (
        "arrival_airport_icao",
        "airport_name",
        "iata_code",
        "arrival_date",
    ),
    "arrival_origins": (
        "arrival_airport_icao",
        "arrival_airport_name",
        "arrival_date",
        "origin_ident",
    ),
}

# The airport code, airport name and main count columns of each mart.
_SUMMARY_COLUMNS = {
    "congestion_history": ("ident", "name", "aircraft_within_50km"),
    "arrivals_daily": ("arrival_airport_icao", "airport_name", "arrivals"),
    "arrival_origins": ("arrival_airport_icao", "arrival_airport_name", "flights"),
}
_DETAIL_COLUMNS = ("iata_code", "origin_ident", "arrival_date", "snapshot_at")


def update_marts_incrementally(
    landing: Landing, lake: Lake, settings: Settings
) -> dict[str, DataFrame]:
    """Merge newly landed data, update the three marts, and return the changes to each.

    Only the history periods that changed are read. A mart that doesn't exist yet is initialized
    from the history before the new responses are merged.
    """
    if missing_marts := [name for name in MART_KEYS if not lake.mart(name).exists()]:
        run_concurrently(
            lake.spark,
            (
                partial(merge_landed_history, landing, lake, dataset)
                for dataset in DATASETS
            ),
        )
        initial_series = current_series(landing, lake, settings)
        run_concurrently(
            lake.spark,
            (
                partial(lake.mart(name).replace, initial_series[name])
                for name in missing_marts
            ),
        )
    run_concurrently(
        lake.spark,
        (partial(merge_responses, landing, lake, dataset) for dataset in DATASETS),
    )
    updated_series = current_series(landing, lake, settings)
    tasks = (
        partial(_update_mart, lake, name, updated_series[name]) for name in MART_KEYS
    )
    return dict(zip(MART_KEYS, run_concurrently(lake.spark, tasks)))


def read_changes(lake: Lake, mart: str, after_version: int = 0) -> DataFrame:
    """Read a mart's changes from ``after_version`` (exclusive) through its current version.

    Each has a ``change`` (insert, update or delete), the ``before`` and ``after`` row images, and
    the ``version`` it produces. Apply them in version order.
    """
    versions = range(after_version + 1, lake.mart(mart).version() + 1)
    return _get_change_feed_table(lake, mart).read(
        f"version={version}" for version in versions
    )


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return ``change``, ``before`` and ``after`` per changed key, using null-safe equality."""
    sides = {"before": before_df, "after": after_df}
    combined_df = union_all(
        sides[side].select(*key_columns, F.struct("*").alias(side)) for side in sides
    )
    paired_df = combined_df.groupBy(*key_columns).agg(
        *(F.max(side).alias(side) for side in sides)
    )
    change_type = F.when(F.isnull("before"), "insert").when(F.isnull("after"), "delete")
    changed_df = paired_df.filter(~F.col("before").eqNullSafe(F.col("after")))
    return changed_df.select(change_type.otherwise("update").alias("change"), *sides)


def change_summary(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Union the changes of all marts, each with its key and its count before and after."""

    def summarize_mart(mart: str) -> DataFrame:
        def get_latest_value(column: str) -> Column:
            return F.coalesce("after", "before")[column]

        airport_column, name_column, count_column = _SUMMARY_COLUMNS[mart]
        return changes[mart].select(
            F.lit(mart).alias("mart"),
            get_latest_value(airport_column).alias("airport"),
            get_latest_value(name_column).alias("airport_name"),
            *(
                get_latest_value(column).alias(column)
                for column in _DETAIL_COLUMNS
                if column in MARTS[mart].names
            ),
            "change",
            *(
                F.col(side)[count_column].alias(f"count_{side}")
                for side in ("before", "after")
            ),
        )

    return union_all(map(summarize_mart, MART_KEYS)).select(
        "mart",
        "airport",
        "airport_name",
        *_DETAIL_COLUMNS,
        "change",
        "count_before",
        "count_after",
    )


def _get_change_feed_table(lake: Lake, mart: str) -> Table:
    row_schema = MARTS[mart].toNullable()
    change_schema = (
        build_schema(change="string").add("before", row_schema).add("after", row_schema)
    )
    return lake.table(
        f"changes/{mart}", build_schema(change_schema, version="bigint"), ["version"]
    )


def _update_mart(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    mart = lake.mart(name)
    change_feed = _get_change_feed_table(lake, name)
    base_version = mart.version()
    staged_load = mart.write(rows)
    changes_df = diff_rows(mart.read(), mart.preview(staged_load), MART_KEYS[name])
    staged_changes = change_feed.write(
        changes_df.withColumn("version", F.lit(base_version + 1).cast("long"))
    )
    if staged_changes:
        change_feed.publish(staged_changes, onto=change_feed.version())
        mart.publish(staged_load, onto=base_version)
    return change_feed.preview(staged_changes)
