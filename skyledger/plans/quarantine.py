"""Split stored positions into clean and quarantine tables based on the data quality checks."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.quality.checks import with_failed_checks
from skyledger.quality.suite import declared_checks
from skyledger.settings import Settings
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import materialize_to_parquet

CLEAN_TABLE = "quality/clean_states"
QUARANTINE_TABLE = "quality/quarantined_states"

# Positions keep their raw column names, so map the column that staging renames back.
_RAW_COLUMN_NAMES = {"data_source": "source"}


def quarantine_states(positions_df: DataFrame, lake: Lake, as_of: int) -> DataFrame:
    """Write valid positions to the clean table and quarantine the rest with ``failed_checks``.

    Returns the quarantine table.
    """
    checks = [
        replace(check, column=_RAW_COLUMN_NAMES.get(check.column, check.column))
        for check in declared_checks(Settings(as_of))["stage_state_history"]
    ]
    checked_df = with_failed_checks(materialize_to_parquet(positions_df), checks)
    is_clean = F.array_size("failed_checks") == 0
    write_tasks = [
        partial(lake.save, QUARANTINE_TABLE, checked_df.filter(~is_clean)),
        partial(
            lake.save, CLEAN_TABLE, checked_df.filter(is_clean).drop("failed_checks")
        ),
    ]
    quarantined_df, _ = run_concurrently(lake.spark, write_tasks)
    return quarantined_df
