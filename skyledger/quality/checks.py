"""Column-level data quality checks. Nulls fail ``not_null`` and pass every other check."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import ICAO_CODE, sql_string
from skyledger.settings import DAY, EARLIEST_PLAUSIBLE_EPOCH


@dataclass(frozen=True)
class Check:
    """A check on one column. ``rule`` is SQL that a value must satisfy, or None for uniqueness."""

    column: str
    name: str
    rule: str | None

    @property
    def violation(self) -> str:
        """A SQL predicate matching the rows that violate the rule."""
        return f"NOT ({self.column} {self.rule})"


def not_null(column: str) -> Check:
    """Require the column to contain no nulls."""
    return Check(column, "not_null", "IS NOT NULL")


def unique(column: str) -> Check:
    """Require values to be unique. Each duplicated value counts as one failure."""
    return Check(column, "unique", None)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Require each value to be one of ``values``."""
    return Check(
        column, "accepted_values", f"IN ({', '.join(map(sql_string, values))})"
    )


def accepted_range(column: str, min_value: float, max_value: float) -> Check:
    """Require values to be between ``min_value`` and ``max_value``, inclusive."""
    return Check(column, "accepted_range", f"BETWEEN {min_value} AND {max_value}")


def is_icao_code(column: str) -> Check:
    """Require values to consist of four uppercase letters or digits."""
    return Check(column, "is_icao_code", f"RLIKE {sql_string(ICAO_CODE)}")


def is_recent_epoch(column: str, as_of: int, max_skew: int = DAY) -> Check:
    """Require epoch seconds to be between the year 2000 and ``as_of + max_skew``."""
    rule = f"BETWEEN {EARLIEST_PLAUSIBLE_EPOCH} AND {as_of + max_skew}"
    return Check(column, "is_recent_epoch", rule)


def get_failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail a check or, for ``unique``, duplicated values and their counts."""
    if check.rule:
        return df.filter(check.violation)
    value_counts_df = (
        df.filter(F.col(check.column).isNotNull()).groupBy(check.column).count()
    )
    return value_counts_df.filter(F.col("count") > 1)


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row with the ``row_count`` and a ``failures`` array of counts per check.

    The model is computed once for all checks. Uniqueness needs a grouping set per column. Every
    row appears once in each set, so the other counts are divided by the number of grouping sets.
    """
    unique_keys = list(
        dict.fromkeys(check.column for check in checks if not check.rule)
    )
    grouped = (
        df.groupingSets([[key] for key in unique_keys], *unique_keys)
        if unique_keys
        else df.groupBy()
    )

    def build_total_expr(count_column: str) -> str:
        return f"coalesce(sum({count_column}), 0) DIV {max(len(unique_keys), 1)}"

    count_exprs = ["count(*) AS _rows"]
    failure_exprs = []
    for i, check in enumerate(checks):
        if check.rule:
            count_exprs.append(f"count_if({check.violation}) AS _failed_{i}")
            failure_exprs.append(build_total_expr(f"_failed_{i}"))
        else:
            failure_exprs.append(f"count_if({check.column} IS NOT NULL AND _rows > 1)")
    return grouped.agg(*map(F.expr, count_exprs)).selectExpr(
        f"{build_total_expr('_rows')} AS row_count",
        f"array({', '.join(failure_exprs)}) AS failures",
    )


def run_checks(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures``, including passing checks."""
    if all(check.rule for check in checks):
        # Lets predicates on key columns be pushed down to the scan, before the model deduplicates.
        df = df.filter(" OR ".join(check.violation for check in checks))
    stack_args = ", ".join(
        f"{sql_string(check.column)}, {sql_string(check.name)}, failures[{i}]"
        for i, check in enumerate(checks)
    )
    return count_failures(df, checks).selectExpr(
        f"{sql_string(model)} AS model",
        f"stack({len(checks)}, {stack_args}) AS (column_name, check_name, failures)",
    )


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_checks``, the names of the row-level checks that each row fails."""
    check_names = F.array(
        *(F.when(F.expr(check.violation), check.name) for check in checks)
    )
    return df.withColumn("failed_checks", F.array_compact(check_names))
