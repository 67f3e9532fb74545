"""Query metrics grouped by dimensions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import GRAINS, to_epoch_day, local_date, period_start
from skyledger.metrics.definitions import (
    AIRPORT,
    AIRPORT_DIMENSIONS,
    FACTS,
    LOOK_BACK_DAYS,
    METRICS,
    TIME,
    Fact,
)
from skyledger.models.warehouse import Warehouse
from skyledger.operators.joins import explode_range, join_lookup, union_all
from skyledger.operators.ordering import with_rank
from skyledger.settings import DAY
from skyledger.storage.scratch import materialize_to_parquet

# At this many rows, a distinct-count task needs a few hundred megabytes of memory.
_CUBE_ROWS_PER_TASK = 1_000_000


class BadRequest(ValueError):
    """The requested metrics, dimensions or sort order are unknown or incompatible."""


@dataclass(frozen=True)
class _PeriodRange:
    """The ``grain`` periods that overlap ``since`` through ``until``; None means unbounded."""

    since: date | None
    until: date | None
    grain: str

    def holds(self, look_back: int = 0) -> Column:
        """Check that ``metric_time`` is in range, or at most ``look_back`` days before it."""
        day, in_range = F.col(TIME), F.lit(True)
        if self.since:
            in_range &= day >= F.date_sub(
                period_start(F.lit(self.since), self.grain), look_back
            )
        if self.until:
            in_range &= period_start(day, self.grain) <= self.until
        return in_range

    def earliest_needed(self) -> int:
        """Return a lower bound in epoch seconds on the required rows, valid in any time zone."""
        max_days = {"day": 1, "week": 7, "month": 31, "quarter": 92, "year": 366}[
            self.grain
        ]
        return (to_epoch_day(self.since) - max_days - LOOK_BACK_DAYS) * DAY


def query_metrics(
    warehouse: Warehouse,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    grain: str = "day",
    order: Sequence[str] = (),
    since: date | None = None,
    until: date | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Return one column per metric and one row per combination of the ``by`` dimensions.

    Each fact is aggregated separately, so a metric is independent of the others in the query and
    is null in slices where its fact has no rows. ``metric_time``, like a fact's own time dimension,
    is the local date truncated to ``grain``. ``order`` lists result columns, prefixed with ``-``
    for descending; it sorts the rows, nulls last, and adds ``rank_no``.

    ``since`` and ``until`` are inclusive local dates. A query grouped by time returns the periods
    that overlap this range with the same values as an unbounded query, so lookback windows can
    extend beyond it. ``where`` filters on any dimensions, whether or not they are in ``by``.

    Raises:
        BadRequest: if a metric or sort column is unknown, or one of the metrics doesn't support
            a requested dimension.
    """
    _validate_request(metrics, by, grain)
    sort_keys = [_sort_key(sort_spec, [*by, *metrics]) for sort_spec in (*order, *by)]
    keys = list(dict.fromkeys(map(_normalize_dimension_name, by)))
    periods = _PeriodRange(since, until, grain if TIME in keys else "day")
    if since:
        warehouse = warehouse.from_time(periods.earliest_needed())
    dfs = []
    for fact_name, fact in FACTS.items():
        fact_metrics = [name for name in metrics if METRICS[name].fact == fact_name]
        if fact_metrics:
            dfs += _aggregate(
                _with_dimensions(warehouse, fact, keys, where),
                fact_metrics,
                keys,
                periods,
            )
    result = union_all(dfs)
    if len(dfs) > 1:
        # Regrouping the union acts as a null-safe full outer join on the dimensions.
        result = result.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in metrics)
        )
    result = result.select(
        *(F.col(_normalize_dimension_name(name)).alias(name) for name in by), *metrics
    )
    return with_rank(result, sort_keys).orderBy("rank_no") if order else result


def metric_cube(
    warehouse: Warehouse,
    metrics: Sequence[str],
    by: Mapping[str, str],
    grain: str = "day",
) -> DataFrame:
    """Compute one fact's metrics for every grouping set, since distinct counts are non-additive.

    ``by`` maps each dimension to a letter. ``grouped_by`` holds the letters of a row's grouping
    set, or ``all`` for the grand total, which distinguishes rollup nulls from real ones. A fact
    with a distinct count is eagerly pre-aggregated and materialized.
    """
    _validate_request(metrics, list(by), grain)
    facts = {METRICS[name].fact for name in metrics}
    if len(facts) > 1 or any(METRICS[name].across_days for name in metrics):
        raise BadRequest("a cube takes metrics of one fact that don't compare days")
    fact = FACTS[facts.pop()]
    df = _truncate_to_grain(_with_dimensions(warehouse, fact, list(by)), grain)
    df = df.withColumn(fact.time_dimension, F.col(TIME))
    num_grouping_sets = 2 ** len(by)
    if fact.distinct:
        df = _preaggregate_by_distinct_value(
            df, list(by), fact.distinct, num_grouping_sets
        )
    # Unlike ``DataFrame.cube``, explode preserves partitioning, so replicated rows aren't shuffled.
    exploded = df.withColumn("_subset", explode_range(0, num_grouping_sets - 1))
    is_grouped = {
        name: F.getbit("_subset", F.lit(bit)) == 1 for bit, name in enumerate(by)
    }
    dimensions = (F.when(is_grouped[name], F.col(name)).alias(name) for name in by)
    cube = exploded.groupBy("_subset", *dimensions).agg(*map(_metric_column, metrics))
    letters = F.concat_ws(
        "", *(F.when(is_grouped[name], letter) for name, letter in by.items())
    )
    grouped_by = F.when(letters == "", "all").otherwise(letters).alias("grouped_by")
    return cube.select(grouped_by, *by, *metrics)


def _preaggregate_by_distinct_value(
    rows: DataFrame, by: Sequence[str], distinct: str, fanout: int
) -> DataFrame:
    """Sum ``flights`` per dimensions and ``distinct`` value, sizing partitions for the fan-out.

    Each value has at most one row per combination of dimensions, all in the same partition, so a
    task can count its values locally. The partition count is derived from the row count because
    adaptive query execution would use the compressed size before the rows are exploded.
    """
    aggregated = materialize_to_parquet(
        rows.groupBy(*by, distinct).agg(F.sum("flights").alias("flights"))
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(aggregated.count() * fanout / _CUBE_ROWS_PER_TASK)
    return aggregated.repartition(max(num_partitions, parallelism), distinct)


def _normalize_dimension_name(dimension: str) -> str:
    return (
        TIME
        if any(dimension == fact.time_dimension for fact in FACTS.values())
        else dimension
    )


def _validate_request(metrics: Sequence[str], by: Sequence[str], grain: str) -> None:
    if grain not in GRAINS:
        raise BadRequest(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    if not metrics or len({*metrics, *by}) < len(metrics) + len(by):
        raise BadRequest("name at least one metric, and no metric or dimension twice")
    for name in metrics:
        if name not in METRICS:
            raise BadRequest(
                f"unknown metric {name!r}; choose from {', '.join(METRICS)}"
            )
        supported = FACTS[METRICS[name].fact].offers()
        for dimension in by:
            if dimension not in supported:
                raise BadRequest(
                    f"{name} has no dimension {dimension!r}; choose from {', '.join(supported)}"
                )
        if METRICS[name].across_days and TIME not in map(_normalize_dimension_name, by):
            raise BadRequest(f"{name} compares days, so it must be sliced by {TIME}")


def _sort_key(sort_spec: str, columns: Sequence[str]) -> Column:
    name = sort_spec.removeprefix("-")
    if name not in columns:
        raise BadRequest(f"can't order by {name!r}, which is not in the result")
    return (
        F.desc_nulls_last(name) if sort_spec.startswith("-") else F.asc_nulls_last(name)
    )


def _with_dimensions(
    warehouse: Warehouse,
    fact: Fact,
    by: Sequence[str],
    where: Column | str | None = None,
) -> DataFrame:
    """Load a fact and add dimension columns; ``metric_time`` is the untruncated local date."""
    df = warehouse.model(fact.model)
    dtypes, day = dict(df.dtypes), F.col(fact.time)
    if dtypes[fact.time] != "date":
        day = local_date(day, warehouse.settings.zone)
    dimension_cols = {name: F.col(column) for name, column in fact.dimensions.items()}
    flights = F.col("flights") if "flights" in dtypes else F.lit(1)
    dimension_cols |= dict.fromkeys([TIME, fact.time_dimension], day)
    df = df.withColumns(
        {AIRPORT: F.col(fact.airport), "flights": flights, **dimension_cols}
    )
    airport_dims = [
        name for name in AIRPORT_DIMENSIONS if name in by or where is not None
    ]
    if airport_dims:
        attributes = (
            F.col(AIRPORT_DIMENSIONS[name]).alias(name) for name in airport_dims
        )
        airports = warehouse.home_airports.select(
            F.col("ident").alias(AIRPORT), *attributes
        )
        df = join_lookup(df, airports, [AIRPORT], "left")
    if where is None:
        return df
    try:
        df.select(fact.offers()).alias("dimensions").filter(where)
    except AnalysisException as exc:
        supported = ", ".join(fact.offers())
        raise BadRequest(f"the filter must be a condition on {supported}") from exc
    return df.filter(where)


def _truncate_to_grain(rows: DataFrame, grain: str) -> DataFrame:
    return rows.withColumn(TIME, period_start(F.col(TIME), grain))


def _metric_column(name: str) -> Column:
    return METRICS[name].aggregate().alias(name)


def _aggregate(
    rows: DataFrame, metrics: Sequence[str], by: Sequence[str], days: _PeriodRange
) -> list[DataFrame]:
    """Return one DataFrame for the fact's simple metrics, plus one per ``across_days`` metric."""
    simple_metrics = [name for name in metrics if not METRICS[name].across_days]
    in_range = _truncate_to_grain(rows.filter(days.holds()), days.grain)
    dfs = (
        [in_range.groupBy(*by).agg(*map(_metric_column, simple_metrics))]
        if simple_metrics
        else []
    )
    for name in metrics:
        if across_days := METRICS[name].across_days:
            with_look_back = rows.filter(
                F.col(TIME).isNotNull() & days.holds(LOOK_BACK_DAYS)
            )
            daily = with_look_back.groupBy(*by).agg(
                METRICS[name].aggregate().alias("value")
            )
            metric_df = across_days(daily, by, days.grain).filter(days.holds())
            dfs.append(metric_df.withColumnRenamed("value", name))
    return dfs
