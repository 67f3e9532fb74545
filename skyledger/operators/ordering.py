"""Global ranks and running aggregates that avoid moving a large table into a single partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null
from skyledger.operators.joins import is_small, join_lookup
from skyledger.storage.scratch import checkpoint, checkpoint_with_size

Order = Sequence[Column | str]

_SINGLE_RANGE_MAX_ROWS = 10_000


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the first ``k`` rows with a ``rank_no``. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def with_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``rank_no``, a global row number starting at 1."""
    ranked = running_sums(df, order_by, rank_no=F.lit(1))
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def running_max(
    df: DataFrame, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value``, including the current row and ignoring nulls."""
    return _scan(df, order_by, {output_col: value}, F.max, F.greatest)


def running_sums(df: DataFrame, order_by: Order, **values: Column) -> DataFrame:
    """Add a cumulative sum for each named value, including the current row."""
    return _scan(
        df, order_by, values, F.sum, lambda a, b: zero_if_null(a) + zero_if_null(b)
    )


def _scan(
    df: DataFrame,
    order_by: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates as a distributed prefix scan over range partitions.

    Each range's running aggregate is combined with the aggregate of all preceding ranges, which
    takes one carry-over row per range. A small table is processed as a single range. Otherwise
    the range bounds are sampled, so the partitioning is checkpointed to keep it identical for
    both aggregations.
    """
    sized = checkpoint_with_size(df)
    running_window = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    if is_small(sized) and sized.count <= _SINGLE_RANGE_MAX_ROWS:
        return sized.rows.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
    partitioned = sized.rows.repartitionByRange(*order_by)
    with_range_id = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggs = [
        aggregate(aggregate(v)).over(preceding_ranges).alias(name)
        for name, v in values.items()
    ]
    range_prefixes = with_range_id.groupBy("_range").agg(
        F.struct(*prefix_aggs).alias("_before")
    )
    local_aggs = {
        name: aggregate(v).over(running_window.partitionBy("_range"))
        for name, v in values.items()
    }
    joined = join_lookup(
        with_range_id.withColumns(local_aggs), range_prefixes, ["_range"], "left"
    )
    global_aggs = (
        combine(F.col("_before")[name], F.col(name)).alias(name) for name in values
    )
    return joined.select(*df.columns, *global_aggs)
