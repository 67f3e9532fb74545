"""Temporal joins and windows over integer timestamps.

Each operator adds a time bucket to its key. This spreads a hot key over as many tasks
as it has buckets, and compares each row only with rows that are close in time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null
from skyledger.functions.time import floor_div
from skyledger.operators.joins import explode_range, union_all
from skyledger.storage.scratch import materialize_to_parquet

# Each tier of an interval join has buckets this many times wider than the tier below.
_TIER_RATIO = 64


def _clamp_time(time_col: str) -> Column:
    """Halve extreme timestamps, such as a minimum int64 sentinel, so offsets don't overflow."""
    return F.expr(
        f"if({time_col} BETWEEN -{2**62} AND {2**62}, {time_col}, {time_col} DIV 2)"
    )


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    start: str,
    end: str,
    at: str,
    width: int,
) -> DataFrame:
    """Join intervals to points with the same key whose ``at`` is in ``[start, end]``.

    Each interval is replicated to every bucket it overlaps; ``width`` should be near the typical
    interval length. Intervals that would span more than 64 buckets move to a coarser tier, so even
    a centuries-long interval produces few rows. Points are replicated only to the tiers in use.
    """
    bucket_span = (F.col(end).cast("double") - F.col(start)) / width
    tiered = intervals.filter(F.col(start) <= F.col(end))
    for name in on:
        # The join would infer this filter; adding it here lets the subquery reuse upstream shuffles.
        tiered = tiered.filter(F.col(name).isNotNull())
    tiered = tiered.withColumn(
        "_tier", F.floor(F.log(float(_TIER_RATIO), bucket_span + 1))
    )
    tiers_in_use = tiered.select(F.collect_set("_tier")).scalar()

    def get_bucket(time_col: str) -> Column:
        return F.floor(F.col(time_col) / (F.pow(F.lit(_TIER_RATIO), "_tier") * width))

    bucketed = tiered.withColumn(
        "_bucket", explode_range(get_bucket(start), get_bucket(end))
    )
    probes = points.withColumn("_tiers", tiers_in_use).withColumn(
        "_tier", F.explode("_tiers")
    )
    probes = probes.withColumn("_bucket", get_bucket(at)).drop("_tiers")
    # Force a sort-merge join: both sides grow with the data, and size estimates ignore the explode.
    joined = bucketed.join(probes.hint("merge"), ["_bucket", "_tier", *on])
    return joined.filter(F.col(at).between(F.col(start), F.col(end))).drop(
        "_tier", "_bucket"
    )


def join_previous_interval(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start: str,
    end: str,
    label_col: str,
    width: int,
    output_filter: Column | bool = True,
) -> DataFrame:
    """As-of self-join each interval to the one with the same key that last ended before it.

    Returns the intervals matching ``output_filter``, without ``end`` and with ``previous_end`` and
    ``previous_label``, which are null only if none ended earlier. The smallest label breaks ties.

    Starts and ends become events on one timeline, which avoids a pairwise join. Ends are
    deduplicated by key and time, the timeline is sorted in buckets of ``width``, and the latest
    end from all preceding buckets is carried forward into each bucket, with unbounded lookback.
    """
    intervals = materialize_to_parquet(intervals)
    ends = intervals.groupBy(*key_cols, end).agg(
        F.min(label_col).alias("previous_label")
    )
    end_struct = F.struct(F.col(end).alias("previous_end"), "previous_label").alias(
        "_previous"
    )
    interval_struct = F.struct(*intervals.drop(end).columns).alias("_spell")
    events = union_all(
        [
            intervals.filter(F.lit(output_filter)).select(
                *key_cols, F.col(start).alias("_time"), interval_struct
            ),
            ends.select(*key_cols, F.col(end).alias("_time"), end_struct),
        ]
    ).withColumn("_bucket", floor_div(F.col("_time"), width))
    preceding_buckets = (
        Window.partitionBy(*key_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward = F.max(F.max("_previous")).over(preceding_buckets).alias("_previous")
    bucket_window = (
        Window.partitionBy(*key_cols, "_bucket")
        .orderBy(F.asc_nulls_first("_time"), F.col("_spell").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([events, events.groupBy(*key_cols, "_bucket").agg(carry_forward)])
        .withColumn(
            "_previous", F.last("_previous", ignorenulls=True).over(bucket_window)
        )
        .filter(F.col("_spell").isNotNull())
        .select("_spell.*", "_previous.*")
    )


def with_window_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    at: str,
    value_col: str,
    before: int,
    after: int,
    output_col: str,
) -> DataFrame:
    """Add a per-key rolling sum of ``value_col`` from ``at - before`` to ``at + after``.

    Aggregate to one row per key and time first; a window partition is then bounded by the bucket
    width. Rows near a boundary are replicated to the adjacent bucket. The sum is the difference
    of two running totals, because a sliding frame would be recomputed for every row.
    """
    width = 24 * (before + after + 1)
    time = F.col("_time")
    target_buckets = explode_range(
        floor_div(time - after, width), floor_div(time + before, width)
    )
    bucket_window = Window.partitionBy(*key_cols, "_bucket").orderBy(time)

    def sum_up_to(offset: int) -> Column:
        return zero_if_null(
            F.sum(value_col).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    return (
        df.withColumn("_time", _clamp_time(at))
        .withColumn("_bucket", target_buckets)
        .withColumn(output_col, sum_up_to(after) - sum_up_to(-before - 1))
        .filter(F.col("_bucket") == floor_div(time, width))
        .drop("_time", "_bucket")
    )
