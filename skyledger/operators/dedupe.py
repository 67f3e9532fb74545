"""Deduplicate DataFrames to one row per key.

These operators use aggregations rather than ranking windows: partial aggregation reduces each
key to one row per task before the shuffle, so a key with millions of duplicates causes no skew.
Null key values compare equal. Aggregates over strings sort their input, which is fastest when
the highest-cardinality key column comes first.

If the result must be sorted by key anyway, ``sorted_greatest_per_key`` reuses that sort to
deduplicate, and ``deduplicate_hot_keys`` before the shuffle gives the same protection from skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if its sampled count reaches the threshold, which takes thousands of duplicates.
_SKEW_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 5


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key.

    The version must be non-null, and tied rows must be exact duplicates. Each column is
    aggregated separately so that unused columns can be pruned from the scan.
    """
    columns = df.columns
    agg_exprs = [
        F.expr(f"max_by({name}, {version_col}) AS {name}")
        for name in columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).selectExpr(*columns)


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, then the other columns, nulls lowest."""
    return _extreme_per_key(df, key_cols, order_by, "max")


def least_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, then the other columns, nulls lowest."""
    return _extreme_per_key(df, key_cols, order_by, "min")


def sorted_greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``greatest_per_key``, sorted by key within each partition.

    Input already partitioned by a subset of the key columns needs one sort and no shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc_nulls_last, sort_cols))
    )
    deduplicated = df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    return deduplicated.sortWithinPartitions(*key_cols)


def deduplicate_hot_keys(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep only the maximum row for each hot key, leaving all other keys unchanged.

    Hot keys are detected eagerly from a sample. Every key's maximum row is preserved regardless
    of which keys are sampled. The hot key list is capped at the shuffle partition count, since
    at most that many keys can each fill a partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*key_cols)
    sample_counts = (
        df.sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"))
        .limit(num_partitions)
    )
    if not (hot_hashes := [row.digest for row in hot_keys.collect()]):
        return df
    is_hot = key_hash.isin(hot_hashes)
    return greatest_per_key(df.filter(is_hot), key_cols, order_by).unionByName(
        df.filter(~is_hot)
    )


def _extreme_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in (*key_cols, *order_by)),
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        F.expr(f"{agg_func}(struct({', '.join(sort_cols)})) AS _row")
    )
    return deduplicated.selectExpr(
        *(name if name in key_cols else f"_row.{name}" for name in columns)
    )
