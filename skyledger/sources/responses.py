"""Shared helpers for the raw HTTP responses of all feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_successful_response() -> Column:
    """Return true for a status below 400, and false for errors and timeouts (null status)."""
    return F.col("status").isNotNull() & (F.col("status") < 400)


def collected_at() -> Column:
    """Return the aggregate expression for a run's collection time: its earliest ``fetched_at``."""
    return F.min("fetched_at").alias("collected_at")


def repartition_for_parsing(
    df: DataFrame, partition_key: str = "response_id"
) -> DataFrame:
    """Repartition a batch DataFrame with few partitions to parallelize parsing.

    JSON compresses so well that one Parquet row group, which only one task can read, may take
    minutes to parse. Shuffling a body costs far less than parsing it. Inputs with more than two
    partitions per core already balance across tasks and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > 2 * parallelism:
        return df
    return df.repartition(parallelism, partition_key)


def explode_items(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array into one row per non-null ``item``, with its 0-based ``item_no``.

    Uses an outer explode because an inner one would add a non-empty filter that parses the
    body again.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(array_column).alias("item_no", "item")
    )
    return exploded_df.filter(F.col("item").isNotNull())


def run_times(responses: DataFrame) -> DataFrame:
    """Return ``collected_at`` for each ``run_id`` without reading the response bodies."""
    return responses.groupBy("run_id").agg(collected_at())


def get_last_run_id(runs: DataFrame) -> int | None:
    """Return the latest ``run_id`` by ``collected_at`` and then id, or None if there are none."""
    return runs.select(F.max_by("run_id", F.struct("collected_at", "run_id"))).first()[
        0
    ]
