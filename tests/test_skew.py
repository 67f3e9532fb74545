"""Tests for data skew: a hot key holding half of all rows must be spread across tasks."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger import Lake
from skyledger.operators import dedupe, joins, ordering, spatial, temporal
from skyledger.storage.history import STATES
from tests.worlds import AS_OF, collect_sorted_rows

ROW_COUNT = 40_000
MAX_PARTITION_SHARE = 0.2


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed events in a session with broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_CONF_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(ROW_COUNT).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "id AS at"
    )


def lookup(events):
    return joins.join_lookup(events, events.select("key").distinct(), ["key"])


def lookup_of_equal_rows(events):
    return lookup(events.repartition(40).select("key"))


def nearby(events):
    points_df = events.selectExpr("at", "key / 20d AS latitude", "100d AS longitude")
    return spatial.radius_join(points_df, points_df.drop("at").distinct(), radius_km=1)


def window_sums(events):
    return temporal.with_window_sum(events, ["key"], "at", "at", 5, 5, "sum")


def as_of(events):
    intervals_df = events.selectExpr("*", "at + 3 AS until", "at % 7 AS label")
    return temporal.join_previous_interval(
        intervals_df, ["key"], "at", "until", "label", width=200
    )


def intervals(events):
    intervals_df = events.selectExpr("key", "at AS since", "at AS until")
    return temporal.interval_join(
        intervals_df, events, ["key"], "since", "until", "at", width=100
    )


def ranks(events):
    return ordering.with_rank(events, ["key", "at"])


@pytest.mark.parametrize(
    "operator",
    [lookup, lookup_of_equal_rows, nearby, window_sums, as_of, intervals, ranks],
)
def test_hot_key_is_spread_across_partitions(skewed, operator):
    partition_ids = (
        operator(skewed).withColumn("task", F.spark_partition_id()).toPandas().task
    )
    assert len(partition_ids) == ROW_COUNT
    assert partition_ids.value_counts(normalize=True).max() < MAX_PARTITION_SHARE


def test_large_snapshot_is_written_by_multiple_tasks(skewed, tmp_path):
    history = Lake(skewed.sparkSession, str(tmp_path)).history(STATES)
    history.merge(
        skewed.selectExpr(
            "at AS icao24", f"{AS_OF} - key AS snapshot_ts", "1 AS collected_at"
        )
    )
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(file_row_counts) == ROW_COUNT
    assert max(file_row_counts) / ROW_COUNT < MAX_PARTITION_SHARE


def test_hot_key_is_deduplicated_before_sorting(skewed):
    partially_deduped_df = dedupe.deduplicate_hot_keys(skewed, ["key"], ["at"])
    assert collect_sorted_rows(partially_deduped_df.where("key = 0")) == [
        (0, ROW_COUNT - 2)
    ]
    deduped_df = dedupe.sorted_greatest_per_key(partially_deduped_df, ["key"], ["at"])
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        dedupe.greatest_per_key(skewed, ["key"], ["at"])
    )
