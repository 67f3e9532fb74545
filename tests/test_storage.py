"""Tests for table storage, history merges and the landing directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger import Lake, Landing
from skyledger.schemas import SchemaMismatch, conform_to_schema, build_schema
from skyledger.settings import DAY
from skyledger.storage.history import ARRIVALS, STATES
from skyledger.storage.scratch import get_checkpoint_dir
from skyledger.storage.table import CSV, ConcurrentWrite, Table
from tests.worlds import (
    AS_OF,
    FEBRUARY,
    flight,
    to_dataframe,
    collect_sorted_rows,
    state,
)

ID_SCHEMA = build_schema(id="bigint")


def test_replace_overwrites_existing_rows(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "odd [name]")).table("numbers", ID_SCHEMA)
    assert not table.exists() and table.read().dtypes == [("id", "bigint")]
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_failed_and_unpublished_writes_preserve_existing_rows(spark, lake):
    table = lake.table("numbers", ID_SCHEMA)
    table.replace(spark.range(1))
    table.write(spark.range(9))
    failing_expr = F.when(F.col("id") < 8, F.col("id")).otherwise(
        F.raise_error(F.lit("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(9).select(failing_expr.alias("id")))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.unused_folders() and table.folders()[""] not in table.unused_folders()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["id AS other"], "missing column id"),
        (["id", "1 AS more"], "extra column more"),
        (["int(id) AS id"], "id is int, not bigint"),
    ],
)
def test_schema_drift_is_rejected_without_casting(spark, lake, columns, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        lake.table("numbers", ID_SCHEMA).replace(spark.range(1).selectExpr(*columns))


def test_conform_to_schema_adds_typed_nulls(spark):
    df = spark.range(1)
    schema = build_schema(speed="double")
    assert conform_to_schema(df, schema).dtypes == [("speed", "double")]
    assert collect_sorted_rows(conform_to_schema(df, schema, keep_extra=True)) == [
        (None, 0)
    ]


@given(st.lists(st.none() | st.text(' ,"\\\n\r\t#N-é𝔸'), min_size=30))
@example(
    [
        "",
        None,
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "null",
        "a\r\nb",
        "\r",
        "#a",
        ' a," ',
    ]
)
def test_csv_round_trip_preserves_text(spark, tmp_path, texts):
    schema = build_schema(first="string", last="string")
    df = spark.createDataFrame(list(zip(texts, reversed(texts))), schema)
    table = Table(spark, str(tmp_path / "texts"), schema, file_format=CSV)
    assert collect_sorted_rows(table.replace(df)) == collect_sorted_rows(df)


def test_history_files_are_sorted_by_key_and_compressed(spark, lake):
    history = lake.history(ARRIVALS)
    history.merge(
        to_dataframe(
            spark, ARRIVALS.table, [flight(f"a{n * 7 % 50}") for n in range(50)]
        )
    )
    (folder,) = history.table.folders().values()
    assert "/collected_month=2026-03/" in folder
    files = sorted(Path(folder).glob("*.parquet"))
    keys = [
        key
        for file in files
        for key in pq.ParquetFile(file).read()["icao24"].to_pylist()
    ]
    assert keys == sorted(f"a{n}" for n in range(50))
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(("dataset", "record"), [(STATES, state), (ARRIVALS, flight)])
def test_merge_shuffles_and_sorts_once(spark, lake, monkeypatch, dataset, record):
    history, plans = lake.history(dataset), []
    original_write = history.table.write

    def capture_plan_and_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(history.table, "write", capture_plan_and_write)
    for collected_at in (AS_OF, AS_OF + 1):
        history.merge(
            to_dataframe(spark, dataset.table, [record(collected_at=collected_at)] * 2)
        )
    assert [(plan.count("Exchange "), plan.count("Sort [")) for plan in plans] == [
        (1, 1)
    ] * 2
    assert collect_sorted_rows(history.read(), "collected_at") == [(AS_OF + 1,)]


def test_merge_rewrites_only_affected_partitions(spark, lake):
    history = lake.history(STATES)
    initial_rows = [
        state(),
        state(collected_at=FEBRUARY),
        state(snapshot_ts=AS_OF - 2 * DAY),
    ]
    history.merge(to_dataframe(spark, STATES.table, initial_rows))
    before = history.table.folders()
    affected = history.merge(
        to_dataframe(spark, STATES.table, [state(latitude=9.0, collected_at=AS_OF)])
    )
    after = history.table.folders()
    assert affected == ["collected_month=2026-03/event_period=2026-03-03"]
    assert [
        partition for partition in before if before[partition] != after[partition]
    ] == affected
    assert history.table.unused_folders() == [before[affected[0]]]
    assert collect_sorted_rows(history.read(), "collected_month", "latitude") == [
        ("2026-02", 3.0),
        ("2026-03", 3.0),
        ("2026-03", 9.0),
    ]
    assert history.merge(to_dataframe(spark, STATES.table, [])) == []
    assert history.table.folders() == after


def test_latest_deduplicates_keys_across_months(spark, lake):
    history = lake.history(STATES)
    versions = [state(latitude=1.0, collected_at=FEBRUARY), state(latitude=2.0)]
    history.merge(
        to_dataframe(
            spark, STATES.table, [*versions, state(latitude=3.0, snapshot_ts=FEBRUARY)]
        )
    )
    assert collect_sorted_rows(history.latest(), "latitude") == [(2.0,), (3.0,)]


@pytest.mark.parametrize("clock", [AS_OF * 1000, 2**63 - 1])
def test_merge_preserves_rows_with_out_of_range_collection_time(spark, lake, clock):
    history = lake.history(STATES)
    for icao24 in ("a1", "a2"):
        history.merge(
            to_dataframe(spark, STATES.table, [state(icao24, collected_at=clock)])
        )
    assert collect_sorted_rows(history.read(), "icao24") == [("a1",), ("a2",)]


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    batches = [
        [flight(origin="AAAA", collected_at=AS_OF), flight(None, first_seen=None)],
        [
            flight(origin="ZZZZ", collected_at=AS_OF - 1),
            flight(None, first_seen=None, last_seen=1),
        ],
        [flight(origin="BBBB", collected_at=AS_OF)],
    ]
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        history = Lake(spark, str(tmp_path / str(len(order)))).history(ARRIVALS)
        for batch_index in order:
            history.merge(to_dataframe(spark, ARRIVALS.table, batches[batch_index]))
        actual = collect_sorted_rows(
            history.read(), "icao24", "est_departure_airport", "last_seen"
        )
        assert actual == [(None, None, AS_OF - DAY), ("a1", "BBBB", AS_OF - DAY)]


def test_conflicting_merge_fails_instead_of_losing_rows(spark, lake, monkeypatch):
    slow_writer = lake.history(STATES)
    fast_writer = lake.history(STATES)
    original_write = slow_writer.table.write

    def write_after_concurrent_merge(df):
        fast_writer.merge(to_dataframe(spark, STATES.table, [state("quick")]))
        return original_write(df)

    monkeypatch.setattr(slow_writer.table, "write", write_after_concurrent_merge)
    with pytest.raises(ConcurrentWrite):
        slow_writer.merge(to_dataframe(spark, STATES.table, [state("slow")]))
    assert collect_sorted_rows(fast_writer.read(), "icao24") == [("quick",)]


def test_only_missing_optional_tables_read_as_empty(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    assert landing["live_arrivals"].isEmpty()
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        landing["live_states"]
    # Write a deliberately corrupt file for the test.
    (tmp_path / "live_arrivals.parquet").write_text("this is not Parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        landing["live_arrivals"].collect()


def test_csv_catalog_columns_are_resolved_by_header(spark, tmp_path):
    lines = ["link,name,continent,id,ident", 'x," A, ""B"" \\",NA,7,']
    (tmp_path / "airport_catalog.csv").write_text("\n".join(lines))
    catalog = Landing(spark, str(tmp_path))["airport_catalog"]
    assert collect_sorted_rows(catalog, "id", "ident", "name", "continent", "type") == [
        ("7", "", ' A, "B" \\', "NA", "")
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
