"""Tests for job outputs in the lake, including after invalid input and interrupted runs."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger import Landing, Warehouse
from skyledger.models.warehouse import MART_MODELS
from skyledger.plans import (
    briefing,
    build,
    changes,
    collect,
    export,
    loads,
    quarantine,
    series,
)
from skyledger.plans.refresh import load_raw_tables, refresh
from skyledger.queries.defaults import DEFAULT_SETTINGS
from skyledger.reports.headlines import headline_kpis
from skyledger.sources.states import NoStateSource
from skyledger.storage.history import ARRIVALS, STATES, History
from skyledger.storage.table import Table
from tests import worlds
from tests.interruptions import Interrupted, interrupt_after
from tests.worlds import (
    AS_OF,
    airport,
    make_response,
    flight,
    to_dataframe,
    collect_sorted_rows,
    state,
    make_state_vector,
)


def get_non_passing_statuses(spark, lake, **overrides) -> dict[str, str]:
    """Run a gated build on the clean dataset with table overrides and return non-passing statuses by model."""
    models = worlds.make_warehouse(
        spark, **{**worlds.make_clean_dataset(), **overrides}
    )
    return {
        outcome.model: outcome.status
        for outcome in build.gated_build(models, lake)
        if outcome.status != "passed"
    }


def test_refresh_is_restartable_after_interruption_in_any_step(
    spark, lake, tidy_folder, monkeypatch
):
    landing = Landing(spark, tidy_folder)
    for publish_count in (2, 8, 17):
        with monkeypatch.context() as patch, pytest.raises(Interrupted):
            interrupt_after(patch, publish_count)
            refresh(landing, lake, DEFAULT_SETTINGS)
    assert dict(
        collect_sorted_rows(
            refresh(landing, lake, DEFAULT_SETTINGS), "extract_name", "row_count"
        )
    ) == {
        "airports_my": 2,
        "distances": 1,
        "congestion": 2,
        "congestion_history": 4,
        "arrivals": 1,
        "arrivals_daily": 2,
        "arrival_origins": 2,
        "meta": 1,
    }
    assert collect_sorted_rows(lake.check_results().read(), "failures") == [(0,)] * 38
    assert lake.date_spine().read().count() == 4018
    assert collect_sorted_rows(spark.table("stage_live_states"), "icao24") == [
        ("a3",),
        ("a4",),
    ]


def test_initial_load_succeeds_without_arrivals_or_history(
    spark, lake, tidy_folder, tmp_path
):
    missing_tables = (
        "arrival_responses",
        "live_arrivals",
        "arrival_history",
        "state_history",
    )
    load_raw_tables(
        Landing(
            spark, tidy_folder, dict.fromkeys(missing_tables, str(tmp_path / "no"))
        ),
        lake,
    )
    counts = {name: df.count() for name, df in lake.raw_tables().items()}
    assert counts == {
        "airport_catalog": 3,
        "live_states": 2,
        **dict.fromkeys(missing_tables[1:], 0),
    }


def test_extract_round_trip_preserves_schema_rows_and_order(spark, lake, messy_folder):
    models = Warehouse(Landing(spark, messy_folder), DEFAULT_SETTINGS, share_tally=True)
    export.export_extracts(models, lake)
    for name, actual_df in export.read_extracts(lake).items():
        expected_df = export.build_extract(models, name)
        assert actual_df.dtypes == expected_df.dtypes
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    files = sorted(Path(lake.extract("arrival_origins").path).glob("*.csv"))
    csv_rows = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    counts = [int(row["flights"]) for row in csv_rows]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 1


def test_successful_gated_build_exports_report_inputs(spark, lake):
    assert get_non_passing_statuses(spark, lake) == {}
    extracts = export.read_extracts(lake)
    kpis_df = headline_kpis(
        extracts["airports_my"], extracts["arrivals"], extracts["congestion"]
    )
    assert collect_sorted_rows(kpis_df) == [(2, 2, 1, 1, "AAA · 1 aircraft")]
    assert collect_sorted_rows(extracts["meta"]) == [
        ("2026-03-04 00:00:00", True, "primary")
    ]


def test_failed_check_skips_only_downstream_models(spark, lake):
    statuses = get_non_passing_statuses(
        spark, lake, state_history=[state(source="sample")]
    )
    assert statuses == {
        "stage_state_history": "failed",
        "congestion_history": "skipped",
    }
    assert lake.mart("arrivals_daily").exists()
    assert not lake.mart("congestion_history").exists()
    assert not lake.extract("meta").exists()


def test_failed_mart_is_written_but_rejected_mart_is_unchanged(spark, lake):
    build.publish_marts(
        worlds.make_warehouse(spark, **worlds.make_clean_dataset()),
        lake,
        ["arrivals_daily"],
    )
    previous_rows = collect_sorted_rows(lake.mart("arrivals_daily").read())
    statuses = get_non_passing_statuses(
        spark, lake, live_arrivals=[flight(to="bad"), flight(landed=None)]
    )
    assert statuses == {"arrivals_7d": "failed", "arrivals_daily": "rejected"}
    assert collect_sorted_rows(
        lake.mart("arrivals_7d").read(), "arrival_airport_icao"
    ) == [("bad",)]
    assert collect_sorted_rows(lake.mart("arrivals_daily").read()) == previous_rows


def test_invalid_catalog_skips_all_marts(spark, lake):
    statuses = get_non_passing_statuses(
        spark, lake, airport_catalog=[airport("QAAA", latitude="?")]
    )
    assert statuses == {
        "stage_airports": "failed",
        **dict.fromkeys(MART_MODELS, "skipped"),
    }


def test_live_snapshot_uses_latest_run_by_fetch_time(spark, lake):
    responses = [
        make_response(
            {"states": [make_state_vector("late")]}, run_id=1, fetched_at=AS_OF
        ),
        make_response(
            {"states": [make_state_vector("early")]}, run_id=2, fetched_at=AS_OF - 1
        ),
    ]
    empty_sample_df = to_dataframe(spark, "sample_states", [])
    loads.load_live_states(
        lake, to_dataframe(spark, "state_responses", responses), empty_sample_df
    )
    with pytest.raises(NoStateSource):
        loads.load_live_states(
            lake,
            to_dataframe(spark, "state_responses", [make_response(None)]),
            empty_sample_df,
        )
    assert collect_sorted_rows(lake.raw("live_states").read(), "icao24") == [("late",)]


@pytest.mark.parametrize(
    "load", [loads.load_live_arrivals, loads.refresh_live_arrivals]
)
def test_invalid_arrival_runs_preserve_last_successful_load(spark, lake, load):
    def load_and_read(*responses: dict) -> list[tuple]:
        initial_df = to_dataframe(spark, "live_arrivals", [flight("initial")])
        load(
            lake, to_dataframe(spark, "arrival_responses", list(responses)), initial_df
        )
        return collect_sorted_rows(lake.raw("live_arrivals").read(), "icao24")

    # The truncated response body is synthetic test data.
    invalid_responses = [
        make_response([], 3),
        make_response([{"icao24": "tainted"}], 4),
        make_response("[{", 4),
    ]
    invalid_responses += [
        make_response(["{rate limited}"], run_id, fetched_at=AS_OF)
        for run_id in range(5, 20)
    ]
    assert load_and_read(*invalid_responses) == [("initial",)]
    valid_responses = [
        make_response([{"icao24": "older"}], 1),
        make_response([{"icao24": "good"}], 2),
    ]
    assert load_and_read(*valid_responses, *invalid_responses) == [("good",)]
    assert load_and_read(*invalid_responses) == [("good",)]


def test_failed_dataset_does_not_block_other_dataset(
    spark, lake, tidy_folder, tmp_path
):
    landing = Landing(spark, tidy_folder, {"state_responses": str(tmp_path / "gone")})
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        collect.collect_snapshots(landing, lake)
    assert collect_sorted_rows(lake.history(ARRIVALS).read(), "icao24") == [
        ("a1",),
        ("a3",),
    ]


def test_snapshot_collection_is_restartable_and_idempotent(
    spark, lake, tidy_folder, monkeypatch
):
    landing = Landing(spark, tidy_folder)
    collect.migrate_history(landing, lake)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        interrupt_after(patch, 0)
        collect.collect_snapshots(landing, lake)
    assert lake.history(STATES).read().count() == 2
    for expected_growth in (3, 0):
        assert (
            collect.collect_snapshots(landing, lake).agg(F.sum("growth")).first()[0]
            == expected_growth
        )
    totals_df = collect.series_totals(
        collect.rebuild_series(landing, lake, DEFAULT_SETTINGS)
    )
    assert collect_sorted_rows(totals_df) == [
        ("QAAA", 3, 4, 2, 3),
        ("QBBB", 3, 0, 0, 0),
    ]


def test_collection_ingests_landed_data_incrementally(spark, lake, tmp_path):
    landing = Landing(spark, str(tmp_path / "in box [1]"))

    def write_landing_file(table_name: str, file_stem: str, *rows: dict) -> Path:
        path = (
            tmp_path / "in box [1]" / f"{table_name}.parquet" / f"{file_stem}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(worlds.to_arrow_table(table_name, list(rows)), path)
        return path

    def run_collection() -> tuple[int, list[tuple]]:
        report_df = collect.collect_dataset(landing, lake, ARRIVALS)
        stored_rows = collect_sorted_rows(
            lake.history(ARRIVALS).read(), "icao24", "collected_at"
        )
        return report_df.agg(F.sum("rows_incoming")).first()[0], stored_rows

    write_landing_file("arrival_history", "1", flight("flat", collected_at=1))
    write_landing_file(
        "arrival_responses",
        "1",
        make_response([{"icao24": "a"}], 1, fetched_at=20),
        make_response("[{", 2),
    )
    write_landing_file(
        "arrival_responses", "2", make_response([{"icao24": "b"}], 3, fetched_at=30)
    )
    expected = [("a", 20), ("b", 30), ("flat", 1)]
    assert run_collection() == (2, expected)
    folders = lake.history(ARRIVALS).table.folders()
    assert run_collection() == (0, expected)
    assert lake.history(ARRIVALS).table.folders() == folders

    # One late response inherits its run's timestamp; the other belongs to the run with a truncated body.
    late_responses = make_response(
        [{"icao24": "late"}], 1, fetched_at=25
    ), make_response([{"icao24": "tainted"}], 2)
    write_landing_file("arrival_responses", "0", *late_responses)
    write_landing_file(
        "arrival_history",
        "1",
        flight("flat", collected_at=1),
        flight("more", collected_at=2),
    )
    assert run_collection() == (2, [*expected, ("late", 20), ("more", 2)])


def test_load_ingests_history_landed_after_first_collection(spark, lake, tmp_path):
    tables = worlds.make_clean_dataset()
    landing = Landing(spark, worlds.write_landing_tables(tmp_path / "landing", tables))
    collect.merge_responses(landing, lake, STATES)
    worlds.write_landing_tables(
        tmp_path / "landing", tables | {"state_history": [state("later")]}
    )
    load_raw_tables(landing, lake)
    stored_ids = [
        icao24
        for (icao24,) in collect_sorted_rows(lake.raw("state_history").read(), "icao24")
    ]
    assert stored_ids == ["a1", "a2", "a3", "a4", "later"]


def test_applying_change_feed_reproduces_next_version(
    spark, lake, tmp_path, monkeypatch
):
    tables = worlds.make_clean_dataset()
    correction = {
        "icao24": "a1",
        "firstSeen": worlds.FEBRUARY - 3600,
        "lastSeen": AS_OF - 86400,
    }
    tables["arrival_responses"].append(make_response([correction]))
    landing = Landing(spark, worlds.write_landing_tables(tmp_path / "landing", tables))
    initial_marts = {
        name: collect_sorted_rows(Warehouse(landing, DEFAULT_SETTINGS).model(name))
        for name in changes.MART_KEYS
    }
    original_publish = Table.publish

    def interrupt_before_mart_update(table, *args, **kwargs):
        if "/marts/" in table.path and table.exists():
            raise Interrupted
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "publish", interrupt_before_mart_update)
        changes.update_marts_incrementally(landing, lake, DEFAULT_SETTINGS)
    assert all(changes.read_changes(lake, name).isEmpty() for name in initial_marts)
    changes.update_marts_incrementally(landing, lake, DEFAULT_SETTINGS)
    assert changes.change_summary(
        changes.update_marts_incrementally(landing, lake, DEFAULT_SETTINGS)
    ).isEmpty()
    change_types = set()
    for name, rows in initial_marts.items():
        change_feed = changes.read_changes(lake, name, after_version=1).collect()
        updated_rows = set(rows) - {row.before for row in change_feed} | {
            row.after for row in change_feed
        }
        assert (
            updated_rows - {None}
            == set(collect_sorted_rows(lake.mart(name).read()))
            != set(rows)
        )
        assert (
            len(change_feed) == len(set(change_feed)) and lake.mart(name).version() == 2
        )
        change_types |= {row.change for row in change_feed}
    assert change_types == {"insert", "update", "delete"}


def test_series_read_only_changed_periods_and_match_full_rebuild(
    spark, lake, monkeypatch
):
    tables = worlds.make_clean_dataset()
    original_latest = History.latest
    scanned_periods = []

    def spy_latest(history, periods=None):
        scanned_periods.extend(periods or [])
        return original_latest(history, periods)

    def verify_and_get_scanned_periods() -> list[str]:
        scanned_periods.clear()
        landing_dfs = {
            name: to_dataframe(spark, name, rows) for name, rows in tables.items()
        }
        for name, df in series.current_series(
            landing_dfs, lake, DEFAULT_SETTINGS
        ).items():
            assert collect_sorted_rows(df) == collect_sorted_rows(
                Warehouse(landing_dfs, DEFAULT_SETTINGS).model(name)
            )
        return sorted(scanned_periods)

    monkeypatch.setattr(History, "latest", spy_latest)
    for dataset in (STATES, ARRIVALS):
        lake.history(dataset).merge(
            to_dataframe(spark, dataset.table, tables[dataset.table])
        )
    assert verify_and_get_scanned_periods() == [
        "2026-02-16",
        "2026-02-22",
        "2026-03-02",
        "2026-03-03",
    ]
    lake.history(STATES).merge(to_dataframe(spark, STATES.table, [state("new")]))
    tables["state_history"].append(state("new"))
    tables["live_arrivals"].append(flight("new"))
    assert verify_and_get_scanned_periods() == ["2026-03-02", "2026-03-03"]
    tables["airport_catalog"].append(airport("QNEW"))
    tables["live_arrivals"].clear()
    assert verify_and_get_scanned_periods() == ["2026-02-22", "2026-03-03"]


def test_exported_files_contain_only_current_rows_at_stable_paths(spark, lake):
    def read_lines(relative_path: str) -> list[str]:
        files = sorted(Path(lake.root, "extracts", relative_path).glob("part-*"))
        return [line for file in files for line in file.read_text().splitlines()]

    stale_models = worlds.make_warehouse(spark, live_arrivals=[flight(to="GONE")])
    lake.extract("arrivals_daily").replace(stale_models.arrivals_daily)
    export.export_extracts(
        worlds.make_warehouse(spark, **worlds.make_clean_dataset()), lake
    )
    briefing.write_briefing(lake)
    expected_daily = [
        "QAAA,QAAA Field,AAA,2026-02-22,1",
        "QAAA,QAAA Field,AAA,2026-03-03,1",
    ]
    assert read_lines("arrivals_daily.csv")[1:] == expected_daily
    briefing_lines = read_lines("briefing.txt")
    assert briefing_lines[:3] == ["## run", *read_lines("meta.csv")]
    assert briefing_lines[-4:] == [
        "## arrivals_daily",
        *read_lines("arrivals_daily.csv"),
    ]
    assert "origins,international,1.0" in briefing_lines
    assert any(line.startswith("farthest,1,QAAA Field,") for line in briefing_lines)


def test_migration_raises_on_missing_keys(spark, lake, monkeypatch):
    original_merge = History.merge
    monkeypatch.setattr(
        History,
        "merge",
        lambda self, df: original_merge(self, df.filter("icao24 = 'a1'")),
    )
    source_df = to_dataframe(spark, STATES.table, [state("a1"), state("a2")])
    with pytest.raises(collect.MigrationError, match="1 keys"):
        collect.migrate_dataset(source_df, lake.history(STATES))


def test_every_position_is_either_clean_or_quarantined(spark, lake):
    history = [state(), state(None, snapshot_ts=5), state("a2", source="sample")]
    positions_df = worlds.make_warehouse(spark, state_history=history).positions
    quarantined_df = quarantine.quarantine_states(positions_df, lake, AS_OF)
    assert collect_sorted_rows(
        quarantined_df, "icao24", "latitude", "failed_checks"
    ) == [
        (None, 3.0, ["not_null", "is_recent_epoch"]),
        ("a2", 3.0, ["accepted_values"]),
    ]
    assert collect_sorted_rows(
        lake.table(quarantine.CLEAN_TABLE, STATES.schema).read(), "icao24"
    ) == [("a1",)]
