"""Test the CLI end to end, from ingesting into an empty lake to running queries."""

import pytest

from skyledger.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str, exit_code: int = 0) -> str:
        assert main([*args, "--as-of", "2026-03-04"], spark) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_collect_load_build_and_query(run, lake, tidy_folder):
    assert "|aircraft_states|2026-03|1|2|3|2|" in run("collect", tidy_folder, lake.root)
    run("load", tidy_folder, lake.root)
    assert "|congestion_history|passed|0|6|" in run("build", lake.root)
    # Two flights remain: the one from February, and the fetched one that overwrote the live table.
    assert "|QAAAField|2|" in run(
        "metrics", lake.root, "total_arrivals", "--by", "airport__name"
    )
    assert "|1|" in run("sql", lake.root, "SELECT sum(arrivals_7d) FROM arrivals_7d")
    assert "/extracts/meta.csv" in run("export", lake.root)
    assert "/extracts/briefing.txt" in run("briefing", lake.root)
    filter_args = "--since", "2026-03-01", "--where", "airport__iata_code = 'AAA'"
    assert "|1|" in run("metrics", lake.root, "total_arrivals", *filter_args)
    assert "|airport_distances|failed|" in run(
        "build", lake.root, "--max-domestic-km=9", exit_code=1
    )


def test_failed_build_exits_with_code_one_and_failing_rows_can_be_listed(
    run, lake, messy_folder
):
    run("load", messy_folder, lake.root)
    assert "|stage_airports|failed|" in run("build", lake.root, exit_code=1)
    assert "|QEEE|" in run("failures", lake.root, "stage_airports")


def test_build_fails_when_source_tables_are_not_loaded(run, lake, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("build", lake.root)
    assert "airport_catalog has not been loaded" in capsys.readouterr().err


def test_stream_stops_after_processing_available_data(run, lake, tidy_folder):
    assert "|QAAA|QBBB|MY|false|1|" in run(
        "stream", tidy_folder, lake.root, "route_totals"
    )


def test_query_applies_settings_overrides(run, tidy_folder):
    assert "|XCCC|" in run("query", tidy_folder, "airport_directory", "--country", "XC")
    assert "|a2|" in run("query", tidy_folder, "positions_in_box")
    assert "|a2|" not in run(
        "query", tidy_folder, "positions_in_box", "--box=-9,0,100,102"
    )
    assert "|a2|" not in run(
        "query", tidy_folder, "positions_in_coverage", "--query-centres=9,9"
    )
