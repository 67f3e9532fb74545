"""Each stream converges to the batch result regardless of input order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import Landing
from skyledger.queries.defaults import DEFAULT_SETTINGS
from skyledger.queries.specifications import load_specification
from skyledger.settings import DAY
from skyledger.storage.history import STATES
from skyledger.storage.table import Table
from skyledger.streaming import views
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.interruptions import Interrupted, interrupt_after
from tests.worlds import (
    AS_OF,
    airport,
    flight,
    to_dataframe,
    collect_sorted_rows,
    state,
)

STREAMS = {
    "stream_state_history": (
        "state_history",
        lambda lake, *_: views.MonthlyHistory(lake, STATES),
    ),
    "stream_arrival_responses": (
        "arrival_responses",
        lambda lake, *_: views.DecodedFlights(lake),
    ),
    "stream_latest_positions": (
        "state_history",
        lambda lake, *_: views.LatestPositions(lake),
    ),
    "stream_congestion": ("state_history", views.CongestionSeries),
    "stream_arrivals_daily": ("arrival_history", views.DailyArrivals),
    "stream_route_totals": ("arrival_history", views.RouteTotals),
}


@pytest.fixture
def airports(spark):
    return to_dataframe(spark, "airport_catalog", [airport("QAAA"), airport("QBBB", 6)])


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_crash(
    spark, lake, messy_folder, tmp_path, monkeypatch, name
):
    table_name, make_view = STREAMS[name]
    source = pq.read_table(f"{messy_folder}/{table_name}.parquet")
    indices = random.Random(3).sample(range(source.num_rows), source.num_rows)
    input_dir = tmp_path / "inbox" / f"{table_name}.parquet"
    input_dir.mkdir(parents=True)
    catalog = Landing(spark, messy_folder)["airport_catalog"]

    def run_stream():
        stream = Landing(spark, str(input_dir.parent)).stream(
            table_name, files_per_batch=1
        )
        return make_view(lake, catalog, DEFAULT_SETTINGS).catch_up(stream)

    original_publish = Table.publish

    def publish_then_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped halfway through a batch")

    pq.write_table(source.take(indices[::2]), input_dir / "first.parquet")
    run_stream()
    pq.write_table(
        source.take(indices[1::2] + indices[:20]), input_dir / "second.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="halfway"
    ):
        patch.setattr(Table, "publish", publish_then_crash)
        run_stream()
    assert_matches_sql(
        run_stream().toArrow(), connect_duckdb(messy_folder), load_specification(name)
    )


def test_nulling_snapshot_positions_removes_rows_and_partition(spark, lake, airports):
    view = views.CongestionSeries(lake, airports, DEFAULT_SETTINGS)
    view.update(
        to_dataframe(
            spark, "state_history", [state(), state(latitude=6.0, snapshot_ts=AS_OF)]
        )
    )
    assert view.read().count() == 4
    folders = view.series.folders()
    view.update(
        to_dataframe(spark, "state_history", [state(latitude=None, collected_at=AS_OF)])
    )
    assert collect_sorted_rows(view.read(), "ident", "aircraft_within_50km") == [
        ("QAAA", 0),
        ("QBBB", 1),
    ]
    del folders["event_period=2026-03-03"]
    assert view.series.folders() == folders


@pytest.mark.parametrize("publications", [1, 2])
def test_changing_arrival_week_drops_old_partition_after_interruption(
    spark, lake, airports, monkeypatch, publications
):
    view = views.DailyArrivals(lake, airports, DEFAULT_SETTINGS)
    view.update(
        to_dataframe(
            spark, "arrival_history", [flight("old", landed=AS_OF - 30 * DAY), flight()]
        )
    )
    departure_week = "event_period=2026-01-26"
    arrival_week = "event_period=2026-02-02"
    before = view.counts.folders()[arrival_week], view.tally.folders()[departure_week]
    correction = to_dataframe(
        spark,
        "arrival_history",
        [flight(last_seen=AS_OF + 7 * DAY, collected_at=AS_OF)],
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        interrupt_after(patch, publications)
        view.update(correction)
    view.update(correction)
    assert list(view.counts.folders()) == [arrival_week, "event_period=2026-03-09"]
    assert (
        view.counts.folders()[arrival_week],
        view.tally.folders()[departure_week],
    ) == before
    assert collect_sorted_rows(view.read(), "arrivals") == [(1,), (1,)]


def test_correction_updates_route_without_affecting_other_weeks(spark, lake, airports):
    routes = views.RouteTotals(lake, airports, DEFAULT_SETTINGS)
    old_flight = flight(origin="QAAA", to="XOLD", landed=AS_OF - 30 * DAY)
    routes.update(
        to_dataframe(spark, "arrival_history", [old_flight, flight(origin="QAAA")])
    )
    routes.update(
        to_dataframe(
            spark, "arrival_history", [flight(origin="QBBB", collected_at=AS_OF)]
        )
    )
    assert collect_sorted_rows(
        routes.read(), "arrival_airport_icao", "origin_ident", "flights"
    ) == [
        ("QAAA", "QBBB", 1),
        ("XOLD", "QAAA", 1),
    ]
