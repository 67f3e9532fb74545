"""Query tests on small synthetic inputs, with expected results derived by hand from requirements."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.queries.index import named_queries
from skyledger.settings import DAY
from tests import worlds
from tests.worlds import (
    AS_OF,
    airport,
    make_response,
    csv_line,
    flight,
    collect_sorted_rows,
    state,
    make_state_vector,
)

MINUTE = 60

# One degree along a meridian.
KM_PER_DEGREE = 111.19492664455873


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_query(name: str, **tables: list[dict]):
        return named_queries()[name](
            spark, worlds.write_landing_tables(tmp_path_factory.mktemp(name), tables)
        )

    return run_query


def make_flight_leg(
    icao24: str, origin: str | None, to: str, departure: int, arrival: int
) -> dict:
    """Build a flight with times given as minute offsets from ten days before ``AS_OF``."""
    start = AS_OF - 10 * DAY
    return flight(
        icao24,
        origin,
        to,
        start + arrival * MINUTE,
        first_seen=start + departure * MINUTE,
    )


def test_turnaround_ends_at_next_departure_from_same_airport(ask):
    arrivals = [
        make_flight_leg(icao24, None, "QAAA", 0, 60)
        for icao24 in ("quick", "long", "moved", "lost")
    ]
    departures = [
        make_flight_leg("quick", "QAAA", "XCCC", 100, 500),
        make_flight_leg("quick", "QAAA", "XDDD", 110, 510),
        make_flight_leg("long", "QAAA", "XCCC", 60 + 3 * 1440, 9000),
        make_flight_leg("moved", "MY-0001", "XCCC", 90, 500),
        make_flight_leg("lost", None, "XCCC", 180, 500),
    ]
    aliased_legs = [
        make_flight_leg("coded", None, "QBBB", 0, 60),
        make_flight_leg("coded", "MY-0001", "XCCC", 150, 500),
    ]
    catalog = [airport("QAAA"), airport("MY-0001", icao_code="QBBB")]
    flights = arrivals + departures + aliased_legs
    assert collect_sorted_rows(
        ask("turnaround_times", airport_catalog=catalog, live_arrivals=flights)
    ) == [
        ("QAAA", 2, 1, 40, (40 + 3 * 1440) / 2, 1, 120),
        ("QBBB", 1, 0, 90, 90, 0, None),
    ]


def test_overlap_groups_are_transitive_and_exclude_adjacent_flights(ask):
    intervals = [(0, 100), (10, 20), (90, 200), (150, 250), (250, 300)]
    flights = [flight(first_seen=start, last_seen=end) for start, end in intervals]
    actual = ask(
        "overlapping_flights", live_arrivals=[*flights, flight("a2", first_seen=0)]
    )
    assert [row[2:] for row in collect_sorted_rows(actual)] == [
        (*interval, overlaps, 0, 250, 4)
        for interval, overlaps in zip(intervals, (2, 1, 2, 1))
    ]


def test_airlines_are_parsed_from_callsigns(ask):
    callsigns = ["QQB1", " QQB22", "QQA3X", "QQC4", "qqa5", "QQAA6", None, "QQ7"]
    flights = [
        flight(first_seen=n, callsign=callsign) for n, callsign in enumerate(callsigns)
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(ask("airline_shares", live_arrivals=flights))
    ] == [
        (None, 4, 1, 0.5, None),
        ("QQA", 1, 1, 0.125, 2),
        ("QQB", 2, 1, 0.25, 1),
        ("QQC", 1, 1, 0.125, 3),
    ]


def test_density_map_floors_coordinates_and_handles_pole_and_antimeridian(ask):
    south_west = [state("a1", -0.1, -0.1), state("a2", -1.9, -1.9, on_ground=None)]
    south_west += [state("a1", -1.0, -1.0, snapshot_ts=AS_OF)]
    edge_cases = [
        state("a3", 90.0, 180.0),
        state("a4", float("nan"), 0.0),
        state("a5", 0.0, 181.0),
    ]
    cells = ask("traffic_density_map", state_history=south_west + edge_cases).filter(
        "zoom = 0"
    )
    assert collect_sorted_rows(cells) == [
        (0, -1, -1, 3, 2, 2, 2),
        (0, 44, -90, 1, 1, 1, 1),
    ]


def test_catalog_changes_list_changed_columns(ask):
    old_catalog = [airport("QAAA"), airport("QBBB"), airport("QCCC")]
    new_catalog = [airport("QAAA"), airport("QBBB", 4.5, name="New"), airport("QDDD")]
    lines = [
        {"line_no": n, "line": csv_line(entry)} for n, entry in enumerate(new_catalog)
    ]
    assert collect_sorted_rows(
        ask("catalog_changes", airport_catalog=old_catalog, catalog_lines=lines)
    ) == [
        ("QBBB", "New", "MY", "changed", "name,latitude_deg"),
        ("QCCC", "QCCC Field", "MY", "dropped", ""),
        ("QDDD", "QDDD Field", "MY", "added", ""),
    ]


def test_backfill_is_point_in_time_correct(ask):
    history = [
        flight("ages", landed=AS_OF - 9 * DAY, collected_at=AS_OF - 8 * DAY),
        flight("late", landed=AS_OF - 9 * DAY, collected_at=AS_OF - 3 * DAY),
        flight("undone", landed=AS_OF - 4 * DAY, collected_at=AS_OF - 3 * DAY),
        flight(
            "undone", landed=AS_OF - 4 * DAY, collected_at=AS_OF - DAY, last_seen=None
        ),
        flight("fresh", landed=AS_OF - DAY, collected_at=AS_OF - 1),
    ]
    assert collect_sorted_rows(
        ask("arrivals_7d_backfill", arrival_history=history)
    ) == [
        (date(2026, 2, 24), "QAAA", 1),
        (date(2026, 3, 1), "QAAA", 3),
        (date(2026, 3, 3), "QAAA", 1),
    ]


def test_congestion_is_correlated_with_arrivals_within_30_minutes(ask):
    timestamps = [AS_OF - days * DAY for days in (1, 2, 3)]
    states = [
        state(f"a{n}", snapshot_ts=ts)
        for ts, count in zip(timestamps, (1, 2, 3))
        for n in range(count)
    ]
    offsets = [[1801], [-1800, 0, 1800, 5], [0, 1]]
    arrivals = [
        flight(landed=ts + delta)
        for ts, deltas in zip(timestamps, offsets)
        for delta in deltas
    ]
    tables = {"state_history": states, "live_arrivals": arrivals}
    actual = ask("congestion_vs_arrivals", airport_catalog=[airport("QAAA")], **tables)
    assert collect_sorted_rows(actual) == [("QAAA", 3, 6, 6, pytest.approx(0.5))]


def test_flight_time_model_fits_linear_regression(ask):
    catalog = [airport("QAAA", 0), airport("QBBB", 1), airport("QCCC", 3)]
    samples = [("QBBB", 38), ("QBBB", 42), ("QCCC", 58), ("QCCC", 62)] * 3
    flights = [
        make_flight_leg(f"a{n}", origin, "QAAA", 0, duration)
        for n, (origin, duration) in enumerate(samples)
    ]
    (model,) = collect_sorted_rows(
        ask("flight_time_model", airport_catalog=catalog, live_arrivals=flights)
    )
    assert model == pytest.approx(("QAAA", 12, 30, 10 / KM_PER_DEGREE, 2))


def test_world_congestion_averages_over_all_snapshots_and_ranks_within_country(ask):
    catalog = [
        airport("QAAA", 9),
        airport("QBBB"),
        airport("XCCC", 40, iso_country="XC"),
    ]
    states = [state(f"a{n}", snapshot_ts=ts) for ts in (10, 20) for n in range(3)]
    states += [
        state(latitude=40.0, snapshot_ts=30),
        state(latitude=-60.0, snapshot_ts=40),
    ]
    actual = ask("world_congestion", airport_catalog=catalog, state_history=states)
    assert collect_sorted_rows(
        actual.withColumn("peak_at", F.unix_seconds("peak_at"))
    ) == [
        ("QAAA", "MY", 0, 0.0, 0, None, 2),
        ("QBBB", "MY", 6, 1.5, 3, 10, 1),
        ("XCCC", "XC", 1, 0.25, 1, 30, 1),
    ]


def test_distances_within_and_between_countries(ask):
    catalog = [airport("QAAA", 0), airport("QBBB", 0), airport("QCCC", 1)]
    catalog += [airport("XDDD", 3, iso_country="XC")]
    actual = ask("country_distance_stats", airport_catalog=catalog)
    assert collect_sorted_rows(actual) == [
        ("MY", "MY", 3, 0.0, 111.2, pytest.approx(222.4 / 3)),
        ("MY", "XC", 3, 222.4, 333.6, pytest.approx((222.4 + 2 * 333.6) / 3)),
    ]


def test_each_run_uses_at_most_one_feed(ask):
    fallback_body = {"ac": [{"hex": "a1", "lat": 3}]}
    responses = [
        make_response({"states": [make_state_vector(), make_state_vector()]}, 1),
        make_response(fallback_body, 1, feed="fallback"),
        make_response({"states": ["[redacted]"]}, 2),
        make_response(fallback_body, 2, feed="fallback"),
        make_response(None, 3, status=None),
        make_response(fallback_body, 3, feed="fallback", status=500, fetched_at=AS_OF),
    ]
    actual = ask("feed_health_daily", state_responses=responses)
    assert collect_sorted_rows(actual) == [(date(2026, 3, 3), 3, 1, 1, 1, 3, 2)]


def test_single_airport_produces_no_pairs(ask):
    assert (
        collect_sorted_rows(
            ask("paired_airport_names", airport_catalog=[airport("QAAA")])
        )
        == []
    )
