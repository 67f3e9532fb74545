"""Tests for staging, mart and report logic on small datasets."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException

from skyledger import Landing, Warehouse
from skyledger.analytics.journeys import infer_origins
from skyledger.analytics.landings import find_peak_hours
from skyledger.queries.defaults import DEFAULT_SETTINGS
from skyledger.reports import arrivals, distances
from skyledger.settings import DAY, HOUR
from skyledger.storage.history import DATASETS
from tests.worlds import (
    AS_OF,
    airport,
    flight,
    collect_sorted_rows,
    state,
    make_warehouse,
)

LOCAL_MIDNIGHT = AS_OF - 8 * HOUR
AIRPORT_CATALOG = [
    airport("QAAA"),
    airport("QBBB", 5.3, 100.3),
    airport("XCCC", 35, 139, iso_country="XC"),
]


def test_arrival_origins_flags_international_and_excludes_unknown_origins(spark):
    flights = [
        flight("a1", "QBBB"),
        flight("a2", "XCCC"),
        flight("a3", None),
        flight("a4", "ZZZZ"),
    ]
    origins_df = make_warehouse(
        spark, airport_catalog=AIRPORT_CATALOG, live_arrivals=flights
    ).arrival_origins
    assert collect_sorted_rows(
        origins_df, "origin_ident", "is_international", "flights"
    ) == [
        ("QBBB", False, 1),
        ("XCCC", True, 1),
    ]


def test_arrivals_are_counted_by_local_date(spark):
    flights = [
        flight(landed=LOCAL_MIDNIGHT + offset) for offset in (-16 * HOUR, -60, 1)
    ]
    daily_df = make_warehouse(
        spark, airport_catalog=AIRPORT_CATALOG, arrival_history=flights
    ).arrivals_daily
    assert collect_sorted_rows(daily_df) == [
        ("QAAA", "QAAA Field", "AAA", date(2026, 3, 3), 2),
        ("QAAA", "QAAA Field", "AAA", date(2026, 3, 4), 1),
    ]


def test_home_country_is_configurable(spark):
    settings = replace(DEFAULT_SETTINGS, country="XC", zone="Pacific/Honolulu")
    flights = [flight(origin="QBBB", to="XCCC", landed=AS_OF)]
    models = make_warehouse(
        spark, settings, airport_catalog=AIRPORT_CATALOG, live_arrivals=flights
    )
    origins_df = models.arrival_origins
    assert collect_sorted_rows(
        origins_df, "arrival_airport_name", "arrival_date", "is_international"
    ) == [("XCCC Field", date(2026, 3, 3), True)]


def test_history_is_deduplicated_before_merging_with_live_arrivals(spark):
    history = [
        flight(origin="OLD", first_seen=0, last_seen=900, collected_at=1),
        flight(origin="NEW", first_seen=0, last_seen=500, collected_at=2),
    ]
    live_arrivals = [flight(origin=None, first_seen=0, last_seen=700)]
    flights_df = make_warehouse(
        spark, arrival_history=history, live_arrivals=live_arrivals
    ).flights
    assert collect_sorted_rows(flights_df, "est_departure_airport", "last_seen") == [
        (None, 700)
    ]


def test_recent_window_includes_start_and_excludes_superseded_versions(spark):
    window_start = DEFAULT_SETTINGS.recent_since
    history = [
        flight("on time", landed=window_start),
        flight("early", landed=window_start - 1),
        flight("future", landed=AS_OF + 9 * DAY),
        flight("untimed start", first_seen=None),
        flight("corrected", first_seen=0, last_seen=window_start, collected_at=1),
        flight("corrected", first_seen=0, last_seen=window_start - 1, collected_at=2),
    ]
    recent_df = make_warehouse(spark, arrival_history=history).arrivals_7d
    assert collect_sorted_rows(recent_df, "arrivals_7d", "arrivals_per_day") == [
        (3, 0.4)
    ]


def test_state_is_excluded_when_latest_version_has_no_position(spark):
    history = [state(collected_at=1), state(latitude=None, collected_at=2)]
    models = make_warehouse(
        spark, airport_catalog=AIRPORT_CATALOG, state_history=history
    )
    assert models.congestion_history.isEmpty()


def test_congestion_counts_within_radius_and_includes_airports_without_traffic(spark):
    radius_degrees = 50 / 111.19492664
    states = [
        state(latitude=3 + radius_degrees - 1e-6, on_ground=True),
        state(latitude=3 + radius_degrees + 1e-6),
        state(on_ground=None),
        state(latitude=-40.0, source="sample"),
    ]
    congestion_df = make_warehouse(
        spark, airport_catalog=AIRPORT_CATALOG, live_states=states
    ).congestion_now
    assert collect_sorted_rows(
        congestion_df.drop("name", "iata_code", "snapshot_at")
    ) == [
        ("QAAA", 2, 1, 0, "sample"),
        ("QBBB", 0, 0, 0, "sample"),
    ]


def test_invalid_airport_id_fails_only_models_containing_that_airport(spark):
    models = make_warehouse(
        spark,
        airport_catalog=[*AIRPORT_CATALOG, airport("XBAD", iso_country="XC", id="?")],
    )
    assert len(models.home_airports.collect()) == 2
    with pytest.raises(PySparkException, match="airport id is not an integer"):
        models.stage_airports.collect()


@pytest.mark.parametrize(("dates", "kept"), [(3, 3), (4, 2)])
def test_edge_days_are_trimmed_only_with_at_least_four_dates(spark, dates, kept):
    flights = [flight(to=f"Q{day}", landed=AS_OF - day * DAY) for day in range(dates)]
    daily_df = make_warehouse(
        spark, live_arrivals=[*flights, flight(landed=None)]
    ).arrivals_daily
    assert arrivals.trim_edge_days(daily_df).count() == kept


def test_international_share_rounds_half_to_even(spark):
    flights = [flight(f"a{n}", "XCCC" if n < 5 else "QBBB") for n in range(8)]
    routes_df = make_warehouse(
        spark, airport_catalog=AIRPORT_CATALOG, live_arrivals=flights
    ).route_totals
    assert collect_sorted_rows(
        arrivals.origin_split(routes_df), "international_pct", "domestic_pct"
    ) == [(62, 38)]


def test_distances_can_be_listed_from_one_airport(spark):
    pairs_df = make_warehouse(
        spark, airport_catalog=[*AIRPORT_CATALOG, airport("QDDD", 4, 101)]
    ).airport_distances
    assert collect_sorted_rows(
        distances.distances_from(pairs_df, "QDDD Field"), "rank_no", "to_airport"
    ) == [
        (1, "QAAA Field"),
        (2, "QBBB Field"),
    ]


def test_pivot_matrix_disambiguates_codes_differing_only_in_case(spark, lake):
    catalog = [
        airport("QAAA", iata_code="A.A"),
        airport("QBBB", 4, 101, iata_code="a.a"),
    ]
    matrix_df = distances.distance_matrix(
        make_warehouse(spark, airport_catalog=catalog).labelled_distances
    )
    stored_df = lake.save("matrix", distances.pivot_matrix(matrix_df))
    assert stored_df.columns == ["from_iata", "A.A", "a.a_"]
    assert list(map(tuple, stored_df.collect())) == [
        ("A.A", 0.0, 111.2),
        ("a.a", 111.2, 0.0),
    ]


def test_compacted_history_produces_same_models(spark, messy_folder):
    landing = Landing(spark, messy_folder)
    latest_tables = {
        dataset.table: dataset.latest(landing[dataset.table]) for dataset in DATASETS
    }
    baseline_models = Warehouse(landing, DEFAULT_SETTINGS)
    compacted_models = Warehouse(
        {**landing, **latest_tables}, DEFAULT_SETTINGS, compacted=True
    )
    for name in ("stage_arrivals", "stage_state_history"):
        assert collect_sorted_rows(compacted_models.model(name)) == collect_sorted_rows(
            baseline_models.model(name)
        )


def test_sentinel_timestamps_do_not_fail_jobs(spark):
    sentinel_flights = [
        flight(first_seen=ts, last_seen=ts) for ts in (-(2**63), 2**63 - 1)
    ]
    models = make_warehouse(spark, arrival_history=[flight(), *sentinel_flights])
    assert collect_sorted_rows(models.arrivals_7d, "arrivals_7d") == [(2,)]
    assert collect_sorted_rows(
        find_peak_hours(models.flights), "peak_arrivals", "arrivals"
    ) == [(1, 3)]
    assert (
        collect_sorted_rows(infer_origins(models.flights), "inferred_origin")
        == [(None,)] * 3
    )
