"""Tests for metrics layer queries."""

import re
from datetime import date

import pytest

from skyledger import Warehouse
from skyledger.metrics import METRICS, metric_cube, query_metrics, slicing
from skyledger.settings import DAY
from tests.worlds import (
    AS_OF,
    airport,
    flight,
    collect_sorted_rows,
    state,
    make_warehouse,
)


@pytest.fixture(scope="module")
def models(spark):
    """Build a warehouse with flights on Saturday 28 February, Sunday 1 March and, after a gap, Wednesday 4 March."""
    flights = [
        flight("a1", "QBBB", landed=AS_OF - 4 * DAY),
        flight("a1", "XCCC", landed=AS_OF - 3 * DAY),
        flight("a2", None, landed=AS_OF - 3 * DAY),
        flight("a3", None, landed=AS_OF - 3 * DAY),
        flight("a1", "XCCC", to="XCCC", landed=AS_OF),
    ]
    catalog = [airport("QAAA"), airport("QBBB", 6), airport("XCCC", iso_country="XC")]
    return make_warehouse(
        spark, airport_catalog=catalog, live_arrivals=flights, state_history=[state()]
    )


def test_query_without_dimensions_returns_grand_totals(models):
    non_windowed_metrics = [
        name for name, metric in METRICS.items() if not metric.across_days
    ]
    assert query_metrics(models, non_windowed_metrics).first().asDict() == {
        "total_arrivals": 5,
        "arriving_aircraft": 3,
        "avg_airport_congestion": 0.5,
        "peak_airport_congestion": 1,
        "origin_flights_total": 3,
        "international_arrivals": 2,
        "domestic_arrivals": 1,
        "international_share": 2 / 3,
        "distinct_origin_airports": 2,
    }


def test_day_over_day_change_is_null_after_date_gap(models):
    assert collect_sorted_rows(
        query_metrics(models, ["arrivals_dod_change"], ["metric_time"])
    ) == [
        (date(2026, 2, 28), None),
        (date(2026, 3, 1), 2),
        (date(2026, 3, 4), None),
    ]


def test_rolling_and_offset_metrics_support_coarser_grain(models):
    metrics = ["arrivals_rolling_7d", "arrivals_dod_change"]
    assert collect_sorted_rows(
        query_metrics(models, metrics, ["metric_time"], "week")
    ) == [
        (date(2026, 2, 23), None, 4 - 1),
        (date(2026, 3, 2), 4, 1 - 4),
        (date(2026, 3, 9), 1, None),
    ]


@pytest.mark.parametrize(
    ("grain", "first"), [("day", date(2026, 3, 1)), ("week", date(2026, 2, 23))]
)
def test_date_range_query_matches_slice_of_full_result(spark, models, grain, first):
    metrics = list(METRICS)
    since = date(2026, 3, 1)
    until = date(2026, 3, 4)
    all_rows = collect_sorted_rows(
        query_metrics(models, metrics, ["metric_time"], grain)
    )
    fresh_models = Warehouse(models.raw, models.settings)
    filtered_df = query_metrics(
        fresh_models, metrics, ["metric_time"], grain, since=since, until=until
    )
    assert (
        collect_sorted_rows(filtered_df)
        == [row for row in all_rows if first <= row[0] <= until]
        != all_rows
    )


def test_filter_can_reference_ungrouped_dimensions(models):
    where = (
        "airport__airport_type = 'large_airport' AND departure_airport_code IS NOT NULL"
    )
    result_df = query_metrics(
        models, ["total_arrivals"], since=date(2026, 3, 1), where=where
    )
    assert collect_sorted_rows(result_df) == [(1,)]


@pytest.mark.parametrize(
    ("metric", "time"),
    [
        ("arrivals_rolling_7d", "arrived_at"),
        ("domestic_arrivals", "arrival_date"),
        ("peak_airport_congestion", "observed_at"),
    ],
)
def test_fact_time_dimension_is_equivalent_to_metric_time(models, metric, time):
    result_df = query_metrics(models, [metric], [time])
    assert result_df.columns == [time, metric]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        query_metrics(models, [metric], ["metric_time"])
    )


def test_rows_follow_requested_sort_order(models):
    dimensions = ["airport__has_scheduled_service", "is_international"]
    result_df = query_metrics(
        models, ["origin_flights_total"], dimensions, order=["-is_international"]
    )
    assert list(map(tuple, result_df.collect())) == [
        (True, True, 1, 1),
        (None, True, 1, 2),
        (True, False, 1, 3),
    ]


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        ({"metrics": []}, "at least one"),
        ({"metrics": ["delays"]}, "unknown metric"),
        ({"metrics": ["total_arrivals"], "by": ["origin_country"]}, "no dimension"),
        ({"metrics": ["total_arrivals"], "grain": "hour"}, "unknown time grain"),
        ({"metrics": ["total_arrivals"], "order": ["airport"]}, "can't order"),
        ({"metrics": ["arrivals_rolling_7d"]}, "sliced by metric_time"),
        ({"metrics": ["total_arrivals"], "by": ["observed_at"]}, "no dimension"),
        ({"metrics": ["total_arrivals"], "where": "is_international"}, "condition on"),
    ],
)
def test_invalid_requests_are_rejected(models, request_, complaint):
    with pytest.raises(ValueError, match=complaint):
        query_metrics(models, **request_)


def test_cube_counts_distinct_values_with_bounded_task_size(spark, monkeypatch):
    aircraft_count = 2 * spark.sparkContext.defaultParallelism
    flights = [
        flight(icao24, origin, landed=AS_OF - days_ago * DAY)
        for icao24 in (None, *(f"a{n}" for n in range(aircraft_count)))
        for days_ago, origin in enumerate(["QBBB", "QBBB", None])
    ]
    models = make_warehouse(spark, live_arrivals=flights)
    # Each aircraft expands to eight rows (two origins x four grouping sets), filling one task.
    monkeypatch.setattr(slicing, "_CUBE_ROWS_PER_TASK", 8, raising=False)
    dimensions = {"airport": "A", "departure_airport_code": "D"}
    cube_df = metric_cube(models, ["total_arrivals", "arriving_aircraft"], dimensions)
    plan = cube_df._jdf.queryExecution().executedPlan().toString()
    post_explode_plan, _, pre_explode_plan = plan.partition("Generate")
    assert not re.search("Exchange.*icao24", post_explode_plan)
    assert re.search(
        rf"Exchange hashpartitioning\(icao24#\d+, {aircraft_count + 1}\)",
        pre_explode_plan,
    )
    flights_per_day = aircraft_count + 1
    assert sorted(collect_sorted_rows(cube_df), key=str) == [
        ("A", "QAAA", None, 3 * flights_per_day, aircraft_count),
        ("AD", "QAAA", "QBBB", 2 * flights_per_day, aircraft_count),
        ("AD", "QAAA", None, flights_per_day, aircraft_count),
        ("D", None, "QBBB", 2 * flights_per_day, aircraft_count),
        ("D", None, None, flights_per_day, aircraft_count),
        ("all", None, None, 3 * flights_per_day, aircraft_count),
    ]
