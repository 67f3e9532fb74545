"""Test sketches and trained models against exact results and held-out data."""

import itertools
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analytics import (
    anomalies,
    forecast,
    international,
    query_centres,
    unpolled,
)
from skyledger.queries import airspace, flights
from skyledger.queries.defaults import DEFAULT_SETTINGS, open_warehouse
from skyledger.queries.index import named_queries
from skyledger.queries.specifications import load_specification, list_specifications
from skyledger.settings import DAY, HOUR, Box
from tests.comparison import connect_duckdb
from tests.worlds import (
    AS_OF,
    airport,
    flight,
    to_dataframe,
    collect_sorted_rows,
    state,
    make_warehouse,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, query_name: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(load_specification(query_name)).df()


def assert_close_counts(estimates: pd.Series, expected: pd.Series) -> None:
    assert ((estimates - expected).abs() <= np.maximum(2, 0.05 * expected)).all()


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() - set(list_specifications()))
)
def test_queries_handle_empty_input(spark, empty_folder, name):
    rows = named_queries()[name](spark, empty_folder).collect()
    assert len(rows) == (3 if name == "learn_query_centres" else 0)


def test_merged_sketches_approximate_distinct_counts_at_every_cube_level(spark, folder):
    expected = connect_duckdb(folder).sql(f"""
        SELECT arrival_airport_icao, date_trunc('week', arrival_date)::DATE AS week_start,
            count(*), count(DISTINCT icao24)
        FROM ({load_specification("resolved_flights")})
        WHERE icao24 IS NOT NULL AND last_seen IS NOT NULL
        GROUP BY CUBE (arrival_airport_icao, week_start)
        ORDER BY ALL NULLS FIRST
    """).fetchall()
    actual = collect_sorted_rows(
        flights.approx_arriving_aircraft(spark, folder).drop("slice_level")
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert_close_counts(pd.DataFrame(actual)[3], pd.DataFrame(expected)[3])


def test_nearby_aircraft_are_estimated_for_every_site(spark, folder):
    exact_counts = (
        run_exact_query(folder, "aircraft_near_airports")
        .groupby("ident")
        .icao24.agg(["count", "nunique"])
    )
    expected = exact_counts.reindex(
        run_exact_query(folder, "world_sites").ident, fill_value=0
    )
    actual = (
        airspace.approx_aircraft_near_airports(spark, folder)
        .toPandas()
        .set_index("ident")
    )
    assert actual.sightings.to_dict() == expected["count"].to_dict()
    assert ((actual.approx_aircraft == 0) == (actual.sightings == 0)).all()
    assert_close_counts(actual.approx_aircraft[expected.index], expected["nunique"])


def test_quantiles_are_observed_durations_within_rank_error(spark, folder):
    flights_pdf = run_exact_query(folder, "resolved_flights").eval(
        "seconds = last_seen - first_seen"
    )
    routes = flights_pdf[flights_pdf.seconds > 0].groupby(
        ["est_departure_airport", "arrival_airport_icao"]
    )
    durations = {route: seconds.to_numpy(int) for route, seconds in routes.seconds}
    actual = flights.approx_flight_time_quantiles(spark, folder).collect()
    assert len(actual) == len(durations)
    for origin, destination, count, *estimates in actual:
        seconds = durations[origin, destination]
        assert count == len(seconds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in seconds
            assert (seconds < estimate).mean() <= quantile + 0.01
            assert (seconds <= estimate).mean() >= quantile - 0.01


def test_international_classifier_meets_auc_threshold_on_held_out_weeks(spark, sample):
    predictions = flights.predict_international(spark, sample).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert (
        predictions.is_international.isna() == (predictions.split == "unknown")
    ).all()
    test_pdf = predictions[predictions.split == "test"]
    labels = test_pdf.is_international.astype(bool)
    mann_whitney_u = (
        test_pdf.probability.rank()[labels].sum()
        - labels.sum() * (labels.sum() + 1) / 2
    )
    assert mann_whitney_u / labels.sum() / (~labels).sum() >= 0.9


def test_flight_origin_does_not_leak_into_predictions(spark, messy_folder):
    warehouse = open_warehouse(spark, messy_folder, DEFAULT_SETTINGS)
    cutoff = AS_OF - 10 * DAY
    masked_origin = F.when(F.col("last_seen") < cutoff, F.col("est_departure_airport"))

    def score_flights(flights_df) -> list[tuple]:
        predictions_df = international.predict_international(
            flights_df, warehouse.stage_airports, "MY", cutoff
        )
        return collect_sorted_rows(predictions_df.drop("split", "is_international"))

    flights_pdf = run_exact_query(messy_folder, "resolved_flights")
    has_known_origin = flights_pdf.est_departure_airport.isin(
        run_exact_query(messy_folder, "stage_airports").ident
    )
    predictions = score_flights(warehouse.flights)
    assert (
        len(predictions)
        == len(flights_pdf)
        - (has_known_origin & (flights_pdf.last_seen < cutoff)).sum()
    )
    assert predictions == score_flights(
        warehouse.flights.withColumn("est_departure_airport", masked_origin)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    forecast_pdf = flights.forecast_daily_arrivals(spark, sample).toPandas()
    flights_pdf = run_exact_query(sample, "resolved_flights")
    daily_counts = flights_pdf.groupby(["arrival_airport_icao", "arrival_date"]).size()
    for column, lag_days in (("actual", 0), ("baseline", 7)):
        dates = pd.to_datetime(forecast_pdf.arrival_date) - pd.Timedelta(days=lag_days)
        assert list(forecast_pdf[column]) == [
            daily_counts.get(k, 0)
            for k in zip(forecast_pdf.arrival_airport_icao, dates)
        ]
    assert set(forecast_pdf.arrival_date) == set(
        pd.date_range("2026-02-23", "2026-03-01").date
    )
    mae = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast <= 0.9 * mae.baseline


def test_forecast_reproduces_weekly_seasonality_without_lookahead(spark):
    past_flights = [
        flight(f"a{n}", landed=AS_OF + day * DAY)
        for day in range(-14, 0)
        for n in range(1 + day % 7)
    ]
    other_airport_flights = [
        flight(to="GONE", landed=AS_OF - 4000 * DAY),
        flight(to="SOON", landed=AS_OF),
    ]
    future_flights = [flight(f"a{n}", landed=AS_OF) for n in range(50)]
    flights_df = make_warehouse(
        spark, live_arrivals=past_flights + other_airport_flights + future_flights
    ).flights
    forecast_rows = collect_sorted_rows(
        forecast.forecast_week(flights_df, "UTC", date(2026, 3, 4))
    )
    assert [row[0] for row in forecast_rows] == ["GONE"] * 7 + ["QAAA"] * 7
    assert [row[-1] for row in forecast_rows] == pytest.approx(
        [0] * 7 + [1, 2, 3, 4, 5, 6, 7]
    )


def test_forecast_lookback_includes_flights_from_ten_weeks_ago(spark):
    def forecast_total(*arrivals: dict) -> float:
        flights_df = make_warehouse(spark, live_arrivals=[*arrivals]).flights
        return (
            forecast.forecast_week(flights_df, "UTC", date(2026, 3, 4))
            .toPandas()
            .forecast.sum()
        )

    daily_flights = [flight(landed=AS_OF - days * DAY) for days in range(1, 85)]
    assert forecast_total(*daily_flights) == pytest.approx(7)
    assert forecast_total(*daily_flights, flight("a2", landed=AS_OF - 70 * DAY)) > 7.01


@pytest.mark.parametrize(
    "box",
    [Box(-11, 6, 95, 141), Box(40, 43, -180, 180)],
    ids=["wide", "around the world"],
)
def test_query_centres_give_near_optimal_coverage_for_large_bounding_box(spark, box):
    rng = random.Random(8)
    mid_latitude, points = (box.south + box.north) / 2, []
    for longitude, stddev, count in [
        (box.east, 3, 250),
        (105, 5, 500),
        (125.4, 2, 150),
    ]:
        points += [
            (rng.gauss(mid_latitude, 2), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]
    points = [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in points
        if box.south <= lat <= box.north
    ]
    points = [(lat, lon) for lat, lon in points if box.west <= lon <= box.east]
    positions_df = to_dataframe(
        spark, "live_states", [state("a", *point) for point in points]
    )
    centres_pdf = query_centres.learn_query_centres(
        positions_df, replace(DEFAULT_SETTINGS, box=box)
    ).toPandas()

    grid = itertools.product(
        range(box.south, box.north + 1), range(box.west, box.east + 1)
    )
    (grid_lat, grid_lon), (lat, lon) = (
        np.radians(list(grid)).T[:, :, None],
        np.radians(points).T,
    )
    cosine = np.sin(grid_lat) * np.sin(lat) + np.cos(grid_lat) * np.cos(lat) * np.cos(
        lon - grid_lon
    )
    uncovered = np.unique(6371 * np.arccos(cosine) > 463, axis=0).astype(np.float32)
    min_uncovered = min(
        ((uncovered[n:] * mask) @ uncovered[n:].T).min()
        for n, mask in enumerate(uncovered)
    )
    assert centres_pdf.covered.sum() >= 0.99 * (len(points) - min_uncovered)


def test_unpolled_arrival_estimates_outperform_mean_baseline(spark, sample):
    estimates_pdf = (
        airspace.estimate_unpolled_arrivals(spark, sample).toPandas().set_index("ident")
    )
    arrival_counts = run_exact_query(
        sample, "resolved_flights"
    ).arrival_airport_icao.value_counts()
    assert estimates_pdf.actual.fillna(0).to_dict() == {
        site.ident: sum(
            arrival_counts.get(code, 0) for code in {site.ident, site.icao_code} - {""}
        )
        for site in run_exact_query(sample, "world_sites").itertuples()
    }
    polled_pdf = estimates_pdf.dropna()
    leave_one_out_mean = (polled_pdf.actual.sum() - polled_pdf.actual) / (
        len(polled_pdf) - 1
    )
    assert (
        np.allclose(polled_pdf.baseline, leave_one_out_mean)
        and estimates_pdf.estimate.between(0, 1e6).all()
    )
    mae = (
        polled_pdf[["estimate", "baseline"]].sub(polled_pdf.actual, axis=0).abs().mean()
    )
    assert mae.estimate <= 0.25 * mae.baseline


def test_estimate_excludes_own_arrivals_and_aircraft_closer_to_another_airport(spark):
    def get_estimates(own_arrival_count: int) -> list[float]:
        warehouse = make_warehouse(
            spark,
            airport_catalog=[
                airport("QAAA"),
                airport("QBBB", 3.05),
                airport("QCCC", "?"),
            ],
            state_history=[state("a1"), *(state(f"b{n}", 3.04) for n in range(4))],
            live_arrivals=[flight(f"a{n}") for n in range(own_arrival_count)]
            + [flight(f"b{n}", to="QBBB") for n in range(9)],
        )
        estimates_df = unpolled.estimate_arrivals(
            warehouse.stage_airports, warehouse.positions, warehouse.flights
        )
        return [
            estimate
            for _, estimate in collect_sorted_rows(estimates_df, "ident", "estimate")
        ]

    assert get_estimates(3) == [3, 9, 1]
    assert get_estimates(300)[0] == 3


def test_health_and_anomaly_results_cover_every_snapshot(spark, folder):
    states_pdf = run_exact_query(folder, "load_state_history").eval(
        "seen = latitude.notna() & longitude.notna()"
    )
    health_df = airspace.snapshot_health(spark, folder).withColumn(
        "at", F.unix_seconds("snapshot_at")
    )
    health_pdf = health_df.toPandas().set_index("at")
    assert (
        health_pdf.positions.to_dict()
        == states_pdf.groupby("snapshot_ts").seen.sum().to_dict()
    )
    assert set(health_pdf.feed_status[health_pdf.positions == 0]) == {"feed_outage"}
    classified_pdf = airspace.unusual_congestion(spark, folder).toPandas()
    assert len(classified_pdf) == len(run_exact_query(folder, "congestion_history"))


def test_query_centre_coverage_matches_exhaustive_grid_search(spark):
    rng = random.Random(5)
    points = [
        (rng.uniform(0.8, 7.4), rng.triangular(99.6, 119.3, 101)) for _ in range(400)
    ]
    point_outside_box = (20.0, 100.0)
    positions_df = to_dataframe(
        spark,
        "live_states",
        [state("a", *point) for point in [*points, point_outside_box]],
    )
    centres_pdf = query_centres.learn_query_centres(
        positions_df, DEFAULT_SETTINGS
    ).toPandas()

    lat, lon = np.radians(points).T

    def get_coverage_mask(centre) -> int:
        centre_lat, centre_lon = np.radians(centre)
        cosine = np.sin(centre_lat) * np.sin(lat) + np.cos(centre_lat) * np.cos(
            lat
        ) * np.cos(lon - centre_lon)
        return int.from_bytes(np.packbits(6371 * np.arccos(cosine) <= 463).tobytes())

    def count_covered(masks) -> int:
        return (masks[0] | masks[1] | masks[2]).bit_count()

    grid_masks = map(get_coverage_mask, itertools.product(range(1, 8), range(100, 120)))
    assert centres_pdf.covered.sum() == max(
        map(count_covered, itertools.combinations(grid_masks, 3))
    )
    assert centres_pdf.sort_values("centre_no").longitude.is_monotonic_increasing
    assert set(centres_pdf.box_positions) == {400}
    assert set(centres_pdf.baseline_covered) == {
        count_covered([*map(get_coverage_mask, DEFAULT_SETTINGS.query_centres)])
    }


def test_distinguishes_congestion_anomalies_from_outages_and_daily_seasonality(spark):
    surge_ts, lull_ts, outage_ts = (AS_OF - days * DAY for days in (3, 9, 12))
    history = [state(snapshot_ts=5)]
    for snapshot_ts in range(AS_OF - 28 * DAY, AS_OF, 12 * HOUR):
        n_near, n_far = (20, 80) if snapshot_ts % DAY == 0 else (3, 12)
        n_near, n_far = {
            surge_ts: (60, n_far),
            lull_ts: (0, n_far),
            outage_ts: (2, 8),
        }.get(snapshot_ts, (n_near, n_far))
        history += [
            state(f"a{n}", 3.0 if n < n_near else 40.0, snapshot_ts=snapshot_ts)
            for n in range(n_near + n_far)
        ]
    warehouse = make_warehouse(
        spark, airport_catalog=[airport("QAAA")], state_history=history
    )
    health_df = anomalies.assess_snapshot_health(
        warehouse.latest_states, DEFAULT_SETTINGS
    )
    classified_df = anomalies.detect_congestion_anomalies(
        warehouse.congestion_history, health_df
    )
    anomalies_df = classified_df.where("verdict != 'normal'").select(
        F.unix_seconds("snapshot_at"), "verdict"
    )
    assert dict(collect_sorted_rows(anomalies_df)) == {
        5: "bad_clock",
        surge_ts: "surge",
        lull_ts: "lull",
        outage_ts: "feed_outage",
    }
