"""Tests for physical plan properties that matter only at scale and are not visible in query results."""

import re

import pytest

from skyledger.queries.index import named_queries


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_executed_plan(name: str, run: bool = True) -> str:
        result_df = named_queries()[name](session, str(data_root / "sf0.001"))
        if run:
            result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return plan.partition("\n+- == Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    "name",
    [
        "airport_distances",
        "congestion_history",
        "aircraft_near_airports",
        "flight_positions",
        "origins_from_previous_leg",
        "arrival_peak_hours",
        "overlapping_flights",
        "headline_kpis",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas", plan_of(name)
    )


def test_congestion_scans_history_once_with_column_pruning(plan_of):
    (scan,) = re.findall(r"FileScan.*state_history.*", plan_of("congestion_history"))
    assert "callsign" not in scan and "velocity" not in scan


def test_flights_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("arrivals_daily")
    assert len(re.findall(r"Exchange hashpartitioning\(first_seen", plan)) == 1
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "callsign" not in plan and "est_departure_airport" not in plan


def test_home_country_filter_is_pushed_down_to_catalog_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(iso_country,MY\)", plan_of("home_airports")
    )


@pytest.mark.parametrize(
    ("name", "attempts"),
    [
        ("decode_state_vectors", 2),
        ("decode_radial_feed", 3),
        ("decode_arrivals", 2),
        ("extract_chart_points", 1),
    ],
)
def test_response_body_is_scanned_once_across_all_jobs(
    plan_of, spark, monkeypatch, name, attempts
):
    """Parse attempts after the first are fallback branches, evaluated only when a body doesn't match the schema."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    combined_plans = plan_of(name) + "".join(plans)
    assert len(re.findall("FileScan.*(body|reply_text)", combined_plans)) == 1
    assert combined_plans.count('{"items":[') == attempts


def test_paired_airport_names_requires_no_join(plan_of):
    assert "Join" not in plan_of("paired_airport_names")
