"""Tests for parsing raw landed text. All feed responses and chat replies here are synthetic."""

import csv
import io
import json

from hypothesis import example, given
from hypothesis import strategies as st

from skyledger.schemas import CATALOG
from skyledger.settings import DAY
from skyledger.sources import arrivals, catalog, charts, states
from tests.worlds import (
    AS_OF,
    make_response,
    to_dataframe,
    collect_sorted_rows,
    make_state_vector,
)


@given(
    st.lists(
        st.lists(st.text(' ,"\\\t#Né𝔸', max_size=5), min_size=1, max_size=18),
        min_size=40,
    )
)
@example(
    [[" "], ["", ""], ["#", "NA"], ['"', '""', '\\"'], ["\\N", "null"], ["ident", "id"]]
)
def test_catalog_records_round_trip_through_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [
        {"line_no": n, "line": line}
        for n, line in enumerate(buffer.getvalue().splitlines())
    ]
    column_count = len(CATALOG)
    expected = [
        (n, *(fields + [""] * column_count)[:column_count])
        for n, fields in enumerate(records)
    ]
    assert (
        collect_sorted_rows(
            catalog.parse_catalog_lines(to_dataframe(spark, "catalog_lines", lines))
        )
        == expected
    )


def test_malformed_field_or_vector_does_not_affect_others(spark):
    body = {
        "time": 0,
        "states": [
            {"not": "a vector"},
            make_state_vector(latitude="north"),
            make_state_vector("a2")[:1],
        ],
    }
    responses_df = to_dataframe(
        spark, "state_responses", [make_response(body, fetched_at=AS_OF)]
    )
    decoded_df = states.decode_state_vectors(responses_df)
    columns = ["item_no", "icao24", "latitude", "longitude", "squawk", "snapshot_ts"]
    assert collect_sorted_rows(decoded_df, *columns) == [
        (1, "a1", None, 101.0, "0042", AS_OF),
        (2, "a2", None, None, None, AS_OF),
    ]


def test_json_strings_are_not_parsed_as_arrays_or_objects(spark):
    observation = {"hex": "a1", "lat": 1.25}
    responses = [
        make_response({"states": ["[redacted]"]}),
        make_response(
            {"ac": [json.dumps(observation | {"hex": "quoted"}), observation]},
            feed="fallback",
        ),
    ]
    responses_df = to_dataframe(spark, "state_responses", responses)
    assert collect_sorted_rows(states.decode_state_vectors(responses_df)) == []
    actual = collect_sorted_rows(
        states.feed_states(responses_df), "icao24", "latitude", "source"
    )
    assert actual == [("a1", 1.25, "fallback")]
    rate_limited_df = to_dataframe(
        spark, "arrival_responses", [make_response(["{rate limited}"])]
    )
    assert collect_sorted_rows(arrivals.decode_arrivals(rate_limited_df)) == []


def test_duplicate_json_key_does_not_break_parsing(spark):
    body = '[{"icao24": "a1", "extra": 1, "extra": 2}]'
    decoded_df = arrivals.decode_arrivals(
        to_dataframe(spark, "arrival_responses", [make_response(body)])
    )
    assert collect_sorted_rows(decoded_df, "icao24") == [("a1",)]


def test_radial_feed_keeps_first_record_with_position_and_converts_to_metric_units(
    spark,
):
    bodies = [
        {
            "ac": [
                {"hex": "a1", "alt_baro": 9},
                {"hex": "a2", "lat": 1, "alt_baro": "ground"},
            ]
        },
        {
            "ac": [
                {"hex": "a1", "lat": 2, "alt_baro": 1000, "gs": 2},
                {"hex": "a1", "lat": 3},
            ]
        },
        {"ac": "a list was expected here"},
    ]
    responses = [
        make_response(body, feed="fallback", request_seq=n)
        for n, body in enumerate(bodies)
    ]
    decoded_df = states.decode_radial_feed(
        to_dataframe(spark, "state_responses", responses[::-1])
    )
    assert collect_sorted_rows(
        decoded_df, "icao24", "latitude", "baro_altitude", "on_ground", "velocity"
    ) == [
        ("a1", 2.0, 304.8, False, 1.028888),
        ("a2", 1.0, 0.0, True, None),
    ]


def test_http_error_is_skipped_but_malformed_body_invalidates_run(spark):
    flights = [{"icao24": "a1", "callsign": "\t ", "estArrivalAirport": "ZZZZ"}]
    responses = [
        make_response(flights, 1, fetched_at=20),
        make_response("Service Unavailable", 1, status=503, fetched_at=10),
        make_response(flights, 2),
        make_response('[{"icao24": "a', 2),
    ]
    decoded_df = arrivals.decode_arrivals(
        to_dataframe(spark, "arrival_responses", responses)
    )
    actual = collect_sorted_rows(
        decoded_df, "run_id", "callsign", "arrival_airport_icao", "collected_at"
    )
    assert actual == [(1, None, "QAAA", 10)]


def test_plan_requests_splits_lookback_into_daily_ranges(spark):
    run = {
        "run_id": 1,
        "started_at": 3 * DAY,
        "lookback_s": DAY + 5,
        "airports": ["QAAA"] * 2,
    }
    requests_df = arrivals.plan_requests(to_dataframe(spark, "collector_runs", [run]))
    ranges = collect_sorted_rows(requests_df, "range_begin", "range_end")
    assert ranges == [(2 * DAY - 5, 2 * DAY), (2 * DAY, 3 * DAY)]


def test_chart_is_extracted_from_end_of_long_reply(spark):
    chart_json = '{"chart": "pie", "data": [{"label": "caf\\u00e9", "value": 1e2}]}'
    reply = {
        "reply_id": 1,
        "reply_text": f"{'prose ' * 200_000}```json{' ' * 200_000}{chart_json}```",
    }
    points_df = charts.chart_points(to_dataframe(spark, "chat_replies", [reply]))
    assert collect_sorted_rows(points_df) == [
        (1, 0, "pie", "", None, None, "café", 100.0)
    ]
