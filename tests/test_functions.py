"""Test scalar column expressions."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.functions import geo, numbers, text, time
from skyledger.functions.json import parse_document
from skyledger.models.calendar import date_spine
from tests.worlds import AS_OF


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string") -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_haversine_column_expression_matches_sql_function(spark):
    half_circumference_km = math.pi * geo.EARTH_RADIUS_KM
    cases = {
        (3.0, 101.0, 3.0, 101.0): 0.0,
        (0.0, 179.5, 0.0, -179.5): half_circumference_km / 180,
        (12.0, 34.0, -12.0, -146.0): half_circumference_km,
        (90.0, 0.0, 0.0, 77.0): half_circumference_km / 2,
        (None, 1.0, 2.0, 3.0): None,
        (math.nan, 1.0, 2.0, 3.0): None,
        (1.0, math.inf, 2.0, 3.0): None,
    }
    spark.sql(geo.HAVERSINE_FUNCTION_SQL)
    df = spark.createDataFrame(list(cases), "a double, b double, c double, d double")
    actual = df.select(
        geo.haversine_km(*"abcd"), F.expr("haversine_km(a, b, c, d)")
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(list(cases.values()))
    assert all(column_result == sql_result for column_result, sql_result in actual)


def test_to_number_parses_only_finite_decimal_strings(apply):
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "2.": 2.0, "1E3": 1000.0}
    invalid = [
        "",
        "1,5",
        "NaN",
        "Infinity",
        "12f",
        "12d",
        "0x1p3",
        "1e999",
        "9 ft",
        None,
    ]
    assert apply(numbers.to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_whole_number_accepts_decimal_and_scientific_notation(apply):
    texts = ["9007199254740993", "12.0", "1.2e1", "12.5", "1e30", "x"]
    assert apply(numbers.to_whole_number, texts) == [
        9007199254740993,
        12,
        12,
        None,
        None,
        None,
    ]


def test_require_int_error_includes_invalid_value(apply):
    with pytest.raises(PySparkException, match="id is not an integer: 1.5"):
        apply(lambda value: numbers.require_int(value, "id"), ["1", "1.5"])


def test_rounded_ratio_supports_half_up_and_half_even(apply):
    def make_ratio_fn(half_even: bool):
        return lambda value: numbers.rounded_ratio(
            F.lit(125), value, half_even=half_even
        )

    assert apply(make_ratio_fn(half_even=False), [2, 0], "int") == [63, None]
    assert apply(make_ratio_fn(half_even=True), [2, 0], "int") == [62, None]


def test_blank_to_null_trims_only_spaces_and_strip_trims_all_whitespace(apply):
    assert apply(text.blank_to_null, [" a ", "  ", "\ta "]) == ["a", None, "\ta"]
    assert apply(text.strip, ["\t a b\n "]) == ["a b"]


def test_icao_codes_are_exactly_four_uppercase_letters_or_digits(apply):
    codes = ["QA01", "qa01", "QA012", "QA0", "QA01\n", "QÄ01", None]
    assert apply(text.is_icao_code, codes) == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize(
    ("zone", "midnight"),
    [
        ("UTC", AS_OF),
        ("+08:00", AS_OF - 8 * 3600),
        ("-03:30", AS_OF + 12600),
        ("Asia/Kuala_Lumpur", AS_OF - 8 * 3600),
    ],
)
def test_local_date_changes_at_local_midnight(apply, zone, midnight):
    epochs = [midnight - 1, midnight, None]
    dates = apply(
        lambda value: time.local_date(time.epoch_to_timestamp(value), zone),
        epochs,
        "bigint",
    )
    assert dates == [date(2026, 3, 3), date(2026, 3, 4), None]


def test_utc_month_handles_negative_and_out_of_range_epochs(apply):
    assert apply(time.utc_month, [-1, 2**62], "bigint") == ["1969-12", None]


def test_format_local_time_truncates_seconds(apply):
    def format_without_seconds(value):
        return time.format_local_time(
            time.epoch_to_timestamp(value), "+08:00", seconds=False
        )

    assert apply(format_without_seconds, [AS_OF - 1], "bigint") == ["2026-03-04 07:59"]


def test_parse_document_requires_single_valid_json_object(apply):
    valid = ['{"a": "x"}', ' {"a": "w", "a": "x", "b": [1]}\n']
    # Synthetic inputs, deliberately malformed for this test.
    invalid = [
        "",
        '{"a": "x"',
        '{"a": "x"} more',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}],"seal":1}',
        "{'a': 'x'}",
        '{"a": NaN}',
        '[{"a": "x"}]',
        None,
    ]
    actual = apply(
        lambda value: parse_document(value, "struct<a:string>")["a"], valid + invalid
    )
    assert actual == ["x", "x", *[None] * len(invalid)]


def test_date_spine_covers_2020_through_2030(spark):
    summary = (
        date_spine(spark)
        .select(F.count("*"), F.min("date_day"), F.max("date_day"))
        .first()
    )
    assert tuple(summary) == (4018, date(2020, 1, 1), date(2030, 12, 31))
