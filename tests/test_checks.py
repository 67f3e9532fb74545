"""Test that data quality checks detect injected violations without false positives."""

import pytest

from skyledger.quality import checks
from skyledger.quality.suite import audit_contract, declared_checks
from skyledger.schemas import MARTS, SchemaMismatch
from skyledger.settings import DAY
from skyledger.settings import Settings
from tests.worlds import AS_OF, collect_sorted_rows

EXPECTED_VIOLATIONS = {
    checks.not_null("code"): 2,
    checks.unique("code"): 1,
    checks.unique("km"): 2,
    checks.is_icao_code("code"): 1,
    checks.accepted_values("code", ["qaaa"]): 3,
    checks.accepted_range("km", 0, 5000): 1,
    checks.is_recent_epoch("epoch", AS_OF): 3,
}


@pytest.fixture(scope="module")
def faulty(spark):
    rows = [
        ("QAAA", 0.0, 946684800),
        ("QAAA", 0.0, 946684799),
        ("QAAA", 5000.0, AS_OF + DAY),
        ("qaaa", 5000.0, AS_OF + DAY + 1),
        (None, 5000.1, AS_OF * 1000),
        (None, None, None),
    ]
    return spark.createDataFrame(rows, "code string, km double, epoch bigint")


def test_count_failures_reports_all_checks_in_one_row(faulty):
    assert collect_sorted_rows(
        checks.count_failures(faulty, list(EXPECTED_VIOLATIONS))
    ) == [(6, list(EXPECTED_VIOLATIONS.values()))]


def test_failing_rows_match_expected_violation_counts(faulty):
    assert {
        check: checks.get_failing_rows(faulty, check).count()
        for check in EXPECTED_VIOLATIONS
    } == EXPECTED_VIOLATIONS


def test_suite_has_expected_check_and_column_counts():
    fields = [field for schema in MARTS.values() for field in schema]
    assert sum(map(len, declared_checks(Settings(AS_OF)).values())) == 38
    assert (len(fields), sum(not field.nullable for field in fields)) == (52, 33)


def test_audit_contract_rejects_schema_drift(faulty):
    with pytest.raises(SchemaMismatch, match="missing column ident"):
        audit_contract("congestion_now", faulty, MARTS["congestion_now"])
