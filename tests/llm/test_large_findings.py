"""Test that deduplication output is unchanged when the matches exceed the broadcast limit."""

from collections import Counter

import pytest

from skyledger.llm.line_chunks import remove_repeated_chunks
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.operators.joins import BROADCAST_LIMIT_CONF_KEY
from skyledger.storage.scratch import materialize_to_parquet
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns


@pytest.mark.parametrize("operator", [remove_repeated_chunks, drop_near_duplicates])
def test_bitmap_prefilter_does_not_change_results(spark, operator):
    rows = [(n, f"{prose(n % 300, 9)}\n{prose(-1 - n % 300, 9)}") for n in range(600)]
    low_limit_session = spark.newSession()
    low_limit_session.conf.set(BROADCAST_LIMIT_CONF_KEY, "4096")
    baseline_df, prefiltered_df = (
        operator(
            materialize_to_parquet(
                with_conflicting_columns(
                    documents(session, rows + edge_case_rows()), "_page", "_bits"
                )
            )
        )
        for session in (spark, low_limit_session)
    )
    assert "_may_match" in prefiltered_df._jdf.queryExecution().analyzed().toString()
    assert prefiltered_df.dtypes == baseline_df.dtypes
    assert Counter(map(repr, prefiltered_df.collect())) == Counter(
        map(repr, baseline_df.collect())
    )
