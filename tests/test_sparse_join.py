"""A sparse join matches a regular join while shuffling few unmatched fact rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators import joins

FACTS, KEYS = 20_000, 1_000
LOOKUP_FITS = 1 << 20
BITMAP_FITS = 8192
NOTHING_FITS = 0


def make_join_inputs(spark, broadcast_limit: int, keys: int = KEYS):
    """Build both join sides with null, duplicate and unmatched keys of different integer widths."""
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_CONF_KEY, str(broadcast_limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = session.range(FACTS).selectExpr(
        "int(nullif(id div 2, 7)) AS key", "id AS fact"
    )
    lookup = session.range(keys).selectExpr(
        "(nullif(id div 2, 3) - 9) * 20 AS key", "id AS note"
    )
    return facts, lookup


@pytest.mark.parametrize(
    ("how", "broadcast_limit", "keys"),
    [
        *(
            (how, BITMAP_FITS, 2 * KEYS)
            for how in ("inner", "left", "left_semi", "left_anti")
        ),
        ("left", BITMAP_FITS, 60_000),
        ("left", LOOKUP_FITS, KEYS),
        ("left", NOTHING_FITS, KEYS),
        ("left", NOTHING_FITS, 0),
    ],
)
def test_sparse_join_matches_regular_join(spark, how, broadcast_limit, keys):
    facts, lookup = make_join_inputs(spark, broadcast_limit, keys)
    actual = joins.join_sparse(facts, lookup, ["key"], how)
    expected = facts.join(lookup, "key", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_sparse_join_shuffles_few_unmatched_facts(spark):
    facts, lookup = make_join_inputs(spark, BITMAP_FITS)
    facts.sparkSession.conf.set("spark.sql.shuffle.partitions", "1")
    joined = joins.join_sparse(facts, lookup, ["key"], "left")
    joined_pdf = joined.withColumn("task", F.spark_partition_id()).toPandas()
    matched = joined_pdf[joined_pdf.note.notna()]
    shuffled = joined_pdf[joined_pdf.task.isin(matched.task)]
    assert joined_pdf.fact.nunique() == FACTS
    assert shuffled.fact.nunique() < matched.fact.nunique() + FACTS / 20
