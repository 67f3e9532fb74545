"""Tests comparing the generic operators with brute-force Python implementations."""

import itertools
import math
import random
import re

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators import dedupe, graph, joins, ordering, spatial, temporal
from tests.worlds import collect_sorted_rows

seeds = st.integers(0, 10**6)


@pytest.fixture(params=["small", "large"])
def session(request, spark):
    """Return a session with the default broadcast limit ("small") or a limit of zero ("large")."""
    isolated_session = spark.newSession()
    if request.param == "large":
        isolated_session.conf.set(joins.BROADCAST_LIMIT_CONF_KEY, "0")
    return isolated_session


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def great_circle_km(origin, destination) -> float:
    """Compute the great-circle distance in km from the angle between two unit vectors."""
    a, b = (
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, point) for point in (origin, destination))
    )
    return (
        2
        * 6371
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b]))
    )


def places(rng: random.Random, count: int) -> list[tuple[int, float, float]]:
    """Generate (id, lat, lon) points clustered around the poles, the antimeridian and the axes."""
    edge_cases = [(90, 0), (-90, 0), (0, 180), (0, -180), (0, 0), (0, 90), (65, 180)]
    coordinates = list(edge_cases)
    while len(coordinates) < count:
        lat, lon = rng.choice(
            [*edge_cases, (rng.uniform(-90, 90), rng.uniform(-180, 180))]
        )
        coordinates.append(
            (lat + rng.uniform(-1, 1), lon + rng.uniform(-1, 1) * (1 + 2 * abs(lat)))
        )
    return [
        (point_id, float(lat), float(lon))
        for point_id, (lat, lon) in enumerate(coordinates)
    ]


@pytest.mark.parametrize("radius", [0.5, 50, 3000])
def test_radius_join_returns_exactly_the_pairs_within_radius(session, radius):
    rng = random.Random(radius)
    points, sites = places(rng, 600), places(rng, 60)
    joined_df = spatial.radius_join(
        table(
            session,
            "point latitude longitude",
            [*points, (-1, None, 0.0), (-2, math.nan, 0.0)],
        ),
        table(
            session,
            "site latitude longitude",
            [*sites, (-1, 0.0, None), (-2, math.inf, 0.0)],
        ),
        radius,
    )
    expected = [
        (p[0], s[0])
        for p in points
        for s in sites
        if great_circle_km(p[1:], s[1:]) <= radius
    ]
    assert collect_sorted_rows(joined_df, "point", "site") == expected


@pytest.mark.parametrize("site_count", [1, 3, 300])
def test_nearest_site_matches_at_any_distance(spark, site_count):
    rng = random.Random(site_count)
    points = places(rng, 1500)
    sites = places(rng, site_count + 7)[7:]
    colocated_site = (1000, *sites[0][1:])
    nearest_df = spatial.nearest_site(
        table(spark, "point latitude longitude", [(-1, math.nan, 0.0), *points]),
        table(spark, "site latitude longitude", [colocated_site, *sites]),
        "site",
    )
    expected = [
        (p[0], min(sites, key=lambda s: great_circle_km(p[1:], s[1:]))[0])
        for p in points
    ]
    assert collect_sorted_rows(nearest_df, "point", "site") == [(-1, None), *expected]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(session, how):
    facts_df = table(
        session, "key fact", [([0, 0, 0, 1, 2, None][n % 6], n // 2) for n in range(90)]
    )
    lookup_df = table(
        session, "key label", [(0, "hot"), (1, "one"), (1, None), (None, "null")]
    )
    expected_df = facts_df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        joins.join_lookup(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(joins.BROADCAST_LIMIT_CONF_KEY, "10000")

    def get_join_strategy(label_length: int) -> str:
        lookup_df = isolated_session.range(3).withColumn(
            "label", F.repeat(F.lit("x"), label_length)
        )
        joined_df = joins.join_lookup(isolated_session.range(100), lookup_df, ["id"])
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        return re.search(r"(\w+Join) .*_lookup_id", plan)[1]

    assert get_join_strategy(10) == "BroadcastHashJoin"
    assert get_join_strategy(10_000) == "SortMergeJoin"


def test_unordered_pairs_returns_all_combinations_across_tiles(session):
    pairs_pdf = joins.unordered_pairs(session.range(600), "id").toPandas()
    assert sorted(zip(pairs_pdf.a_id, pairs_pdf.b_id)) == list(
        itertools.combinations(range(600), 2)
    )


def test_select_first_available_uses_one_source_per_key(spark):
    primary_df = table(spark, "run value", [(1, "a"), (1, "a")])
    fallback_df = table(spark, "run value", [(1, "b"), (2, "c")])
    assert collect_sorted_rows(
        joins.select_first_available([primary_df, fallback_df], "run")
    ) == [(1, "a"), (1, "a"), (2, "c")]


def test_deduplication_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    df = table(
        spark, "key version value", [(None, 1, "z"), (None, 2, None), ("k", 1, "a")] * 2
    )
    expected = [(None, 2, None), ("k", 1, "a")]
    assert (
        collect_sorted_rows(dedupe.latest_per_key(df, ["key"], "version")) == expected
    )
    assert (
        collect_sorted_rows(dedupe.greatest_per_key(df, ["key"], ["version"]))
        == expected
    )
    assert collect_sorted_rows(dedupe.least_per_key(df, ["key"], ["value"])) == expected


def test_rank_and_running_max_are_global_across_range_partitions(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).repartition(3)
    assert collect_sorted_rows(ordering.with_rank(df, [F.desc("id")])) == [
        (n, 500 - n) for n in range(500)
    ]
    sparse_col = F.when(F.col("id").isin(40, 430), F.col("id"))
    expected = [
        (n, max((m for m in (40, 430) if m <= n), default=None)) for n in range(500)
    ]
    assert (
        collect_sorted_rows(ordering.running_max(df, ["id"], sparse_col, "last"))
        == expected
    )


@given(seeds)
def test_interval_join_supports_intervals_of_any_length(spark, seed):
    rng = random.Random(seed)
    lengths = [-1, 0, 9, 10, 629, 630, 631, 10**5, 10**15]
    starts = [rng.randrange(-700, 700) for _ in range(60)]
    intervals = [
        (rng.randrange(2), start, start + rng.choice(lengths)) for start in starts
    ]
    points = [
        (rng.randrange(2), rng.choice(intervals)[rng.randrange(1, 3)])
        for _ in range(60)
    ]
    joined_df = temporal.interval_join(
        table(spark, "key start end", [*intervals, (None, 0, 9), (0, None, 9)]),
        table(spark, "key at", [*points, (None, 5), (0, None)]),
        ["key"],
        "start",
        "end",
        "at",
        width=10,
    )
    expected = [
        (k, a, b, t)
        for k, a, b in intervals
        for key, t in points
        if k == key and a <= t <= b
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)


@given(seeds)
def test_previous_interval_is_latest_ending_before_current_start(spark, seed):
    rng = random.Random(seed)
    starts = [rng.randrange(-40, 40) * rng.choice([1, 1, 50]) for _ in range(70)]
    intervals = [
        (rng.randrange(2), t, t + rng.randrange(9), rng.choice("abc")) for t in starts
    ]

    def find_previous(key: int, start: int) -> tuple:
        candidates = [
            (end, label) for k, _, end, label in intervals if k == key and end < start
        ]
        return min(
            candidates,
            key=lambda interval: (-interval[0], interval[1]),
            default=(None, None),
        )

    joined_df = temporal.join_previous_interval(
        table(spark, "key start end label", intervals),
        ["key"],
        "start",
        "end",
        "label",
        width=4,
    )
    left_rows = sorted((key, start, label) for key, start, _, label in intervals)
    assert collect_sorted_rows(joined_df) == [
        (*row, *find_previous(*row[:2])) for row in left_rows
    ]


@given(seeds, st.integers(0, 3), st.integers(0, 3))
def test_window_sums_span_bucket_boundaries(spark, seed, before, after):
    rng = random.Random(seed)
    rows = [
        (rng.randrange(2), rng.randrange(-200, 200), rng.randrange(9))
        for _ in range(700)
    ]
    result_df = temporal.with_window_sum(
        table(spark, "key at value", rows), ["key"], "at", "value", before, after, "sum"
    )
    assert collect_sorted_rows(result_df) == [
        (
            key,
            ts,
            value,
            sum(v for k, t, v in rows if k == key and -before <= t - ts <= after),
        )
        for key, ts, value in sorted(rows)
    ]


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(1)
    edges = {
        (rng.randrange(12), rng.randrange(4, 16)): rng.randrange(1, 50)
        for _ in range(40)
    }
    nodes = sorted({node for edge in edges for node in edge})
    transition_matrix = pd.DataFrame(
        [[edges.get((a, b), 0) for b in nodes] for a in nodes], nodes, nodes
    )
    transition_matrix = transition_matrix.div(
        transition_matrix.sum(axis=1), axis=0
    ).fillna(1 / len(nodes))
    scores = pd.Series(1 / len(nodes), nodes)
    for _ in range(7):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix
    edges_df = table(
        spark, "src dst weight", [(*edge, weight) for edge, weight in edges.items()]
    )
    actual = dict(
        collect_sorted_rows(graph.page_rank(edges_df, iterations=7), "node", "score")
    )
    assert actual == pytest.approx(scores.to_dict(), rel=1e-12)


def test_shortest_hops_respects_edge_direction(spark):
    chain = [(node + 1, node) for node in range(9)]
    edges_df = table(
        spark, "src dst", [*chain, (0, 9), (0, 50), (20, 2), (21, 20), (21, 3)]
    )
    actual = collect_sorted_rows(
        graph.shortest_hops_to(edges_df, table(spark, "node", [(0,)]))
    )
    assert actual == [
        (0, 0, None),
        *((n, n, n - 1) for n in range(1, 10)),
        (20, 3, 2),
        (21, 4, 3),
    ]


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = random.Random(2).sample(range(400), 400)
    chains = [nodes[:300], nodes[300:302], nodes[302:]]
    edges = [
        (7000, 7000),
        *(edge for chain in chains for edge in itertools.pairwise(chain)),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(
        graph.connected_components(table(spark, "src dst", edges))
    ) == sorted(expected)
