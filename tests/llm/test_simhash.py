"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import pytest
import xxhash

from skyledger.llm.pigeonring import Ring, find_spanning_edges
from skyledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    prose,
    whitespace_tokens,
    with_conflicting_columns,
)
from tests.worlds import collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = whitespace_tokens(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_pairs_within_hamming_distance_pass_pigeonring_filter():
    ring = Ring(distance=2, segments=5)
    for ring_mask in (-1, *ring.unkeyed(-1)):
        chains = [ring.chains(ring_mask, start) for start in range(5)]
        for first_bit, second_bit in itertools.combinations_with_replacement(
            range(64), 2
        ):
            diff_mask = 1 << first_bit | 1 << second_bit
            chain_distances = [
                [(diff_mask & mask).bit_count() for mask in chain] for chain in chains
            ]
            assert any(
                all(n <= ring.budget(k) for k, n in enumerate(distances, 1))
                for distances in chain_distances
            )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(0, 512), (2, 8), (3, 512)])
def test_spanning_edges_match_brute_force_components(shuffling, distance, bucket_rows):
    rng = random.Random(distance)
    values = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        flippable_bits = rng.sample(range(64), 24)
        for _ in range(120):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
            )
    fingerprints = dict(enumerate(rng.sample(sorted(values), len(values))))
    rows = [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()]
    nodes_df = shuffling.createDataFrame(rows, "node long, fingerprint long")
    edges = find_spanning_edges(nodes_df, distance, bucket_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    original = prose(1, 1500)
    variants = [f"{original} {prose(n, n)}" for n in range(0, 40, 2)] + [
        original.upper()
    ]
    rows = [
        *enumerate([prose(2, 300), *reversed(variants), original]),
        *edge_case_rows(),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    fingerprints_with_id = {
        doc_id: bits for doc_id, bits in fingerprints.items() if doc_id is not None
    }
    expected = find_connected_components(
        fingerprints_with_id, find_near_duplicate_pairs(fingerprints_with_id, 2)
    )
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "node")
    )
    assert sorted(map(tuple, groups_df.collect()), key=str) == sorted(
        (
            (doc_id, to_signed_int64(fingerprints[doc_id]), expected.get(doc_id))
            for doc_id, _ in rows
        ),
        key=str,
    )
    assert any(
        fingerprints_with_id[node] != fingerprints_with_id[root]
        for node, root in expected.items()
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(shuffling):
    rows = [(5, prose(1, 50)), (3, prose(1, 50)), (3, prose(1, 50)), (4, prose(2, 50))]
    docs_df = with_conflicting_columns(
        documents(shuffling, [*rows, (7, None), (8, " "), (None, "")]), "first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "first") == [
        (doc_id, "extra") for doc_id in (None, 3, 4, 7)
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
