"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

Split the bits into ``m`` segments that form a ring. If two fingerprints differ in at most ``d``
bits, there is a starting segment from which every chain of ``l`` consecutive segments differs in at
most ``l * d / m`` bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", 2018).

The shortest chains must match exactly, so their bits serve as a shuffle key. Within a key's bucket
the longer chains prune the candidates, and only the remaining pairs get the full Hamming check. An
oversized bucket is split rather than searched: its members share the key's bits, so the other bits
form a smaller ring that partitions it recursively. This bounds bucket size without losing edges.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import Batches, map_batches
from skyledger.operators.joins import join_lookup, union_all
from skyledger.storage.scratch import checkpoint, materialize_to_parquet

_BIT_MASKS = [*(1 << position for position in range(63)), -(1 << 63)]
_ALL_BITS = sum(_BIT_MASKS)
_BUCKET_KEY = ["ring", "start", "key"]


@dataclass(frozen=True)
class Ring:
    """Bit segmentation for a Hamming distance threshold. Masks are signed, like Spark's longs."""

    distance: int
    segments: int

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits in a chain of ``length`` segments."""
        return length * self.distance // self.segments

    def chains(self, ring_mask: int, start: int) -> list[int]:
        """Return the masks of the chains beginning at ``start``, from one segment to the whole ring."""
        bits = [bit for bit in _BIT_MASKS if ring_mask & bit]
        segment_masks = [
            sum(bits[segment :: self.segments]) for segment in range(self.segments)
        ]
        return list(accumulate(segment_masks[start:] + segment_masks[:start]))

    def unkeyed(self, ring_mask: int) -> list[int]:
        """Return, for each start segment, the ring's bits outside the longest exact-match chain."""
        n_exact = sum(self.budget(length + 1) == 0 for length in range(self.segments))
        return [
            ring_mask & ~self.chains(ring_mask, start)[n_exact - 1]
            for start in range(self.segments)
        ]


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int = 512
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connectivity as all pairs within ``max_distance``.

    ``nodes`` has one ``node`` per distinct ``fingerprint``. Each task returns a spanning forest
    of the pairs it finds, so there are fewer edges than bucketed rows.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    cut = Ring(max_distance, 2 * max_distance + 1)
    members = nodes.withColumn("ring", F.lit(_ALL_BITS).cast("long"))
    ring_masks = [_ALL_BITS]
    searchable_dfs = []
    while True:
        keyed = _with_bucket_keys(members, ring_masks, cut)
        bucket_sizes = keyed.groupBy(*_BUCKET_KEY, "unkeyed").count()
        is_splittable = F.bit_count("unkeyed") >= cut.segments
        oversized_buckets = checkpoint(
            bucket_sizes.filter((F.col("count") > bucket_rows) & is_splittable)
        )
        # Safe to collect: at most one mask per segment and ring, regardless of row count.
        ring_masks = oversized_buckets.agg(F.collect_set("unkeyed")).first()[0]
        if not ring_masks:
            break
        flagged = join_lookup(
            keyed, oversized_buckets.drop("unkeyed"), _BUCKET_KEY, "left"
        )
        searchable_dfs.append(flagged.filter(F.col("count").isNull()))
        rows_to_split = flagged.filter(F.col("count").isNotNull())
        members = materialize_to_parquet(
            rows_to_split.select("node", "fingerprint", F.col("unkeyed").alias("ring"))
        )
    buckets = union_all([*searchable_dfs, keyed]).select(
        *_BUCKET_KEY, "node", "fingerprint"
    )
    sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY
    )
    return map_batches(
        sorted_buckets, partial(_link_buckets, cut), "src long, dst long"
    )


def _with_bucket_keys(
    members: DataFrame, ring_masks: list[int], cut: Ring
) -> DataFrame:
    """Explode each member into one row per ``start`` segment and add its bucket ``key``."""
    masks_json = json.dumps(
        {ring_mask: cut.unkeyed(ring_mask) for ring_mask in ring_masks}
    )
    masks = F.from_json(F.lit(masks_json), "map<string,array<long>>")[
        F.col("ring").cast("string")
    ]
    exploded = members.select("*", F.posexplode(masks).alias("start", "unkeyed"))
    return exploded.withColumn("key", F.expr("fingerprint & ~unkeyed"))


def _link_buckets(cut: Ring, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch of sorted rows, buffering the last bucket until it is complete."""
    buffered = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.vstack(
            [buffered, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        in_last_bucket = (rows[:, :3] == rows[-1, :3]).all(axis=1)
        buffered = rows[in_last_bucket]
        yield _build_spanning_forest(cut, rows[~in_last_bucket])
    yield _build_spanning_forest(cut, buffered)


def _build_spanning_forest(cut: Ring, rows: np.ndarray) -> pa.RecordBatch:
    nodes, node_idx = np.unique(rows[:, 3], return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(cut, rows):
        roots = _union_pairs(roots, node_idx[left], node_idx[right])
    has_parent = nodes != nodes[roots]
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[roots][has_parent]})


def _find_close_pairs(
    cut: Ring, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-bucket rows that pass every chain check, one row offset at a time."""
    key_changed = np.ones((len(rows), 3), bool)
    key_changed[1:] = rows[1:, :3] != rows[:-1, :3]
    bucket_ids = np.cumsum(key_changed.any(axis=1))
    is_new_chain = key_changed[:, :2].any(axis=1)
    masks = np.array(
        [cut.chains(*pair) for pair in rows[is_new_chain, :2].tolist()], np.int64
    )
    chain_idx = np.cumsum(is_new_chain) - 1
    fingerprints = rows[:, 4]
    candidates = np.flatnonzero(bucket_ids[1:] == bucket_ids[:-1])
    offset = 1
    while len(candidates):
        left = candidates
        diff_bits = fingerprints[candidates] ^ fingerprints[candidates + offset]
        # The last chain covers the whole ring, so it is the full Hamming check.
        for length in filter(cut.budget, range(1, cut.segments + 1)):
            chain_diff_bits = (diff_bits & masks[chain_idx[left], length - 1]).view(
                np.uint64
            )
            within_budget = np.bitwise_count(chain_diff_bits) <= cut.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        yield left, left + offset
        offset += 1
        candidates = candidates[candidates + offset < len(rows)]
        candidates = candidates[
            bucket_ids[candidates] == bucket_ids[candidates + offset]
        ]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find, mapping each element to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
