"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.batches import (
    SPACED_WORD_TRANSLATION,
    lengths_to_offsets,
    flatten_strings,
    expand_ranges,
    row_sums,
    split_words,
)
from skyledger.llm.pigeonring import find_spanning_edges
from skyledger.llm.tasks import annotate, valid_text
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import join_lookup, join_sparse
from skyledger.storage.scratch import materialize_to_parquet

SEED = 42


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words, text_offsets = split_words(texts, SPACED_WORD_TRANSLATION)
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, word_offsets = flatten_strings(
        pc.binary_join_element_wise(words, empty, space)
    )
    widths = np.minimum(np.diff(text_offsets), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(text_offsets) - widths + 1, 0)
    first_words = expand_ranges(text_offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    text_bytes = data.tobytes()
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], SEED) for start, end in spans],
        np.uint64,
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    for byte, plane in enumerate(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            bit_counts = row_sums(plane >> bit & 1, shingle_offsets)
            fingerprints |= (2 * bit_counts > shingle_counts).astype(
                np.uint64
            ) << np.uint64(8 * byte + bit)
    return fingerprints.view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    Text is split on ASCII whitespace and A to Z are lowercased. Shingles are ``shingle_words``
    words joined by spaces and are not deduplicated; a shorter text is a single shingle. Documents
    are linked if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Fingerprints are deduplicated
    before the search, so a large group of exact duplicates costs one row. ``bucket_rows`` limits
    the work per key and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Texts are not
    truncated. Duplicate rows get the same result. Each id is assumed to identify one text; if
    several texts share an id, their groups may merge. Rows with a null id create no links and have
    a null component. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [fingerprint_texts(texts, shingle_words)]

    fingerprints_df = materialize_to_parquet(
        annotate(docs, valid_text(), fingerprint_batch, "fingerprint long", ["doc_id"])
    )
    doc_id = F.col("doc_id").cast("long")
    by_fingerprint = fingerprints_df.filter(doc_id.isNotNull()).groupBy("fingerprint")
    nodes_df = materialize_to_parquet(
        by_fingerprint.agg(F.min(doc_id).alias("node"), F.max(doc_id).alias("last"))
    )
    edges_df = find_spanning_edges(nodes_df.drop("last"), max_distance, bucket_rows)
    components_df = join_lookup(
        nodes_df, connected_components(edges_df), ["node"], "left"
    )
    min_ids_df = components_df.withColumn("least", F.coalesce("component", "node"))
    duplicate_groups_df = min_ids_df.filter(F.col("least") < F.col("last")).select(
        "fingerprint", "least"
    )
    component_id = F.when(doc_id.isNotNull(), F.coalesce("least", doc_id))
    return join_lookup(
        fingerprints_df, duplicate_groups_df, ["fingerprint"], "left"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 512,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving the input columns.

    The row with the minimum id is kept; if several rows share that id, one is chosen arbitrarily.
    Rows with a null id belong to no group and are always kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance, bucket_rows)
    id_stats_df = groups_df.groupBy(F.col("doc_id").cast("long").alias("key_id")).agg(
        F.min("component_id").alias("first"), F.count("doc_id").alias("rows")
    )
    duplicate_ids_df = materialize_to_parquet(
        id_stats_df.filter((F.col("first") < F.col("key_id")) | (F.col("rows") > 1))
    )
    keyed_df = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("key_id")
    )
    deduplicated_df = join_sparse(
        keyed_df, duplicate_ids_df.select("key_id"), ["key_id"], "left_anti"
    )
    tied_ids_df = duplicate_ids_df.filter(F.col("first") == F.col("key_id")).select(
        "key_id"
    )
    if not tied_ids_df.isEmpty():
        tied_docs_df = join_sparse(keyed_df, tied_ids_df, ["key_id"], "left_semi")
        deduplicated_df = deduplicated_df.unionByName(
            tied_docs_df.groupBy("key_id").agg(F.first("doc").alias("doc"))
        )
    return deduplicated_df.select("doc.*")
