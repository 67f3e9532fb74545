"""A lookup table from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

The table is sharded by ``hash % shards``, and each shard is written by one task. Within a shard, a
directory maps each hash prefix to its bucket offset, so only the bits after the prefix are stored.
Rows are dictionary-encoded because most entries share the same few rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.batches import (
    lengths_to_offsets,
    hash_rows,
    narrowed,
    find_run_starts,
)
from skyledger.llm.task_files import (
    mmap_arrays,
    get_mmap_uri,
    pack_arrays,
    write_file_atomically,
)

# Stay well below the operating system's per-process limit on memory mappings.
_MAX_MAPPED_SHARDS = 8192


def group_by_shard(
    hashes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty shard's id with the indices of its hashes, in ascending order."""
    shard_ids = narrowed(hashes % np.uint64(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _mmap_shard(uri: str) -> dict[str, np.ndarray]:
    """Memory-map a shard and add a sliding window view of its keys.

    The keys are padded by the largest bucket size, so a full window exists at every offset.
    """
    arrays = mmap_arrays(uri)
    max_bucket_size = len(arrays["keys"]) - len(arrays["row_of"])
    return arrays | {"keys_from": sliding_window_view(arrays["keys"], max_bucket_size)}


@dataclass(frozen=True)
class HashArrays:
    """A handle to a table with ``width`` counts per entry, cheap to send to tasks.

    With ``key_bits=64`` the full hash is compared. ``key_bits=32`` nearly halves the file size,
    but about one lookup in a billion is a false positive that returns another hash's entry.
    """

    folder: str
    shards: int
    width: int
    key_bits: int = 64

    def write(
        self,
        shard: int,
        hashes: np.ndarray,
        columns: Sequence[np.ndarray],
        **metadata: np.ndarray,
    ) -> None:
        """Write a shard's sorted, distinct hashes. Every shard must be written, even if empty."""
        prefix_bits = max(len(hashes).bit_length() - 3, 1)
        buckets, keys = self._split(hashes, prefix_bits)
        _, unique_indices, row_ids = np.unique(
            hash_rows(columns), return_index=True, return_inverse=True
        )
        bucket_sizes = np.bincount(buckets, minlength=1 << prefix_bits)
        arrays = {
            "directory": narrowed(lengths_to_offsets(bucket_sizes)),
            "keys": np.pad(keys, (0, max(bucket_sizes.max(), 1))),
            "row_of": narrowed(row_ids),
            "rows": narrowed(
                np.column_stack([column[unique_indices] for column in columns]).ravel()
            ),
        }
        write_file_atomically(self._address(shard), pack_arrays(arrays | metadata))

    def for_reading(self) -> "HashArrays":
        """Return a handle that tasks can use for lookups. Call after all shards are written."""
        return replace(self, folder=get_mmap_uri(self.folder))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is not found."""
        counts = np.zeros((len(hashes), self.width), np.int64)
        for shard, indices in group_by_shard(hashes, self.shards):
            arrays = self.open(shard)
            directory = arrays["directory"]
            buckets, keys = self._split(
                hashes[indices], len(directory).bit_length() - 1
            )
            offsets = directory[buckets].astype(np.int64)
            offsets += (arrays["keys_from"][offsets] == keys[:, None]).argmax(axis=1)
            hit = (arrays["keys"][offsets] == keys) & (offsets < directory[buckets + 1])
            counts[indices[hit]] = arrays["rows"].reshape(-1, self.width)[
                arrays["row_of"][offsets[hit]]
            ]
        return counts

    def open(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's arrays and metadata. The memory mappings are cached on this instance."""
        return self._mapped(self._address(shard))

    @cached_property
    def _mapped(self) -> Callable[[str], dict[str, np.ndarray]]:
        return lru_cache(_MAX_MAPPED_SHARDS)(_mmap_shard)

    def _address(self, shard: int) -> str:
        return f"{self.folder}/{shard}.arrow"

    def _split(
        self, hashes: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes << np.uint64(prefix_bits) >> np.uint64(64 - self.key_bits)
        buckets = (hashes >> np.uint64(64 - prefix_bits)).astype(np.int64)
        return buckets, keys.astype(f"uint{self.key_bits}")
