"""Vectorised steps on one batch of texts inside a task.

Rows of varying length are held flat, with ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working memory is some tens of bytes per byte of text, so batches are cut to this size.
SLICE_BYTES = 2 << 20

# Byte translations that lower A to Z; the second also blanks all other ASCII but digits.
SPACED_WORD_TRANSLATION = bytes(range(256)).lower()
BARE_WORD_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in SPACED_WORD_TRANSLATION
)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """The bounds of consecutive rows with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each row, zero for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def split_row_ranges(bounds: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of whole rows that each hold at most ``size`` units and one more row."""
    firsts = find_run_starts(bounds[:-1] // size).tolist()
    return list(zip(firsts, [*firsts[1:], len(bounds) - 1]))


def rebatch(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes, or list elements, of a column."""
    for batch in _coalesce_batches(batches, size * 3 // 4):
        values = batch.column(column)
        length_of = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for first, last in split_row_ranges(
            lengths_to_offsets(length_of(values).fill_null(0).to_numpy()), size
        ):
            yield batch.slice(first, last - first)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], least_bytes: int
) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            joined = pa.concat_batches(held) if held[1:] else batch
            held = []
            size = 0
            yield joined
    if held:
        yield pa.concat_batches(held)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    content, bounds: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """The inverse of ``flat_bytes``, as large binary or large string values."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array, for_null: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a list column, end to end, and their bounds. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(for_null).to_numpy(), lengths_to_offsets(lengths)


def build_list_array(values, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_words(texts: pa.Array, translation: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space in the translated texts, and each text's bounds."""
    content, bounds = flatten_strings(texts)
    translated = from_bytes(
        content.tobytes().translate(translation), bounds, pa.large_string()
    )
    parts = pc.ascii_split_whitespace(translated)
    filled = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(filled), lengths_to_offsets(
        row_sums(filled, parts.offsets.to_numpy())
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts as ``codes`` into their ``distinct`` spellings."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        words, bounds = split_words(texts, translation)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of integer columns. For a single column it is one-to-one."""
    hashes = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        hashes ^= column.astype(np.uint64, copy=False)
        # The multipliers of the SplitMix64 generator.
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes *= np.uint64(multiplier)
            hashes ^= hashes >> np.uint64(31)
    return hashes


def narrowed(values: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
