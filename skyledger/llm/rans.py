"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) of token ids.

A sequence is split into independent blocks that share one frequency table. Within a block, ids are
assigned round-robin to ``LANES`` coders, which interleave their 32-bit words in one stream (Giesen,
2014). A block's checkpoint, its coders' 64-bit states and its word offset, lets it be decoded on
its own. Coding is vectorized across lanes and blocks, one array operation per step.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.batches import lengths_to_offsets, narrowed

LANES = 32
BLOCK_TOKENS = 512 * LANES

# Between ids, a state is normalized to [_STATE_LOWER_BOUND, _STATE_LOWER_BOUND * 2**32).
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)
_BLOCKS_PER_GROUP = 128


class CorruptTokensError(ValueError):
    """Stored tokens don't match their checksum."""


@dataclass(frozen=True)
class FrequencyTable:
    """Token id ``frequencies``, normalized to sum to a power of two."""

    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by scaling per-id counts. Any id that occurs gets a frequency of at least 1."""
        present = counts > 0
        total = 1 << max(int(present.sum()).bit_length() + 5, 12)
        frequencies = (counts * ((total - present.sum()) / counts.sum())).astype(
            np.int64
        ) + present
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.frequencies).astype(np.uint64)

    @cached_property
    def bits(self) -> np.uint64:
        return np.uint64(int(self.starts[-1]).bit_length() - 1)

    @cached_property
    def id_at_slot(self) -> np.ndarray:
        ids = narrowed(np.arange(len(self.frequencies)))
        return np.repeat(ids, self.frequencies.astype(np.int64))


@dataclass(frozen=True)
class EncodedBlocks:
    """Consecutive encoded blocks. Block ``i`` is stored in ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray
    states: np.ndarray
    checksums: np.ndarray


def encode(ids: np.ndarray, table: FrequencyTable) -> EncodedBlocks:
    """Encode a non-empty array of ids. Every id must have a nonzero frequency in ``table``."""
    encoded_groups = []
    for start, end, n_steps in _group_blocks(len(ids)):
        group = ids[start * BLOCK_TOKENS : end * BLOCK_TOKENS]
        padded = np.pad(group, (0, -len(group) % LANES), "edge")
        encoded_groups.append(
            _encode_group(padded.reshape(end - start, n_steps, LANES), table)
        )
    words, lengths, states = map(np.concatenate, zip(*encoded_groups))
    return EncodedBlocks(
        words, lengths_to_offsets(lengths), states, _compute_checksums(ids)
    )


def decode(blocks: EncodedBlocks, n_tokens: int, table: FrequencyTable) -> np.ndarray:
    """Decode all ``n_tokens`` ids stored in ``blocks``.

    Raises:
        CorruptTokensError: if a block doesn't decode to what was written.
    """
    words = np.append(blocks.words, np.uint32(0))
    decoded_groups = [table.id_at_slot[:0]]
    for start, end, n_steps in _group_blocks(n_tokens):
        states = blocks.states[start:end].copy()
        cursors = blocks.bounds[start:end].copy()
        decoded_groups.append(_decode_group(words, cursors, states, n_steps, table))
        if (states != _STATE_LOWER_BOUND).any() or (
            cursors != blocks.bounds[start + 1 : end + 1]
        ).any():
            raise CorruptTokensError("a block doesn't end in its initial state")
    ids = np.concatenate(decoded_groups)[:n_tokens]
    if not np.array_equal(_compute_checksums(ids), blocks.checksums):
        raise CorruptTokensError("a block doesn't match its checksum")
    return ids


def _group_blocks(n_tokens: int) -> list[tuple[int, int, int]]:
    """Group equal-length blocks into ``(start, exclusive end, steps per block)`` ranges."""
    n_full, remainder = divmod(n_tokens, BLOCK_TOKENS)
    groups = [
        (start, min(start + _BLOCKS_PER_GROUP, n_full), BLOCK_TOKENS // LANES)
        for start in range(0, n_full, _BLOCKS_PER_GROUP)
    ]
    return (
        groups + [(n_full, n_full + 1, -(-remainder // LANES))] if remainder else groups
    )


def _compute_checksums(ids: np.ndarray) -> np.ndarray:
    blocks = (
        ids[start : start + BLOCK_TOKENS] for start in range(0, len(ids), BLOCK_TOKENS)
    )
    return np.array([zlib.crc32(block.astype("<u4")) for block in blocks], np.uint32)


def _encode_group(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, ...]:
    """Encode ids of shape (block, step, lane) in reverse step order, so decoding runs forward."""
    states = np.full((len(ids), LANES), _STATE_LOWER_BOUND)
    words = np.empty(ids.shape, np.uint32)
    emitted = np.empty(ids.shape, bool)
    for step in reversed(range(ids.shape[1])):
        step_ids = ids[:, step].astype(np.intp)
        frequencies = table.frequencies[step_ids]
        needs_renorm = states >> (np.uint64(63) - table.bits) >= frequencies
        words[:, step], emitted[:, step] = states, needs_renorm
        quotients, remainders = np.divmod(
            states >> needs_renorm * _WORD_BITS, frequencies
        )
        states = (quotients << table.bits) + remainders + table.starts[step_ids]
    return words[emitted], emitted.sum(axis=(1, 2)), states


def _decode_group(
    words: np.ndarray,
    cursors: np.ndarray,
    states: np.ndarray,
    n_steps: int,
    table: FrequencyTable,
) -> np.ndarray:
    """Decode equal-length blocks, updating their ``cursors`` and ``states`` in place."""
    ids = np.empty((len(states), n_steps, LANES), table.id_at_slot.dtype)
    flat_states = states.reshape(-1)
    slot_mask = table.starts[-1] - np.uint64(1)
    for step in range(n_steps):
        slots = flat_states & slot_mask
        step_ids = table.id_at_slot[slots.view(np.int64)].astype(np.intp)
        ids[:, step] = step_ids.reshape(-1, LANES)
        flat_states[:] = (
            table.frequencies[step_ids] * (flat_states >> table.bits)
            + slots
            - table.starts[step_ids]
        )
        renorm_idx = np.flatnonzero(flat_states < _STATE_LOWER_BOUND)
        block_idx = renorm_idx // LANES
        words_read = np.bincount(block_idx, minlength=len(states))
        cursors += words_read
        word_offsets = (cursors - words_read.cumsum())[block_idx] + np.arange(
            len(renorm_idx)
        )
        flat_states[renorm_idx] = flat_states[renorm_idx] << _WORD_BITS | words.take(
            word_offsets, mode="clip"
        )
    return ids.reshape(-1)
