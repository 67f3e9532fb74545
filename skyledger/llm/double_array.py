"""A double-array trie (Aoe, 1989) of byte strings, with search vectorised over start positions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np

ABSENT = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where byte ``b`` moves from node ``n`` to ``t = base[n] + b`` if ``check[t] == n``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, using first-fit allocation for each node's children."""
        occupied = bytearray(b"\1" * 256)
        base = {}
        check = {}
        value = {}
        queue, search_from = [(0, 0, sorted(entries))], {}
        for node, depth, keys in queue:
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            first_byte, *other_bytes = children
            # Skip slots rejected for the last node with the same fan-out; they are unlikely to fit.
            slot = search_from.get(len(other_bytes), 0)
            while True:
                occupied.extend(bytes(max(0, slot + 1024 - len(occupied))))
                free_slot = occupied.find(0, slot, slot + 512)
                if free_slot >= 0 and not any(
                    occupied[free_slot - first_byte + byte] for byte in other_bytes
                ):
                    break
                slot = slot + 512 if free_slot < 0 else free_slot + 1
            search_from[len(other_bytes)], base[node] = (
                free_slot,
                free_slot - first_byte,
            )
            for byte, group in children.items():
                occupied[base[node] + byte], check[base[node] + byte] = 1, node
                queue.append((base[node] + byte, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, ABSENT), to_dense(value, ABSENT))

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, from length 1 upward.

        A key that starts at position ``i`` may be at most ``max_lengths[i]`` bytes long.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        for length in count(1):
            if not len(starts):
                return
            children = self.base.take(nodes) + data[length - 1 :].take(starts)
            valid_indices = np.flatnonzero(self.check.take(children) == nodes)
            starts = starts.take(valid_indices)
            nodes = children.take(valid_indices)
            values = self.value.take(nodes)
            match_indices = np.flatnonzero(values != ABSENT)
            yield length, starts.take(match_indices), values.take(match_indices)
            active_indices = np.flatnonzero(max_lengths.take(starts) > length)
            starts = starts.take(active_indices)
            nodes = nodes.take(active_indices)
