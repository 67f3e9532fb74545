"""A generalised suffix automaton over the words of benchmark items, stored as flat arrays.

The automaton accepts every contiguous word sequence of any item in linear space (Blumer et al.,
1985). Streaming a text through it yields the longest match ending at each word.

A *window* is a word sequence long enough to count as benchmark contamination. Each window's state
is marked with its length and the items that contain it. A window ends at a word if it is no longer
than the match there and its state is the current state or one of its suffix-link ancestors.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np

from skyledger.llm.batches import lengths_to_offsets

UNKNOWN = -1


class SuffixAutomaton:
    """A zero-copy view of the arrays from ``build_automaton``, which may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = {name: memoryview(values) for name, values in arrays.items()}

    def _get(self, names: str) -> list[memoryview]:
        return [self._arrays[name] for name in names.split()]

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        edge_offsets, labels, targets, links, lengths = self._get(
            "edges labels targets links lengths"
        )
        state = match_length = 0
        for word in words:
            while word != UNKNOWN:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, word, edge_offsets[state], end)
                if edge < end and labels[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            else:
                state = match_length = 0
            yield state, match_length

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start, end, window index and match length of each window occurrence."""
        nearest_marked, links, window_offsets, widths = self._get(
            "marked links windows widths"
        )
        for end, (state, match_length) in enumerate(self.matches(words), 1):
            while state := nearest_marked[state]:
                for window in range(window_offsets[state], window_offsets[state + 1]):
                    if widths[window] <= match_length:
                        yield end - widths[window], end, window, match_length
                state = links[state]

    def items_of(self, window: int) -> Sequence[int]:
        """Return the indices of the items that contain a window."""
        item_offsets, items = self._get("owners items")
        return items[item_offsets[window] : item_offsets[window + 1]]


def build_automaton(
    items: Sequence[Sequence[int]], widths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Build the automaton arrays. Item ``i``'s windows are its n-grams of ``widths[i]`` words."""
    edges, links, lengths = _build_states(items)
    sorted_edges = [sorted(outgoing.items()) for outgoing in edges]
    arrays = {
        "edges": lengths_to_offsets([len(outgoing) for outgoing in sorted_edges]),
        "labels": np.fromiter((word for word, _ in chain(*sorted_edges)), np.int32),
        "targets": np.fromiter(
            (target for _, target in chain(*sorted_edges)), np.int32
        ),
        "links": np.array(links, np.int32),
        "lengths": np.array(lengths, np.int32),
    }
    automaton = SuffixAutomaton(arrays)
    items_by_window = defaultdict(set)
    for item_index, (words, width) in enumerate(zip(items, widths)):
        for start in range(len(words) - width + 1 if words else 0):
            *_, window = automaton.matches(words[start : start + width])
            items_by_window[window].add(item_index)
    windows = sorted(items_by_window)
    states = np.array([state for state, _ in windows], np.int64)
    nearest_marked = np.zeros(len(links), np.int32)
    nearest_marked[states] = states
    for state in np.argsort(lengths)[1:]:
        nearest_marked[state] = nearest_marked[state] or nearest_marked[links[state]]
    return arrays | {
        "marked": nearest_marked,
        "windows": lengths_to_offsets(np.bincount(states, minlength=len(links))),
        "widths": np.array([width for _, width in windows], np.int32),
        "owners": lengths_to_offsets(
            [len(items_by_window[window]) for window in windows]
        ),
        "items": np.fromiter(
            chain(*(items_by_window[window] for window in windows)), np.int32
        ),
    }


def _build_states(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Compute each state's outgoing edges, suffix link and maximum length by online construction."""
    edges: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        edges.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return an edge's target, cloning it unless it is exactly one word longer than ``state``."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(edges[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for words in items:
        last = 0
        for word in words:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return edges, links, lengths
