"""Benchmark decontamination: remove test items from training texts.

Tasks build one suffix automaton per size-bounded benchmark partition and write it to shared
storage. Workers then memory-map the automata and scan the corpus in one pass, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    BARE_WORD_TRANSLATION,
    Words,
    flatten_strings,
    from_bytes,
    expand_ranges,
)
from skyledger.llm.frames import BARE_WORD_PATTERN, find_all, quoted
from skyledger.llm.suffix_automaton import UNKNOWN, SuffixAutomaton, build_automaton
from skyledger.llm.task_files import (
    mmap_arrays,
    get_mmap_uri,
    pack_arrays,
    write_file_atomically,
)
from skyledger.llm.tasks import annotate, require_empty_folder, map_groups, valid_text
from skyledger.storage.scratch import new_scratch_path

_FINDINGS_SCHEMA = (
    "text string, n_words long, n_hit long, longest_match long, item_ids array<string>,"
    " spans array<struct<start:long,end:long>>"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_WORD = re.compile(BARE_WORD_PATTERN)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove passages that overlap ``benchmark`` from the ``text`` column, keeping every row.

    The benchmark needs ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. A word sequence shared with one item is a match
    if it has at least ``min_words`` words or covers ``min_coverage`` of the item, so a short item
    matches when it appears in full. New matches created by a removal are also removed. The added
    columns all describe the original text:

    * ``n_words`` and ``n_hit``: the total and matched word counts.
    * ``spans``: the matched word ranges, with zero-based ``start`` and exclusive ``end``.
    * ``item_ids``: the ids of the matched items, as sorted strings.
    * ``longest_match``: the length of the longest match, or 0.

    Null and empty texts have no words and are left unchanged; null and empty items match nothing.
    Items without an id are removed but not listed, and benchmark items are deduplicated. Texts are
    scanned in full regardless of length, duplicate rows are each scanned, and the added columns
    overwrite input columns of the same name. ``part_bytes`` is the target amount of benchmark text
    per automaton and does not affect the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    folder = require_empty_folder(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "benchmark")
    ).uri
    items = benchmark.select(valid_text("item_id"), valid_text()).distinct()
    is_short = (
        F.size(find_all(F.col("text"), BARE_WORD_PATTERN)) * min_coverage
        <= min_words - 1
    )
    partitioned_df = _partition_items(items, is_short, part_bytes)
    build_index = partial(_build_partition_index, folder, min_words, min_coverage)
    index_rows = map_groups(
        partitioned_df, ["part"], build_index, "file string"
    ).collect()
    scanner = _ContaminationScanner(
        [f"{get_mmap_uri(folder)}/{row.file}" for row in index_rows]
    )
    text_col = F.make_valid_utf8(F.col("text").cast("string"))
    scanned_df = annotate(
        docs, text_col, scanner.describe, _FINDINGS_SCHEMA, docs.columns
    )
    input_columns = [name for name in docs.columns if name in scanned_df.columns]
    return scanned_df.select(
        *map(quoted, dict.fromkeys(input_columns + scanned_df.columns))
    )


def _partition_items(items: DataFrame, is_short: Column, part_bytes: int) -> DataFrame:
    """Add each item's hash partition id as ``part``. Short items are partitioned separately so
    that only their automata need to scan short word sequences."""
    sizes = dict(items.groupBy(is_short).agg(F.sum(F.octet_length("text"))).collect())
    num_long_parts, num_short_parts = (
        1 + sizes.get(key, 0) // part_bytes for key in (False, True)
    )
    item_hash = F.xxhash64("item_id", "text")
    short_part_id = num_long_parts + F.pmod(item_hash, num_short_parts)
    part_id = F.when(is_short, short_part_id).otherwise(
        F.pmod(item_hash, num_long_parts)
    )
    return items.withColumn("part", part_id)


def _hash_bigrams_to_slots(codes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each bigram to a slot using Fibonacci hashing. ``num_slots`` must be a power of 2."""
    codes = codes.astype(np.uint32)
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) & np.uint32(num_slots - 1)


def _build_partition_index(
    folder: str, min_words: int, min_coverage: float, items: pa.Table
) -> pa.Table:
    words = Words.of(items["text"].combine_chunks(), BARE_WORD_TRANSLATION)
    coverage_words = np.ceil(np.round(np.diff(words.bounds) * min_coverage, 9))
    window_sizes = np.clip(coverage_words, 1, min_words).astype(int).tolist()
    encoded_items = [
        codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    arrays = build_automaton(encoded_items, window_sizes)
    arrays["pairs"] = np.zeros(8 << len(words.codes).bit_length(), np.uint8)
    arrays["pairs"][_hash_bigrams_to_slots(words.codes, len(arrays["pairs"]))] = 1
    arrays["words"], arrays["word_bounds"] = flatten_strings(words.distinct)
    arrays["ids"], arrays["id_bounds"] = flatten_strings(
        items["item_id"].combine_chunks()
    )
    file = f"{items['part'][0]}.arrow"
    write_file_atomically(f"{folder}/{file}", pack_arrays(arrays))
    return pa.table({"file": [file]})


@dataclass
class _ContaminationMatches:
    """Benchmark matches found in a single text."""

    windows: list[tuple[int, int]] = field(default_factory=list)
    items: set[str] = field(default_factory=set)
    longest: int = 0

    def spans(self) -> list[tuple[int, int]]:
        """Merge overlapping or adjacent windows into sorted spans."""
        merged: list[tuple[int, int]] = []
        for start, end in sorted(self.windows):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        return merged


class _PartitionIndex:
    """A memory-mapped automaton with its vocabulary, bigram filter and item ids."""

    def __init__(self, file: str):
        arrays = mmap_arrays(file)
        self.automaton = SuffixAutomaton(arrays)
        self.vocabulary = from_bytes(
            arrays["words"], arrays["word_bounds"], pa.large_string()
        )
        self.ids = from_bytes(arrays["ids"], arrays["id_bounds"], pa.large_string())
        self.pairs = arrays["pairs"].view(bool)
        self.shortest = int(arrays["widths"].min(initial=np.iinfo(np.int32).max))

    def scan(self, words: Words, matches: Sequence[_ContaminationMatches]) -> None:
        """Add the benchmark windows found in each text to its entry in ``matches``."""
        window_hits = set()
        for row, start, end, window, match_length in self._occurrences(words):
            matches[row].windows.append((start, end))
            matches[row].longest = max(matches[row].longest, match_length)
            window_hits.add((row, window))
        item_hits = {
            (row, item)
            for row, window in window_hits
            for item in self.automaton.items_of(window)
        }
        for row, item in item_hits:
            matches[row].items.add(self.ids[item].as_py())

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(row, start, end, window, match_length)`` for each matching window.

        Matches cannot cross a text boundary, or a word or bigram that appears in no item. Runs
        between these breaks are skipped if they are shorter than the smallest window.
        """
        vocab_ids = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        tokens = np.insert(vocab_ids[words.codes], words.bounds[1:], UNKNOWN)
        text_starts = words.bounds + np.arange(len(words.bounds))
        in_vocab = tokens != UNKNOWN
        bigram_hits = (
            in_vocab[:-1]
            & in_vocab[1:]
            & self.pairs[_hash_bigrams_to_slots(tokens, len(self.pairs))]
        )
        starts = np.flatnonzero(in_vocab & np.append(True, ~bigram_hits))
        lengths = np.flatnonzero(in_vocab & np.append(~bigram_hits, True)) + 1 - starts
        is_candidate = lengths >= self.shortest
        # Extend each run by one position for a sentinel that resets the automaton.
        positions = expand_ranges(starts[is_candidate], lengths[is_candidate] + 1)
        runs = tokens[positions]
        runs[np.cumsum(lengths[is_candidate] + 1) - 1] = UNKNOWN
        for start, end, window, match_length in self.automaton.windows(
            memoryview(runs)
        ):
            row = int(text_starts.searchsorted(positions[start], "right")) - 1
            word_offset = int(positions[start] - text_starts[row])
            yield row, word_offset, word_offset + end - start, window, match_length


@dataclass
class _ContaminationScanner:
    files: list[str]

    @cached_property
    def _parts(self) -> list[_PartitionIndex]:
        return [_PartitionIndex(file) for file in self.files]

    def describe(self, texts: pa.Array) -> list:
        n_words, matches = self._find(texts.fill_null(""))
        spans = [row_matches.spans() for row_matches in matches]
        is_contaminated = pa.array(map(bool, spans), pa.bool_())
        cleaned = self._clean(
            texts.filter(is_contaminated).to_pylist(), list(filter(None, spans))
        )
        return [
            pc.replace_with_mask(texts, is_contaminated, pa.array(cleaned, texts.type)),
            n_words,
            pa.array(
                [sum(end - start for start, end in row_spans) for row_spans in spans],
                pa.int64(),
            ),
            pa.array([row_matches.longest for row_matches in matches], pa.int64()),
            pa.array(
                [sorted(row_matches.items - {""}) for row_matches in matches],
                pa.list_(pa.string()),
            ),
            pa.array(spans, _SPANS_TYPE),
        ]

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, list[_ContaminationMatches]]:
        words = Words.of(texts, BARE_WORD_TRANSLATION)
        matches = [_ContaminationMatches() for _ in range(len(texts))]
        for partition in self._parts:
            partition.scan(words, matches)
        return np.diff(words.bounds), matches

    def _clean(self, texts: list[str], spans: list[list[tuple[int, int]]]) -> list[str]:
        pending = dict(enumerate(spans))
        while pending:
            for row, row_spans in pending.items():
                texts[row] = _remove_word_spans(texts[row], row_spans)
            _, matches = self._find(
                pa.array([texts[row] for row in pending], pa.string())
            )
            pending = {
                row: row_matches.spans()
                for row, row_matches in zip(pending, matches)
                if row_matches.windows
            }
        return texts


def _remove_word_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Remove each word span and its trailing separators, up to the next word or newline."""
    word_offsets = [word.span() for word in _WORD.finditer(text)] + [
        (len(text), len(text))
    ]
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : word_offsets[start][0]])
        line_break = text.find("\n", word_offsets[end - 1][1], word_offsets[end][0])
        cursor = word_offsets[end][0] if line_break < 0 else line_break
    return "".join(segments) + text[cursor:]
