"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding.

The vocabulary is at most a few megabytes and is serialised with each task, so no shuffle is needed.
Each task deduplicates the words in a batch and segments them with vectorised array operations.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import (
    lengths_to_offsets,
    flatten_strings,
    flatten_lists,
    from_bytes,
    build_list_array,
    narrowed,
    row_sums,
    find_run_starts,
)
from skyledger.llm.double_array import ABSENT, DoubleArrayTrie
from skyledger.llm.tasks import annotate, valid_text

SPACE_MARKER = "▁"

# A character encoded with byte fallback scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary of pieces with log scores, plus a fallback piece for each byte.

    Text is not normalised and literal space markers are encoded with byte fallback, so encoding
    and decoding round-trip exactly.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    within_words: bool

    @classmethod
    def of(
        cls,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        vocab_size: int,
    ) -> "PieceModel":
        """Build a model with ``vocab_size`` ids. Only piece and byte ids decode to any output."""
        if len(byte_ids) != 256:
            raise ValueError(
                "the model needs a fallback piece for each of the 256 bytes"
            )
        piece_bytes = {
            id_: pieces[id_][0].replace(SPACE_MARKER, " ").encode() for id_ in pieces
        }
        scores = np.zeros(vocab_size)
        scores[list(pieces)] = [score for _, score in pieces.values()]
        is_leading_byte = [byte & 0xC0 != 0x80 for byte in range(256)]
        scores[list(byte_ids)] = np.where(
            is_leading_byte, scores.min() - _FALLBACK_PENALTY, 0
        )
        surfaces = piece_bytes | {
            id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)
        }
        return cls(
            trie=DoubleArrayTrie.of({piece: id_ for id_, piece in piece_bytes.items()}),
            scores=scores,
            byte_ids=np.array(byte_ids, np.int32),
            surfaces=pa.array(
                [surfaces.get(id_, b"") for id_ in range(vocab_size)], pa.large_binary()
            ),
            within_words=not any(
                re.search(b"[^ ] ", piece) for piece in piece_bytes.values()
            ),
        )

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file. Executors do not need access to the file.

        A BPE model stores merge ranks instead of the log probabilities of a unigram model, so its
        pieces are assigned log probabilities by Zipf's law, in file order.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        ]
        scores = np.array(processor.get_score(normal_ids))
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(weights / weights.sum())
        byte_ids = sorted(filter(processor.is_byte, ids), key=processor.id_to_piece)
        pieces = dict(zip(normal_ids, zip(processor.id_to_piece(normal_ids), scores)))
        return cls.of(pieces, byte_ids, len(ids))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the highest-scoring ids for each text, prefixing non-empty texts with a space."""
        data, offsets = flatten_strings(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.within_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(data, word_offsets).dictionary_encode()
        segmented = build_list_array(
            *self._segment(*flatten_strings(words.dictionary))
        ).take(words.indices)
        return build_list_array(
            segmented.values,
            segmented.offsets.to_numpy()[word_offsets.searchsorted(offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by ``encode``."""
        ids, list_offsets = flatten_lists(id_lists, ABSENT)
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        data, piece_offsets = flatten_strings(
            self.surfaces.take(valid_ids).fill_null(b"")
        )
        decoded = from_bytes(data, piece_offsets[list_offsets])
        return pc.replace_substring_regex(decoded, "^ ", "").cast(pa.binary())

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every matching piece, and the maximum end per start."""
        positions = np.arange(len(data), dtype=np.int32)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - positions
        single_byte_ids = self.byte_ids[data]
        max_ends = positions + 1
        edges = [(positions, positions + 1, single_byte_ids)]
        for length, starts, ids in self.trie.occurrences(data, remaining_bytes):
            if length == 1:
                single_byte_ids[starts] = ids
            else:
                max_ends[starts] = starts + length
                edges.append((starts, starts + length, ids))
        return (
            *(np.concatenate(column, dtype=np.int32) for column in zip(*edges)),
            max_ends,
        )

    def _segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised Viterbi search over all words and return their piece ids and offsets.

        Words are split into independent spans at positions that no piece crosses. Step ``k``
        relaxes the edges that start ``k`` bytes into their span. Ties go to the longer last piece.
        """
        starts, ends, ids, max_ends = self._lattice(data, offsets)
        span_ends = (
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
            )
            + 1
        )
        span_lengths = np.diff(span_ends, prepend=0)
        depth = narrowed(
            np.arange(len(data)) - np.repeat(span_ends - span_lengths, span_lengths)
        )
        order = np.argsort(depth[starts], kind="stable")
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for step, edges in enumerate(
            np.split(order, find_run_starts(depth[starts[order]])[1:])
        ):
            edge_ends = ends.take(edges)
            path_scores = self.scores.take(ids.take(edges))
            if step:
                path_scores += best_scores.take(starts.take(edges))
            improved = np.flatnonzero(path_scores > best_scores.take(edge_ends))
            edge_ends = edge_ends.take(improved)
            best_scores[edge_ends], backpointers[edge_ends] = path_scores.take(
                improved
            ), edges.take(improved)
        selected_ids = np.full(len(data), ABSENT, np.int32)
        pending_ends = span_ends
        while len(pending_ends):
            edges = backpointers[pending_ends]
            edge_starts = starts[edges]
            selected_ids[edge_starts] = ids[edges]
            pending_ends = edge_starts[depth[edge_starts] > 0]
        is_selected = selected_ids != ABSENT
        return selected_ids[is_selected], lengths_to_offsets(
            row_sums(is_selected, offsets)
        )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode each row's text, returning the ``keep`` columns, piece ``ids`` and ``n_tokens``.

    If ``verify`` is set, a ``round_trip`` column reports whether the ids decode to the input text.
    Null and empty texts produce no ids. Texts are not truncated and rows are not deduplicated.
    Output columns replace any ``keep`` columns with the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        columns = [ids, pc.list_value_length(ids).cast(pa.int64())]
        if verify:
            columns.append(pc.equal(model.decode(ids), texts.cast(pa.binary())))
        return columns

    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return annotate(docs, valid_text(), encode_batch, schema, keep)


def decode_pieces(
    df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and the decoded ``text``.

    Space markers become spaces. Null and empty lists decode to an empty string. Null, control and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = F.col("ids").cast("array<int>")
    decoded_df = annotate(
        df, ids, lambda id_lists: [model.decode(id_lists)], "text binary", keep
    )
    return decoded_df.withColumn("text", valid_text())
