"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity.

Training takes one shuffle for the vocabulary and one per order. The task that aggregates a shard
writes it as sorted hash arrays and emits two inputs for the next lower order: continuation counts
for its n-grams' suffixes, and successor statistics for their contexts. Only a few totals are
collected to the driver. Scoring needs no shuffle: workers memory-map the arrays they need.

The folder holds ``model.json``, ``<name>-words/`` (word hash to id and count) and for each order
``<name>-<n>-grams/`` (n-gram hash to count and, below the highest order, its successors' total
count and how many occur once, twice and more often). Nothing is pruned or quantised.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    SPACED_WORD_TRANSLATION,
    Words,
    lengths_to_offsets,
    hash_rows,
    hash_texts,
    narrowed,
    expand_ranges,
    row_sums,
    rebatch,
)
from skyledger.llm.frames import text_or_empty
from skyledger.llm.hash_arrays import HashArrays
from skyledger.llm.tallies import BLOCK_SCHEMA, Tally, sum_by_shard
from skyledger.llm.tasks import (
    Batches,
    annotate,
    require_empty_folder,
    map_batches,
    valid_text,
)
from skyledger.storage.files import Folder

# Id 0 is for out-of-vocabulary words. The end-of-text token is the empty string, with a normal id.
_START_ID, _FIRST_WORD_ID = 1, 2

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

# Bytes of text per batch. Larger batches give denser blocks and fewer shard accesses.
_TALLY_BYTES, _SCORE_BYTES = 13 << 20, 7 << 20
_TEXT_BYTES_PER_NEW_WORD = 16


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the location of its arrays and their summary statistics.

    Attributes:
        name: a random id that distinguishes its arrays from those of other models on a machine.
        shards: the number of files for each order, starting at 1.
        tokens: the number of training tokens, including end-of-text tokens.
        distinct: the number of distinct tokens.
        discounts: the discounts for counts of 1, 2 and 3+ for each order, starting at 1.
        unigrams: the sum of the lowest order's counts, and how many of them are 1, 2 and 3+.
    """

    folder: str
    name: str
    word_shards: int
    shards: list[int]
    tokens: int
    distinct: int
    discounts: list[list[float]]
    unigrams: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by ``train_language_model``, even if its folder has since moved."""
        model_dir = Folder(spark, folder)
        return cls(
            **json.loads(model_dir.read_text("model.json")) | {"folder": model_dir.uri}
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score each row's text, returning the ``keep`` columns and these likelihood metrics.

        * ``n_tokens``: its words plus the end-of-text token; ``n_known``: those seen in training.
        * ``score``: the log10 probability of the text; ``perplexity``: per token.
        * ``unigram_score``: a baseline score from a unigram model with add-0.5 smoothing.

        Null text is treated as empty and has only the end-of-text token. Out-of-vocabulary words
        share one extra vocabulary entry, so every score is finite. Texts are never truncated,
        duplicate rows are each scored, and the new columns replace kept ones of the same names.
        """
        path_prefix = f"{self.folder}/{self.name}"
        tables = _word_table(path_prefix, self.word_shards), *_ngram_tables(
            path_prefix, self.shards
        )
        vocabulary, *ngram_tables = (table.for_reading() for table in tables)
        schema = "n_tokens long, n_known long, unigram_score double, score double"
        score_batch = partial(self._score_texts, vocabulary, ngram_tables)
        scored = annotate(docs, valid_text(), score_batch, schema, keep, _SCORE_BYTES)
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def _score_texts(
        self, vocabulary: HashArrays, ngram_tables: list[HashArrays], texts: pa.Array
    ) -> list:
        stream = _TokenStream(texts, vocabulary, len(ngram_tables))
        positions = stream.places
        probs = np.full(len(positions), 1 / (self.distinct + 1))
        context_stats = np.array([self.unigrams])
        for order, (table, discounts) in enumerate(
            zip(ngram_tables, self.discounts), 1
        ):
            rows = stream.look_up(table, order)
            count = rows[positions, 0]
            total = context_stats[:, 0]
            discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
            backoff_mass = sum(
                context_stats[:, 1 + bucket] * discounts[bucket] for bucket in range(3)
            )
            np.divide(
                discounted_count + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
            context_stats = rows[positions - 1, 1:]
        token_counts = stream.counts[stream.codes[positions]]
        unigram_probs = (token_counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        log_probs = (
            row_sums(np.log10(p), stream.bounds, np.float64)
            for p in (unigram_probs, probs)
        )
        return [
            np.diff(stream.bounds),
            row_sums(token_counts > 0, stream.bounds),
            *log_probs,
        ]


def train_language_model(
    docs: DataFrame, folder: str, order: int = 3, shard_tokens: int = 1_000_000
) -> LanguageModel:
    """Train on all n-grams of all texts, saving to a new ``folder`` that every executor can access.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is
    appended. Null text is treated as empty, and duplicate rows are each counted. With an empty
    corpus, every token has probability 1. A task needs about 150 bytes of memory per token of
    ``shard_tokens``; raise it with executor memory to get fewer files. It doesn't affect scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark, name = docs.sparkSession, uuid.uuid4().hex
    model_dir = require_empty_folder(spark, folder)
    texts = docs.select(valid_text())
    path_prefix = f"{model_dir.uri}/{name}"
    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    vocabulary = _word_table(
        path_prefix, 1 + total_bytes // (_TEXT_BYTES_PER_NEW_WORD * shard_tokens)
    )
    n_tokens, n_distinct = _count_words(texts, vocabulary)
    n_shards = max(
        math.ceil(n_tokens / shard_tokens), spark.sparkContext.defaultParallelism
    )
    ngram_tables = _ngram_tables(
        path_prefix, [vocabulary.shards, *[n_shards] * (order - 1)]
    )
    _count_ngrams(texts, vocabulary.for_reading(), ngram_tables)
    counts_of_counts = _compute_counts_of_counts(
        spark, [table.for_reading() for table in ngram_tables]
    )
    total, n1, n2, *n3_plus = counts_of_counts[0]
    model = LanguageModel(
        folder=model_dir.uri,
        name=name,
        word_shards=vocabulary.shards,
        shards=[table.shards for table in ngram_tables],
        tokens=n_tokens,
        distinct=n_distinct,
        discounts=[
            estimate_discounts(*order_counts[1:5]) for order_counts in counts_of_counts
        ],
        unigrams=[total, n1, n2, sum(n3_plus)],
    )
    model_dir.create("model.json", json.dumps(asdict(model)).encode())
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = [
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _word_table(path_prefix: str, n_shards: int) -> HashArrays:
    return HashArrays(f"{path_prefix}-words", n_shards, width=2)


def _ngram_tables(path_prefix: str, shard_counts: Sequence[int]) -> list[HashArrays]:
    return [
        HashArrays(
            f"{path_prefix}-{order}-grams",
            n_shards,
            1 if order == len(shard_counts) else 5,
            key_bits=32,
        )
        for order, n_shards in enumerate(shard_counts, 1)
    ]


def _hash_tokens(words: Words) -> np.ndarray:
    """Return the hash of each distinct word, followed by that of the end-of-text token."""
    return np.append(hash_texts(words.distinct), hash_texts(pa.array([""])))


class _TokenStream:
    """A batch of texts as one sequence of ``codes``, each text with start padding and an end token.

    ``ids`` and training ``counts`` are indexed by code. ``places`` holds the token positions,
    excluding start padding, and ``bounds`` holds each text's offsets into ``places``.
    """

    def __init__(self, texts: pa.Array, vocabulary: HashArrays, order: int):
        words = Words.of(texts, SPACED_WORD_TRANSLATION)
        ids, self.counts = vocabulary.lookup(hash_rows([_hash_tokens(words)])).T
        self.ids = narrowed(np.append(ids, _START_ID))
        end_code = len(words.distinct)
        start_code = len(words.distinct) + 1
        lengths = np.diff(words.bounds) + 1
        padded_offsets = lengths_to_offsets(lengths + order - 1)
        self.bounds = lengths_to_offsets(lengths)
        self.places = expand_ranges(padded_offsets[1:] - lengths, lengths)
        self.codes = np.full(padded_offsets[-1], start_code, np.int32)
        self.codes[self.places] = np.insert(words.codes, words.bounds[1:], end_code)

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the word ids of the n-gram ending at each position, one column per word."""
        ids = self.ids[self.codes]
        return [np.roll(ids, lag) for lag in reversed(range(order))]

    def look_up(self, table: HashArrays, order: int) -> np.ndarray:
        """Return the table row for the n-gram ending at each position."""
        if order == 1:
            return table.lookup(hash_rows([self.ids]))[self.codes]
        return table.lookup(hash_rows(self.grams(order)))


def _count_words(texts: DataFrame, table: HashArrays) -> tuple[int, int]:
    """Write the vocabulary and return the total and distinct token counts."""

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _TALLY_BYTES):
            words = Words.of(batch["text"], SPACED_WORD_TRANSLATION)
            counts = np.append(np.bincount(words.codes), len(batch))
            yield from Tally.of([_hash_tokens(words)], [counts]).blocks(
                table.shards
            ).to_batches()

    def write_shard(shard: int, tally: Tally) -> pa.Table:
        """Write a vocabulary shard. Frequent words get small ids, which compress well."""
        counts = tally.counts[0].astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        table.write(
            shard, tally.hashes, [_FIRST_WORD_ID + ranks * table.shards + shard, counts]
        )
        return pa.table({"tokens": [int(counts.sum())], "words": [len(counts)]})

    blocks = map_batches(texts, count_batches, BLOCK_SCHEMA)
    totals = sum_by_shard(
        blocks, table.shards, (1, 1), write_shard, "tokens long, words long"
    )
    return tuple(totals.groupBy().sum().first())


def _count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, tables: list[HashArrays]
) -> None:
    max_order = len(tables)

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _TALLY_BYTES):
            stream = _TokenStream(batch["text"], vocabulary, max_order)
            ngrams = [column[stream.places] for column in stream.grams(max_order)]
            ones = np.ones(len(stream.places), np.uint8)
            yield from Tally.of(ngrams, [ones]).blocks(tables[-1].shards).to_batches()

    blocks = map_batches(texts, count_batches, BLOCK_SCHEMA)
    for order in range(max_order, 0, -1):
        table = tables[order - 1]
        write_shard = partial(
            _write_shard_and_emit_lower_order, table, tables[max(order - 2, 0)].shards
        )
        blocks = sum_by_shard(
            blocks, table.shards, (order, table.width), write_shard, BLOCK_SCHEMA
        )
    blocks.write.format("noop").mode("append").save()


def _write_shard_and_emit_lower_order(
    table: HashArrays, lower_shards: int, shard: int, tally: Tally
) -> pa.Table:
    """Write a shard of one order and return the blocks it contributes to the next lower order."""
    counts = tally.counts[0]
    counts_of_counts = np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)
    counts_of_counts[0] = counts.sum()
    table.write(shard, tally.hashes, tally.counts, spectrum=counts_of_counts)
    if len(tally.keys) == 1:
        return Tally.of([counts[:0]], []).blocks(lower_shards)
    is_observed = counts > 0
    ngrams = [key[is_observed] for key in tally.keys]
    counts = counts[is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    ones = np.ones(len(counts), np.uint8)
    context_stats = [zeros, counts, counts == 1, counts == 2, counts > 2]
    suffix_stats = [ones, zeros, zeros, zeros, zeros]
    keys = [np.concatenate(pair) for pair in zip(ngrams[:-1], ngrams[1:])]
    lower_tally = Tally.of(
        keys, [np.concatenate(pair) for pair in zip(context_stats, suffix_stats)]
    )
    return lower_tally.blocks(lower_shards)


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[HashArrays]
) -> list[list[int]]:
    """Return each order's total count and its number of n-grams with counts 1, 2, 3, 4 and 5+."""
    columns = ["order", "total", "n1", "n2", "n3", "n4", "more"]

    def read_shard_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [order, *table.open(shard)["spectrum"]]
                for order, table in enumerate(tables)
                for shard in batch["id"].to_pylist()
                if shard < table.shards
            ]
            yield pa.record_batch(list(np.array(rows, np.int64).T), names=columns)

    schema = ", ".join(f"`{name}` long" for name in columns)
    shard_ids = spark.range(max(table.shards for table in tables))
    totals = (
        map_batches(shard_ids, read_shard_stats, schema)
        .groupBy("order")
        .sum(*columns[1:])
    )
    return [list(row[1:]) for row in sorted(totals.collect())]
