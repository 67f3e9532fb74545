"""Personal data (PII) detection by bootstrapping (Brin, 1998; Agichtein and Gravano, 2000).

The seeds are e-mail addresses, IP addresses, card numbers, phone numbers, and identifiers preceded
by a cue phrase. A mention's lexical patterns are the one to three words just before or after it.
Patterns and instances form a bipartite graph that Spark scores iteratively: a pattern is scored by
the known instances it occurs with, and a high-confidence pattern propagates its score to adjacent
unknown identifiers, which then support further patterns. All counts cover the whole corpus, and
neither side of the graph is collected to the driver.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    BARE_WORD_TRANSLATION,
    Words,
    hash_rows,
    hash_texts,
    rebatch,
)
from skyledger.llm.frames import BARE_WORD_PATTERN, ROW_KEY, join_findings, row_key
from skyledger.llm.hash_arrays import HashArrays
from skyledger.llm.mentions import CANDIDATE, find_mention_spans
from skyledger.llm.tasks import (
    Batches,
    annotate,
    require_empty_folder,
    map_batches,
    map_groups,
    valid_text,
)
from skyledger.operators.joins import join_lookup, union_all
from skyledger.storage.scratch import (
    SizedCheckpoint,
    checkpoint_with_size,
    new_scratch_path,
    materialize_to_parquet,
)

# Phrases that signal a private identifier, and the confidence assigned to one that follows them.
CUE_PHRASES = (
    "account number",
    "api key",
    "iban",
    "passport number",
    "password",
    "social security number",
    "ssn",
    "token",
)
_CUE_CONFIDENCE = 0.9

_PATTERN_WORDS = 3
_CONTEXT_CHARS = 100
_PHRASES_PER_SHARD = 1_000_000

# An unknown identifier next to a pattern lowers its confidence less than an ordinary word does.
_UNKNOWN_WEIGHT = 0.25

# An instance is accepted only if cues and patterns match at least this fraction of its mentions, so
# a model number seen in thousands of contexts isn't flagged for following "contact" once.
_MIN_SUPPORTING_SHARE = 0.02

_PATTERN_KEY = ["side", "phrase"]
_WORD = re.compile(BARE_WORD_PATTERN)
_MENTIONS_SCHEMA = (
    "mentions array<struct<kind:string,start:long,end:long,value:string,"
    "patterns:array<struct<side:string,phrase:string>>>>"
)


@dataclass(frozen=True)
class PersonalData:
    """The result of ``find_personal_data``.

    Attributes:
        documents: every input row with its ``spans``: ``start`` and exclusive ``end`` in code
            points, ``kind`` and ``confidence``, sorted by position.
        patterns: the accepted patterns: the ``phrase``, the ``side`` of the mention it occurs on,
            its ``support`` (number of known instances) and its ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_support: int = 3,
    min_confidence: float = 0.6,
    iterations: int = 5,
) -> PersonalData:
    """Find seed identifiers in all texts and bootstrap further identifiers from their contexts.

    ``seeds`` may list additional known identifiers in a ``value`` column. A pattern's confidence is
    ``known / (known + unknown / 4 + ordinary + 1)``, where ``known`` is the summed confidence of its
    distinct known instances, ``unknown`` counts its other instances and ``ordinary`` counts its
    occurrences with no adjacent identifier. This keeps common words and heavily duplicated pages
    from producing patterns. An instance gets the confidence of its best cue or accepted pattern,
    unless nearly all its mentions have neither, and every occurrence is then tagged with the kind
    ``identifier``. The search stops when no new instance is found, or after ``iterations`` rounds.

    Null and empty texts have no spans. Spans of different kinds may overlap. Texts are never
    truncated, duplicate rows get the same spans, and ``spans`` replaces an input column of that
    name.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    mentions = materialize_to_parquet(_extract_mentions(docs))
    edges = mentions.select("instance", F.inline("patterns"))
    edges = materialize_to_parquet(edges.groupBy(*_PATTERN_KEY, "instance").count())
    patterns = materialize_to_parquet(_count_patterns(docs, edges, min_support))
    contexts = _aggregate_contexts(mentions.filter(F.col("kind") == CANDIDATE))

    seed_dfs = [mentions.filter(F.col("kind") != CANDIDATE).select("instance")]
    if seeds is not None:
        seed_dfs.append(seeds.select(_hash_instance(F.col("value"))))
    is_cue = (F.col("side") == "before") & F.col("phrase").isin(*CUE_PHRASES)
    cue_matches = contexts.filter(is_cue).withColumn(
        "confidence", F.lit(_CUE_CONFIDENCE)
    )
    known = _expand_known_instances(
        union_all(seed_dfs).withColumn("confidence", F.lit(1.0)), cue_matches
    )
    meets_thresholds = (F.col("support") >= min_support) & (
        F.col("confidence") >= min_confidence
    )
    for _ in range(iterations):
        accepted = checkpoint_with_size(
            _score_patterns(edges, patterns, known.rows).filter(meets_thresholds)
        )
        previous_count = known.count
        if accepted.count:
            pattern_matches = join_lookup(
                contexts, accepted.rows.drop("support"), _PATTERN_KEY
            )
            known = _expand_known_instances(
                known.rows, cue_matches.unionByName(pattern_matches)
            )
        if known.count == previous_count:
            break

    mentions_by_row = join_lookup(mentions, known.rows, ["instance"]).groupBy(*ROW_KEY)
    spans = F.sort_array(F.collect_set(F.struct("start", "end", "kind", "confidence")))
    joined = join_findings(docs, mentions_by_row.agg(spans.alias("spans")))
    annotated_doc = F.col("doc").withField("spans", F.coalesce("spans", F.array()))
    return PersonalData(
        joined.select(annotated_doc.alias("doc")).select("doc.*"), accepted.rows
    )


def _aggregate_contexts(mentions: DataFrame) -> DataFrame:
    """Return one row per instance, ``context`` (the words on both sides) and pattern.

    Each row has the ``count`` of mentions in that context, and the per-instance totals
    ``all_mentions`` and ``all_contexts``.
    """
    context_counts = mentions.groupBy("instance", "patterns").count()
    totals = context_counts.groupBy("instance").agg(
        F.sum("count").alias("all_mentions"), F.count("*").alias("all_contexts")
    )
    contexts = materialize_to_parquet(join_lookup(context_counts, totals, ["instance"]))
    context_hash = F.xxhash64("patterns").alias("context")
    return contexts.select(*totals.columns, context_hash, "count", F.inline("patterns"))


def _expand_known_instances(known: DataFrame, matches: DataFrame) -> SizedCheckpoint:
    """Add instances with enough support in ``matches``, keeping each instance's highest confidence.

    A mention counts once however many of its patterns match. The share is also computed over
    distinct contexts, so that duplicates of a page that only quotes a secret can't outweigh its cue.
    """
    count_cols = ["count", "all_mentions", "all_contexts"]
    contexts = matches.groupBy("instance", "context", *count_cols).agg(
        F.max("confidence").alias("confidence")
    )
    share = F.greatest(
        F.sum("count") / F.max("all_mentions"), F.count("*") / F.max("all_contexts")
    )
    candidates = contexts.groupBy("instance").agg(
        F.when(share >= _MIN_SUPPORTING_SHARE, F.max("confidence"))
    )
    combined = known.union(candidates.toDF(*known.columns).dropna())
    return checkpoint_with_size(
        combined.groupBy("instance").agg(F.max("confidence").alias("confidence"))
    )


def _hash_instance(value: Column) -> Column:
    """Hash a value up front, so that raw identifiers aren't listed in any scratch table."""
    return F.xxhash64(value.cast("string")).alias("instance")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract every seed and candidate mention with its position, ``instance`` and ``patterns``."""
    candidate_docs = docs.select(*row_key(), valid_text()).filter(
        F.col("text").rlike("[0-9@_]")
    )
    annotated = annotate(
        candidate_docs,
        F.col("text"),
        _extract_mentions_batch,
        _MENTIONS_SCHEMA,
        ROW_KEY,
    )
    exploded = annotated.select(*ROW_KEY, F.inline("mentions"))
    return exploded.select(
        *ROW_KEY, "kind", "start", "end", _hash_instance(F.col("value")), "patterns"
    )


def _extract_mentions_batch(texts: pa.Array) -> list[pa.Array]:
    patterns_type = pa.list_(pa.struct({"side": pa.string(), "phrase": pa.string()}))
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
    }
    mentions = [
        [
            (
                kind,
                start,
                end,
                text[start:end],
                _extract_context_patterns(text, start, end),
            )
            for kind, start, end in find_mention_spans(text)
        ]
        for text in texts.to_pylist()
    ]
    return [
        pa.array(mentions, pa.list_(pa.struct(fields | {"patterns": patterns_type})))
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[tuple[str, str]]:
    """Return ``(side, phrase)`` pairs for the n-grams immediately before and after a span."""

    def tokenize(snippet: str) -> list[str]:
        return _WORD.findall(snippet.encode().lower().decode())

    before = tokenize(text[max(start - _CONTEXT_CHARS, 0) : start])[-_PATTERN_WORDS:]
    after = tokenize(text[end : end + _CONTEXT_CHARS])[:_PATTERN_WORDS]
    return [
        *(("before", " ".join(before[first:])) for first in range(len(before))),
        *(("after", " ".join(after[: last + 1])) for last in range(len(after))),
    ]


def _count_patterns(docs: DataFrame, edges: DataFrame, min_support: int) -> DataFrame:
    """Count ``instances`` and ``ordinary`` occurrences of patterns that can reach ``min_support``."""
    totals = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    eligible = totals.filter(F.col("instances") >= min_support)
    keyed = checkpoint_with_size(
        annotate(
            eligible, F.col("phrase"), _compute_phrase_keys, "key long", totals.columns
        )
    )
    occurrences = _count_phrases(docs, keyed.rows.select("key"), keyed.count)
    ordinary_count = F.greatest(F.col("occurrences") - F.col("mentions"), F.lit(0))
    pattern_counts = join_lookup(keyed.rows, occurrences, ["key"])
    return pattern_counts.select(
        *_PATTERN_KEY, "instances", ordinary_count.alias("ordinary")
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word n-gram hashes and their text indices, for each n from 1 to ``_PATTERN_WORDS``."""
    words = Words.of(texts, BARE_WORD_TRANSLATION)
    hashes = hash_texts(words.distinct)[words.codes]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    for length in range(1, _PATTERN_WORDS + 1):
        n_ngrams = max(len(hashes) - length + 1, 0)
        same_text = text_idx[:n_ngrams] == text_idx[length - 1 :]
        yield hash_rows([hashes[k : k + n_ngrams] for k in range(length)])[
            same_text
        ], text_idx[:n_ngrams][same_text]


def _compute_phrase_keys(phrases: pa.Array) -> list[np.ndarray]:
    keys = np.zeros(len(phrases), np.uint64)
    for hashes, phrase_idx in _hash_ngrams(phrases):
        keys[phrase_idx] = hashes
    return [keys.view(np.int64)]


def _count_phrases(docs: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Count the ``occurrences`` of each phrase ``key`` across all texts.

    The phrase table grows with the corpus, so workers memory-map it from the shared folder, and
    only the counts of matched phrases are shuffled.
    """
    spark = docs.sparkSession
    n_shards = 1 + n_keys // _PHRASES_PER_SHARD
    table = HashArrays(
        require_empty_folder(spark, new_scratch_path(spark, "phrases")).uri,
        n_shards,
        width=1,
    )
    unsigned_key = F.pmod(F.col("key").cast("decimal(21,0)"), F.expr(f"{2**64}BD"))
    sharded_keys = keys.withColumn("shard", (unsigned_key % n_shards).cast("long"))
    all_shards = union_all(
        [sharded_keys, spark.range(n_shards, numPartitions=1).toDF("shard")]
    )
    map_groups(all_shards, ["shard"], partial(_store_keys, table), "shard long").count()
    count_fn = partial(_count_keys, table.for_reading())
    partial_counts = map_batches(
        docs.select(valid_text()), count_fn, "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("occurrences"))


def _store_keys(table: HashArrays, group: pa.Table) -> pa.Table:
    hashes = np.unique(group["key"].drop_null().to_numpy().view(np.uint64))
    table.write(group["shard"][0].as_py(), hashes, [np.ones(len(hashes), np.uint8)])
    return group.select(["shard"]).slice(0, 1)


def _count_keys(table: HashArrays, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        for hashes, _ in _hash_ngrams(batch["text"]):
            keys, counts = np.unique(
                hashes[table.lookup(hashes)[:, 0] > 0], return_counts=True
            )
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})


def _score_patterns(
    edges: DataFrame, patterns: DataFrame, known: DataFrame
) -> DataFrame:
    """Compute each pattern's ``support`` and ``confidence`` from the known instances.

    Confidences are summed as decimals, so that the result doesn't depend on row order.
    """
    pattern_support = (
        join_lookup(edges, known, ["instance"])
        .groupBy(*_PATTERN_KEY)
        .agg(
            F.count("*").alias("support"),
            F.sum(F.col("confidence").cast("decimal(7,6)"))
            .cast("double")
            .alias("known"),
        )
    )
    penalty = (
        _UNKNOWN_WEIGHT * (F.col("instances") - F.col("support"))
        + F.col("ordinary")
        + 1
    )
    confidence = F.col("known") / (F.col("known") + penalty)
    scored = pattern_support.join(patterns, _PATTERN_KEY).withColumn(
        "confidence", confidence
    )
    return scored.select(*_PATTERN_KEY, "support", "confidence")
