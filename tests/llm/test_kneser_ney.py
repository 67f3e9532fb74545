"""Test the language model against a pure-Python implementation of the Kneser-Ney recursion."""

import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from skyledger.llm import task_files
from skyledger.llm.hash_arrays import HashArrays
from skyledger.llm.kneser_ney import (
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    whitespace_tokens,
    with_conflicting_columns,
)

START, END = "<start mark>", "<end mark>"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        self.seen = Counter(ngram[-1] for ngram in counts[order].elements())
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.discounted = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram_counts in counts.values():
            counts_of_counts = Counter(ngram_counts.values())
            discounts = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in ngram_counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [
            *[START] * (self.order - 1),
            *whitespace_tokens(lower_ascii(text)),
            END,
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.seen) + 1)
        backoff_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        if not self.total[context]:
            return backoff_prob
        return (
            self.discounted.get(ngram, 0) + self.freed[context] * backoff_prob
        ) / self.total[context]


def chain_text(seed: int, words: int = 60) -> str:
    """Generate Markov chain text in which most words depend on the previous word."""
    rng = random.Random(seed)
    state = seed % 200
    tokens = []
    for _ in range(words):
        state = rng.choice(
            [
                (state * 7 + 1) % 200,
                (state * 3 + 2) % 200,
                state // 2,
                rng.randrange(200),
            ]
        )
        tokens.append(f"W{state}")
    return " ".join(tokens)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(3, 0, 0, 0)
        == estimate_discounts(1, 1, 90, 1)
        == [0.5, 1.0, 1.5]
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(shuffling, tmp_path, order):
    train_rows = [*enumerate(map(chain_text, range(80))), *edge_case_rows()]
    eval_rows = [*train_rows, (90, chain_text(90)), (91, "w1 never seen W8")]
    train_language_model(
        documents(shuffling, train_rows), str(tmp_path), order, shard_tokens=10_000
    )
    model = LanguageModel.load(shuffling, str(tmp_path))
    reference = ReferenceModel([text for _, text in train_rows], order)
    assert (model.tokens, model.distinct) == (
        reference.seen.total(),
        len(reference.seen),
    )
    docs = with_conflicting_columns(documents(shuffling, eval_rows), "score")
    scored_rows = model.score(docs, keep=docs.columns).collect()
    assert len(scored_rows) == len(eval_rows)
    smoothed_total = reference.seen.total() + 0.5 * (len(reference.seen) + 1)
    for row in scored_rows:
        ngrams = reference.grams(row.text)
        counts = [reference.seen[ngram[-1]] for ngram in ngrams]
        assert (row.n_tokens, row.n_known) == (len(ngrams), sum(map(bool, counts)))
        assert row.score == pytest.approx(
            sum(math.log10(reference.chance(ngram)) for ngram in ngrams)
        )
        expected_unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        assert row.unigram_score == pytest.approx(expected_unigram_score)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize(
    "context", [(START, START), ("w1", "w8"), ("unseen", "w8"), ("a", "b")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceModel(list(map(chain_text, range(80))), order=3)
    assert sum(
        reference.chance((*context, word)) for word in [*reference.seen, "?"]
    ) == pytest.approx(1)


def test_held_out_score_beats_unigram_and_shuffled_baselines(spark, tmp_path):
    train_df = documents(spark, enumerate(map(chain_text, range(300))))
    model = train_language_model(train_df, str(tmp_path))
    words = chain_text(999, 400).split()
    eval_rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    original, shuffled = sorted(model.score(documents(spark, eval_rows)).collect())
    assert original.score > 0.7 * original.unigram_score
    assert shuffled.perplexity > 10 * original.perplexity
    with pytest.raises(FileExistsError):
        train_language_model(train_df, str(tmp_path))


def test_handles_empty_training_corpus(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).collect() == []
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )


def test_executors_fetch_model_when_storage_is_not_mounted(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, enumerate(map(chain_text, range(5))))
    model = train_language_model(docs, str(tmp_path / "model"), order=2)
    expected = sorted(model.score(docs).collect())
    monkeypatch.setattr(task_files, "is_mounted", lambda uri: False)
    assert sorted(model.score(docs).collect()) == expected
    assert not Path(SparkFiles.get(f"{model.name}-2-grams")).exists()
    cached_contents = {
        file.read_bytes() for file in Path(SparkFiles.get("skyledger-cache")).iterdir()
    }
    shards = list((tmp_path / "model" / f"{model.name}-words").glob("*.arrow"))
    assert shards and all(shard.read_bytes() in cached_contents for shard in shards)


def test_fetches_shards_lazily_and_only_once(spark, tmp_path, monkeypatch):
    table = HashArrays(f"file://{tmp_path}", shards=2, width=1)
    for shard in range(2):
        table.write(shard, np.array([shard], np.uint64), [np.array([shard + 7])])
    fetched, open_file = [], task_files.open_file
    monkeypatch.setattr(task_files, "is_mounted", lambda uri: False)
    monkeypatch.setattr(
        task_files, "open_file", lambda uri: fetched.append(uri) or open_file(uri)
    )
    readers = [table.for_reading() for _ in range(8)]
    assert fetched == []
    with ThreadPoolExecutor(8) as pool:
        actual = list(
            pool.map(
                lambda reader: reader.lookup(np.array([1], np.uint64)).item(), readers
            )
        )
    assert actual == [8] * 8
    assert fetched == [f"{table.folder}/1.arrow"]


@pytest.mark.parametrize("key_bits", [32, 64])
def test_hash_arrays_return_stored_values_and_zero_for_missing_keys(tmp_path, key_bits):
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64))
    table = HashArrays(f"file:{tmp_path}", shards=1, width=1, key_bits=key_bits)
    table.write(0, hashes[::2], [np.arange(1, 1001)])
    assert table.lookup(hashes)[:, 0].tolist() == [
        n for k in range(1, 1001) for n in (k, 0)
    ]
