"""Encode text with the ``tokenizers`` library, caching token ids per word."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.batches import Words, lengths_to_offsets, flatten_strings

_IDENTITY_TRANSLATION = bytes(range(256))
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_CHARS = 32

# Synthetic text with every kind of word separator, next to characters that may interact across it.
_PROBE_TEXT = " Two  words.\n\n'S 12\t3 ́e\r\nΟΔΟΣ Σ ,\x0b;\x0c日本 語 x \n"


class WordTokenizer:
    """Produces the same ids as ``tokenizers``, without added special tokens, padding or truncation.

    If a tokenizer discards whitespace, encoding a text is equivalent to encoding each word and
    concatenating the ids. Words repeat, so a bounded cache saves most of the work. A probe text
    checks this equivalence; tokenizers that fail the check fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memory: dict[str, bytes] = {}
        probe = Words.of(pa.array([_PROBE_TEXT]), _IDENTITY_TRANSLATION)
        words = probe.distinct.take(probe.codes).to_pylist()
        per_word_ids = [self._whole(word) for word in words]
        self.by_words = (
            self._whole(_PROBE_TEXT) == b"".join(per_word_ids)
            and self._each(words) == per_word_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if self.by_words:
            words = Words.of(texts, _IDENTITY_TRANSLATION)
            data, offsets = flatten_strings(
                self._recall(words.distinct).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            encoded = pa.array(map(self._whole, texts.to_pylist()), pa.large_binary())
            data, offsets = flatten_strings(encoded)
        return data.view(np.uint32), offsets // 4

    def _recall(self, distinct: pa.Array) -> pa.Array:
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        cache = self._memory
        encoded = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(indices, self._each([words[i] for i in indices])):
                encoded[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_CHARS:
                    cache[words[i]] = ids
        if len(cache) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(cache) - _REMEMBERED_WORDS * 3 // 4):
                cache.popitem()
        return pa.array(encoded, pa.large_binary())

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def _each(self, words: list[str]) -> list[bytes]:
        """Encode a batch of words in one call, then split the ids per word using token offsets."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        data = np.array(encoding.ids, np.uint32).tobytes()
        token_starts = [start for start, _ in encoding.offsets]
        byte_offsets = (
            4
            * np.searchsorted(
                token_starts, lengths_to_offsets([len(word) + 1 for word in words])
            )
        ).tolist()
        return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """Return one tokenizer per worker process, so that its word cache is reused across tasks."""
    return WordTokenizer(definition)
