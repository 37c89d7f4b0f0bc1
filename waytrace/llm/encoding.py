"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets
from waytrace.llm.tasks import MIB, cache_per_worker
from waytrace.llm.texts import pre_tokenize, hash_bytes, utf8_bytes

# Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 96 * MIB
_WORDS_PER_CALL = 500
_WORDS_PER_LINE = 100
_SEPARATOR = " ~"
_SLOT_BITS = 22
_PUNCTUATION = '!"#$%&()*+,-./:;<=>?@'
_PROBE = "It's one.\n\nTwo,  3 45\tdéjà vu !\n  of the end \n" + "and".join(
    _PUNCTUATION
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter that gives tasks one encoder per worker. Only the driver needs the file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: Encoder(tokenizer_json))


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    If no token spans a word and the following whitespace or punctuation, a text's ids are the
    concatenation of its words' ids, so each word is encoded once and stored in a bounded cache.
    Falls back to encoding whole texts if the tokenizer fails this check on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._marks = "".join(
            char for char in _PUNCTUATION if char not in added_tokens
        ).encode()
        self._separator = self._ask(pa.array([_SEPARATOR])).values
        self._forget()
        probe = pa.array([_PROBE])
        self._wordwise = np.array_equal(
            self._by_words(probe).values, self._ask(probe).values
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Return the token ids of each string, appending ``end_id`` if given."""
        ids = self._by_words(texts) if self._wordwise else self._ask(texts)
        if end_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _by_words(self, texts: pa.Array) -> RaggedArray:
        unique_words, word_idx = pre_tokenize(utf8_bytes(texts), self._marks)
        cache_idx = self._cache_entries(unique_words)
        ids = self._ids.take(cache_idx).take(word_idx.values)
        return RaggedArray(ids.values, ids.offsets[word_idx.offsets])

    def _cache_entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > _CACHE_BYTES
        ):
            self._forget()
        # Prefilter by truncated hash to rule out most cache entries before comparing strings.
        word_bytes = utf8_bytes(unique_words)
        hashes = hash_bytes(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
        )
        slots = (hashes >> (64 - _SLOT_BITS)).astype(np.intp)
        slot_mask = np.zeros(2**_SLOT_BITS, bool)
        slot_mask[slots] = True
        candidates = np.flatnonzero(slot_mask[self._slots])
        word_idx = (
            pc.index_in(self._words.take(candidates), unique_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[word_idx[word_idx >= 0]] = candidates[word_idx >= 0]

        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        cached_ids = self._ids
        new_ids = self._ask_in_lines(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._slots = np.concatenate([self._slots, slots[misses]])
        self._ids = RaggedArray(
            np.concatenate([cached_ids.values, new_ids.values]),
            np.concatenate(
                [cached_ids.offsets[:-1], new_ids.offsets + len(cached_ids.values)]
            ),
        )
        return cache_idx

    def _ask_in_lines(self, words: pa.Array) -> RaggedArray:
        """Encode like ``_ask``, but pack words into lines to amortise the per-string overhead.

        Position-independent words are concatenated, each followed by a single-token separator. If
        that token also occurs within a line's words, those words are re-encoded individually.
        """
        word_bytes = utf8_bytes(words)
        packable = (word_bytes.values[word_bytes.offsets[:-1]] == ord(" ")) & (
            len(self._separator) == 1
        )
        packable &= word_bytes.values[word_bytes.offsets[1:] - 1] > ord(" ")
        packable &= (
            pc.binary_length(pc.utf8_rtrim_whitespace(words)).to_numpy()
            == word_bytes.lengths
        )
        packed_idx = np.flatnonzero(packable)
        line_offsets = np.append(
            np.arange(0, len(packed_idx), _WORDS_PER_LINE), len(packed_idx)
        )
        delimited = utf8_bytes(
            pc.binary_join_element_wise(words.take(packed_idx), _SEPARATOR, "")
        )
        lines = self._ask(
            RaggedArray(delimited.values, delimited.offsets[line_offsets]).to_binary(
                pa.string()
            )
        )

        n_separators = RaggedArray(
            np.isin(lines.values, self._separator), lines.offsets
        ).sums()
        is_unambiguous = n_separators == np.diff(line_offsets)
        packable[packed_idx] = np.repeat(is_unambiguous, np.diff(line_offsets))
        ids = lines.take(np.flatnonzero(is_unambiguous)).values
        ends = np.flatnonzero(np.isin(ids, self._separator))
        fallback_ids = self._ask(words.filter(~packable))
        lengths = np.concatenate([np.diff(ends, prepend=-1) - 1, fallback_ids.lengths])
        all_ids = RaggedArray(
            np.concatenate([np.delete(ids, ends), fallback_ids.values]),
            lengths_to_offsets(lengths),
        )
        return all_ids.take(
            np.where(packable, np.cumsum(packable), len(ends) + np.cumsum(~packable))
            - 1
        )

    def _ask(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.extend(chain.from_iterable(batch_ids))
            lengths.extend(map(len, batch_ids))
        return RaggedArray(
            np.array(ids, ID_TYPE), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _forget(self) -> None:
        self._words, self._slots = pa.array([], pa.string()), np.empty(0, np.intp)
        self._ids = self._ask(self._words)
