"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waytrace.llm import arrays, lexicon
from waytrace.llm.arrays import RaggedArray
from waytrace.llm.texts import Spans, hash_bytes, find_byte_runs, utf8_bytes

LITERAL, NUMBER, UNIT, NAME = range(4)

_PLACEHOLDERS = arrays.random_uint64(4)
# A window with fewer literal words would match any numeric table. It is hashed by its exact values
# instead, and used as a template only after widening.
_MIN_LITERALS = 4

# Two-byte UTF-8 prefixes of general and CJK punctuation, then individual Latin-1 punctuation marks.
_PUNCTUATION_BLOCKS = (b"\xe2\x80", b"\xe3\x80")
_LATIN_PUNCTUATION = "\N{NO-BREAK SPACE}¡«·»¿"


@dataclass(frozen=True)
class Tokens:
    """The word and number tokens of a batch, with their spans, lowercase hashes and types.

    ``reading`` identifies the tokenization variant. In the merged variant, ``origins`` holds the
    index of each token's first word, followed by the total word count.
    """

    texts: RaggedArray
    spans: Spans
    values: np.ndarray
    types: np.ndarray
    reading: int = 0
    origins: np.ndarray | None = None

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        texts = utf8_bytes(column)
        byte_classes = _classify_bytes(texts)
        spans = find_byte_runs(texts, byte_classes)
        tokens = RaggedArray(
            texts.values[byte_classes > 0],
            arrays.lengths_to_offsets(spans.ends - spans.starts),
        )
        tokens = tokens.to_binary(pa.string()).dictionary_encode()
        lowercase = pc.utf8_lower(tokens.dictionary)
        encoded = utf8_bytes(lowercase)
        codes = tokens.indices.to_numpy()
        hashes = hash_bytes(encoded.values, encoded.offsets[:-1], encoded.offsets[1:])
        return cls(
            texts,
            spans,
            hashes[codes],
            _classify_tokens(tokens.dictionary, lowercase)[codes],
        )

    def readings(self) -> list[Tokens]:
        """Return three tokenization variants: original, names as literals, and runs merged.

        Names are detected only by capitalization, so the second variant matches copies with
        different casing. In the third, "Mary Jane" can match "Tom" and "forty-two" can match "7".
        """
        return [
            self,
            replace(self, types=self.types * (self.types != NAME), reading=1),
            self._merged(),
        ]

    def words_before(self, token_indices: np.ndarray) -> np.ndarray:
        """Map token indices in this variant to indices in the original tokenization."""
        return token_indices if self.origins is None else self.origins[token_indices]

    def is_sparse(self) -> np.ndarray:
        """Return a mask of the texts that have literal words, but too few for any window."""
        n_literals = RaggedArray(self.types == LITERAL, self.spans.offsets).sums()
        return (n_literals > 0) & (n_literals < _MIN_LITERALS)

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield ``(starts, keys, is_loose)`` for all sliding windows, then for the *loose* ones.

        A loose window has too few literal words. It is keyed by its exact values in the first
        result and by its template in the second. Windows that cross a text boundary are included.
        """
        keys = arrays.window_hashes(self._template(), width)
        n_literals = arrays.lengths_to_offsets(self.types == LITERAL)
        loose_starts = np.flatnonzero(
            n_literals[width:] - n_literals[: len(keys)] < _MIN_LITERALS
        )
        loose_keys, keys[loose_starts] = ~keys[loose_starts], 0
        for step in range(width):
            keys[loose_starts] = (
                keys[loose_starts] * arrays.GOLDEN_GAMMA
                + self.values[loose_starts + step]
            )
        yield np.arange(len(keys)), self._keyed(keys), False
        yield loose_starts, self._keyed(loose_keys), True

    def widened_windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start token, exclusive end and key of each widened window.

        A window with too few literal words is widened until it has enough, once to the right and
        once to the left, within the bounds of its text. If neither side alone has enough, it is
        widened in both directions.
        """
        offsets = self.spans.offsets
        is_literal = self.types == LITERAL
        literal_indices = np.flatnonzero(is_literal)
        cum_literals = arrays.lengths_to_offsets(is_literal)
        loose_starts = np.flatnonzero(
            cum_literals[width:] - cum_literals[:-width] < _MIN_LITERALS
        )
        rows = np.searchsorted(offsets, loose_starts, "right") - 1
        low = cum_literals[offsets[rows]]
        high = cum_literals[offsets[rows + 1]] - _MIN_LITERALS
        can_widen = (loose_starts + width <= offsets[rows + 1]) & (low <= high)
        loose_starts = loose_starts[can_widen]
        low = low[can_widen]
        high = high[can_widen]
        first_literals = np.clip(
            [
                cum_literals[loose_starts],
                cum_literals[loose_starts + width] - _MIN_LITERALS,
            ],
            low,
            high,
        )
        starts = np.minimum(loose_starts, literal_indices[first_literals]).ravel()
        ends = np.maximum(
            loose_starts + width,
            literal_indices[first_literals + _MIN_LITERALS - 1] + 1,
        ).ravel()
        unique_ranges, _ = arrays.value_counts(starts * len(cum_literals) + ends)
        starts, ends = np.divmod(unique_ranges, len(cum_literals))
        return (
            starts,
            ends,
            self._keyed(arrays.range_hashes(self._template(), starts, ends)),
        )

    def _template(self) -> np.ndarray:
        return np.where(self.types == LITERAL, self.values, _PLACEHOLDERS[self.types])

    def _keyed(self, hashes: np.ndarray) -> np.ndarray:
        return arrays.mix(hashes + np.uint64(self.reading))

    def _merged(self) -> Tokens:
        """Merge consecutive names, or a number and the next number word, across a space or dash."""
        spans = self.spans
        types = self.types
        data = self.texts.values
        candidates = (
            np.flatnonzero(
                (types[1:] == types[:-1]) & np.isin(types[1:], (NAME, NUMBER))
            )
            + 1
        )
        starts = spans.starts[candidates]
        can_merge = (starts - spans.ends[candidates - 1] == 1) & np.isin(
            data[starts - 1], list(b" -")
        )
        is_start = np.ones(len(types) + 1, bool)
        is_start[candidates[can_merge & (data[starts] > ord("9"))]] = False
        is_start[spans.offsets] = True
        origins = np.flatnonzero(is_start)
        start_words = origins[:-1]
        offsets = np.searchsorted(origins, spans.offsets)
        multipliers = 2 * arrays.concat_ranges(0, np.diff(origins)).view(np.uint64) + 1
        hashes = np.add.reduceat(self.values * multipliers, start_words)
        merged_spans = Spans(
            spans.starts[start_words], spans.ends[origins[1:] - 1], offsets
        )
        return Tokens(self.texts, merged_spans, hashes, types[start_words], 2, origins)


def _classify_bytes(texts: RaggedArray) -> np.ndarray:
    """Classify each byte as part of a word (1), part of a number (2) or a separator (0)."""
    data = texts.values
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) | (
        data >= 0x80
    )
    byte_classes = is_letter.view(np.uint8) + 2 * is_digit.view(np.uint8)

    lead_indices = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_indices].astype(np.int64) << 8 | data[lead_indices + 1]
    for marks, n_bytes in (_PUNCTUATION_BLOCKS, 3), (
        map(str.encode, _LATIN_PUNCTUATION),
        2,
    ):
        matches = lead_indices[
            np.isin(prefixes, [int.from_bytes(mark, "big") for mark in marks])
        ]
        byte_classes[matches[:, None] + np.arange(n_bytes)] = 0

    digit_indices = np.flatnonzero(is_digit)
    after = np.setdiff1d(digit_indices + 1, texts.offsets)
    before = np.setdiff1d(digit_indices, texts.offsets) - 1
    byte_classes[after[data[after] == ord("%")]] = byte_classes[
        before[data[before] == ord("$")]
    ] = 1
    between_digits = np.intersect1d(after, before)
    byte_classes[between_digits[np.isin(data[between_digits], list(b".,"))]] = 2
    return byte_classes


def _classify_tokens(tokens: pa.Array, lowercase: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lowercase, pa.array(words))

    starts_with_digit = pc.match_substring_regex(tokens, "^[0-9]")
    masks_by_type = {
        NUMBER: pc.or_(starts_with_digit, is_in(lexicon.NUMBER_WORDS.split())),
        UNIT: is_in(lexicon.units()),
        LITERAL: is_in(lexicon.stop_words() + lexicon.SENTENCE_STARTERS.split()),
        NAME: pc.utf8_is_title(tokens),
    }
    conditions = [
        mask.to_numpy(zero_copy_only=False) for mask in masks_by_type.values()
    ]
    return np.select(conditions, list(masks_by_type), LITERAL).astype(np.int8)
