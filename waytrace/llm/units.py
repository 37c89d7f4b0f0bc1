"""Count and locate text units (characters, words or lines), eight bytes at a time.

A batch's UTF-8 bytes are viewed as 64-bit words. SWAR arithmetic, with no carries between bytes,
sets the high bit of every byte that ends a unit. A popcount per word and one prefix sum then answer
rank queries (how many units end before a position) and select queries (where the k-th unit ends).
"""

from __future__ import annotations

import numpy as np

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = _BYTE_LOW_BITS * np.uint64(0x80)


def _flag_bytes_in_range(words: np.ndarray, low: str, high: str) -> np.ndarray:
    """Flag bytes in the ASCII range from ``low`` to ``high``, inclusive."""
    low_seven_bits = words & ~_BYTE_HIGH_BITS
    at_least_low = low_seven_bits + _BYTE_LOW_BITS * np.uint64(0x80 - ord(low))
    exceeds_high = low_seven_bits + _BYTE_LOW_BITS * np.uint64(0x7F - ord(high))
    return at_least_low & ~exceeds_high & ~words & _BYTE_HIGH_BITS


def _next_byte_flags(flags: np.ndarray) -> np.ndarray:
    return flags >> 8 | np.roll(flags, -1) << 56


def _character_ends(words: np.ndarray) -> np.ndarray:
    continuation_flags = words & ~(words << 1) & _BYTE_HIGH_BITS
    return _next_byte_flags(continuation_flags) ^ _BYTE_HIGH_BITS


def _word_ends(words: np.ndarray) -> np.ndarray:
    whitespace = _flag_bytes_in_range(words, "\t", "\r") | _flag_bytes_in_range(
        words, " ", " "
    )
    return ~whitespace & _next_byte_flags(whitespace)


def _line_ends(words: np.ndarray) -> np.ndarray:
    return _flag_bytes_in_range(words, "\n", "\n")


# Words include leading whitespace and lines include their line feed. Any remainder is one more unit.
UNITS = {"character": _character_ends, "word": _word_ends, "line": _line_ends}


class UnitEnds:
    """Index of end positions for one unit type. Positions are byte offsets into the batch."""

    def __init__(self, texts: RaggedArray, unit: str):
        padded = np.zeros(len(texts.values) // 8 * 8 + 8, np.uint8)
        padded[: len(texts.values)] = texts.values
        self._marks = UNITS[unit](padded.view("<u8")).astype("<u8", copy=False)
        self._marks.view(np.uint8)[texts.offsets[1:][texts.lengths > 0] - 1] = 0x80
        self._totals = lengths_to_offsets(np.bitwise_count(self._marks))
        self._starts = texts.offsets[:-1]
        self._earlier = self.before(self._starts)
        self.counts = self.before(texts.offsets[1:]) - self._earlier

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Count the units in the batch that end before each position."""
        words, byte_offsets = np.divmod(positions, 8)
        prefix_mask = ((1 << 8 * byte_offsets) - 1).astype(np.uint64)
        return self._totals[words] + np.bitwise_count(self._marks[words] & prefix_mask)

    def after(self, n_units: np.ndarray) -> np.ndarray:
        """Return the position just after the first ``n_units`` units of each text."""
        target_ranks = self._earlier + n_units
        words = np.searchsorted(self._totals[1:], target_ranks)
        remaining = (target_ranks - self._totals[words]).astype(np.uint64)
        # Each byte of the product holds the cumulative count of end flags up to that byte.
        prefix_sums = (self._marks[words] >> 7) * _BYTE_LOW_BITS
        byte_offsets = 8 - np.bitwise_count(
            (prefix_sums + (0x80 - remaining) * _BYTE_LOW_BITS) & _BYTE_HIGH_BITS
        )
        return np.where(n_units > 0, 8 * words + byte_offsets + 1, self._starts)
