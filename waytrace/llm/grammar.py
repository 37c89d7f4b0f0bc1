"""Re-Pair grammar compression of id sequences. Each rule expands to a pair of symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from waytrace.llm.arrays import GOLDEN_GAMMA, mix, lengths_to_offsets, value_counts

# Number of symbols between the decoded offsets stored in the seek index.
_SEEK_INDEX_STEP = 1024
# A rule and its length take as much space as four symbols, so rarer pairs save nothing.
_MIN_USES = 5
_FIRST_QUOTA, _MAX_QUOTA = 256, 4096
_MIN_SAVING = 0.002
_SLOT_BITS = 19
# Chunk size that keeps pair codes and their hash slots in the CPU cache.
_CACHED_CODES = 2**15


@dataclass(frozen=True)
class Grammar:
    """``symbols`` below ``n_terminals`` are ids; ``n_terminals + i`` expands to ``rules[i]``.

    ``lengths[i]`` is the expanded length of rule ``i``. ``landmarks`` is the seek index: the
    decoded offset of every 1024th symbol, followed by the total decoded length.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    landmarks: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        first = np.searchsorted(self.landmarks, start, "right") - 1
        last = np.searchsorted(self.landmarks, stop)
        symbols = self.symbols[first * _SEEK_INDEX_STEP : last * _SEEK_INDEX_STEP]
        lengths = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[symbols]) + self.landmarks[first]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        base_offset = offsets[first]

        ids = np.empty(offsets[last] - base_offset, self.symbols.dtype)
        lefts, rights = self.rules.T
        symbols = symbols[first:last]
        positions = offsets[first:last] - base_offset
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols[nonterminals].astype(np.intp) - self.n_terminals
            positions = positions[nonterminals]
            left = lefts[rules]
            symbols = np.concatenate([left, rights[rules]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - base_offset : stop - base_offset]


def compress(ids: np.ndarray, max_rules: int) -> Grammar:
    """Compress ``ids`` by repeatedly replacing the most frequent pairs with new symbols.

    Each pass replaces a batch of pairs, and the batch size grows as pair counts level out. Stops
    at ``max_rules`` rules or when a pass yields negligible savings. Symbols are 16-bit if the ids
    and rules fit, and 32-bit otherwise.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    symbols = ids.astype("<u2" if n_terminals + max_rules < 2**16 else "<u4")
    rules = np.empty((0, 2), symbols.dtype)
    lengths = np.ones(n_terminals, np.int64)
    max_pairs = _FIRST_QUOTA
    while len(rules) < max_rules and len(symbols) > _MIN_USES:
        n_before = len(symbols)
        symbols, pairs = _replace_pairs(
            symbols, min(max_pairs, max_rules - len(rules)), len(lengths)
        )
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        max_pairs = min(2 * max_pairs, _MAX_QUOTA)
        if n_before - len(symbols) <= _MIN_SAVING * n_before:
            break
    offsets = lengths_to_offsets(lengths[symbols])
    seek_index = np.append(offsets[:-1:_SEEK_INDEX_STEP], offsets[-1])
    return Grammar(
        n_terminals, rules, lengths[n_terminals:].astype("<u4"), symbols, seek_index
    )


def _replace_pairs(
    symbols: np.ndarray, max_pairs: int, next_symbol: int
) -> tuple[np.ndarray, ...]:
    """Run one pass; return the shortened sequence and new rules, numbered from ``next_symbol``."""
    # Encode each adjacent pair by reading its two symbols as one integer of twice the width.
    width = symbols.itemsize
    codes = np.ndarray(
        len(symbols) - 1, f"<u{2 * width}", symbols, strides=(width,)
    ).copy()
    top_pairs = _most_frequent(codes, max_pairs)
    positions, ranks = _find_occurrences(top_pairs, codes)

    # Resolve overlaps: keep the more frequent pair, or every second pair in a run of one symbol.
    priority = 2 * ranks + (positions & 1)
    no_overlap = np.diff(positions) > 1
    selected = np.ones(len(positions), bool)
    selected[1:] = no_overlap | (priority[1:] < priority[:-1])
    selected[:-1] &= no_overlap | (priority[:-1] < priority[1:])
    positions = positions[selected]
    ranks = ranks[selected]

    is_frequent = np.bincount(ranks, minlength=len(top_pairs)) >= _MIN_USES
    new_symbols = (next_symbol - 1 + np.cumsum(is_frequent)).astype(symbols.dtype)
    replace_mask = is_frequent[ranks]
    positions = positions[replace_mask]
    symbols[positions] = new_symbols[ranks[replace_mask]]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[1:][positions] = False
    return symbols[keep_mask], top_pairs[is_frequent].view(symbols.dtype).reshape(-1, 2)


def _most_frequent(codes: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top pairs, breaking ties by hash so long repeats shrink in many places at once."""
    codes, lag = np.sort(codes), _MIN_USES - 1
    unique_codes, counts = value_counts(codes[lag:][codes[lag:] == codes[:-lag]])
    return unique_codes[
        np.lexsort((mix(unique_codes.astype(np.uint64)), -counts))[:max_pairs]
    ]


def _find_occurrences(
    top_pairs: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and ranks of ``top_pairs``. Hash collisions defer a pair to a later pass."""
    bits = 8 * codes.itemsize
    multiplier = codes.dtype.type(int(GOLDEN_GAMMA) >> (64 - bits))

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * multiplier) >> (bits - _SLOT_BITS)

    hash_table = np.full(2**_SLOT_BITS, len(top_pairs), np.uint16)
    np.minimum.at(
        hash_table, hash_to_slots(top_pairs), np.arange(len(top_pairs), dtype=np.uint16)
    )
    positions, ranks = [], []
    for start in range(0, len(codes), _CACHED_CODES):
        chunk = codes[start : start + _CACHED_CODES]
        candidate_ranks = hash_table.take(hash_to_slots(chunk))
        hit_idx = np.flatnonzero(candidate_ranks < len(top_pairs))
        candidate_ranks = candidate_ranks[hit_idx].astype(np.intp)
        is_match = top_pairs[candidate_ranks] == chunk[hit_idx]
        positions.append(hit_idx[is_match] + start)
        ranks.append(candidate_ranks[is_match])
    return np.concatenate(positions), np.concatenate(ranks)
