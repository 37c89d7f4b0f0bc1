"""Word n-gram sets, MinHash LSH banding, and exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from waytrace.llm import arrays
from waytrace.llm.arrays import RaggedArray
from waytrace.llm.texts import hash_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word ``n``-grams is at least ``threshold``.

    Words are split on ASCII whitespace and lowercased. A text with fewer than ``n`` words forms a
    single n-gram. A pair exactly at the threshold shares a band with probability ``recall``, and
    more similar pairs do so with higher probability.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` that meet the recall, maximising rows to cut false positives."""
        for n_rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**n_rows
            if miss_prob ** (self.max_hashes // n_rows) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), n_rows
        raise ValueError("this recall needs more hashes at this threshold")

    def ngrams(self, texts: pa.Array) -> RaggedArray:
        """Return a 64-bit hash for every n-gram of each text, including duplicates."""
        word_hashes = hash_words(pc.utf8_lower(texts))
        widths = np.minimum(word_hashes.lengths, self.n)
        counts = word_hashes.lengths - widths + (widths > 0)
        starts = arrays.concat_ranges(word_hashes.offsets[:-1], counts)
        hashes = arrays.range_hashes(
            word_hashes.values, starts, starts + np.repeat(widths, counts)
        )
        return RaggedArray(arrays.mix(hashes), arrays.lengths_to_offsets(counts))

    def bands(self, ngrams: RaggedArray) -> np.ndarray:
        """Return one row of LSH band hashes per text."""
        n_bands, n_rows = self.banding()
        values = (ngrams.values >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(ngrams.lengths)
        starts = ngrams.offsets[non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((n_bands * n_rows, len(ngrams)), np.uint64)
        # Multiplying by an odd number permutes the hashes.
        for row, multiplier in zip(
            signatures, arrays.random_uint64(len(signatures)).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        band_hashes = arrays.random_uint64(n_bands)[:, None]
        for row in signatures.reshape(n_rows, n_bands, -1):
            band_hashes = arrays.mix(band_hashes + row)
        return np.ascontiguousarray(band_hashes.T).view(np.int64)

    def links(
        self, texts: pa.Array, n_left: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index with the indices of its later near-duplicates.

        If ``n_left`` is set, only compare the first ``n_left`` texts against the remaining ones.
        """
        ngrams = self.ngrams(texts)
        bands, (*_, sizes, deviations) = self.bands(ngrams), _compute_deviations(ngrams)
        in_query = np.zeros(len(ngrams.values), bool)
        for index in range(n_left or len(ngrams)):
            start = n_left or index + 1
            candidates = start + np.flatnonzero(
                (bands[start:] == bands[index]).any(axis=1)
            )
            if len(candidates):
                query_deviations = deviations[index]
                candidate_deviations = deviations.take(candidates)
                in_query[query_deviations] = True
                n_shared = RaggedArray(
                    in_query[candidate_deviations.values], candidate_deviations.offsets
                ).sums()
                in_query[query_deviations] = False
                diff_sizes = (
                    len(query_deviations) + candidate_deviations.lengths - 2 * n_shared
                )
                total_sizes = sizes[index] + sizes[candidates]
                yield index, candidates[
                    (total_sizes - diff_sizes) / (total_sizes + diff_sizes)
                    >= self.threshold
                ]

    def family(
        self, texts: pa.Array
    ) -> tuple[int, np.ndarray, np.ndarray, RaggedArray]:
        """Return the majority n-gram set's hash, the indices of texts near it, and their metrics.

        The metrics are each member's excess and deviations, as defined in ``families``. If most
        texts are near the set, all are included: the metrics are valid for any text, and a
        non-member would have to be compared with every member.
        """
        distinct_ngrams, majority_codes, sizes, deviations = _compute_deviations(
            self.ngrams(texts)
        )
        is_near, (numerator, denominator) = deviations.lengths < sizes, self._ratio()
        members = np.flatnonzero(is_near | (2 * is_near.sum() > len(sizes)))
        member_deviations = deviations.take(members)
        excess = (denominator + numerator) * member_deviations.lengths - (
            denominator - numerator
        ) * sizes[members]
        hashes = distinct_ngrams.view(np.int64)
        return (
            hashes[majority_codes].sum(),
            members,
            excess,
            RaggedArray(hashes[member_deviations.values], member_deviations.offsets),
        )

    def credit(self) -> int:
        """Return how much each deviation shared by two texts reduces their combined excess."""
        return 2 * sum(self._ratio())

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def _compute_deviations(
    ngrams: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, RaggedArray]:
    """Return the distinct n-grams, the majority set's codes, and each text's size and deviations.

    A text's deviations are its symmetric difference from the majority set. Two sets differ exactly
    where their deviations do, and near-duplicates have very few deviations.
    """
    codes, distinct_ngrams = pd.factorize(ngrams.values)
    bounds = np.arange(len(ngrams) + 1) * len(distinct_ngrams)
    ngram_keys, _ = arrays.value_counts(np.repeat(bounds[:-1], ngrams.lengths) + codes)
    majority_codes = np.flatnonzero(
        2 * np.bincount(ngram_keys % len(distinct_ngrams)) > len(ngrams)
    )
    deviation_keys = np.setxor1d(
        ngram_keys, (bounds[:-1, None] + majority_codes).ravel(), assume_unique=True
    )
    sizes = np.diff(np.searchsorted(ngram_keys, bounds))
    deviations = RaggedArray(
        deviation_keys % len(distinct_ngrams), np.searchsorted(deviation_keys, bounds)
    )
    return distinct_ngrams, majority_codes, sizes, deviations
