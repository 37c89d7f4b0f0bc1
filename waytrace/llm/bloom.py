"""A size-limited broadcast Bloom filter for testing whether a table may contain a key."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter size at 32 MiB.
_MAX_FILTER_WORDS = 2**22
_FILTER_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(
    df: DataFrame, n_rows: int, min_bits_per_row: int = 512
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test for the ``key`` column of ``df`` to prefilter rows before a join.

    The test has no false negatives and few false positives. The filter allocates at least
    ``min_bits_per_row`` bits per row, up to the size limit.
    """
    n_words = min(
        2 ** (n_rows * min_bits_per_row // 64).bit_length(), _MAX_FILTER_WORDS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    word_index = F.col("key").bitwiseAND(n_words - 1).alias("word")
    nonzero_words = (
        df.groupBy(word_index).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        probed_words = broadcast_words.value[keys & (n_words - 1)]
        is_candidate = probed_words != 0
        indices = np.flatnonzero(is_candidate)
        probed_words = probed_words[indices]
        keys = keys[indices]
        all_bits_set = 1
        for shift in _FILTER_SHIFTS:
            all_bits_set &= probed_words >> (keys >> shift & 63)
        is_candidate[indices] = all_bits_set
        return is_candidate

    return might_contain
