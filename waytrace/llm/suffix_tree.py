"""Probabilistic suffix tree: a variable-order Markov model with data-driven context lengths.

The tree is stored as one DataFrame per depth. An *n-gram* at one level is a context followed by a
token, and is in turn a context at the next level. Its *suffix* is the n-gram without its first
token. All are identified by 64-bit hashes.

A level has ``key, count, frequency, probability`` for each n-gram. The last two are the conditional
probability of its last token given its context, before and after smoothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.llm.arrays import GOLDEN_GAMMA, mix
from waytrace.llm.frames import salted_join
from waytrace.llm.workspace import Materializer, workspace

# End-of-text token, also used as the context of a text's first token.
END = 0

_EPSILON = 1e-12


def ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix(
        (contexts.view(np.uint64) + 1) * GOLDEN_GAMMA + suffixes.view(np.uint64)
    ).view(np.int64)


def ngram_keys_by_depth(
    tokens: np.ndarray, max_depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each depth, the key of the n-gram ending at each token and a validity mask.

    ``tokens`` must consist of complete texts.
    """
    levels = [(tokens, np.ones(len(tokens), bool))]
    for depth in range(max_depth):
        keys, is_valid = levels[-1]
        is_valid = np.roll(is_valid & (tokens != END), 1) if depth else is_valid
        levels.append((ngram_keys(np.roll(keys, 1), keys), is_valid))
    return levels


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree in which ``levels[d]`` holds the n-grams with a context of ``d`` tokens.

    Below the root, each n-gram also has its ``context``, whether that context is ``retained``, and
    its ``back_off`` weight, which scales the suffix's probabilities for tokens not listed after the
    context. A context that is not retained predicts exactly what its suffix does.
    """

    levels: tuple[DataFrame, ...]
    n_tokens: int

    @classmethod
    def root(cls, vocabulary: DataFrame, n_tokens: int, n_distinct: int) -> SuffixTree:
        """Build a unigram (depth 0) tree from the ``key, count`` of all tokens."""
        probability_cols = {
            "frequency": F.col("count") / max(n_tokens, 1),
            "probability": (F.col("count") + 1) / (n_tokens + n_distinct + 1),
        }
        return cls((vocabulary.withColumns(probability_cols),), n_tokens)

    def grow(
        self, ngrams: DataFrame, prior: float, penalty: float, materialize: Materializer
    ) -> SuffixTree:
        """Return a tree with one more level, given ``key, context, suffix, count`` of its n-grams.

        A context is retained if its count times the Kullback-Leibler divergence of its successors
        from its suffix's prediction exceeds ``penalty`` times the Bayesian information criterion
        (BIC) cost of its parameters. Its counts are then smoothed with ``prior`` pseudo-counts from
        the suffix's distribution.
        """
        with workspace(ngrams.sparkSession) as materialize_temp:
            level = materialize(
                self._next_level(ngrams, prior, penalty, materialize_temp), "level"
            )
        return SuffixTree((*self.levels, level), self.n_tokens)

    def _next_level(
        self, ngrams: DataFrame, prior: float, penalty: float, materialize: Materializer
    ) -> DataFrame:
        count, total, expected, inherited = map(
            F.col, ["count", "total", "expected", "inherited"]
        )
        # Safe to filter: an n-gram's context and suffix are at least as frequent as the n-gram.
        prev_level = self.levels[-1].where(count >= ngrams.agg(F.min(count)).first()[0])
        suffixes = prev_level.selectExpr(
            "key suffix", "frequency expected", "probability inherited"
        )
        ngrams = materialize(
            salted_join(ngrams, suffixes, "suffix", ["key"]), "strings"
        )
        contexts = ngrams.groupBy("context").agg(
            F.count("*").alias("n_successors"),
            F.sum(count * F.log(count / expected)).alias("log_ratios"),
            *[F.sum(name).alias(name) for name in ("count", "expected", "inherited")],
        )
        contexts = contexts.join(
            prev_level.selectExpr("key context", "count total"), "context"
        )

        def remaining_mass(listed_mass: Column) -> Column:
            """Return the probability mass left for tokens not listed after a context."""
            return F.greatest(1 - listed_mass, F.lit(_EPSILON))

        observed = count / total
        smoothed = (count + prior * inherited) / (total + prior)
        divergence = F.col("log_ratios") / total - observed * F.log(total)
        divergence += remaining_mass(observed) * F.log(
            remaining_mass(observed) / remaining_mass(expected)
        )
        bic_cost = F.col("n_successors") * math.log(self.n_tokens) / 2
        should_retain = total * divergence > penalty * bic_cost
        back_off = (
            F.when(should_retain, remaining_mass(smoothed) / remaining_mass(inherited))
            .otherwise(1.0)
            .alias("back_off")
        )
        contexts = contexts.select(
            "context", "total", should_retain.alias("retained"), back_off
        )

        retained = F.col("retained")
        return salted_join(ngrams, contexts, "context", ["key"]).select(
            *["key", "count", "context", "total", "retained", "back_off", "inherited"],
            F.when(retained, observed).otherwise(expected).alias("frequency"),
            F.when(retained, smoothed).otherwise(inherited).alias("probability"),
        )

    def terms(self) -> DataFrame:
        """Return ``key, is_word, count, gain`` for all tokens and the n-grams that affect a score.

        A text's log10 probability is its unigram log10 probability plus the ``gain`` of every
        n-gram in it. A retained context adds its log back-off weight, which is canceled by the gain
        of any listed n-gram that extends the context.
        """
        terms = self.levels[0].selectExpr("key", "true is_word", "count", "0d gain")
        for depth, level in enumerate(self.levels[1:], 1):
            retained = level.where("retained")
            gain = F.log10(
                F.col("probability") / F.col("inherited") / F.col("back_off")
            )
            contexts = retained.select(
                "context", "total", F.log10("back_off").alias("gain")
            ).distinct()
            terms = terms.union(retained.select("key", F.lit(False), "count", gain))
            terms = terms.union(
                contexts.select("context", F.lit(depth == 1), "total", "gain")
            )
        return terms.groupBy("key", "is_word").agg(
            F.max("count").alias("count"), F.sum("gain").alias("gain")
        )
