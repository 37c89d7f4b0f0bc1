"""Score documents with a word-level probabilistic suffix tree.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens are
identified by 64-bit hashes. The full vocabulary is counted in a distributed table.

The tree is built level by level and is also distributed. Its most frequent words and n-grams are
broadcast, and the rest are joined to the texts that contain them. Hashes are larger than the words
they represent, so counting and joining run in *passes*, each freeing its files before the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets, value_counts
from waytrace.llm.bloom import build_bloom_filter
from waytrace.llm.frames import doc_id, stored, text_or_empty
from waytrace.llm.suffix_tree import END, SuffixTree, ngram_keys, ngram_keys_by_depth
from waytrace.llm.tasks import (
    MIB,
    Columns,
    rebatch_by_bytes,
    rebatch_by_key,
    map_partitions,
    map_texts,
    cache_per_worker,
)
from waytrace.llm.texts import hash_words
from waytrace.llm.workspace import Materializer, workspace
from waytrace.primitives.groups import salt_skewed_join, union_all
from waytrace.primitives.sizing import max_group_rows

_KEYS_PER_PARTIAL_COUNT = 4_000_000
_NGRAMS_PER_BUCKET = 100_000
_FILTER_BITS = 16
# Expected number of occurrences of a hot key in the sample used to detect skew.
_HOT_KEY_THRESHOLD = 200
_PART_COLUMNS = ["context", "suffix"]

KeyExtractor = Callable[[pa.Array], list[np.ndarray]]


@dataclass(frozen=True)
class GrowthConfig:
    """Settings for growing the tree. See ``SuffixTree.grow`` for ``prior`` and ``penalty``.

    An n-gram needs ``min_count`` occurrences, regardless of corpus size. Up to ``head_words`` of the
    most frequent words and as many longer n-grams are broadcast; the rest are joined. Each pass
    shuffles about ``pass_share`` keys per corpus token, with a target size of at least
    ``min_pass_keys``. These last three settings do not affect results.
    """

    max_depth: int = 3
    min_count: int = 5
    prior: float = 50.0
    penalty: float = 1.0
    head_words: int = 500_000
    pass_share: float = 1 / 3
    min_pass_keys: int = 4_000_000

    def n_passes(self, n_keys: int, n_tokens: int) -> int:
        return max(
            math.ceil(n_keys / max(self.pass_share * n_tokens, self.min_pass_keys)), 1
        )


@dataclass(frozen=True)
class Head:
    """The broadcast part of a model: counts and gains for its most frequent terms.

    Each array ends with an extra zero, the default for keys that are not found.
    """

    keys: pd.Index
    counts: np.ndarray
    gains: np.ndarray
    depth: int


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``tail`` holds the ``terms`` of the ``tree`` that are not in the ``head``.

    Scoring joins the tail in ``n_passes`` passes and does not read the ``tree``.
    """

    tree: SuffixTree
    terms: DataFrame
    head: Head
    tail: DataFrame
    n_tokens: int
    n_distinct: int
    n_passes: int


def tokenize(column: pa.Array) -> RaggedArray:
    words = hash_words(pc.ascii_lower(column))
    tokens = np.insert(words.values.view(np.int64), words.offsets[1:], END)
    return RaggedArray(tokens, lengths_to_offsets(words.lengths + 1))


def fit_language_model(
    docs: DataFrame, config: GrowthConfig = GrowthConfig(), keep: Materializer = stored
) -> LanguageModel:
    """Fit a model on each row's full ``text``. Null text counts as empty; duplicates are counted.

    ``keep`` materializes the tree levels. A temporary ``workspace`` materializer is sufficient if
    the model is only used for scoring.
    """
    texts = docs.select(text_or_empty())
    vocabulary = keep(_count_tokens(texts), "vocabulary")
    n_distinct, n_tokens = _count_and_total(vocabulary)
    tree = SuffixTree.root(vocabulary, n_tokens, n_distinct)
    for _ in range(config.max_depth):
        with workspace(docs.sparkSession) as materialize_temp:
            passes = _next_level_ngrams(texts, tree, config)
            ngrams = union_all(materialize_temp(counts, "counts") for counts in passes)
            if ngrams.isEmpty():
                break
            tree = tree.grow(ngrams, config.prior, config.penalty, keep)
    terms = stored(tree.terms(), "terms")
    head, tail = _split_head_and_tail(terms, config.head_words, len(tree.levels) - 1)
    # Each joined key is stored, shuffled with its row id, and shuffled back with its gain.
    n_passes = config.n_passes(5 * _count_and_total(tail)[1], n_tokens)
    return LanguageModel(tree, terms, head, tail, n_tokens, n_distinct, n_passes)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row.

    ``score`` is the text's log10 probability under the tree. ``base_score`` uses only the root:
    add-one smoothed unigram counts, with one extra entry for unknown words. Null or empty text is
    scored as a single end token, and long texts are not truncated. A model fitted on no rows scores
    0. Rows are scored independently, even with null or duplicate ids. Other columns are ignored.
    """
    head = model.head
    ngrams = model.terms.where("NOT is_word")
    get_head = cache_per_worker(docs.sparkSession, lambda: head)
    may_be_term = build_bloom_filter(ngrams, ngrams.count(), _FILTER_BITS)
    schema = """
        doc_id bigint, n_tokens bigint, n_head bigint, log_counts double, context_gain double,
        tail array<bigint>
    """
    texts = docs.select(doc_id(), text_or_empty())
    scores = []
    for pass_idx in range(model.n_passes):
        pass_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(model.n_passes)) == pass_idx
        )
        head_scores = map_texts(
            pass_texts, lambda batch: _score(batch, get_head(), may_be_term), schema
        )
        with workspace(docs.sparkSession) as materialize_temp:
            head_scores = materialize_temp(
                head_scores.withColumn("row", F.monotonically_increasing_id()), "heads"
            )
            scores.append(stored(_add_tail_scores(head_scores, model), "scores"))
    return union_all(scores)


def _add_tail_scores(head_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the final scores of each ``row`` by adding its ``tail`` terms to its head scores."""
    # A term that was rare in training may still be a hot key in the texts being scored. The
    # sample only decides which keys are salted; all rows are joined.
    key = F.explode("tail").alias("key")
    fraction = min(_HOT_KEY_THRESHOLD / max_group_rows(head_scores.sparkSession), 1.0)
    key_counts = head_scores.sample(fraction, seed=1).select(key).groupBy("key")
    key_counts = key_counts.agg((F.count("*") / fraction).alias("n_pairs"))
    doc_terms, tail, join_keys = salt_skewed_join(
        head_scores.select("row", key), model.tail, key_counts, ["row"]
    )
    tail_scores = (
        doc_terms.join(tail, join_keys)
        .groupBy("row")
        .agg(
            F.count_if("is_word").alias("n_found"),
            F.sum(F.when(F.col("is_word"), F.log10(F.col("count") + 1))).alias(
                "more_logs"
            ),
            F.sum("gain").alias("more_gain"),
        )
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        F.col("log_counts") + F.zeroifnull("more_logs") - F.col("n_tokens") * log_total
    )
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.zeroifnull("n_found")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("context_gain") + F.zeroifnull("more_gain")).alias("score"),
    )


def _score(
    batch: pa.RecordBatch, head: Head, may_be_term: Callable[[np.ndarray], np.ndarray]
) -> Columns:
    tokens = tokenize(batch["text"])
    word_idx = head.keys.get_indexer(tokens.values)
    levels = ngram_keys_by_depth(tokens.values, head.depth)
    gains = head.gains[word_idx]
    in_tail = [word_idx < 0]
    for keys, is_valid in levels[1:]:
        positions = np.flatnonzero(is_valid & may_be_term(keys))
        ngram_idx = head.keys.get_indexer(keys[positions])
        gains[positions] += head.gains[ngram_idx]
        in_tail.append(np.zeros(len(keys), bool))
        in_tail[-1][positions] = ngram_idx < 0
    in_tail = np.column_stack(in_tail)
    tail = np.column_stack([keys for keys, _ in levels])[in_tail]
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.lengths,
        "n_head": RaggedArray(word_idx >= 0, tokens.offsets).sums(),
        "log_counts": RaggedArray(
            np.log10(head.counts[word_idx] + 1), tokens.offsets
        ).sums(),
        "context_gain": RaggedArray(gains, tokens.offsets).sums(),
        "tail": RaggedArray(
            tail, lengths_to_offsets(in_tail.sum(axis=1))[tokens.offsets]
        ).to_arrow(),
    }


def _count_and_total(counts: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of the ``count`` column."""
    return counts.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()


def _next_level_ngrams(
    texts: DataFrame, tree: SuffixTree, config: GrowthConfig
) -> Iterator[DataFrame]:
    """Yield ``key, context, suffix, count`` for the next level's frequent n-grams, once per pass.

    An n-gram's context and suffix are at least as frequent as the n-gram itself, so a Bloom filter
    of the frequent parts prunes most rare n-grams before counting.
    """
    depth = len(tree.levels)
    parts = tree.levels[-1].where(F.col("count") >= config.min_count)
    n_parts, n_candidates = _count_and_total(parts)
    may_be_part = build_bloom_filter(parts, n_parts, _FILTER_BITS)
    n_passes = config.n_passes(n_candidates, tree.n_tokens)
    n_buckets = n_candidates // (n_passes * _NGRAMS_PER_BUCKET) + 1

    def extract_candidates(pass_idx: int, column: pa.Array) -> list[np.ndarray]:
        *_, (keys, _), (next_keys, is_valid) = ngram_keys_by_depth(
            tokenize(column).values, depth
        )
        positions = np.flatnonzero(
            is_valid & ((next_keys >> 48) % n_passes == pass_idx)
        )
        positions = positions[may_be_part(keys[positions])]
        positions = positions[may_be_part(keys[positions - 1])]
        return [keys[positions - 1], keys[positions]]

    for pass_idx in range(n_passes):
        yield _count_ngrams(
            texts, partial(extract_candidates, pass_idx), n_buckets, config.min_count
        )


def _partial_counts(
    batches: Iterator[pa.RecordBatch], names: list[str], keys_of: KeyExtractor
) -> Iterator[dict[str, np.ndarray]]:
    """Yield key columns ``names`` with a partial ``count``, aggregating millions of keys at once."""

    def count_keys(tables: list[pa.Table]) -> dict[str, np.ndarray]:
        groups = pa.concat_tables(tables).group_by(names, use_threads=False)
        table = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        )
        return {name: table[name].to_numpy() for name in table.column_names}

    buffer = []
    for batch in rebatch_by_bytes(batches, MIB):
        if sum(map(len, buffer)) * len(names) >= _KEYS_PER_PARTIAL_COUNT:
            yield count_keys(buffer)
            buffer = []
        buffer.append(pa.table(keys_of(batch["text"]), names))
    if buffer:
        yield count_keys(buffer)


def _count_tokens(texts: DataFrame) -> DataFrame:
    count_partition = partial(
        _partial_counts, names=["key"], keys_of=lambda column: [tokenize(column).values]
    )
    partial_counts = map_partitions(texts, count_partition, "key bigint, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_ngrams(
    texts: DataFrame, extract_parts: KeyExtractor, n_buckets: int, min_count: int
) -> DataFrame:
    """Count n-grams. Most are rare, so shuffle packed buckets and emit only the frequent ones."""

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for counts in _partial_counts(batches, _PART_COLUMNS, extract_parts):
            buckets = ngram_keys(*map(counts.get, _PART_COLUMNS)) % n_buckets
            order = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            bucket_ids, sizes = value_counts(buckets)
            packed = {
                name: RaggedArray(counts[name][order], lengths_to_offsets(sizes))
                for name in counts
            }
            yield {
                "bucket": bucket_ids,
                **{name: lists.to_binary() for name, lists in packed.items()},
            }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket in rebatch_by_key(batches, ["bucket"]):
            contexts, suffixes, counts = (
                np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
                for name in (*_PART_COLUMNS, "count")
            )
            codes, keys = pd.factorize(ngram_keys(contexts, suffixes))
            totals = np.bincount(codes, counts).astype(np.int64)
            key_positions = np.empty_like(keys)
            key_positions[codes] = np.arange(len(codes))
            is_frequent = totals >= min_count
            positions = key_positions[is_frequent]
            parts = {"context": contexts[positions], "suffix": suffixes[positions]}
            yield {"key": keys[is_frequent], **parts, "count": totals[is_frequent]}

    bucketed = map_partitions(
        texts,
        pack_buckets,
        "bucket bigint, context binary, suffix binary, count binary",
    )
    bucketed = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(
        bucketed,
        merge_counts,
        "key bigint, context bigint, suffix bigint, count bigint",
    )


def _split_head_and_tail(
    terms: DataFrame, head_size: int, depth: int
) -> tuple[Head, DataFrame]:
    count_bits = F.length(F.bin("count"))
    histogram = terms.groupBy("is_word", count_bits).count().collect()

    def find_cutoff(is_word: bool) -> int:
        def fits_in_head(cutoff: int) -> bool:
            return (
                sum(
                    n
                    for kind, bits, n in histogram
                    if kind == is_word and bits > cutoff
                )
                <= head_size
            )

        return next(filter(fits_in_head, range(64)))

    in_head = count_bits > F.when(F.col("is_word"), find_cutoff(True)).otherwise(
        find_cutoff(False)
    )
    table = terms.where(in_head).toArrow()
    counts, gains = (np.append(table[name].to_numpy(), 0) for name in ("count", "gain"))
    head = Head(pd.Index(table["key"].to_numpy()), counts, gains, depth)
    return head, terms.where(~in_head)
