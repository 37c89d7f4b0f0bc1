"""Hard negative mining for contrastive training: find high-scoring rows with a different label.

Candidates are split into shards, each indexed by a cover tree. Blocks of queries then search all
trees twice: first for each anchor's positives, then for the negatives just below each positive's
score. Each tree returns only its top-k rows per query, so the full cross join is never
materialized. Matches from one tree tighten a query's score bounds for later trees in the same task.
Vectors are quantised to integers, so scores and results are exact.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray
from waytrace.llm.cover_tree import MAX_SCORE, CoverTree, build_tree, search_tree
from waytrace.llm.frames import stored
from waytrace.llm.tasks import MIB, Columns, map_partitions
from waytrace.primitives.sizing import get_shuffle_partitions

# Keys are hash partitioned, so each task needs several of them to balance the load.
_KEYS_PER_TASK = 8
_TILE = ["lane", "block", "tree", "queries"]


@dataclass(frozen=True)
class TilingConfig:
    """Maximum rows per tree and target rows per query block. These settings do not affect results.

    Queries totalling at most ``broadcast_bytes`` are broadcast. Larger query sets are partitioned
    into *lanes* of about ``lane_bytes``. A task holds one lane at a time, and each tree is shuffled
    once per lane.
    """

    tree_rows: int = 16_384
    block_rows: int = 4096
    broadcast_bytes: int = 64 * MIB
    lane_bytes: int = 128 * MIB


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: float = 256,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id``, ``embedding`` and an integer ``label``. A score is the inner
    product of two vectors, each multiplied by ``scale`` and rounded down. An anchor's positives are
    its top-scoring rows with the same label and a different id. A positive's negatives are the
    top-scoring rows with a different label that fall within ``window_percent`` of its score,
    inclusive. Ties are broken by the lower id.

    Rows are dropped if their id, label, vector or any component is null or non-finite, or if their
    norm is too large for scores to fit in 63 bits. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows are kept, both as anchors and as candidates. Other columns are used
    only by ``is_anchor``. The result is empty if there are no rows or no anchors.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("at least one positive and one negative must be asked for")
    trees = _build_trees(_select_labelled(embeddings), scale, tiling.tree_rows)
    anchors = _prepare_anchors(_select_labelled(embeddings.where(is_anchor)), scale)

    unbounded_queries = anchors.withColumns(
        {"low": F.lit(-MAX_SCORE), "high": F.lit(MAX_SCORE)}
    )
    positives = _search_top_k(trees, unbounded_queries, True, n_positives, tiling)
    low, high = (
        F.col("score").cast("decimal(20)") * percent / 100 for percent in window_percent
    )
    range_queries = anchors.join(positives, "query").select(
        *["anchor_id", "label", "vector"],
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        _clamp_score(F.ceil(low)).alias("low"),
        _clamp_score(F.floor(high)).alias("high"),
    )
    range_queries = _with_query_ids(range_queries, "windows")
    negatives = _search_top_k(trees, range_queries, False, n_negatives, tiling)
    return range_queries.join(negatives, "query").select(
        *["anchor_id", "positive_id", "rank"],
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _clamp_score(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(-MAX_SCORE)), F.lit(MAX_SCORE)).cast(
        "bigint"
    )


def _select_labelled(embeddings: DataFrame) -> DataFrame:
    bigint_cols = [F.col(name).cast("bigint") for name in ("vec_id", "label")]
    return embeddings.select(*bigint_cols, "embedding").dropna()


def _with_query_ids(queries: DataFrame, purpose: str) -> DataFrame:
    return stored(queries.withColumn("query", F.monotonically_increasing_id()), purpose)


def _to_padded_matrix(
    lists: pa.Array, kind: pa.DataType, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a zero-padded matrix. Null doubles become NaN."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().cast(kind).to_numpy(zero_copy_only=False)
    matrix = np.zeros(
        (len(lists), max(lengths.max(initial=0), min_width)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _quantise_batch(
    batch: pa.RecordBatch, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, labels and quantised integer vectors of the valid rows."""
    with np.errstate(over="ignore"):
        vectors = np.floor(_to_padded_matrix(batch["embedding"], pa.float64()) * scale)
        is_valid = np.square(vectors).sum(axis=1) < MAX_SCORE * (1 - 1e-9)
    ids, labels = (batch[name].to_numpy()[is_valid] for name in ("vec_id", "label"))
    return ids, labels, vectors[is_valid].astype(np.int64)


def _build_trees(embeddings: DataFrame, scale: float, tree_rows: int) -> DataFrame:
    """Return one row per ``tree``, sharded by label so few trees hold an anchor's positives."""

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), tree_rows):
                ids, labels, vectors = _quantise_batch(
                    batch.slice(start, tree_rows), scale
                )
                if len(ids):
                    min_dtype = np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
                    tree, order = build_tree(vectors.astype(min_dtype), ids)
                    np.savez(buffer := io.BytesIO(), labels=labels[order], **vars(tree))
                    yield {"tree": [buffer.getvalue()]}

    n_tasks = min(
        embeddings.count() // tree_rows + 1,
        get_shuffle_partitions(embeddings.sparkSession),
    )
    by_label = embeddings.repartitionByRange(
        n_tasks, "label", "vec_id"
    ).sortWithinPartitions("label")
    trees = map_partitions(by_label, build_partition_trees, "tree binary")
    return stored(
        trees.withColumn("shard", F.monotonically_increasing_id()), "cover-trees"
    )


def _prepare_anchors(embeddings: DataFrame, scale: float) -> DataFrame:
    def quantise(batch: pa.RecordBatch) -> Columns:
        ids, labels, vectors = _quantise_batch(batch, scale)
        offsets = np.arange(len(ids) + 1) * vectors.shape[1]
        lists = RaggedArray(vectors.astype(np.int32).ravel(), offsets)
        return {"anchor_id": ids, "label": labels, "vector": lists.to_arrow()}

    schema = "anchor_id bigint, label bigint, vector array<int>"
    return _with_query_ids(
        map_partitions(embeddings, lambda batches: map(quantise, batches), schema),
        "anchors",
    )


def _search_top_k(
    trees: DataFrame, queries: DataFrame, same_label: bool, k: int, tiling: TilingConfig
) -> DataFrame:
    """Return ``query, vec_id, score, rank`` for each query's top ``k`` rows in ``[low, high]``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tiles = (
            tile for batch in batches for tile in zip(*[batch[name] for name in _TILE])
        )
        for _, lane_tiles in groupby(tiles, lambda tile: tile[0].as_py()):
            scores_by_block = {}
            for _, block_id, tree, block in lane_tiles:
                top_scores = scores_by_block.setdefault(
                    block_id.as_py(), np.full((len(block), k), -MAX_SCORE)
                )
                yield from _search_tile(
                    tree.as_py(), block.values, same_label, top_scores
                )

    schema = "query bigint, vec_id bigint, score bigint"
    candidates = map_partitions(
        _build_tiles(trees, queries, tiling), search_partition, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _build_tiles(
    trees: DataFrame, queries: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Pair every ``tree`` with every ``block``, along with its sorted ``queries`` and ``lane``."""
    spark = trees.sparkSession
    row_bytes = 4 * F.size("vector") + 96
    n_queries, n_bytes = queries.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    n_blocks = max(math.ceil(n_queries / tiling.block_rows), 1)
    query = F.struct("query", "anchor_id", "label", "vector", "low", "high")
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).cast("int").alias("block")
    blocks = queries.groupBy(block).agg(
        F.sort_array(F.collect_list(query)).alias("queries")
    )
    if n_bytes <= tiling.broadcast_bytes:
        trees = trees.withColumn("lane", F.lit(0)).withColumn(
            "block", _explode_range(n_blocks)
        )
        return trees.join(F.broadcast(blocks), "block").select(_TILE)

    n_tasks = get_shuffle_partitions(spark)
    join_keys = ["lane", "salt"]
    n_lanes = min(math.ceil(n_bytes / tiling.lane_bytes), n_blocks)
    n_salts = min(math.ceil(_KEYS_PER_TASK * n_tasks / n_lanes), trees.count())
    salt = F.pmod(F.hash("shard"), F.lit(n_salts))
    trees = trees.withColumn("lane", _explode_range(n_lanes)).withColumn("salt", salt)
    blocks = blocks.withColumn("lane", F.col("block") % n_lanes)
    blocks = blocks.withColumn("salt", _explode_range(n_salts)).hint("merge")
    # An explicit partition count stops Spark from coalescing search tasks with small inputs.
    return trees.repartition(n_tasks, *join_keys).join(blocks, join_keys).select(_TILE)


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _search_tile(
    tree_bytes: bytes, block: pa.Array, same_label: bool, top_scores: np.ndarray
) -> Iterator[Columns]:
    """Yield the tree's rows that enter each query's running top k, updating ``top_scores`` in place.

    ``top_scores`` has one ascending row per query. Ties are also yielded, as they may win on id.
    """
    arrays = dict(np.load(io.BytesIO(tree_bytes)))
    labels = arrays.pop("labels")
    tree = CoverTree(**arrays)
    unique_labels = np.unique(labels)
    shares_label = np.isin(block.field("label").to_numpy(), unique_labels)
    active = np.flatnonzero(
        shares_label if same_label else ~shares_label | (len(unique_labels) > 1)
    )
    if not len(active):
        return
    block, k = block.take(active), top_scores.shape[1]
    query_ids, anchor_ids, anchor_labels, low, high = (
        block.field(name).to_numpy()
        for name in ("query", "anchor_id", "label", "low", "high")
    )

    def is_eligible(query_idx: np.ndarray, leaves: slice) -> np.ndarray:
        label_match = anchor_labels[query_idx, None] == labels[leaves]
        return (
            label_match & (anchor_ids[query_idx, None] != tree.ids[leaves])
            if same_label
            else ~label_match
        )

    width = tree.vectors.shape[1]
    vectors = _to_padded_matrix(block.field("vector"), pa.int64(), width)[:, :width]
    matches = search_tree(
        tree, vectors, np.maximum(low, top_scores[active, 0]), high, k, is_eligible
    )
    top_scores[active] = np.sort(np.hstack([top_scores[active], matches.scores]))[:, k:]
    in_top_k = (matches.scores > -MAX_SCORE) & (
        matches.scores >= top_scores[active, :1]
    )
    yield {
        "query": np.repeat(query_ids, in_top_k.sum(axis=1)),
        "vec_id": matches.ids[in_top_k],
        "score": matches.scores[in_top_k],
    }
