"""Self-join a corpus on n-gram Jaccard similarity using MinHash LSH banding.

1. Exact duplicates are collapsed into one *node* per distinct text.
2. A shuffle on band hashes finds the *buckets* shared by multiple nodes.
3. Nodes that share buckets are grouped into *blocks* of bounded size. A *tile* pairs a block with
   itself, or two blocks that share a bucket. Each candidate pair belongs to exactly one tile.
4. One task verifies a tile's candidates against their full n-gram sets. It returns only per-node
   link counts and a spanning forest, so pairs are never materialized as rows.
5. The forests are merged into duplicate classes (connected components).

A near-duplicate group larger than a block is first searched for a *core*, whose texts need no
pairwise comparison. When link counts are required, the core is a family: the texts similar to the
group's majority, with links counted from their deviations from it. When only classes are required,
it is the set of nodes found to be connected to one node. Only the remaining nodes are compared
with the whole group, and that work is distributed across tiles. Bucket sizes are never capped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray
from waytrace.llm.families import union_trees, link_families
from waytrace.llm.frames import (
    left_join_as_struct,
    doc_id,
    salt_column,
    stored,
    text_or_empty,
)
from waytrace.llm.minhash import SimilarityConfig
from waytrace.llm.tasks import Columns, rebatch_by_key, map_partitions, map_texts
from waytrace.primitives.graphs import connected_components
from waytrace.primitives.groups import union_all, with_group_aggregates
from waytrace.primitives.sizing import prepare_lookup_table, get_shuffle_partitions
from waytrace.sources.scratch import checkpoint

BLOCK_NGRAMS = 500_000

# Fixed overhead, in n-grams, added to each node's weight. Also bounds the number of nodes per block.
_NODE_WEIGHT = 500
_MEMBERS_PER_SLICE = 1000
_BLOCKS_PER_ROW = 256
_NO_CORE = 0
_TILE = ["low", "high"]
_CORE = "node bigint, n_rows bigint, core bigint"

# Maps (documents, nodes, parts of split home groups, config) to (cores, spanning forest).
CoreSearch = Callable[
    [DataFrame, DataFrame, DataFrame, SimilarityConfig], tuple[DataFrame, DataFrame]
]


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, n_copies`` for every row.

    ``n_links`` counts the other rows that meet the similarity threshold, and ``n_copies`` counts
    the exact duplicates among them. A class is a connected component, identified by its lowest id.
    Null, empty and blank texts have no links, and long texts are not truncated. Duplicate rows
    count as ordinary copies, and rows with null ids are included. Other columns are ignored.
    ``block_ngrams`` only controls the amount of work per task.
    """
    signatures = _compute_signatures(docs, similarity)
    find_cores = partial(_find_family_cores, block_size=block_ngrams)
    classes = _find_duplicate_classes(
        docs, signatures, similarity, block_ngrams, find_cores, adopt=True
    )
    salted_classes = classes.withColumn("salt", F.explode("salts"))
    return signatures.join(salted_classes, ["fingerprint", "salt"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull(F.col("n_near") + F.col("n_rows") - 1).alias("n_links"),
        F.zeroifnull(F.col("n_rows") - 1).alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` class, preserving all columns."""
    signatures = _compute_signatures(docs, similarity)
    classes = _find_duplicate_classes(
        docs, signatures, similarity, block_ngrams, _find_connected_cores
    )
    is_canonical = F.col("is_head") & F.col("doc_id").eqNullSafe(F.col("first_id"))
    duplicates = prepare_lookup_table(
        signatures.join(
            classes.withColumn("salt", F.explode("salts")), ["fingerprint", "salt"]
        )
        .groupBy("doc_id", "fingerprint", is_canonical.alias("stays_once"))
        .count()
        .where(~F.col("stays_once") | (F.col("count") > 1))
    )
    joined, match_col = left_join_as_struct(
        docs, duplicates, doc_id=doc_id(), fingerprint=_fingerprint()
    )
    deduplicated = joined.where(F.col(match_col).isNull())
    if not duplicates.where("stays_once").isEmpty():
        deduplicated = deduplicated.union(
            joined.where(F.col(match_col)["stays_once"]).dropDuplicates([match_col])
        )
    return deduplicated.drop(match_col)


def _fingerprint() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("fingerprint")


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        ngrams = similarity.ngrams(batch["text"])
        bands = similarity.bands(ngrams)
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": batch["fingerprint"],
            "n_ngrams": ngrams.lengths,
            "bands": RaggedArray(
                bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1]
            ).to_arrow(),
        }

    schema = "doc_id bigint, fingerprint binary, n_ngrams bigint, bands array<bigint>"
    signatures = map_texts(
        docs.select(doc_id(), _fingerprint(), text_or_empty()),
        compute_batch_signatures,
        schema,
    )
    return stored(
        signatures.select("*", salt_column(docs.sparkSession, "doc_id")), "signatures"
    )


def _find_duplicate_classes(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_ngrams: int,
    find_cores: CoreSearch,
    adopt: bool = False,
) -> DataFrame:
    """Return one row per text with copies or links. ``n_near`` is valid only with family cores."""
    nodes = checkpoint(
        signatures.where(F.col("n_ngrams") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.collect_set("salt").alias("salts"),
            (F.first("n_ngrams") + _NODE_WEIGHT).alias("weight"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _shared_buckets(nodes)
    home_groups = _assign_home_groups(members, nodes)
    blocks = _assign_blocks(
        home_groups.withColumn("core", F.lit(_NO_CORE)), block_ngrams
    )
    forests = []
    if not blocks.where("is_split").isEmpty():
        if adopt:
            home_groups = _merge_small_groups(home_groups, members.join(blocks, "node"))
            blocks = _assign_blocks(
                home_groups.withColumn("core", F.lit(_NO_CORE)), block_ngrams
            )
        parts = blocks.where("is_split").withColumns(
            {"low": F.col("home"), "high": F.col("block")}
        )
        cores, forest = find_cores(docs, nodes, parts, similarity)
        blocks = _assign_blocks(_with_cores(home_groups, cores), block_ngrams)
        forests = [checkpoint(forest)]
    tiles = _texts_by_tile(docs, nodes, _route_to_tiles(members, blocks))
    linked_nodes = _merge_forests(
        union_all([*forests, _verify_tiles(tiles, similarity)])
    )

    texts = checkpoint(
        nodes.drop("bands", "weight")
        .join(linked_nodes, "node", "left")
        .where(F.col("root").isNotNull() | (F.col("n_rows") > 1))
        .withColumns(
            {"root": F.coalesce("root", "node"), "n_near": F.zeroifnull("n_near")}
        )
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "node")
    texts = with_group_aggregates(texts, ["root"], ["node"], head=(F.min, sort_key))
    is_head = F.col("head.node") == F.col("node")
    return texts.withColumns({"class_id": F.col("head.first_id"), "is_head": is_head})


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node`` for shared buckets, with their ``size`` and lowest node (``leader``)."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    aggregates = {"size": (F.sum, F.lit(1)), "leader": (F.min, "node")}
    return checkpoint(
        with_group_aggregates(members, ["bucket"], ["node"], **aggregates).where(
            "size > 1"
        )
    )


def _assign_home_groups(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, weight, home``, following the lowest bucket leader for two hops to ``home``."""
    node_leaders = members.groupBy("node").agg(F.min("leader").alias("leader"))
    node_leaders = checkpoint(node_leaders.join(nodes.select("node", "weight"), "node"))
    # Add each leader to its own group as an extra row, so that large groups can be salted.
    next_hops = node_leaders.selectExpr("node", "node AS leader", "leader AS onward")
    home_groups = union_all([node_leaders, next_hops])
    home_groups = with_group_aggregates(
        home_groups, ["leader"], ["node"], home=(F.min, "onward")
    )
    return checkpoint(
        home_groups.where(F.isnull("onward")).select("node", "weight", "home")
    )


def _merge_small_groups(home_groups: DataFrame, member_blocks: DataFrame) -> DataFrame:
    """Merge each small home group into a split group that shares a bucket with it.

    Its texts can then join that family, which avoids shuffling the whole family to compare them.
    """
    bucket_groups = checkpoint(
        member_blocks.select("bucket", "home", "is_split").distinct()
    )
    min_split_group = (F.min, F.when(F.col("is_split"), F.col("home")))
    merge_targets = (
        with_group_aggregates(
            bucket_groups, ["bucket"], ["home"], larger=min_split_group
        )
        .where("NOT is_split AND larger IS NOT NULL")
        .groupBy("home")
        .agg(F.min("larger").alias("larger"))
    )
    joined = home_groups.join(prepare_lookup_table(merge_targets), "home", "left")
    return checkpoint(
        joined.withColumn("home", F.coalesce("larger", "home")).drop("larger")
    )


def _assign_blocks(home_groups: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign each home group to one ``block``, or to several if it is oversized (``is_split``).

    Any assignment is correct, but this one routes most texts to a single tile.
    """
    n_blocks = math.ceil(
        (home_groups.agg(F.sum("weight")).first()[0] or 1) / block_ngrams
    )
    n_blocks = max(n_blocks, get_shuffle_partitions(home_groups.sparkSession))
    home_groups = with_group_aggregates(
        home_groups, ["home"], ["node"], total=(F.sum, "weight")
    )
    n_parts = F.ceil(F.col("total") / block_ngrams)
    block = F.pmod(
        F.hash("home") + F.pmod(F.xxhash64("node"), n_parts), F.lit(n_blocks)
    )
    assignments = home_groups.withColumns({"block": block, "is_split": n_parts > 1})
    return prepare_lookup_table(
        assignments.select("node", "home", "core", "block", "is_split")
    )


def _route_to_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``node, core, block, low, high`` for tiles with candidates outside the node's core."""
    n_slices = F.ceil(F.col("size") / _MEMBERS_PER_SLICE)
    all_slices = F.explode(F.sequence(F.lit(0), n_slices - 1))
    member_blocks = members.join(blocks, "node")
    candidates = member_blocks.withColumnRenamed("core", "met")
    cores = candidates.select("bucket", "size", "met").distinct()
    candidate_blocks = candidates.groupBy(
        *cores.columns, F.floor(F.col("block") / _BLOCKS_PER_ROW)
    )
    candidate_blocks = candidate_blocks.agg(
        F.sort_array(F.collect_set("block")).alias("others")
    )
    return (
        member_blocks.withColumn("slice", F.pmod(F.xxhash64("node"), n_slices))
        .join(cores.withColumn("slice", all_slices), ["bucket", "slice"])
        .where((F.col("met") != F.col("core")) | (F.col("core") == _NO_CORE))
        .join(
            candidate_blocks.withColumn("slice", all_slices), ["bucket", "slice", "met"]
        )
        .select("node", "core", "block", "others")
        .distinct()
        .withColumn("other", F.explode("others"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other", "others")
        .distinct()
    )


def _texts_by_tile(docs: DataFrame, nodes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one text per route, partitioned and sorted by tile with the lower block first."""
    routes = routes.join(
        nodes.select("node", "first_id", "fingerprint", "n_rows"), "node"
    )
    texts = docs.select(doc_id(), text_or_empty())
    joined, route_col = left_join_as_struct(
        texts,
        prepare_lookup_table(routes),
        first_id=doc_id(),
        fingerprint=_fingerprint(),
    )
    route_keys = [*_TILE, "block", "node"]
    return (
        joined.where(F.col(route_col).isNotNull())
        .select(
            "text",
            *[
                F.col(route_col)[name].alias(name)
                for name in (*route_keys, "core", "n_rows")
            ],
        )
        .repartition(*_TILE)
        .dropDuplicates(route_keys)
        .sortWithinPartitions(route_keys)
    )


def _find_family_cores(
    docs: DataFrame,
    nodes: DataFrame,
    parts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Find cores with exact link counts. Parts with the same majority produce the same core."""

    def find_core_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part in rebatch_by_key(batches, _TILE):
            family_id, members, excess, deviations = similarity.family(part["text"])
            metrics = {"excess": excess, "deviations": deviations.to_arrow()}
            yield {**_core_rows(part, members, family_id | 1), **metrics}

    schema = f"{_CORE}, excess bigint, deviations array<bigint>"
    cores = stored(
        map_partitions(_texts_by_tile(docs, nodes, parts), find_core_members, schema),
        "families",
    )
    return cores, link_families(cores, similarity.credit(), block_size)


def _find_connected_cores(
    docs: DataFrame, nodes: DataFrame, parts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Find cores by replicating the home node to every part and taking its component in each."""

    def find_core_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part in rebatch_by_key(batches, _TILE):
            home_node, (roots, _) = part["low"][0].as_py(), _link_tile(part, similarity)
            members = np.flatnonzero(
                roots == roots[part["node"].to_numpy() == home_node]
            )
            yield _core_rows(part, members, ~home_node)

    home_replicas = parts.withColumn("node", F.col("home")).distinct()
    texts = _texts_by_tile(docs, nodes, parts.union(home_replicas))
    cores = checkpoint(map_partitions(texts, find_core_members, _CORE))
    return cores, _link_cores(cores)


def _core_rows(part: pa.RecordBatch, members: np.ndarray, core: int) -> Columns:
    columns = {name: part[name].take(members) for name in ("node", "n_rows")}
    return {**columns, "core": np.full(len(members), core)}


def _with_cores(home_groups: DataFrame, cores: DataFrame) -> DataFrame:
    """Move each core to its own home group, so it shares few blocks with the rest of its old group."""
    joined = home_groups.join(
        cores.groupBy("node").agg(F.min("core").alias("core")), "node", "left"
    )
    reassigned = joined.withColumn("home", F.coalesce("core", "home"))
    return checkpoint(reassigned.fillna(_NO_CORE, "core"))


def _link_cores(cores: DataFrame) -> DataFrame:
    aggregates = {"root": (F.min, "node"), "total": (F.sum, "n_rows")}
    linked_nodes = with_group_aggregates(cores, ["core"], ["node"], **aggregates)
    return linked_nodes.selectExpr("node", "root", "total - n_rows AS n_near")


def _verify_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, root, n_near`` for each tile in which a node has links outside its core."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile in rebatch_by_key(batches, _TILE):
            roots, n_near = _link_tile(tile, similarity)
            has_links = n_near > 0
            nodes = tile["node"].to_numpy()
            yield {
                "node": nodes[has_links],
                "root": roots[has_links],
                "n_near": n_near[has_links],
            }

    return map_partitions(
        tiles, verify_partition, "node bigint, root bigint, n_near bigint"
    )


def _link_tile(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's root (lowest connected node) and linked row count within the tile."""
    blocks, cores, n_rows = (
        tile[name].to_numpy() for name in ("block", "core", "n_rows")
    )
    roots = tile["node"].to_numpy().copy()
    n_near = np.zeros(tile.num_rows, np.int64)
    for node_idx, neighbors in similarity.links(
        tile["text"], (blocks < blocks[-1]).sum()
    ):
        if cores[node_idx] != _NO_CORE:
            neighbors = neighbors[cores[neighbors] != cores[node_idx]]
        n_near[node_idx] += n_rows[neighbors].sum()
        n_near[neighbors] += n_rows[node_idx]
        union_trees(roots, node_idx, neighbors)
    return roots, n_near


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge trees that share a node and return one ``node, root, n_near`` row per node."""
    min_root = F.min("root").over(Window.partitionBy("node"))
    forests = checkpoint(forests.withColumn("lowest", min_root))
    root_edges = forests.where(F.col("root") != F.col("lowest")).select(
        "root", "lowest"
    )
    components = connected_components(root_edges.toDF("source", "target")).toDF(
        "lowest", "component"
    )
    return (
        forests.groupBy("node", "lowest")
        .agg(F.sum("n_near").alias("n_near"))
        .join(prepare_lookup_table(components), "lowest", "left")
        .select("node", F.coalesce("component", "lowest").alias("root"), "n_near")
    )
