"""Store token IDs in grammar-compressed shards that support random access.

The output folder holds two Parquet tables, so Spark's writers can commit it on any file system:

``shards``
    One row per batch of consecutive documents in ID order: the Re-Pair grammar of their token IDs
    (``rules``, ``lengths``, ``symbols`` and ``landmarks``, as little-endian binaries) and the
    document index.
``manifest``
    Written last. For each shard, ``start`` is the number of tokens in all preceding shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets
from waytrace.llm.encoding import ID_TYPE, broadcast_encoder
from waytrace.llm.frames import doc_id, text_or_empty
from waytrace.llm.grammar import Grammar, compress
from waytrace.llm.tasks import MIB, Columns, map_partitions, map_texts
from waytrace.primitives.sequences import Sequences, before
from waytrace.primitives.sizing import broadcast_if_small
from waytrace.sources.files import escape_glob

_SHARD_SCHEMA = """
    first_doc_id bigint, last_doc_id bigint, n_tokens bigint, doc_ids array<bigint>,
    doc_offsets array<bigint>, n_terminals bigint, symbol_bytes int,
    rules binary, lengths binary, symbols binary, landmarks binary
"""
_MANIFEST_SCHEMA = "shard_id bigint, start bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, shard_id bigint, start bigint, n_tokens bigint, ids binary"
)

# Range partition boundaries come from a sample of keys. Using a text prefix keeps the sample small.
_BORDER_CHARS = 64

# Rows are megabytes in size, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 32 * MIB,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 4 * MIB,
    max_rules: int = 12_000,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new ``folder`` in ID order.

    Each shard covers about ``shard_bytes`` of text; longer documents are never split. A null or
    empty text is stored as just ``end_id``. Null document IDs sort first. Rows with duplicate IDs
    are all stored, ordered by text. Other columns are ignored, and empty input produces a folder
    with no shards.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)

    def build_shard(batch: pa.RecordBatch) -> Columns:
        token_ids = encoder().encode(batch["text"], end_id)
        grammar = compress(token_ids.values, max_rules)
        doc_ids = batch["doc_id"].to_pylist()
        shard = {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_tokens": len(token_ids.values),
            "doc_ids": doc_ids,
            "doc_offsets": token_ids.offsets,
            "n_terminals": grammar.n_terminals,
            "symbol_bytes": grammar.symbols.itemsize,
            "rules": grammar.rules.tobytes(),
            "lengths": grammar.lengths.tobytes(),
            "symbols": grammar.symbols.tobytes(),
            "landmarks": grammar.landmarks.astype("<i8").tobytes(),
        }
        return {name: [value] for name, value in shard.items()}

    text_prefix = F.substring("text", 1, _BORDER_CHARS)
    partitioned_docs = docs.select(doc_id(), text_or_empty()).repartitionByRange(
        "doc_id", text_prefix
    )
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    shards = map_texts(sorted_docs, build_shard, _SHARD_SCHEMA, shard_bytes)
    shards = shards.withColumn("shard_id", F.monotonically_increasing_id())
    shards.write.options(**_WRITE_OPTIONS).parquet(f"{folder}/shards")

    shard_sizes = _read_shards(spark, folder).select("shard_id", "n_tokens")
    shard_sequence = Sequences.single(shard_sizes, ["shard_id"], shard_sizes.count())
    shard_offsets = shard_sequence.scan(start=before("sum", "n_tokens")).rows()
    shard_offsets.select(
        "shard_id", F.zeroifnull("start").alias("start")
    ).write.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return ``doc_id, shard_id, start, n_tokens, ids`` for all documents, or only ``doc_ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. If ``doc_ids`` is given, shards are pruned by ID range and only the requested
    documents are decoded.
    """
    shards = _read_shards(spark, folder)
    if doc_ids is not None:
        doc_ids = list(doc_ids)
        lower_bound = F.coalesce("first_doc_id", F.lit(-(2**63)))
        shards = shards.where(F.col("last_doc_id") >= min(doc_ids, default=0)).where(
            F.exists(
                F.lit(doc_ids), lambda x: x.between(lower_bound, F.col("last_doc_id"))
            )
        )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{folder}/manifest")
    )
    shards = shards.join(broadcast_if_small(manifest, manifest.count()), "shard_id")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield _decode_documents(shard, doc_ids)

    return map_partitions(shards, decode_partition, _DOCUMENT_SCHEMA)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard_id bigint").parquet(
        escape_glob(f"{folder}/shards")
    )


def _decode_documents(
    shard: pa.StructScalar, requested_ids: list[int] | None
) -> Columns:
    grammar = _load_grammar(shard)
    doc_ids = shard["doc_ids"].values
    offsets = shard["doc_offsets"].values.to_numpy()
    starts, stops = offsets[:-1], offsets[1:]
    if requested_ids is None:
        chunks = [grammar.decode(0, offsets[-1])]
    else:
        indices = np.flatnonzero(pc.is_in(doc_ids, pa.array(requested_ids, pa.int64())))
        doc_ids = doc_ids.take(indices)
        starts = starts[indices]
        stops = stops[indices]
        chunks = map(grammar.decode, starts, stops)
    token_ids = RaggedArray(
        np.concatenate([np.empty(0, ID_TYPE), *chunks]),
        lengths_to_offsets(stops - starts),
    )
    return {
        "doc_id": doc_ids,
        "shard_id": np.full(len(token_ids), shard["shard_id"].as_py()),
        "start": starts + shard["start"].as_py(),
        "n_tokens": token_ids.lengths,
        "ids": token_ids.to_binary(),
    }


def _load_grammar(shard: pa.StructScalar) -> Grammar:
    def read_array(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(shard[name].as_py(), dtype)

    symbol_dtype = f"<u{shard['symbol_bytes'].as_py()}"
    return Grammar(
        shard["n_terminals"].as_py(),
        read_array("rules", symbol_dtype).reshape(-1, 2),
        read_array("lengths", "<u4"),
        read_array("symbols", symbol_dtype),
        read_array("landmarks", "<i8"),
    )
