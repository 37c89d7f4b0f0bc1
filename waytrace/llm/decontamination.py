"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are converted to templates, whose token windows are joined by hash. Windows with
the same offset between item and document form an *alignment*. An alignment is valid only if its
slot substitutions are consistent: each name or unit in the item maps to one value, and distinct
names stay distinct. Numbers are unconstrained, since two in an item are often equal by coincidence.

*Boilerplate* windows, which occur in many items and are too short to prove a leak, are looked up
only for items that a document already matches. This avoids a cross product of items and documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from waytrace.llm.bloom import build_bloom_filter
from waytrace.llm.frames import (
    left_join_as_struct,
    doc_id,
    salted_join,
    stored,
    text_key,
    text_or_empty,
)
from waytrace.llm.tasks import MIB, Columns, rebatch_by_bytes, map_partitions
from waytrace.llm.templates import LITERAL, NAME, NUMBER, Tokens
from waytrace.llm.texts import to_code_point_positions
from waytrace.primitives.groups import with_group_aggregates
from waytrace.primitives.sizing import fits_broadcast, prepare_lookup_table
from waytrace.sources.scratch import checkpoint

_DOCUMENT = ["doc_id", "text_key"]
_WINDOW = """
    doc_id bigint, text_key bigint, n_tokens bigint, key bigint, position bigint,
    n_covered bigint, is_merged boolean, place bigint, is_loose boolean, start bigint, end bigint,
    slot_types array<tinyint>, slot_values array<bigint>
"""
# Minimum benchmark occurrences for a window to qualify as boilerplate. Does not affect results.
_STOCK_USES = 8


@dataclass(frozen=True)
class LeakCriteria:
    """Leak thresholds: consistent windows must cover ``min_tokens`` or ``min_share`` of an item.

    An item shorter than ``window`` forms a single window. ``max_conflicts`` is the maximum fraction
    of conflicting slot substitutions in an alignment. A match that could be coincidental is *weak*
    and must span the whole item. This applies if the item has fewer than ``min_item_tokens``, or if
    it has fewer than four literal words and its values were changed. An item with no literal words
    is matched on its values alone.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.5
    min_item_tokens: int = 5
    max_conflicts: float = 0.2

    def is_enough(self, matched_tokens: Column, item_tokens: Column) -> Column:
        return (matched_tokens >= self.min_tokens) | (
            matched_tokens / item_tokens >= self.min_share
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    include_weak: bool = True,
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` needs ``item_id`` and ``text``.

    The output has ``doc_id, text_key, item_id``, ``matched_tokens`` and their fraction of the item
    as ``coverage``, the ``start`` and ``end`` code point offsets spanning all matches, and the
    ``reparameterised`` and ``weak`` flags. Matching ignores case, punctuation and whitespace, and
    texts are never truncated. Null and empty texts on either side never match, and rows with the
    same id and text are reported once.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    is_weak = F.col("is_loose") | (F.col("n_tokens") < criteria.min_item_tokens)
    item_windows = _windows(items, range(1, criteria.window + 1)).withColumn(
        "weak", is_weak
    )
    item_windows = checkpoint(
        item_windows if include_weak else item_windows.where(~is_weak)
    )
    width = F.least(F.size("slot_types"), F.lit(criteria.window))
    n_item_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(width)
    ).first()
    doc_windows = stored(
        _windows(docs, widths, build_bloom_filter(item_windows, n_item_windows)),
        "windows",
    )
    hits = _match_windows(
        doc_windows, _flag_boilerplate(item_windows, criteria), n_item_windows
    )

    matched_tokens = F.size(_collect_union("covered")).cast("bigint")
    unchanged = F.forall("fillings", lambda slot: slot["asked"] == slot["given"])
    longest_alignment = F.max(F.struct(F.size("covered"), unchanged.alias("unchanged")))
    pair_keys = [*_DOCUMENT, "item_id", "item_key"]
    match_columns = ["matched_tokens", "coverage", "start", "end"]
    return (
        _alignments(hits)
        .where(
            _substitution_conflicts("fillings")
            <= criteria.max_conflicts * F.size("fillings")
        )
        .where(~F.col("weak") | (F.size("covered") == F.col("item_tokens")))
        .groupBy(*pair_keys, "item_tokens", "weak")
        .agg(
            matched_tokens.alias("matched_tokens"),
            (matched_tokens / F.col("item_tokens")).alias("coverage"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (~longest_alignment["unchanged"]).alias("reparameterised"),
        )
        .where(criteria.is_enough(F.col("matched_tokens"), F.col("item_tokens")))
        .groupBy(pair_keys)
        .agg(
            F.min_by(F.struct(*match_columns, "reparameterised", "weak"), "weak").alias(
                "best"
            )
        )
        .select(*_DOCUMENT, "item_id", "best.*")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id, contaminated, n_items`` and its top leak by matched tokens.

    Weak matches are counted in ``n_weak_items`` but do not flag a row. Ties are broken by lowest
    ``item_id``, which is null for clean rows. Rows with null or duplicate ids are evaluated on
    their own text. An empty benchmark flags no rows. Other columns are ignored.
    """
    rank = (-F.col("matched_tokens")).alias("rank")
    leaks = find_leaks(docs, benchmark, criteria).groupBy(_DOCUMENT)
    leak = F.struct(rank, "item_id", "coverage", "reparameterised")
    is_weak = F.col("weak")
    leaks = leaks.agg(
        F.count_if(~is_weak).alias("n_items"),
        F.count_if(is_weak).alias("n_weak_items"),
        F.min(F.when(~is_weak, leak)).alias("worst"),
    )
    joined, struct_name = left_join_as_struct(
        docs, leaks, doc_id=doc_id(), text_key=text_key()
    )
    summary = F.col(struct_name)
    return joined.select(
        doc_id(),
        summary["worst"].isNotNull().alias("contaminated"),
        F.zeroifnull(summary["n_items"]).alias("n_items"),
        summary["worst"]["item_id"].alias("item_id"),
        F.zeroifnull(summary["worst"]["coverage"]).alias("coverage"),
        F.coalesce(summary["worst"]["reparameterised"], F.lit(False)).alias(
            "reparameterised"
        ),
        F.zeroifnull(summary["n_weak_items"]).alias("n_weak_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    drop_weak: bool = False,
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. ``drop_weak`` also drops weakly matched rows."""
    leaks = find_leaks(docs, benchmark, criteria, drop_weak)
    contaminated = prepare_lookup_table(leaks.select(_DOCUMENT).distinct())
    joined, struct_name = left_join_as_struct(
        docs, contaminated, doc_id=doc_id(), text_key=text_key()
    )
    return joined.where(F.col(struct_name).isNull()).drop(struct_name)


def _windows(
    docs: DataFrame,
    widths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract the windows that pass ``key_filter``, or each text's widest if there is no filter.

    Maximum-width windows with too few literal words are also emitted in widened form.
    """

    def extract_windows(batch: pa.RecordBatch, tokens: Tokens) -> Iterator[Columns]:
        offsets = tokens.spans.offsets
        for width in widths:
            for all_starts, keys, is_loose in tokens.windows(width):
                selected = key_filter(keys) if key_filter else slice(None)
                starts = all_starts[selected]
                keys = keys[selected]
                text_idx = np.searchsorted(offsets, starts, "right") - 1
                valid = starts + width <= offsets[text_idx + 1]
                if not key_filter:
                    valid &= (
                        np.minimum(np.diff(offsets)[text_idx], max(widths)) == width
                    )
                    valid &= tokens.is_sparse()[text_idx] | (not is_loose)
                yield _window_rows(
                    batch,
                    tokens,
                    starts[valid],
                    starts[valid] + width,
                    keys[valid],
                    is_loose,
                )
        if widths:
            all_starts, stops, keys = tokens.widened_windows(max(widths))
            selected = key_filter(keys) if key_filter else slice(None)
            yield _window_rows(
                batch,
                tokens,
                all_starts[selected],
                stops[selected],
                keys[selected],
                False,
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, MIB):
            for tokens in Tokens.of(batch["text"]).readings():
                yield from extract_windows(batch, tokens)

    return map_partitions(
        docs.select(doc_id(), text_key(), text_or_empty()), process_partition, _WINDOW
    )


def _window_rows(
    batch: pa.RecordBatch,
    tokens: Tokens,
    starts: np.ndarray,
    stops: np.ndarray,
    keys: np.ndarray,
    is_loose: bool,
) -> Columns:
    """Build window rows. ``position`` and sizes count single words; ``place`` counts ``tokens``."""
    spans = tokens.spans
    text_idx = np.searchsorted(spans.offsets, starts, "right") - 1
    word_offsets = tokens.words_before(spans.offsets)
    token_idx = concat_ranges(starts, stops - starts)
    window_offsets = lengths_to_offsets(stops - starts)
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "text_key": batch["text_key"].take(text_idx),
        "n_tokens": np.diff(word_offsets)[text_idx],
        "key": keys.view(np.int64),
        "position": tokens.words_before(starts) - word_offsets[text_idx],
        "n_covered": tokens.words_before(stops) - tokens.words_before(starts),
        "is_merged": np.full(len(starts), tokens.origins is not None),
        "place": starts - spans.offsets[text_idx],
        "is_loose": np.full(len(starts), is_loose),
        "start": to_code_point_positions(tokens.texts, text_idx, spans.starts[starts]),
        "end": to_code_point_positions(tokens.texts, text_idx, spans.ends[stops - 1]),
        "slot_types": RaggedArray(tokens.types[token_idx], window_offsets).to_arrow(),
        "slot_values": RaggedArray(
            tokens.values[token_idx].view(np.int64), window_offsets
        ).to_arrow(),
    }


def _flag_boilerplate(item_windows: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Flag boilerplate: return ``key``, the item's ``identity``, window ``item``, ``is_stock``."""
    identity = F.struct(*_DOCUMENT).alias("identity")
    windows = item_windows.select("key", identity, F.struct("*").alias("item"))
    windows = with_group_aggregates(
        windows, ["key"], ["identity"], n_uses=(F.sum, F.lit(1))
    )
    is_common = F.col("n_uses") >= _STOCK_USES
    proves_leak = criteria.is_enough(
        F.size(_collect_union(_covered_positions())), F.max("item.n_tokens")
    )
    items = (
        windows.where(is_common)
        .groupBy("identity")
        .agg(proves_leak.alias("proves_leak"))
    )
    is_boilerplate = (is_common & ~F.col("proves_leak")).alias("is_stock")
    joined = windows.join(items, "identity", "left")
    return checkpoint(joined.select("key", "identity", "item", is_boilerplate))


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, n_item_windows: int
) -> DataFrame:
    """Join document windows to item windows, matching boilerplate only for candidate pairs."""

    def join_windows(df: DataFrame, windows: DataFrame, key: str) -> DataFrame:
        if fits_broadcast(df.sparkSession, n_item_windows):
            return df.join(F.broadcast(windows), key)
        return salted_join(df, windows, key, ["document"])

    # Use a struct as a null-safe join key: structs compare equal even when the id is null.
    doc_windows = doc_windows.withColumn("document", F.struct(*_DOCUMENT))
    hits = join_windows(doc_windows, item_windows.where("NOT is_stock"), "key")
    boilerplate = item_windows.where("is_stock")
    if boilerplate.isEmpty():
        return hits
    candidates = checkpoint(hits.select("document", "identity").distinct())
    return hits.unionByName(
        join_windows(candidates, boilerplate, "identity").join(
            doc_windows, ["document", "key"]
        )
    )


def _covered_positions() -> Column:
    """Return the token positions covered by the ``item`` window."""
    start = F.col("item.position")
    return F.sequence(start, start + F.col("item.n_covered") - 1)


def _alignments(hits: DataFrame) -> DataFrame:
    """Aggregate ``covered`` item positions and distinct slot substitutions for each alignment."""
    slots = F.arrays_zip(
        F.col("item.slot_types").alias("type"),
        F.col("item.slot_values").alias("asked"),
        F.col("slot_values").alias("given"),
    )
    return hits.groupBy(
        *_DOCUMENT,
        F.col("item.doc_id").alias("item_id"),
        F.col("item.text_key").alias("item_key"),
        F.col("item.n_tokens").alias("item_tokens"),
        "item.weak",
        "is_merged",
        (F.col("place") - F.col("item.place")).alias("shift"),
    ).agg(
        _collect_union(_covered_positions()).alias("covered"),
        _collect_union(F.filter(slots, lambda slot: slot["type"] != LITERAL)).alias(
            "fillings"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def _collect_union(arrays: Column | str) -> Column:
    """Aggregate arrays into their union. Its size here is bounded by one item-document pair."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _substitution_conflicts(substitutions: str) -> Column:
    """Count substitutions that map an item's name or unit to a second value, or merge two names."""

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    names = F.filter(substitutions, lambda slot: slot["type"] == NAME)
    non_numeric = F.filter(substitutions, lambda slot: slot["type"] != NUMBER)
    return count_duplicates(non_numeric["asked"]) + count_duplicates(names["given"])
