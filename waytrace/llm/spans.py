"""Merge and replace byte ranges in texts using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.llm.frames import let


def merge_spans(ranges: DataFrame, keys: Sequence[str], *totals: Column) -> DataFrame:
    """Merge each text's overlapping or adjacent ``start_byte, end_byte`` ranges into ``spans``.

    ``keys`` are the columns that identify a text. ``spans`` is a sorted array of ``start`` and
    exclusive ``end`` offsets. ``totals`` are additional aggregations over the text's ranges.
    """
    window = Window.partitionBy(*keys).orderBy("start_byte")
    prev_max_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("covered").isNull() | (F.col("start_byte") > F.col("covered"))

    def collect_at_span_starts(column: str) -> Column:
        return F.sort_array(F.collect_list(F.when(is_span_start, F.col(column))))

    ends = F.array_append(collect_at_span_starts("covered"), F.max("end_byte"))
    spans = F.arrays_zip(
        collect_at_span_starts("start_byte").alias("start"), ends.alias("end")
    )
    return (
        ranges.withColumn("covered", prev_max_end)
        .groupBy(*keys)
        .agg(spans.alias("spans"), *totals)
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``. Null ``spans`` leave the text unchanged.

    Slices by byte, which takes constant time; slicing by character would scan from the start.
    """

    def rebuild_text(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return text_bytes.substr(
                (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text_bytes)))
        return F.concat_ws(replacement, F.zip_with(starts, ends, slice_bytes))

    return F.when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), rebuild_text)
    )
