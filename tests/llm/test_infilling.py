"""Test fill-in-the-middle examples against a regex-based reference. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, get_executed_plan, rows
from waytrace.llm.infilling import Sentinels, fill_in_middle, restore_text
from waytrace.llm.texts import utf8_bytes
from waytrace.llm.units import UnitEnds

PATTERNS = {
    "character": r"(?s).",
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
}
# Boundary values for every byte range check, plus variants with the high bit set.
ALPHABET = "a \t\n\r\x08\x0e\x1f!\x00\x7f\x89\x8a\xa0é漢😀<>PSM"


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(ALPHABET, max_size=30), min_size=1),
    st.sampled_from(list(PATTERNS)),
)
def test_unit_counts_and_offsets_match_regex(texts, unit):
    batch = utf8_bytes(pa.array(texts))
    units_by_text = [re.findall(PATTERNS[unit], text) for text in texts]
    ends = UnitEnds(batch, unit)
    assert ends.counts.tolist() == list(map(len, units_by_text))
    for n in range(ends.counts.max() + 1):
        actual = ends.after(np.minimum(n, ends.counts)) - batch.offsets[:-1]
        assert actual.tolist() == [
            len("".join(units[:n]).encode()) for units in units_by_text
        ]


def brute_force(doc_id, text, unit):
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    units = re.findall(PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, text, "plain", len(units), None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < 60 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return (
        doc_id,
        f"{context}<M>{middle}",
        form,
        len(units),
        len(prefix),
        len(middle),
        text,
    )


@pytest.mark.parametrize("unit", PATTERNS)
def test_examples_match_brute_force_and_round_trip(spark, unit):
    rng = random.Random(4)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(40))) for _ in range(400)]
    texts += ["a <M> b", "<<>>" * 9, "beyond a batch é\n" * 70_000]
    docs = [*EDGE_CASE_ROWS, *enumerate(texts, -20)]
    examples = fill_in_middle(documents(spark, docs), unit, 90, 60, seed=7)
    assert "Exchange" not in get_executed_plan(examples)
    actual = rows(
        examples.withColumn("original", restore_text(F.col("text"), F.col("form")))
    )
    assert actual == sort_rows(
        brute_force(doc_id, text or "", unit) for doc_id, text in docs
    )


def test_supports_custom_sentinels_and_rejects_ambiguous_ones(spark):
    sentinels = Sentinels("<|prefix|>", "<|middle|>", "<|suffix|>")
    docs = documents(spark, [(n, "one <M> two three") for n in range(20)])
    examples = fill_in_middle(docs, percent=100, sentinels=sentinels)
    restored = restore_text(F.col("text"), F.col("form"), sentinels)
    assert set(rows(examples, F.col("text").contains(sentinels.middle), restored)) == {
        (True, "one <M> two three")
    }
    for ambiguous in [("##", "<M>", "<S>"), ("<P>", "<P>", "<S>"), ("", "<M>", "<S>")]:
        with pytest.raises(ValueError):
            Sentinels(*ambiguous)


def test_handles_empty_input_and_null_text(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()
    assert rows(fill_in_middle(documents(spark, [(1, None)]))) == [
        (1, "", "plain", 0, None, None)
    ]
