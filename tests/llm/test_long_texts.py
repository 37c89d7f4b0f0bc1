"""Tests that operators do not truncate a synthetic document larger than their batch size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_prose, table
from tests.support import rows
from waytrace.llm.decontamination import flag_contamination
from waytrace.llm.encoding import resolve_tokenizer_path
from waytrace.llm.language_model import (
    GrowthConfig,
    fit_language_model,
    score_documents,
)
from waytrace.llm.main_text import extract_main_text
from waytrace.llm.near_duplicates import jaccard_join
from waytrace.llm.packing import explode_segments, pack_examples
from waytrace.llm.repeated_passages import remove_repeated_passages
from waytrace.llm.token_counts import count_tokens

N_WORDS = 440_000
ENDING = generate_prose("ending", 60)


@pytest.fixture(scope="module")
def huge():
    """Return over 8 MB of distinct numbers followed by ENDING."""
    numbers = np.random.default_rng(1).integers(10**18, 2 * 10**18, N_WORDS - 60)
    return f"{' '.join(map(str, numbers.tolist()))} {ENDING}"


@pytest.fixture(scope="module")
def docs(spark, huge):
    return documents(spark, [(1, ENDING), (2, huge)], clashing=False).checkpoint()


def test_all_tokens_are_counted_and_scored(docs, huge):
    counts_df = count_tokens(docs.where("doc_id = 2"), {" ": -1.0})
    assert rows(counts_df, "n_pre_tokens", "n_tokens") == [
        (N_WORDS, len(huge.encode()) + 1)
    ]
    model = fit_language_model(docs.where("doc_id = 1"), GrowthConfig(max_depth=0))
    assert rows(score_documents(docs, model), "doc_id", "n_tokens", "n_known") == [
        (1, 61, 61),
        (2, N_WORDS + 1, 61),
    ]


def test_detects_contamination_and_repeated_passage_at_end_of_long_text(spark, docs):
    benchmark_df = table(spark, [(7, ENDING)], "item_id bigint, text string")
    assert rows(flag_contamination(docs, benchmark_df), "coverage") == [(1.0,), (1.0,)]
    unchanged, trimmed = rows(remove_repeated_passages(docs), "doc_id", "removed_chars")
    assert unchanged == (1, 0) and len(ENDING) / 2 < trimmed[1] <= len(ENDING)


def test_long_text_is_not_a_near_duplicate_of_its_first_half(spark, huge):
    docs = documents(
        spark, [(1, huge[:1_500_000]), (2, huge[:3_000_000]), (3, huge[:2_900_000])]
    )
    assert rows(jaccard_join(docs), "doc_id", "class_id") == [(1, 1), (2, 2), (3, 2)]


def test_extraction_and_packing_do_not_truncate_long_text(spark, docs, huge):
    pages = docs.selectExpr("doc_id page_id", "'' url", "concat('<p>', text) html")
    assert max(rows(extract_main_text(pages), "n_chars")) == (len(huge),)
    examples = documents(spark, [(1, " a" * 1_500_000)])
    segments = explode_segments(
        pack_examples(examples, resolve_tokenizer_path("byte_bpe_50k.json"), 1, 0)
    )
    assert rows(segments.agg(F.sum("length"))) == [(1_500_001,)]
