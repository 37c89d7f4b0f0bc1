"""Tests for quality signals against a Python reference, with one synthetic violation per rule."""

import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, get_executed_plan, rows
from waytrace.llm import jobs
from waytrace.llm.quality import QualityRule, drop_low_quality, evaluate_quality

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_counts_match_reference_without_shuffle(spark):
    rng = random.Random(5)
    snippets = [
        "".join(rng.choices(["a ", "b\t", "é#\n", " \n"], k=n % 70)) for n in range(140)
    ]
    half_repeated = " ".join(["x"] * 30 + generate_words(1, 30))
    input_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*snippets, half_repeated, f"x {half_repeated}"]),
    ]
    quality_df = evaluate_quality(documents(spark, input_rows).coalesce(2))
    assert_rows_equal(
        rows(quality_df, "doc_id", *BASE_COLUMNS),
        [(row[0], *base_counts(row[1])) for row in input_rows],
    )
    assert not re.search(
        "Exchange|Python|Arrow|Generate", get_executed_plan(quality_df)
    )


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    words = generate_words(2, 120)
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    failing_texts = {
        "n_words": generate_prose(3, 49),
        "repeat_word_ratio": " ".join(words[:20] * 4),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in words
        ),
        "symbol_ratio": " | ".join(lines),
        "capital_ratio": " ".join(
            word.upper() if len(word) > 4 else word for word in words
        ),
        "stop_word_ratio": " ".join(word for n, word in enumerate(words) if n % 4 != 1),
        "words_per_line": "\n".join(words),
        "dup_line_ratio": "\n".join([" ".join(words), *["read more"] * 5]),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    quality_df = evaluate_quality(
        documents(
            spark, list(enumerate([generate_prose(3, 50), *failing_texts.values()]))
        )
    )
    actual = [(row.kept, row.failed_rules) for row in sorted(quality_df.collect())]
    assert actual == [(True, []), *[(False, [name]) for name in failing_texts]]


def test_filter_preserves_columns_and_accepts_custom_rules(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs, [QualityRule("n_words", at_most=1000)])
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [(950,), (950,), (951,), (951,), (None,)]


def test_quality_verdicts_match_labels(spark, sample):
    verdicts = jobs.quality_verdicts(spark, sample).toPandas()
    labelled = verdicts.merge(jobs.read_table(spark, sample, "labels").toPandas())
    labelled = labelled[~labelled.base_failed]
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
