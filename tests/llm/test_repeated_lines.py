"""Tests for line deduplication against a dict-based reference. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)
from tests.support import sort_rows, rows
from waytrace.llm.repeated_lines import (
    BloomFilterConfig,
    remove_repeated_lines,
    suspected_lines,
)

SHARED_LINES = [
    "Home | About",
    " home | ABOUT\t\r",
    "Ünï",
    "ünï",
    "\xa0wide",
    "wide",
    "x",
    "",
    " \x0b",
]


def key_of(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def brute_force(input_rows, min_docs, keep_first, min_chars):
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in input_rows]
    doc_freq = Counter(key for _, lines in doc_lines for key in set(map(key_of, lines)))
    seen, result = set(), []
    for doc_id, lines in sorted(
        doc_lines, key=lambda row: (row[0] is not None, row[0])
    ):
        retained_lines = []
        for line in lines:
            key = key_of(line)
            if (
                len(key) < min_chars
                or doc_freq[key] < min_docs
                or (keep_first and key not in seen)
            ):
                retained_lines.append(line)
            seen.add(key)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


def mixed_rows():
    rng = random.Random(3)
    line_pool = SHARED_LINES + [generate_prose(n, 5) for n in range(150)]
    texts = [
        "\n".join(rng.choices(line_pool, k=4) + rng.choices(SHARED_LINES, k=2))
        for _ in range(90)
    ]
    multi_batch_text = "\n".join(f"{'filler ' * 20}{n}\nwide" for n in range(32_000))
    return [
        (None, "wide\nWIDE"),
        *enumerate([*texts, *EDGE_CASE_TEXTS, multi_batch_text], -5),
    ]


def run_line_removal(docs, *options):
    return rows(
        remove_repeated_lines(docs, *options), "doc_id", "text", "n_lines", "n_dropped"
    )


@pytest.mark.parametrize("options", [(2, True, 1), (4, False, 4)])
def test_matches_brute_force(spark, options):
    input_rows = mixed_rows()
    assert run_line_removal(documents(spark, input_rows), *options) == brute_force(
        input_rows, *options
    )


def test_saturated_bloom_filters_and_salted_joins_preserve_results(
    spark, tiny_groups, no_broadcasts
):
    input_rows = mixed_rows()[:-1]
    config = BloomFilterConfig(once_bits=1, slice_lines=100, max_bytes=40)
    assert run_line_removal(
        documents(spark, input_rows), 3, True, 0, config
    ) == brute_force(input_rows, 3, True, 0)


def test_bloom_filter_has_few_false_positives(spark):
    input_rows = [
        (n, "\n".join(["footer", *[f"{n} {m % 40}" for m in range(50)]]))
        for n in range(200)
    ]
    candidates_df = suspected_lines(
        documents(spark, input_rows), sizes=BloomFilterConfig(slice_lines=3000)
    )
    key_counts = Counter(row.key for row in candidates_df.collect())
    assert key_counts.pop("footer") == 200
    assert key_counts.total() < 100


def test_duplicate_rows_count_separately_and_produce_identical_output(spark):
    docs = documents(spark, [(1, "a\nb\na"), (1, "a\nb\na"), (2, "b\nc"), (2, "d\nb")])
    assert run_line_removal(docs) == [
        (1, "a\nb", 3, 1),
        (1, "a\nb", 3, 1),
        (2, "c", 2, 1),
        (2, "d", 2, 1),
    ]


def test_empty_input_preserves_columns_and_invalid_min_docs_raises(spark):
    docs = documents(spark, []).withColumnsRenamed(
        {"lang": "n_lines", "source": "lines"}
    )
    result_df = remove_repeated_lines(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        "lines",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "n_dropped",
    ]
    assert result_df.isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_lines(docs, min_docs=1)
