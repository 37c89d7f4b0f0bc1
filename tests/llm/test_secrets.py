"""Compare secret scanning with a Python regex reference. All credentials here are fake."""

import base64
import hashlib
import random
import re

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, get_executed_plan, rows
from waytrace.llm import jobs

ACCESS_KEY = "AKIA" + "MADEUP0TEST0KEY7"
HEX_KEY = "0f1e2d3c4b5a69788796a5b4c3"
MIXED_KEY = "qZ7mK2vR9tB4nW8xL3cY6hJ0"
MANUAL_KEY = "Mn4Ual7kEy2FoR9tHe5dOcs1"

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    rules = [
        ("assign", re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )


def test_base_spans_match_regex_reference(spark, tmp_path, intermediate_plans):
    rng = random.Random(8)
    parts = [
        "token=",
        "API_key' : \"",
        "Secret: ",
        "short",
        " ",
        "😀é",
        "\n",
        ACCESS_KEY,
        HEX_KEY,
    ]
    texts = ["".join(rng.choices(parts, k=n % 25)) for n in range(150)]
    texts += ["token=token: abcdefgh", HEX_KEY, f"é {HEX_KEY} " * 3000]
    input_rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (7, texts[7]),
        (7, texts[20]),
        (None, texts[21]),
    ]
    documents(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in input_rows:
        spans = base_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = jobs.secret_scan(spark, str(tmp_path))
    base_pattern = r"(?:assign|access|hex):\d+:\d+"
    assert_rows_equal(
        [
            (*row[:5], ",".join(re.findall(base_pattern, row[5])))
            for row in rows(result_df)
        ],
        expected,
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        "".join([get_executed_plan(result_df), *intermediate_plans]),
    )
