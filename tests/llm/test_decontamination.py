"""Tests for detecting benchmark items and their variants. All questions are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    generate_words,
    table,
)
from tests.support import assert_rows_equal, rows
from waytrace.llm import decontamination
from waytrace.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from waytrace.llm.templates import LITERAL, NAME, NUMBER, UNIT, Tokens

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the old mill, and {b} walks {y} {u} to the harbour. If {c} then "
    "walks another {z} {u}, how much farther has {d} walked than {e}?"
)
ARITHMETIC_ITEM = "17 + 25 = 42, 9 * 8 = 72, 100 - 1 = 99, 6 / 3 = 2"
SHORT_QUESTION = "Which planet has the tallest volcano?"


def question(names, numbers, unit):
    return QUESTION_TEMPLATE.format(
        **dict(zip("abcdexyz", [*names.split(), *numbers.split()])), u=unit
    )


ORIGINAL_QUESTION = question("Mira Tom Mira Mira Tom", "12 7 12", "miles")


def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ARITHMETIC_ITEM),
        (3, SHORT_QUESTION),
        (4, None),
        (5, "one"),
        (6, SHORT_QUESTION),
    ]
    return table(spark, [*items, (None, "")], "item_id bigint, text string")


def embedded(passage):
    return f"{generate_prose('before', 40)} {passage} {generate_prose('after', 40)}"


def test_tokenizer_assigns_token_types():
    tokens = Tokens.of(
        pa.array(["The “Zoë” paid $1,250.50 for 3km—twelve%", "5", "% é"])
    )
    data = tokens.texts.values.tobytes()
    actual = [
        data[start:end].decode()
        for start, end in zip(tokens.spans.starts, tokens.spans.ends)
    ]
    assert list(zip(actual, tokens.types)) == [
        *[
            ("The", LITERAL),
            ("Zoë", NAME),
            ("paid", LITERAL),
            ("$", UNIT),
            ("1,250.50", NUMBER),
        ],
        *[("for", LITERAL), ("3", NUMBER), ("km", UNIT), ("twelve", NUMBER)],
        *[("5", NUMBER), ("é", LITERAL)],
    ]


def test_flags_copies_and_consistent_variants(spark):
    passages = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(",", "").replace(" ", "\n "),
        3: question("Ömer Lena Ömer Ömer Lena", "3.5 forty 3.5", "km"),
        4: " ".join(ORIGINAL_QUESTION.split()[:16]),
        5: ARITHMETIC_ITEM,
        6: SHORT_QUESTION,
        10: question("Ann Bob Cem Dov Eli", "1 2 3", "km"),
        11: "11 + 22 = 33, 2 * 4 = 8, 50 - 5 = 45, 8 / 2 = 4",
        12: "She walks 5 miles to the old mill, and rests.",
    }
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *[(n, embedded(text)) for n, text in passages.items()]]
    )
    actual = flag_contamination(docs, benchmark(spark))
    flagged = [(1, 1, 1, False), (2, 1, 1, False), (3, 1, 1, True), (4, 1, 1, False)]
    flagged += [(5, 1, 2, False), (6, 2, 3, False)]
    clean = [
        (doc_id, 0, None, False)
        for doc_id in [10, 11, 12, *[row[0] for row in EDGE_CASE_ROWS]]
    ]
    assert_rows_equal(
        rows(actual, "doc_id", "n_items", "item_id", "reparameterised"), flagged + clean
    )


def test_detects_number_heavy_question_with_substituted_numbers(spark):
    template = "Convert {} km {} m to miles and {} hours {} minutes to seconds"
    benchmark_df = table(
        spark, [(1, template.format(5, 300, 2, 15))], "item_id bigint, text string"
    )
    variant = template.format(8, 450, 3, 40)
    texts = [template.format(5, 300, 2, 15), variant, variant.replace("Convert", "Add")]
    input_rows = [*enumerate(map(embedded, texts)), (3, variant)]
    actual = flag_contamination(documents(spark, input_rows), benchmark_df)
    expected = [(0, 1.0, False), (1, 1.0, True), (2, 0.0, False), (3, 1.0, True)]
    assert_rows_equal(rows(actual, "doc_id", "coverage", "reparameterised"), expected)


def test_reports_short_and_sparse_items_as_weak_matches(spark):
    items = [(1, "Who wrote Hamlet first?"), (2, "What is 17 times 23?"), (3, "42")]
    items += [(4, "Sort 9 8 7 6 5 4 3 2 1 upwards")]
    items = table(spark, items, "item_id bigint, text string")
    texts = [
        "Who wrote Hamlet first?",
        "What is 19 times 41?",
        "Sort 1 1 2 3 5 8 9 9 9 upwards",
        "42",
    ]
    texts += ["What is 17 times 23?", "Sort 1 1 2 3 5 8 9 9 9 downwards", "43"]
    docs = documents(spark, list(enumerate(map(embedded, texts))))
    actual = rows(
        flag_contamination(docs, items), "doc_id", "contaminated", "n_weak_items"
    )
    assert actual == [(n, n == 4, int(n < 4)) for n in range(7)]
    assert rows(drop_contaminated(docs, items, drop_weak=True), "doc_id") == [
        (5,),
        (6,),
    ]


def test_allows_independent_number_substitutions_and_multiword_slots(spark):
    template = "{0} has {1} apples and buys {2} more at the market. How many apples does {0} have now?"
    benchmark_df = table(
        spark, [(1, template.format("Tom", 3, 3))], "item_id bigint, text string"
    )
    slot_values = [
        ("Sue", 5, 7),
        ("Mary Jane", 5, 7),
        ("Mary Jane", "forty-two", "3 hundred"),
    ]
    docs = documents(
        spark,
        [(n, embedded(template.format(*args))) for n, args in enumerate(slot_values)],
    )
    assert (
        rows(flag_contamination(docs, benchmark_df), "coverage", "reparameterised")
        == [(1.0, True)] * 3
    )


def brute_force_match(item, text):
    """Count the tokens of ``item`` that match ``text`` by checking every alignment.

    Both arguments are token lists. Slots must be non-adjacent, single-token names or numbers.
    """

    def mask_slot(token):
        return "number" if token.isdigit() else "name" if token.istitle() else token

    covered, ngram_size = set(), min(len(item), 8)
    for shift in range(-len(item), len(text)):
        aligned = [
            text[n + shift] if 0 <= n + shift < len(text) else ""
            for n in range(len(item))
        ]
        matches = [mask_slot(a) == mask_slot(b) for a, b in zip(item, aligned)]
        starts = [
            n
            for n in range(len(item) - ngram_size + 1)
            if all(matches[n : n + ngram_size])
        ]
        positions = {start + n for start in starts for n in range(ngram_size)}
        bindings = {
            (item[n], text[n + shift])
            for n in positions
            if mask_slot(item[n]) != item[n]
        }
        names = [binding for binding in bindings if binding[0].istitle()]
        if sum(len(names) - len(set(side)) for side in zip(*names)) <= 0.2 * len(
            bindings
        ):
            covered |= positions
    return len(covered)


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(8)
    token_choices = [
        ["Ann", "Bob", "Cem"],
        ["ba", "de"],
        ["fi", "go"],
        ["1", "2", "3"],
        ["ba"],
        ["hu", "li"],
    ]

    def generate_tokens(n):
        return [rng.choice(token_choices[position % 6]) for position in range(n)]

    items = [generate_tokens(rng.randrange(6, 40)) for _ in range(25)]
    texts = [
        generate_tokens(12)
        + [
            rng.choices(pair, [6, 1])[0]
            for pair in zip(item, generate_tokens(len(item)))
        ]
        for item in items * 2
    ]
    expected = [
        (doc_id, item_id, n)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n := brute_force_match(item, text)) >= min(13, len(item) / 2)
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = table(
        spark, list(enumerate(map(" ".join, items))), "item_id bigint, text string"
    )
    assert_rows_equal(
        rows(find_leaks(docs, benchmark_df), "doc_id", "item_id", "matched_tokens"),
        expected,
    )
    assert 30 < len(expected) < len(items) * len(texts) / 2


def test_detects_short_item_with_any_single_word_replaced(spark):
    words = generate_words("item", 16)
    variants = [
        (n, embedded(" ".join([*words[:n], "other", *words[n + 1 :]])))
        for n in range(16)
    ]
    benchmark_df = table(spark, [(1, " ".join(words))], "item_id bigint, text string")
    actual = flag_contamination(documents(spark, variants), benchmark_df)
    assert rows(actual, "contaminated") == [(True,)] * 16


def test_leak_offsets_use_code_points_with_shuffle_join(spark, no_broadcasts):
    text = f"😀 {embedded(ORIGINAL_QUESTION)}"
    (leak,) = find_leaks(documents(spark, [(1, text)] * 2), benchmark(spark)).collect()
    assert (
        text[leak.start : leak.end] == ORIGINAL_QUESTION.rstrip("?")
        and leak.coverage == 1
    )


@pytest.mark.parametrize("limits", [[], ["no_broadcasts", "tiny_groups"]])
def test_boilerplate_counts_toward_matches_but_generates_no_candidates(
    request, spark, monkeypatch, limits
):
    for fixture_name in limits:
        request.getfixturevalue(fixture_name)
    hit_counts = []
    original_alignments = decontamination._alignments

    def record_hit_count(hits):
        hit_counts.append(hits.where("doc_id >= 1000").count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", record_hit_count)
    boilerplate = "which of the following statements is most likely true of"
    items = [
        (n or None, f"{boilerplate} {'x' * (n + 2)} {generate_prose(n, 19).lower()}")
        for n in range(40)
    ]
    contaminated = [(None, items[0][1]), *[(n, items[7][1]) for n in range(30)]]
    clean = [(1000 + n, boilerplate) for n in range(30)]
    docs = documents(spark, [(n, embedded(text)) for n, text in contaminated + clean])
    actual = find_leaks(docs, table(spark, items, "item_id bigint, text string"))
    expected = [(None, None, 30), *[(n, 7, 30) for n in range(30)]]
    assert_rows_equal(rows(actual, "doc_id", "item_id", "matched_tokens"), expected)
    assert hit_counts == [0]


def test_shared_template_is_not_treated_as_boilerplate(spark):
    items = [
        (n, question("Ann Bob Ann Ann Bob", f"{n} 50 {n}", "km")) for n in range(12)
    ]
    items = table(spark, items, "item_id bigint, text string")
    assert rows(
        flag_contamination(documents(spark, [(1, ORIGINAL_QUESTION)]), items), "n_items"
    ) == [(12,)]


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (951, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION)]
    )
    assert rows(drop_contaminated(docs, benchmark(spark))) == rows(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    actual = flag_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark).limit(0)
    )
    assert rows(actual, "contaminated") == [(False,)]
