"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, split_words
from tests.support import assert_rows_equal, rows
from waytrace.llm import near_duplicates
from waytrace.llm.minhash import SimilarityConfig
from waytrace.llm.near_duplicates import drop_near_duplicates, jaccard_join


def corpus():
    """Build a variant cluster, a long edit chain, duplicates and two pairs near the threshold."""
    rng, texts = random.Random(2), []
    for n in range(60):
        words = generate_words("crowd", 120)
        for _ in range(n % 4):
            words[rng.randrange(120)] = f"edit{n}"
        texts.append(words)
    chain = generate_words("chain", 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    at_threshold = generate_words("at", 104)
    below_threshold = generate_words("below", 104)
    texts += [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        ["Short", "one"],
        ["short ", "ONE"],
        ["short"],
    ]
    ids = rng.sample(range(800), len(texts))
    return [
        *EDGE_CASE_ROWS,
        (None, " ".join(at_threshold)),
        *zip(ids, map(" ".join, texts)),
    ]


def brute_force(input_rows):
    def get_ngrams(text):
        words = split_words((text or "").lower())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [get_ngrams(text) for _, text in input_rows]
    adjacency = [
        [m for m, b in enumerate(ngram_sets) if a and 5 * len(a & b) >= 4 * len(a | b)]
        for a in ngram_sets
    ]
    for n, (doc_id, text) in enumerate(input_rows):
        component, visited = [n], {n}
        for node in component:
            component += set(adjacency[node]) - visited
            visited.update(adjacency[node])
        class_id = min({input_rows[m][0] for m in component} - {None}, default=None)
        neighbors = [m for m in adjacency[n] if m != n]
        yield doc_id, class_id, len(neighbors), sum(
            input_rows[m][1] == text for m in neighbors
        )


@pytest.mark.parametrize("block_ngrams", [10**6, 6000])
def test_clusters_and_link_counts_match_brute_force(
    request, spark, monkeypatch, block_ngrams
):
    if block_ngrams == 6000:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_SLICE", 7)
    result_df = jaccard_join(documents(spark, corpus()), block_ngrams=block_ngrams)
    assert_rows_equal(rows(result_df), list(brute_force(corpus())))


@pytest.fixture
def n_compared(monkeypatch):
    """Record how many texts each join sends to tile verification after core detection."""
    counts = []
    original_verify = near_duplicates._verify_tiles

    def spy_verify_tiles(tiles, similarity):
        counts.append(tiles.count())
        return original_verify(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_verify_tiles", spy_verify_tiles)
    return counts


def test_large_cluster_of_close_variants_skips_pairwise_verification(spark, n_compared):
    words = generate_words("template", 150)
    variants = [
        [*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]] for n in range(5000)
    ]
    result_df = jaccard_join(documents(spark, list(enumerate(map(" ".join, variants)))))
    assert rows(result_df.groupBy("class_id", "n_links").count()) == [(0, 4999, 5000)]
    assert n_compared == [0]


def test_templated_pages_match_brute_force_with_limited_text_replication(
    spark, n_compared
):
    """Pairs fall on both sides of the threshold, and many match due to shared appended text."""
    rng, input_rows = random.Random(3), []
    for n in range(600):
        words = generate_words("template", 100) + generate_words(
            f"addition {n % 9}", rng.randrange(25)
        )
        for _ in range(n % 3):
            words[rng.randrange(100)] = f"edit{n % 2}"
        input_rows += [
            (n, " ".join(words + generate_words(n, rng.choice([0, 4, 30]))))
        ] * (1 + n % 50 // 49)
    result_df = jaccard_join(documents(spark, input_rows), block_ngrams=25_000)
    assert_rows_equal(rows(result_df), list(brute_force(input_rows)))
    assert n_compared[0] < len(input_rows) / 4


def test_large_cluster_of_less_similar_variants_is_deduplicated_by_block(
    spark, n_compared
):
    """Each variant has 96 of its 107 n-grams in common with all others."""
    variants = [generate_words("template", 100) + [f"own{n}"] * 4 for n in range(3000)]
    texts = [" ".join(words + generate_words(n, 7)) for n, words in enumerate(variants)]
    assert rows(
        drop_near_duplicates(documents(spark, list(enumerate(texts)))), "doc_id"
    ) == [(0,)]
    assert n_compared == [0]


@pytest.mark.parametrize("block_ngrams", [10**6, 6000])
def test_keeps_one_row_per_cluster(spark, block_ngrams):
    docs = documents(spark, corpus())
    deduplicated_df = drop_near_duplicates(docs, block_ngrams=block_ngrams)
    expected = [
        (doc_id,)
        for doc_id, class_id, _, _ in brute_force(corpus())
        if doc_id == class_id
    ]
    expected.remove((950,))
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(rows(deduplicated_df, "doc_id"), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall(threshold):
    bands, rows_per_band = SimilarityConfig(threshold=threshold, recall=0.999).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** bands >= 0.999
        and bands * rows_per_band <= 160
    )


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
