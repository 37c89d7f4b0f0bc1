"""Tests for the suffix tree model: normalization, context selection and the unigram baseline."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support import assert_rows_equal, rows
from waytrace.llm import jobs
from waytrace.llm.language_model import (
    GrowthConfig,
    fit_language_model,
    score_documents,
    tokenize,
)
from waytrace.llm.suffix_tree import END, ngram_keys_by_depth
from waytrace.llm.workspace import workspace


def reference_tokenize(text):
    return [*split_words((text or "").encode().lower().decode()), None]


def planted(seed):
    """Generate random text where "stop" always follows "red then" and "go" follows "green then"."""
    phrases = ["red then stop", "green then go", "a", "b", "c", "d"]
    return " ".join(random.Random(seed).choices(phrases, k=80))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, [(n, planted(n)) for n in range(300)]))


def token_keys(text):
    return tokenize(pa.array([text])).values


@pytest.fixture(scope="module")
def levels(model):
    return [{row.key: row for row in level.collect()} for level in model.tree.levels]


def probabilities(levels, tokens):
    """Return each token's probability given its longest context. Unknown words have count zero."""
    end_row = levels[0][END]
    probs = np.full(len(tokens), end_row.probability / (end_row["count"] + 1))
    ngrams = ngram_keys_by_depth(tokens, len(levels) - 1)
    for depth, (level, (keys, exists)) in enumerate(zip(levels, ngrams)):
        back_off = {row.context: row.back_off for row in level.values() if depth}
        for i in np.flatnonzero(exists):
            back_off_prob = probs[i] * back_off.get(ngrams[depth - 1][0][i - 1], 1)
            probs[i] = level[keys[i]].probability if keys[i] in level else back_off_prob
    return probs


def test_retains_only_informative_contexts(levels):
    assert probabilities(levels, token_keys("a red then stop"))[3] > 0.98
    assert probabilities(levels, token_keys("a red then go"))[3] < 0.02
    assert 0.47 < probabilities(levels, token_keys("unseen then go"))[2] < 0.53
    retained = [
        {row.context for row in level.values() if row.retained} for level in levels[2:]
    ]
    assert list(map(len, retained)) == [2, 0]


@pytest.mark.parametrize(
    "history", ["", "a", "red then", "b green then", "go unseen", "then then"]
)
def test_next_token_probabilities_sum_to_one(levels, history):
    prefix = token_keys(history)[:-1]
    tokens = [*levels[0], token_keys("unseen")[0]]
    total = sum(
        probabilities(levels, np.array([*prefix, token, END]))[-2] for token in tokens
    )
    assert total == pytest.approx(1)


def test_learns_bigram_seen_five_times_in_millions_of_tokens(spark):
    train = [(n, "la " * 30_000) for n in range(100)] + [
        (None, "la seldom seen la")
    ] * 5
    fitted = fit_language_model(documents(spark, train), GrowthConfig(max_depth=1))
    eval_rows = [(1, "la seldom seen la"), (2, "la seldom seldom la")]
    seen, unseen = sorted(
        score_documents(documents(spark, eval_rows), fitted).collect()
    )
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 3


def test_scores_with_tail_join_match_full_tree(
    spark, levels, tiny_groups, no_broadcasts
):
    train_df = documents(spark, [(n, planted(n)) for n in range(300)])
    fitted = fit_language_model(train_df, GrowthConfig(head_words=4))
    assert len(fitted.head.keys) <= 8 and not fitted.tail.where("NOT is_word").isEmpty()
    texts = ["", "red", "go unseen then go", *map(planted, range(295, 305))]
    actual = sorted(
        score_documents(documents(spark, list(enumerate(texts))), fitted).collect()
    )
    expected = [
        np.log10(probabilities(levels, token_keys(text))).sum() for text in texts
    ]
    assert [row.score for row in actual] == pytest.approx(expected)


def fit_reference_tree(texts, config):
    """Fit a dict-based reference model and return a function from text to log10 probability."""

    def iter_suffixes(text):
        """Yield the n-grams ending at each token, shortest first."""
        tokens = [None, *reference_tokenize(text)]
        for end in range(1, len(tokens)):
            yield [
                tuple(tokens[end - n : end + 1])
                for n in range(min(end, config.max_depth) + 1)
            ]

    counts = Counter(
        ngram for text in texts for ngrams in iter_suffixes(text) for ngram in ngrams
    )
    unigrams = {ngram: n for ngram, n in counts.items() if len(ngram) == 1}
    n_tokens = sum(unigrams.values())
    oov_prob = 1 / (n_tokens + len(unigrams) + 1)
    frequency = {word: n / n_tokens for word, n in unigrams.items()}
    probability = {word: (n + 1) * oov_prob for word, n in unigrams.items()}
    back_off = {}
    successors = defaultdict(list)
    for ngram in sorted(counts, key=len):
        if len(ngram) > 1 and counts[ngram] >= config.min_count:
            successors[ngram[:-1]].append(ngram)
    for context, ngrams in successors.items():
        total = counts[context]
        probs = [
            [counts[g] / total for g in ngrams],
            [frequency[g[1:]] for g in ngrams],
        ]
        probs.append([probability[g[1:]] for g in ngrams])
        probs.append(total * np.array(probs[0]) + config.prior * np.array(probs[2]))
        probs[3] /= total + config.prior
        observed, expected, inherited, smoothed = (
            [*p, max(1 - sum(p), 1e-12)] for p in probs
        )
        divergence = sum(p * math.log(p / q) for p, q in zip(observed, expected))
        retained = (
            total * divergence > config.penalty * len(ngrams) * math.log(n_tokens) / 2
        )
        frequency.update(zip(ngrams, observed if retained else expected))
        probability.update(zip(ngrams, smoothed if retained else inherited))
        back_off[context] = smoothed[-1] / inherited[-1] if retained else 1

    def score_token(ngrams):
        prob = oov_prob
        for ngram in ngrams:
            prob = probability.get(ngram, prob * back_off.get(ngram[:-1], 1))
        return math.log10(prob)

    return lambda text: sum(map(score_token, iter_suffixes(text)))


def test_multi_pass_fit_matches_reference_and_cleans_up_workspace(spark):
    train = [
        *map(planted, range(40)),
        *[generate_prose(n % 3, 60) for n in range(20)],
        "",
        None,
    ]
    texts = [*train[::7], planted("new"), generate_prose(9, 60), "red then unseen"]
    config = GrowthConfig(head_words=12, pass_share=0.9, min_pass_keys=1)
    with workspace(spark) as materialize:
        fitted = fit_language_model(
            documents(spark, list(enumerate(train))), config, materialize
        )
    actual = sorted(
        score_documents(documents(spark, list(enumerate(texts))), fitted).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(fit_reference_tree(train, config), texts))
    )
    assert fitted.n_passes > 1
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("work-*"))


def test_word_order_affects_score_but_not_base_score(spark, model, levels):
    text = planted("new")
    eval_rows = [(1, text), (2, " ".join(reversed(text.split())))]
    forward, backward = sorted(
        score_documents(documents(spark, eval_rows), model).collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score > backward.score
    expected = np.log10(probabilities(levels, token_keys(text))).sum()
    assert forward.score == pytest.approx(expected)


@pytest.mark.parametrize("n_hot_rows", [0, 60])
def test_base_score_with_tail_join_matches_unigram_reference(
    request, spark, n_hot_rows
):
    if n_hot_rows:
        request.getfixturevalue("tiny_groups")
    train = [*EDGE_CASE_ROWS, *[(n, generate_prose(n, 200)) for n in range(10)]]
    eval_rows = [*train, (20, generate_prose(20, 500)), (21, "ÉTÉ Été été ONE")]
    eval_rows += [(100 + n, "spaces wide unseen") for n in range(n_hot_rows)]
    counts = Counter(token for _, text in train for token in reference_tokenize(text))
    expected = []
    for doc_id, text in eval_rows:
        train_counts = [counts[token] for token in reference_tokenize(text)]
        score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in train_counts
        )
        expected.append(
            (doc_id, len(train_counts), np.count_nonzero(train_counts).item(), score)
        )
    fitted = fit_language_model(
        documents(spark, train), GrowthConfig(max_depth=1, head_words=10)
    )
    assert not fitted.tail.isEmpty()
    assert_rows_equal(
        rows(score_documents(documents(spark, eval_rows), fitted).drop("score")),
        expected,
    )


def test_model_beats_baseline_on_held_out_documents(spark, sample):
    scores = jobs.language_scores(spark, sample).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores.n_tokens.sum() - held_out.n_tokens.sum()}
    assert held_out.score.sum() > held_out.base_score.sum()


def test_empty_input(spark):
    untrained = fit_language_model(documents(spark, []))
    assert rows(score_documents(documents(spark, [(1, "a b")]), untrained)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(documents(spark, []), untrained).isEmpty()
