"""Compare unigram token counts with a reference Viterbi search over each full text."""

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal, rows
from waytrace.llm.encoding import resolve_tokenizer_path
from waytrace.llm.token_counts import SHARED_DEPTH, count_tokens, read_unigram_pieces


def best_segmentation(text, pieces):
    """Return the Viterbi token count and log-probability, scoring in integer millionths."""
    text = f" {text}" if text else ""
    fallback_cost = round(-1e6 * (min(pieces.values()) - 10))
    max_piece_len = max(map(len, pieces))
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        n_bytes = len(text[end - 1].encode())
        candidates = [(best[-1][0] + n_bytes * fallback_cost, best[-1][1] + n_bytes)]
        for start in range(max(end - max_piece_len, 0), end):
            if (score := pieces.get(text[start:end])) is not None:
                candidates.append(
                    (best[start][0] + round(-1e6 * score), best[start][1] + 1)
                )
        best.append(min(candidates))
    return best[-1][1], -best[-1][0] / 1e6


def test_counts_match_reference_viterbi(spark):
    pieces = read_unigram_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    input_rows = [
        *EDGE_CASE_ROWS,
        (1, "information" * 1000),
        (2, "information" * 999 + "😀" * 3000),
    ]
    result_df = count_tokens(documents(spark, input_rows), pieces)
    expected = [
        (doc_id, *best_segmentation(text, pieces)) for doc_id, text in input_rows
    ]
    assert_rows_equal(rows(result_df, "doc_id", "n_tokens", "log_prob"), expected)


def test_prefers_most_likely_segmentation_then_fewest_tokens(spark):
    pieces = {
        " ": -1.0,
        "a": -1.0,
        "b": -1.0,
        "c": -9.0,
        "ab": -2.0,
        "bc": -1.0,
        "abc": -8.0,
    }
    input_rows = [
        (1, "abc"),
        (2, "ab"),
        (3, "aé"),
        (4, "a" * 3 * SHARED_DEPTH),
        (5, None),
    ]
    assert rows(count_tokens(documents(spark, input_rows), pieces)) == [
        (1, 1, 3, -3.0),
        (2, 1, 2, -3.0),
        (3, 1, 4, -2.0 - 2 * 19),
        (4, 1, 3073, -3073.0),
        (5, 0, 0, 0.0),
    ]


def test_counts_approximate_sentencepiece_encoder(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    text = generate_prose(1, 2000)
    actual = count_tokens(
        documents(spark, [(1, text)]), read_unigram_pieces(path)
    ).first()
    expected_count = len(SentencePieceProcessor(model_file=path).encode(text))
    assert actual.n_tokens == pytest.approx(expected_count, rel=0.1)


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), {"a": -1.0}).isEmpty()
