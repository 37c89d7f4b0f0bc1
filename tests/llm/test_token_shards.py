"""Grammar-compressed shards round-trip the tokenizer's IDs losslessly."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import settings as session_settings
from waytrace.llm import encoding
from waytrace.llm.encoding import ID_TYPE, Encoder, resolve_tokenizer_path
from waytrace.llm.grammar import compress
from waytrace.llm.token_shards import read_token_shards, write_token_shards

EDGE_CASE_CHARS = " \n\t\r\x1c\x85\xa0    　́aAsté'.1Σ😀àÅ"

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 2000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))

    @deterministic_settings
    @given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=8))
    def assert_matches_tokenizer(texts):
        ids = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [ids[row].tolist() for row in range(len(texts))] == expected

    assert_matches_tokenizer()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids = Encoder(tokenizer.to_str()).encode(pa.array(["one\ntwo"]))
    assert ids.values.tolist() == tokenizer.encode("one\ntwo").ids


@deterministic_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 50_000, 2**17]), min_size=1, max_size=40),
    st.integers(1, 200),
    st.data(),
)
def test_grammar_decodes_arbitrary_ranges(pattern, n_repeats, data):
    ids = np.array(pattern * n_repeats)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert compress(ids, 500).decode(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_are_compressed_and_rule_lengths_match_expansions():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 9000, 5000), np.tile(np.arange(700), 40)])
    grammar = compress(ids, 2000)
    assert len(grammar.symbols) < 5100 and grammar.symbols.itemsize == 2
    lengths = np.concatenate([np.ones(grammar.n_terminals), grammar.lengths])
    assert (lengths[grammar.rules].sum(axis=1) == grammar.lengths).all()
    for start in range(0, len(ids) - 900, 1021):
        assert (grammar.decode(start, start + 900) == ids[start : start + 900]).all()


def test_shards_round_trip_in_id_order(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    output_dir = f"{tmp_path}/tokens"
    input_rows = [
        *EDGE_CASE_ROWS,
        *[(-7 * n % 101, generate_prose(n % 9, 150)) for n in range(60)],
    ]
    write_token_shards(
        documents(spark, input_rows), output_dir, path, end_id=2, shard_bytes=9000
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    start = 0
    for doc_id, text in sorted(
        input_rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, ID_TYPE).tobytes()))
        start += len(ids)

    def read_sorted_rows(doc_ids=None):
        actual = read_token_shards(spark, output_dir, doc_ids).collect()
        assert len({row.shard_id for row in actual}) > 2
        actual.sort(key=lambda row: row.start)
        return [(row.doc_id, row.start, row.n_tokens, bytes(row.ids)) for row in actual]

    assert read_sorted_rows() == expected
    selected_ids = [0, 94, 901, 950, 12345]
    assert read_sorted_rows(selected_ids) == [
        row for row in expected if row[0] in selected_ids
    ]


def test_null_id_rows_are_distributed_across_tasks_in_text_order(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    output_dir = tmp_path / "tokens"
    texts = [f"{generate_prose(n % 50, 20)} {generate_prose(n, 3)}" for n in range(200)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            documents(spark, [(None, text) for text in texts]), str(output_dir), path, 2
        )
    assert len(list(output_dir.glob("shards/*.parquet"))) == 8
    encoded = Tokenizer.from_file(path).encode_batch(
        sorted(texts), add_special_tokens=False
    )
    actual = sorted(
        read_token_shards(spark, str(output_dir)).select("start", "ids").collect()
    )
    stored_ids = [np.frombuffer(ids, ID_TYPE).tolist() for _, ids in actual]
    assert stored_ids == [[*text.ids, 2] for text in encoded]


def test_empty_input(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    output_dir = f"{tmp_path}/tokens"
    write_token_shards(documents(spark, []), output_dir, path, end_id=2)
    assert read_token_shards(spark, output_dir).isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_containing_separator_match_tokenizer_ids(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        f"{generate_prose(1, 300)} ~ a~ ~b ~~ it' s",
        f"{generate_prose(2, 300)} wide　",
        " \xa0",
        " ~",
    ]
    actual = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    for n, text in enumerate(texts):
        assert (
            actual[n].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
