"""Integration tests for the LLM jobs and their CLI, using the generated tables."""

import runpy
import sys
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents
from tests.support import assert_matches_sql
from waytrace.llm import jobs, jobs_sql
from waytrace.llm.encoding import resolve_tokenizer_path


def encode_documents(folder, tokenizer_name, eos_id):
    docs = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(docs.text.tolist(), add_special_tokens=False)
    return {
        doc_id: np.array([*e.ids, eos_id], "<u4")
        for doc_id, e in zip(docs.doc_id, encodings)
    }


def test_cli_writes_token_shards(spark, sample, tmp_path, monkeypatch):
    options = ["--target", f"{tmp_path}/tokens", "--save", f"{tmp_path}/list"]
    monkeypatch.setattr(sys, "argv", ["llm", "token_shards", sample, *options])
    runpy.run_module("waytrace.llm")

    ids = encode_documents(sample, "word_bpe_49k.json", 2)
    manifest = pd.read_parquet(f"{tmp_path}/list").sort_values("doc_id")
    assert manifest.ids_crc32.tolist() == list(map(zlib.crc32, ids.values()))
    assert (
        (manifest.start + manifest.n_tokens) == np.cumsum(list(map(len, ids.values())))
    ).all()
    shards = pd.read_parquet(
        f"{tmp_path}/tokens/shards", columns=["rules", "lengths", "symbols"]
    )
    assert shards.map(len).to_numpy().sum() < 0.7 * 2 * manifest.n_tokens.sum()


def test_packing_manifest_covers_all_tokens_with_minimal_padding(spark, sample):
    ids = encode_documents(sample, "byte_bpe_50k.json", 1)
    chunks = jobs.packed_sequences(spark, sample).toPandas()
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert chunks.length.sum() == sum(map(len, ids.values()))
    assert chunks.length.sum() > 0.995 * 2048 * chunks.sequence_id.nunique()


def test_packing_writes_padded_sequences(spark, tmp_path):
    jobs.write_packed_sequences(
        documents(spark, [(1, " a b")]), pad_id=9, target=str(tmp_path)
    )
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
        .encode(" a b")
        .ids
    )
    (stored,) = pd.read_parquet(tmp_path / "sequences").ids
    assert np.frombuffer(stored, "<u4").tolist() == [*ids, 1, *[9] * 2045]


@pytest.mark.parametrize(
    "job", ["repeated_lines", "infilling_examples", "hard_negatives"]
)
def test_job_matches_reference_sql(spark, sample, job):
    assert_matches_sql(
        getattr(jobs, job)(spark, sample), sample, getattr(jobs_sql, job.upper())
    )


def test_downstream_job_reads_cleaned_documents(spark, sample, tmp_path):
    cleaned = jobs.repeated_lines(spark, sample, target=str(tmp_path)).toPandas()
    manifest = jobs.infilling_examples(
        spark, str(tmp_path), target=str(tmp_path)
    ).toPandas()
    assert sorted(manifest.restored_sha256) == sorted(cleaned.kept_sha256)
    assert pd.read_parquet(tmp_path / "examples").text.str.contains("<M>").any()
