"""Repeated passages are removed at any position, and all other text is preserved."""

import random
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, rows, settings
from waytrace.llm import repeated_passages
from waytrace.llm.repeated_passages import ChunkingConfig, remove_repeated_passages
from waytrace.llm.texts import utf8_bytes, words


def borders(*texts):
    batch = utf8_bytes(pa.array(texts))
    return ChunkingConfig().borders(batch, words(batch)).tolist()


def test_insertion_only_changes_nearby_chunk_boundaries():
    original = generate_words(1, 600)
    before = borders(" ".join(original))
    after = borders(
        " ".join([*original[:300], "three", "new", "words", *original[300:]])
    )
    assert [pos for pos in after if pos < 290] == [pos for pos in before if pos < 290]
    assert [pos - 3 for pos in after if pos > 319] == [
        pos for pos in before if pos > 316
    ]
    assert (
        max(end - start for start, end in zip(before, before[1:]))
        <= ChunkingConfig().max_chunk_words
    )


def test_chunk_boundaries_are_independent_of_previous_document():
    for seed in range(40):
        text = f"a b {generate_prose(seed, 20)}"
        assert [pos - 1 for pos in borders(f"other{seed}", text)[1:]] == borders(text)


def test_removes_repeated_fifty_word_passages_from_later_documents(spark):
    rng, input_rows = random.Random(4), []
    for n in range(180):
        passage = generate_words(f"shared {n % 60}", 50)
        unique_words = generate_words(f"own {n}", 70)
        pos = rng.choice([0, 70, rng.randrange(70)])
        input_rows.append(
            (
                n,
                rng.choice(" \n").join(
                    [*unique_words[:pos], *passage, *unique_words[pos:]]
                ),
            )
        )
    input_rows += [
        (200, input_rows[0][1]),
        (201, f"{generate_prose(201, 60)} {generate_prose('shared 0', 25)}"),
    ]
    texts = dict(input_rows)
    rng.shuffle(input_rows)
    docs = documents(spark, input_rows)

    actual = rows(remove_repeated_passages(docs.coalesce(1)))
    for doc_id, text, shares_passage, removed, removed_chars in actual:
        assert shares_passage == (doc_id != 201)
        assert removed_chars == len(texts[doc_id]) - len(text)
        if 60 <= doc_id < 180:
            ((start, end),), text_bytes = removed, texts[doc_id].encode()
            assert text == (text_bytes[:start] + text_bytes[end:]).decode()
            removed_words = split_words(text_bytes[start:end].decode())
            assert len(removed_words) >= ChunkingConfig().run_words
            assert " ".join(removed_words) in " ".join(
                generate_words(f"shared {doc_id % 60}", 50)
            )
        else:
            assert text == ("" if doc_id == 200 else texts[doc_id])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert rows(remove_repeated_passages(docs)) == actual


def test_removes_all_complete_chunks_of_mid_document_passage(spark):
    input_rows, expected = [], []
    for n in range(40):
        passage = generate_words(f"shared {n}", 50)
        first, later = (
            [
                *generate_words(f"{side} {n}", 20),
                side,
                *passage,
                side,
                *generate_words(f"{n} {side}", 20),
            ]
            for side in ("first", "later")
        )
        shared_boundaries = (
            set(borders(" ".join(first)))
            & set(borders(" ".join(later)))
            & set(range(21, 72))
        )
        input_rows += [(n, " ".join(first)), (100 + n, " ".join(later))]
        expected.append(
            (
                100 + n,
                " ".join(
                    later[: min(shared_boundaries)] + later[max(shared_boundaries) :]
                ),
            )
        )
    result_df = remove_repeated_passages(documents(spark, input_rows)).where(
        "doc_id >= 100"
    )
    assert_rows_equal(rows(result_df, "doc_id", "text"), expected)


@pytest.mark.parametrize("ids, n_sent", [(range(60), 1), (range(59, -1, -1), 12)])
def test_task_reemits_common_passage_only_for_lower_doc_id(
    spark, monkeypatch, ids, n_sent
):
    max_digest_counts = []
    map_partitions = repeated_passages.map_partitions

    def spy_map_partitions(*args):
        runs = map_partitions(*args)
        max_digest_counts.append(max(rows(runs.groupBy("digest").count(), "count")))
        return runs

    monkeypatch.setattr(repeated_passages, "map_partitions", spy_map_partitions)
    text = generate_prose("everywhere", 60)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        result_df = remove_repeated_passages(
            documents(spark, [(n, text) for n in ids]).coalesce(1)
        )
        assert rows(result_df.where("text != ''"), "doc_id", "text") == [(0, text)]
    # A document's trailing run may also start at a chunk boundary, so it can be emitted twice.
    assert max_digest_counts[0] <= (2 * n_sent,)


def test_skewed_doc_id_is_distributed_across_tasks_and_deduplicated(spark, monkeypatch):
    captured_runs = []
    merge_spans = repeated_passages.merge_spans

    def spy_merge_spans(runs, *args):
        captured_runs.append(runs.withColumn("task", F.spark_partition_id()).toPandas())
        return merge_spans(runs, *args)

    monkeypatch.setattr(repeated_passages, "merge_spans", spy_merge_spans)
    passage = generate_prose("shared", 60)
    input_rows = [
        (0, passage),
        *[(1, f"{passage} {generate_prose(n, 20)}") for n in range(40)],
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = remove_repeated_passages(
            documents(spark, input_rows + [(2, passage)] * 500)
        )
    assert rows(result_df.where("doc_id = 2"), "text") == [("",)] * 500
    (runs,) = captured_runs
    assert runs[runs.doc_id == 1].task.nunique() > 4
    assert (runs.doc_id == 2).sum() < 50 * (runs.doc_id == 0).sum()


def reference_passage_removal(input_rows):
    """Yield each document's ID and words, with previously seen runs of chunks removed."""
    first_seen = {}
    n_words = ChunkingConfig().run_words
    for doc_id, text in sorted(input_rows, key=lambda row: (row[0] is None, row[0])):
        doc_words, bounds, removed_indices = (
            split_words(text),
            borders(text or ""),
            set(),
        )
        runs = {
            (a, bounds[bisect_left(bounds, a + n_words)])
            for a in bounds
            if a + n_words <= len(doc_words)
        }
        runs |= {
            (bounds[bisect_right(bounds, b - n_words) - 1], b)
            for b in bounds
            if b >= n_words
        }
        for start, end in sorted(runs):
            if first_seen.setdefault(tuple(doc_words[start:end]), (doc_id, start)) != (
                doc_id,
                start,
            ):
                removed_indices.update(range(start, end))
        yield doc_id, [
            word for n, word in enumerate(doc_words) if n not in removed_indices
        ]


def test_matches_reference_including_repeats_within_document(spark):
    rng = random.Random(5)
    passages = [generate_prose(f"stock {n}", rng.randrange(10, 90)) for n in range(40)]
    input_rows = [
        (n, " ".join(rng.choices(passages, k=rng.randrange(6)))) for n in range(50)
    ]
    input_rows += [
        *EDGE_CASE_ROWS,
        (None, generate_prose("first", 80)),
        (60, "\n".join([generate_prose("refrain", 200)] * 5)),
    ]
    actual = rows(
        remove_repeated_passages(documents(spark, input_rows)),
        "doc_id",
        "text",
        "shares_passage",
    )
    assert_rows_equal(
        [(row[0], split_words(row[1])) for row in actual],
        list(reference_passage_removal(input_rows)),
    )
    ((_, deduplicated_text, shares_passage),) = [row for row in actual if row[0] == 60]
    assert 200 <= len(split_words(deduplicated_text)) < 220 and not shares_passage


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    input_rows = [row for row in EDGE_CASE_ROWS if row[1] != "la " * 400]
    result_df = remove_repeated_passages(documents(spark, input_rows))
    assert_rows_equal(
        rows(result_df, "doc_id", "text", "removed_chars"),
        [(*row, 0) for row in input_rows],
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
