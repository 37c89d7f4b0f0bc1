"""Tests that each pipeline stage's output feeds the next. The question and password are fake."""

import zlib

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, table
from tests.support import sort_rows, rows

QUESTION_TEMPLATE = "If {} buys {} ripe melons at the market and drops two on the way, how many are left?"


def write_tables(spark, folder, input_rows):
    documents(spark, input_rows).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = table(
        spark, [(1, QUESTION_TEMPLATE.format("Ada", 9))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    input_rows = [
        (1, generate_prose(1, 200)),
        (2, generate_prose(2, 200).replace(" ", " | ")),
        (3, f"{generate_prose(1, 200)} postscript"),
        (4, f"{generate_prose(4, 100)} {QUESTION_TEMPLATE.format('Ben', 31)}"),
        (5, f"{generate_prose(5, 100)} password=k3y9z7q1"),
        *EDGE_CASE_ROWS,
    ]
    source = write_tables(spark, tmp_path, input_rows)
    packed = corpus_pipeline.run(spark, source, f"{source}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{source}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]

    valid_ids = [1, 5, 908, 950, 951, 951, None]
    for docs, expected_ids in zip(
        stage_dfs,
        [[*valid_ids, 3, 4, 950], [*valid_ids, 4], valid_ids, valid_ids],
        strict=True,
    ):
        assert docs.dtypes == documents(spark, []).dtypes
        assert rows(docs, "doc_id") == sort_rows((doc_id,) for doc_id in expected_ids)
    redacted = f"{generate_prose(5, 100)} password=[SECRET]"
    assert rows(stage_dfs[-1].where("doc_id = 5"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    first_pieces = [piece for piece in packed if piece.start == 0]
    assert sorted(str(piece.doc_id) for piece in first_pieces) == sorted(
        map(str, valid_ids)
    )
    assert sum(piece.length for piece in packed) == sum(
        piece.doc_tokens for piece in first_pieces
    )

    sequences = dict(
        rows(spark.read.parquet(f"{source}/out/sequences"), "sequence_id", "ids")
    )
    for piece in packed:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
