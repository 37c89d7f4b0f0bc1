"""Jobs that run each corpus operator on a folder of tables such as ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.llm import packing, quality, secrets
from waytrace.llm.decontamination import flag_contamination
from waytrace.llm.encoding import resolve_tokenizer_path
from waytrace.llm.hard_negatives import mine_hard_negatives
from waytrace.llm.infilling import fill_in_middle, restore_text
from waytrace.llm.language_model import fit_language_model, score_documents
from waytrace.llm.main_text import extract_main_text, fit_weights
from waytrace.llm.near_duplicates import jaccard_join
from waytrace.llm.repeated_lines import remove_repeated_lines
from waytrace.llm.repeated_passages import remove_repeated_passages
from waytrace.llm.tasks import configure_arrow_batch_size
from waytrace.llm.token_counts import count_tokens, read_unigram_pieces
from waytrace.llm.token_shards import read_token_shards, write_token_shards
from waytrace.llm.workspace import workspace
from waytrace.sources.files import escape_glob
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. Also configures the session's Arrow batch size for text."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def count_document_tokens(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Count each document's tokens using a SentencePiece model's vocabulary."""
    pieces = read_unigram_pieces(model or resolve_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, source, "documents"), pieces)


def extract_page_texts(
    spark: SparkSession, source: str, max_train_pages: int = 2000
) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, source, "pages")
    return extract_main_text(pages, fit_weights(pages, max_pages=max_train_pages))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, source, "documents"))


def token_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to compressed shards, then read them back and summarise each document."""
    folder = target or new_scratch_path(spark, "token-shards")
    tokenizer = tokenizer or resolve_tokenizer_path("word_bpe_49k.json")
    write_token_shards(
        read_table(spark, source, "documents"), folder, tokenizer, end_id
    )
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "shard_id"
    )


def packed_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    end_id: int = 1,
    pad_id: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Write documents as packed 2048-token sequences and return each segment's location."""
    return write_packed_sequences(
        read_table(spark, source, "documents"), tokenizer, end_id, pad_id, target
    )


def write_packed_sequences(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 1,
    pad_id: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Write padded sequences to ``<target>/sequences`` and read back one row per segment.

    Without a target, they are written to a new subfolder of the shared folder.
    """
    tokenizer = tokenizer or resolve_tokenizer_path("byte_bpe_50k.json")
    sequences = packing.pack_examples(docs, tokenizer, end_id, pad_id)
    segments = packing.explode_segments(save_result(sequences, target, "sequences"))
    segment_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return segments.select(*segment_cols, "sequence_id", "offset", "loss_tokens")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with changed numbers and names."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that also appear in a document with a lower id."""
    spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    cleaned = remove_repeated_passages(read_table(spark, source, "documents"))
    return cleaned.withColumn("removed", F.array_join(spans, ","))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document against the prose quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(read_table(spark, source, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List the spans that contain secrets in each document, treating each source as an owner."""

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_findings = F.filter("findings", lambda finding: finding["base"])
    return secrets.secrets_by_document(read_table(spark, source, "documents")).select(
        "doc_id",
        *[
            count_findings("kind", detector.kind)
            for detector in secrets.DETECTORS
            if detector.base
        ],
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def language_scores(
    spark: SparkSession, source: str, folds: int = 7, fold: int = 2
) -> DataFrame:
    """Score every document using a suffix tree model trained with one fold held out."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )
    docs = read_table(spark, source, "documents")
    with workspace(spark) as materialize:
        model = fit_language_model(docs.where(~is_held_out), keep=materialize)
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_lines(
    spark: SparkSession,
    source: str,
    min_docs: int = 10,
    keep_first: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Remove lines shared by many documents and report the number dropped per document.

    With a target, the cleaned documents are written to ``<target>/documents.parquet``.
    """
    cleaned = remove_repeated_lines(
        read_table(spark, source, "documents"), min_docs, keep_first
    )
    if target:
        cleaned = save_result(cleaned, target, "documents.parquet")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def infilling_examples(
    spark: SparkSession,
    source: str,
    unit: str = "word",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    target: str | None = None,
) -> DataFrame:
    """Build fill-in-the-middle examples and return their metadata with round-trip checksums.

    With a target, the examples themselves are written to ``<target>/examples``.
    """
    docs = read_table(spark, source, "documents")
    examples = fill_in_middle(docs, unit, percent, suffix_first_percent, seed)
    if target:
        examples = save_result(examples, target, "examples")
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        *["form", "prefix_chars", "middle_chars"],
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def hard_negatives(
    spark: SparkSession,
    source: str,
    anchor_every: int = 100,
    n_positives: int = 5,
    n_negatives: int = 5,
) -> DataFrame:
    """Mine hard negatives in ``embeddings`` for rows whose id is a multiple of ``anchor_every``."""
    embeddings = read_table(spark, source, "embeddings")
    is_anchor = F.col("vec_id") % anchor_every == 0
    return mine_hard_negatives(embeddings, is_anchor, n_positives, n_negatives)
