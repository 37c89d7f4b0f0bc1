"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Stage
output is written to shared storage and read back to avoid recomputation. All stages except the
last preserve their input columns, including extra ones. All stages support empty input and process
texts of any length without truncation.

Usage: ``spark-submit corpus_pipeline.py <tables> <new folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from waytrace.llm.decontamination import drop_contaminated
from waytrace.llm.jobs import write_packed_sequences, read_table
from waytrace.llm.near_duplicates import drop_near_duplicates
from waytrace.llm.quality import drop_low_quality
from waytrace.llm.secrets import redact_secrets
from waytrace.llm.tasks import configure_arrow_batch_size
from waytrace.session import build_session
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail prose quality rules, including null and empty texts. Keep duplicates."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, and all texts without words."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` on affected rows. Keep all rows."""
    return redact_secrets(docs, length="n_chars")


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows as packed 2048-token ``sequences`` and return a manifest of the chunks.

    A null or empty text is encoded as a single EOS token.
    """
    configure_arrow_batch_size(spark)
    return write_packed_sequences(docs, target=target)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing their outputs and ``sequences`` to ``target``."""
    target = target or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"target": target} if stage is pack else {}
        docs = save_result(stage(spark, docs, sf_dir, **options), target, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.target)
