"""Documents that share an ID are processed independently, even if their 32-bit hashes collide."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_prose, table
from tests.support import rows
from waytrace.llm.decontamination import drop_contaminated
from waytrace.llm.repeated_passages import remove_repeated_passages

SHARED_PASSAGE = generate_prose("shared", 60)
# Fake credential, used only for testing.
SECRET = "Zq8vK2mXw9Lp"


@pytest.fixture(scope="module")
def twins(spark):
    """Return two texts with colliding 32-bit hashes: one with the passage and secret, one clean."""
    contaminated_df, clean_df = (
        spark.range(200_000)
        .select(F.concat_ws(" ", F.lit(prefix), F.hex(F.xxhash64("id"))).alias("text"))
        .withColumn("short_hash", F.hash("text"))
        for prefix in (f"{SHARED_PASSAGE} password={SECRET}", generate_prose("own", 70))
    )
    return contaminated_df.join(clean_df.hint("merge"), "short_hash").first()[1:]


def test_passage_removal_preserves_clean_text_on_hash_collision(spark, twins):
    result_df = remove_repeated_passages(
        documents(spark, [(0, SHARED_PASSAGE), (1, twins[0]), (1, twins[1])])
    )
    assert rows(result_df.where("removed_chars = 0"), "doc_id", "text") == [
        (0, SHARED_PASSAGE),
        (1, twins[1]),
    ]


def test_decontamination_drops_only_contaminated_text_on_hash_collision(spark, twins):
    benchmark = table(spark, [(1, SHARED_PASSAGE)], "item_id bigint, text string")
    clean_df = drop_contaminated(
        documents(spark, [(None, text) for text in twins]), benchmark
    )
    assert rows(clean_df, "text") == [(twins[1],)]
