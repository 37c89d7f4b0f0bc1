"""Join skew tests: a synthetic activity with half of all points must be spread across tasks."""

from pyspark.sql import functions as F

from tests.support import get_executed_plan, rows
from waytrace.operators.tracks import join_points_to_activities, join_activities


def tables(spark):
    skewed_key = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 99 > 0 THEN id % 311 END AS activity_id"
    )
    activities = spark.range(300).selectExpr("id", "string(id % 9) AS user_id")
    return spark.range(4000).selectExpr("id", skewed_key), activities


def test_skewed_join_is_balanced_across_partitions(spark, tiny_groups, no_broadcasts):
    joined = join_points_to_activities(*tables(spark), "user_id")
    assert rows(joined) == rows(join_activities(*tables(spark), "user_id"))
    partition_sizes = [
        n for (n,) in rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_join_to_small_activities_table_avoids_shuffle(spark, tiny_groups):
    joined = join_points_to_activities(*tables(spark), "user_id")
    assert rows(joined) == rows(join_activities(*tables(spark), "user_id"))
    assert "hashpartitioning" not in get_executed_plan(joined)
