from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame


@dataclass
class Checkpoint:
    columns: list[str]
    rows_by_task: list[int]
    n_shuffled: int


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed physical plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    child_total = sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    if node_type == "ShuffleExchangeExec":
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


@pytest.fixture
def checkpoints(monkeypatch):
    """Record the columns, partition sizes and shuffled row count of each checkpoint in a test."""
    recorded = []
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        task_counts = checkpointed_df.groupBy(F.spark_partition_id()).count().collect()
        n_shuffled = count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        recorded.append(
            Checkpoint(
                checkpointed_df.columns,
                [row["count"] for row in task_counts],
                n_shuffled,
            )
        )
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    return recorded
