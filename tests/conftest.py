import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests import datasets
from tests.support import get_executed_plan, settings
from waytrace.primitives.sizing import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from waytrace.session import build_session
from waytrace.sources import partitions
from waytrace.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "waytrace tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Reduce per-query overhead, which dominates when running hundreds of tiny queries.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the generated dataset with about 600 activities."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the directory of the generated dataset with about 6,000 activities."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def nothing(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark):
    """Lower group and batch size limits so small tables exercise the large-group code paths."""
    with settings(
        spark, {MAX_GROUP_ROWS: 25, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        yield


@pytest.fixture
def tiny_partitions(spark):
    """Lower partition sizes so even the smallest tables are stored in multiple partitions."""
    partition_conf = {
        partitions.PARTITION_KEYS: 20,
        partitions.PARTITION_DAYS: 1,
        partitions.PARTITION_BUCKETS: 3,
        partitions.MIN_PARTITIONED_BYTES: 0,
    }
    with settings(spark, partition_conf):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with settings(
        spark, {MAX_BROADCAST_ROWS: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def intermediate_plans(monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or staged during the test."""
    plans = []
    checkpoint = DataFrame.checkpoint
    stage = TableStore.stage

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(DataFrame, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        TableStore,
        "stage",
        lambda store, table, df: stage(store, table, record_plan(df)),
    )
    return plans
