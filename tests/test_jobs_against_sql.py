"""Check each job that has reference SQL against it on sample, edge-case and empty tables."""

import importlib.util

import pytest

from tests.support import assert_matches_sql, get_executed_plan
from waytrace.cli import discover_jobs

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def jobs_with_reference_sql():
    for name, job in discover_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                yield pytest.param(job, sql, id=name)


parametrize_jobs = pytest.mark.parametrize("job, sql", list(jobs_with_reference_sql()))


@parametrize_jobs
def test_matches_sql_on_sample_without_slow_operators(
    spark, sample, intermediate_plans, job, sql
):
    result = job(spark, sample)
    assert_matches_sql(result, sample, sql)
    plans = "\n".join([get_executed_plan(result), *intermediate_plans])
    assert [name for name in SLOW_OPERATORS if name in plans] == []


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_split_groups(
    spark, awkward, tiny_groups, no_broadcasts, job, sql
):
    assert_matches_sql(job(spark, awkward), awkward, sql)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, nothing, job, sql):
    assert_matches_sql(job(spark, nothing), nothing, sql)
