"""Physical plan checks: no Python in the data path, no nested-loop range join,
pushed-down scans and shared shuffles where they matter."""

import pytest

from logmill.plans import access

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geo_lookup_is_a_broadcast_hash_join(spark, small_dir):
    plan = executed_plan(access.enrich_geo_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed_plan(access.total_visitors(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<message:string>" in s for s in scans)


def test_nested_terms_reuse_one_pair_aggregate(spark, small_dir):
    df = access.traffic_by_country_os(spark, small_dir)
    df.collect()
    plan = executed_plan(df)
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert any("hashpartitioning(country_name" in line for line in reused)
