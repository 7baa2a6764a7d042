"""Physical plans: no Python evaluation, no cartesian products, pruned scans, bounded windows."""

from __future__ import annotations

import pytest

from marketscope.plans import layers, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def mart_plan(spark, small_dir):
    return _plan(layers.opportunity_mart(spark, small_dir))


def test_no_python_or_cartesian(mart_plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in mart_plan


def test_loan_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(layers.lending_markets(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "grossapproval" in line)
    for unused in ("borrstreet", "franchisename", "sbaguaranteedapproval", "loanstatus", "terminmonths"):
        assert unused not in scan


def test_windows_are_partitioned(spark, small_dir):
    plan = _plan(layers.panel_growth_scores(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert all("qcew_industry_code" in line for line in windows)
    assert "SinglePartition" not in plan


def test_lender_aggregation_is_partial_before_shuffle(spark, small_dir):
    plan = _plan(layers.lending_markets(spark, small_dir))
    assert "partial_count" in plan or "partial_sum" in plan


def test_top_k_is_sort_limit(spark, small_dir):
    plan = _plan(reports.top_opportunities(spark, small_dir))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_loans_are_filtered_by_short_expressions(spark, small_dir):
    plan = layers.lending_markets(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    below_shuffle = plan.split("RepartitionByExpression")[1].split("Relation")[0]
    assert 0 < below_shuffle.count("regexp_replace") < 15


def test_score_description_reads_only_what_scores_need(spark, small_dir):
    plan = reports.describe_mart_scores(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "grossapproval" in line]
    assert scans and not any("jobssupported" in line or "initialapprovalamount" in line for line in scans)
