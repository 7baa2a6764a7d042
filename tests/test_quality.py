"""Every check passes on a clean table and fails when its rule is broken, one break at a time."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketscope.operators.quality import check_failures, check_status, lending_checks, mart_checks, panel_checks
from marketscope.plans import layers


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    scores = layers.panel_growth_scores(spark, small_dir)
    lending = layers.lending_markets(spark, small_dir)
    mart = layers.opportunity_mart(spark, small_dir)
    return scores.cache(), lending.cache(), mart.cache()


def statuses(df):
    return {r["check_name"]: r["status"] for r in df.collect()}


def test_suite_shapes(spark, tables):
    scores, lending, mart = tables
    status = check_status(panel_checks(scores), lending_checks(lending), mart_checks(mart, scores))
    rows = status.collect()
    assert len(rows) == 32
    sev = [r["severity"] for r in rows]
    assert (sev.count("ERROR"), sev.count("WARN"), sev.count("INFO")) == (21, 10, 1)
    # Small inputs cannot reach national coverage.
    got = statuses(status)
    assert got["qcew_latest_period_county_coverage"] == "FAIL"
    assert got["qcew_growth_scores_row_count_positive"] == "PASS"
    failures = [r["severity"] for r in check_failures(status).collect()]
    assert failures == sorted(failures, key=["ERROR", "WARN", "INFO"].index)


def test_panel_checks_fail_on_breaks(spark, tables):
    scores = tables[0]
    first = scores.limit(1)
    assert statuses(panel_checks(scores.unionByName(first)))["qcew_unique_county_industry_quarter_key"] == "FAIL"
    assert statuses(panel_checks(scores.withColumn("state_name", F.lit(None).cast("string"))))["qcew_key_fields_not_null"] == "FAIL"
    assert statuses(panel_checks(scores.withColumn("qtrly_estabs", -F.col("qtrly_estabs") - 1)))["qcew_establishments_non_negative"] == "FAIL"
    assert statuses(panel_checks(scores.withColumn("total_qtrly_wages", F.lit(-1).cast("bigint"))))["qcew_wages_non_negative"] == "FAIL"
    assert statuses(panel_checks(scores.withColumn("avg_monthly_employment", F.lit(-1).cast("decimal(38,2)"))))["qcew_employment_non_negative"] == "FAIL"
    assert statuses(panel_checks(scores.withColumn("ongoing_growth_score", F.lit(100.01))))["qcew_growth_scores_between_0_and_100"] == "FAIL"
    empty = statuses(panel_checks(scores.limit(0)))
    assert empty["qcew_growth_scores_row_count_positive"] == "FAIL"
    assert empty["qcew_key_fields_not_null"] == "PASS"


def test_lending_checks_fail_on_breaks(spark, tables):
    clean = (
        F.coalesce(F.col("lender_hhi_by_amount").between(0, 1), F.lit(True))
        & F.coalesce(F.col("lender_hhi_by_count").between(0, 1), F.lit(True))
        & F.coalesce(F.col("top_lender_share_by_amount").between(0, 1), F.lit(True))
        & F.coalesce(F.col("top_lender_share_by_count").between(0, 1), F.lit(True))
        & (F.col("sba_gross_approval_amount") >= 0) & (F.col("sba_initial_approval_amount") >= 0)
        & (F.col("sba_current_approval_amount") >= 0)
    )
    lending = tables[1].where(clean)
    ok = statuses(lending_checks(lending))
    assert ok["sba_amounts_non_negative"] == "PASS" and ok["sba_top_lender_shares_between_0_and_1"] == "PASS"
    assert ok["sba_lender_hhi_between_0_and_1"] == "PASS" and ok["sba_loan_count_positive_total"] == "PASS"
    assert statuses(lending_checks(lending.withColumn("lender_hhi_by_amount", F.lit(1.1))))["sba_lender_hhi_between_0_and_1"] == "FAIL"
    assert statuses(lending_checks(lending.withColumn("top_lender_share_by_count", F.lit(-0.1))))["sba_top_lender_shares_between_0_and_1"] == "FAIL"
    assert statuses(lending_checks(lending.withColumn("sba_initial_approval_amount", F.lit(Decimal("-1.00")).cast("decimal(38,2)"))))["sba_amounts_non_negative"] == "FAIL"
    assert statuses(lending_checks(lending.withColumn("sba_jobs_supported", F.lit(-1).cast("bigint"))))["sba_counts_non_negative"] == "FAIL"
    empty = statuses(lending_checks(lending.limit(0)))
    assert empty["sba_loan_count_positive_total"] == "FAIL" and empty["sba_gross_approval_amount_positive_total"] == "FAIL"
    assert empty["sba_unique_county_industry_quarter_key"] == "PASS"


def test_mart_checks_fail_on_breaks(spark, tables):
    scores, _, mart = tables
    ok = statuses(mart_checks(mart, scores))
    for name in ("opportunity_mart_preserves_qcew_base_rows", "opportunity_tier_valid_values", "opportunity_recommendation_present",
                 "opportunity_scores_between_0_and_100", "opportunity_mart_unique_scored_key"):
        assert ok[name] == "PASS"
    assert statuses(mart_checks(mart.limit(int(mart.count()) - 1), scores))["opportunity_mart_preserves_qcew_base_rows"] == "FAIL"
    assert statuses(mart_checks(mart.withColumn("opportunity_tier", F.lit("Great")), scores))["opportunity_tier_valid_values"] == "FAIL"
    assert statuses(mart_checks(mart.withColumn("recommendation", F.lit(" ")), scores))["opportunity_recommendation_present"] == "FAIL"
    assert statuses(mart_checks(mart.withColumn("final_opportunity_score", F.lit(100.01)), scores))["opportunity_scores_between_0_and_100"] == "FAIL"
    assert statuses(mart_checks(mart.withColumn("sba_loan_count", F.lit(1).cast("bigint")), scores))["opportunity_mart_preserves_no_sba_markets"] == "FAIL"
    assert statuses(mart_checks(mart.unionByName(mart.limit(1)), scores))["opportunity_mart_unique_scored_key"] == "FAIL"
    assert statuses(mart_checks(mart.withColumn("scoring_version", F.lit(None).cast("string")), scores))["opportunity_mart_key_fields_not_null"] == "FAIL"
    assert statuses(mart_checks(mart.withColumn("sba_dollars_per_establishment", F.lit(-1.0)), scores))["opportunity_mart_non_negative_market_values"] == "FAIL"
