"""Data-quality checks over the growth scores, lending markets and opportunity mart.

Each suite reads its table in a few aggregate passes (one for all row-level counts, one for
duplicated keys, one for latest-period coverage) and turns the one-row statistics into one
result row per check with ``inline``. A FAIL never raises: results go back to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.config import (
    DEFAULT_RUN_TIME,
    MIN_COUNTIES,
    MIN_STATES,
    MIN_TARGET_SECTORS,
    OPPORTUNITY_DEFAULT,
    OPPORTUNITY_TIERS,
)
from marketscope.operators.mart import SCORE_COLUMNS

CHECK_COLUMNS = (
    "check_group", "check_name", "severity", "object_name", "status", "observed_value",
    "expected_value", "details", "checked_at",
)
MARKET_KEY = ("state_fips", "county_fips", "qcew_industry_code", "year", "quarter")
CHECK_KEYS = MARKET_KEY + ("period_id", "state_abbr", "state_name")
SEVERITY_ORDER = ("ERROR", "WARN", "INFO")


@dataclass(frozen=True)
class Check:
    """One rule: ``observed`` names a statistic; ``passes`` is a predicate over it."""

    name: str
    severity: str
    observed: str
    passes: str
    expected: str
    details: str


# Check rules of the three suites: (name, severity, statistic, pass predicate, expected, details).
PANEL_ROW_CHECKS = (
    Check("qcew_growth_scores_row_count_positive", "ERROR", "rows", "rows > 0", "> 0", "Growth score table has rows"),
    Check("qcew_key_fields_not_null", "ERROR", "null_keys", "null_keys = 0", "0", "Rows with a NULL key field"),
    Check("qcew_establishments_non_negative", "ERROR", "neg_estabs", "neg_estabs = 0", "0", "Rows with negative establishments"),
    Check("qcew_employment_non_negative", "WARN", "neg_employment", "neg_employment = 0", "0", "Rows with negative employment"),
    Check("qcew_wages_non_negative", "WARN", "neg_wages", "neg_wages = 0", "0", "Rows with negative wages"),
    Check("qcew_growth_scores_between_0_and_100", "ERROR", "bad_scores", "bad_scores = 0", "0", "Rows with a growth score outside 0-100"),
)
PANEL_DUP = (Check("qcew_unique_county_industry_quarter_key", "ERROR", "duplicate_keys", "duplicate_keys = 0", "0", "Market keys occurring more than once"),)
PANEL_COV = (
    Check("qcew_latest_period_state_coverage", "WARN", "states", f"states >= {MIN_STATES}", f">= {MIN_STATES}", "Distinct states in the latest period"),
    Check("qcew_latest_period_county_coverage", "WARN", "counties", f"counties >= {MIN_COUNTIES}", f">= {MIN_COUNTIES}", "Distinct counties in the latest period"),
    Check("qcew_latest_period_target_sector_coverage", "WARN", "sectors", f"sectors >= {MIN_TARGET_SECTORS}", f">= {MIN_TARGET_SECTORS}", "Distinct sectors in the latest period"),
)
LENDING_CHECKS = (
    Check("sba_lending_intermediate_row_count_positive", "ERROR", "rows", "rows > 0", "> 0", "Lending market table has rows"),
    Check("sba_key_fields_not_null", "ERROR", "null_keys", "null_keys = 0", "0", "Rows with a NULL key field"),
    Check("sba_loan_count_positive_total", "ERROR", "total_loans", "total_loans > 0", "> 0", "Total loans over all markets"),
    Check("sba_gross_approval_amount_positive_total", "ERROR", "total_gross", "total_gross > 0", "> 0", "Total gross approval over all markets"),
    Check("sba_amounts_non_negative", "ERROR", "neg_amounts", "neg_amounts = 0", "0", "Negative gross, initial and current amounts, added per column"),
    Check("sba_counts_non_negative", "ERROR", "neg_counts", "neg_counts = 0", "0", "Negative loan, lender and job counts, added per column"),
    Check("sba_lender_hhi_between_0_and_1", "ERROR", "bad_hhi", "bad_hhi = 0", "0", "HHI values outside 0-1, added per column"),
    Check("sba_top_lender_shares_between_0_and_1", "ERROR", "bad_shares", "bad_shares = 0", "0", "Top-lender shares outside 0-1, added per column"),
    Check("sba_state_coverage_national", "WARN", "states", f"states >= {MIN_STATES}", f">= {MIN_STATES}", "Distinct states over all periods"),
    Check("sba_target_sector_coverage", "WARN", "sectors", f"sectors >= {MIN_TARGET_SECTORS}", f">= {MIN_TARGET_SECTORS}", "Distinct sectors over all periods"),
)
LENDING_DUP = (Check("sba_unique_county_industry_quarter_key", "ERROR", "duplicate_keys", "duplicate_keys = 0", "0", "Market keys occurring more than once"),)
MART_CHECKS = (
    Check("opportunity_mart_row_count_positive", "ERROR", "rows", "rows > 0", "> 0", "Mart has rows"),
    Check("opportunity_mart_key_fields_not_null", "ERROR", "null_keys", "null_keys = 0", "0", "Rows with a NULL key field"),
    Check("opportunity_scores_between_0_and_100", "ERROR", "bad_scores", "bad_scores = 0", "0", "Rows with any of the eight scores outside 0-100"),
    Check("opportunity_tier_valid_values", "ERROR", "bad_tiers", "bad_tiers = 0", "0", "Rows with an unknown opportunity tier"),
    Check("opportunity_recommendation_present", "WARN", "missing_recommendations", "missing_recommendations = 0", "0", "Rows with a NULL or blank recommendation"),
    Check("opportunity_mart_non_negative_market_values", "ERROR", "neg_values", "neg_values = 0", "0", "Negative establishments, loans, gross and ratios, added per column"),
    Check("opportunity_mart_preserves_no_sba_markets", "INFO", "no_sba_rows", "no_sba_rows > 0", "> 0", "Rows with no loans are kept"),
)
MART_COV = (
    Check("opportunity_mart_latest_period_state_coverage", "WARN", "states", f"states >= {MIN_STATES}", f">= {MIN_STATES}", "Distinct states in the latest period"),
    Check("opportunity_mart_latest_period_county_coverage", "WARN", "counties", f"counties >= {MIN_COUNTIES}", f">= {MIN_COUNTIES}", "Distinct counties in the latest period"),
)
MART_DUP = (Check("opportunity_mart_unique_scored_key", "ERROR", "duplicate_keys", "duplicate_keys = 0", "0", "Version and market keys occurring more than once"),)
MART_PAR = (Check("opportunity_mart_preserves_qcew_base_rows", "ERROR", "rows", "rows = score_rows", "rows of panel_growth_scores", "Mart rows equal growth-score rows"),)


def _stat_rows(stats: DataFrame, group: str, obj: str, checks, checked_at: datetime) -> DataFrame:
    """Turn a one-row statistics frame into one result row per check."""
    rows = []
    for chk in checks:
        value = F.col(chk.observed)
        rows.append(
            F.struct(
                F.lit(group).alias("check_group"),
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.severity).alias("severity"),
                F.lit(obj).alias("object_name"),
                F.when(F.expr(chk.passes), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                F.coalesce(value.cast("string"), F.lit("NULL")).alias("observed_value"),
                F.lit(chk.expected).alias("expected_value"),
                F.lit(chk.details).alias("details"),
                F.lit(checked_at).cast("timestamp_ntz").alias("checked_at"),
            )
        )
    return stats.select(F.inline(F.array(*rows))).select(*CHECK_COLUMNS)


def _any_null(cols) -> Column:
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _out_of_range(col: str, lo: float, hi: float) -> Column:
    c = F.col(col)
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def duplicate_key_count(df: DataFrame, key=MARKET_KEY) -> DataFrame:
    """One row: number of keys occurring more than once."""
    return (
        df.groupBy(*key).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("duplicate_keys"))
    )


def latest_period_rows(df: DataFrame) -> DataFrame:
    """Rows at the table-wide greatest ``period_id`` (semi-join to a one-row aggregate)."""
    latest = df.agg(F.max("period_id").alias("period_id"))
    return df.join(F.broadcast(latest), "period_id", "left_semi")


def _coverage(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_distinct("state_fips").alias("states"),
        F.count_distinct("state_fips", "county_fips").alias("counties"),
        F.count_distinct("qcew_industry_code").alias("sectors"),
    )


def _union(frames) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def panel_checks(scores: DataFrame, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The ten growth-score checks."""
    group, obj = "qcew", "panel_growth_scores"
    stats = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_any_null(CHECK_KEYS)).alias("null_keys"),
        _count_if(F.col("qtrly_estabs") < 0).alias("neg_estabs"),
        _count_if(F.col("avg_monthly_employment") < 0).alias("neg_employment"),
        _count_if(F.col("total_qtrly_wages") < 0).alias("neg_wages"),
        _count_if(_out_of_range("ongoing_growth_score", 0, 100) | _out_of_range("expected_growth_score", 0, 100)).alias("bad_scores"),
    )
    return _union([
        _stat_rows(stats, group, obj, PANEL_ROW_CHECKS, checked_at),
        _stat_rows(duplicate_key_count(scores), group, obj, PANEL_DUP, checked_at),
        _stat_rows(_coverage(latest_period_rows(scores)), group, obj, PANEL_COV, checked_at),
    ])


def lending_checks(lending: DataFrame, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The eleven lending-market checks."""
    group, obj = "sba", "lending_markets"

    def neg(c):
        return _count_if(F.col(c) < 0)

    stats = lending.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_any_null(CHECK_KEYS)).alias("null_keys"),
        F.coalesce(F.sum("sba_loan_count"), F.lit(0)).cast("bigint").alias("total_loans"),
        F.coalesce(F.sum("sba_gross_approval_amount"), F.lit(0).cast("decimal(38,2)")).alias("total_gross"),
        (neg("sba_gross_approval_amount") + neg("sba_initial_approval_amount") + neg("sba_current_approval_amount")).alias("neg_amounts"),
        (neg("sba_loan_count") + neg("active_lender_count") + neg("sba_jobs_supported")).alias("neg_counts"),
        (_count_if(_out_of_range("lender_hhi_by_amount", 0, 1)) + _count_if(_out_of_range("lender_hhi_by_count", 0, 1))).alias("bad_hhi"),
        (_count_if(_out_of_range("top_lender_share_by_count", 0, 1)) + _count_if(_out_of_range("top_lender_share_by_amount", 0, 1))).alias("bad_shares"),
        F.count_distinct("state_fips").alias("states"),
        F.count_distinct("qcew_industry_code").alias("sectors"),
    )
    return _union([
        _stat_rows(stats, group, obj, LENDING_CHECKS, checked_at),
        _stat_rows(duplicate_key_count(lending), group, obj, LENDING_DUP, checked_at),
    ])


def mart_checks(mart: DataFrame, scores: DataFrame, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The eleven opportunity-mart checks, including row parity with the growth scores."""
    group, obj = "opportunity_mart", "opportunity_mart"
    tiers = [t[1] for t in OPPORTUNITY_TIERS] + [OPPORTUNITY_DEFAULT[0]]
    bad_score = None
    for c in SCORE_COLUMNS:
        term = _out_of_range(c, 0, 100)
        bad_score = term if bad_score is None else bad_score | term
    tier = F.col("opportunity_tier")
    rec = F.col("recommendation")

    def neg(c):
        return _count_if(F.col(c) < 0)

    stats = mart.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_any_null(("scoring_version",) + CHECK_KEYS)).alias("null_keys"),
        _count_if(bad_score).alias("bad_scores"),
        _count_if(tier.isNotNull() & ~tier.isin(*tiers)).alias("bad_tiers"),
        _count_if(rec.isNull() | (F.trim(rec) == "")).alias("missing_recommendations"),
        (neg("qtrly_estabs") + neg("sba_loan_count") + neg("sba_gross_approval_amount")
         + neg("sba_loans_per_100_establishments") + neg("sba_dollars_per_establishment")).alias("neg_values"),
        _count_if(F.col("sba_loan_count") == 0).alias("no_sba_rows"),
    )
    return _union([
        _stat_rows(stats, group, obj, MART_CHECKS, checked_at),
        _stat_rows(_parity(mart, scores), group, obj, MART_PAR, checked_at),
        _stat_rows(duplicate_key_count(mart, ("scoring_version",) + MARKET_KEY), group, obj, MART_DUP, checked_at),
        _stat_rows(_coverage(latest_period_rows(mart)), group, obj, MART_COV, checked_at),
    ])


def _parity(mart: DataFrame, scores: DataFrame) -> DataFrame:
    """One row with both row counts, from one union pass (no join of the two tables)."""
    both = mart.select(F.lit(1).alias("_m"), F.lit(0).alias("_s")).unionByName(
        scores.select(F.lit(0).alias("_m"), F.lit(1).alias("_s"))
    )
    return both.agg(F.sum("_m").cast("bigint").alias("rows"), F.sum("_s").cast("bigint").alias("score_rows")).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("score_rows", F.lit(0).cast("bigint")).alias("score_rows"),
    )


def check_status(*suites: DataFrame) -> DataFrame:
    """All suites' results, unchanged (UNION ALL)."""
    return _union(list(suites))


def severity_rank(col: str = "severity") -> Column:
    c = F.col(col)
    return F.when(c == "ERROR", 0).when(c == "WARN", 1).when(c == "INFO", 2).otherwise(3)


def check_status_summary(status: DataFrame) -> DataFrame:
    return status.groupBy("object_name", "severity", "status").agg(F.count(F.lit(1)).alias("check_count"))


def check_report(status: DataFrame) -> DataFrame:
    """Every check, failed ones first, then by severity, group and name (a few dozen rows, so one window)."""
    order = [F.col("status") != "FAIL", severity_rank(), F.col("check_group"), F.col("check_name")]
    place = F.row_number().over(Window.orderBy(*order)).alias("report_order")
    return status.select(place, *[c for c in CHECK_COLUMNS if c != "checked_at"]).orderBy("report_order")


def check_failures(status: DataFrame) -> DataFrame:
    """Failed checks, errors first, then warnings, then information."""
    return (
        status.where(F.col("status") == "FAIL")
        .orderBy(severity_rank(), "check_group", "check_name")
        .select("severity", "check_group", "check_name", "object_name", "observed_value", "expected_value")
    )
