"""Reviews of markets and loans, each a function of (session, input folder).

They answer what users ask after a refresh: where lending speeds up, what a revision changed, which
loans never reached the mart and how they could.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import DEFAULT_LOAN_SECTORS
from marketscope.operators import loan_reviews, market_reviews
from marketscope.operators.loans import PREPARED_LOAN_SCHEMA, prepare_loan_extract, require_rows
from marketscope.operators.panel import RAW_PANEL_COLUMNS, earliest_landing, ingest_panel_slices, stage_panel
from marketscope.operators.profiling import missingness_by_group
from marketscope.plans import layers as L
from marketscope.session import store
from marketscope.sources import tables
from marketscope.sources.sinks import new_export_path, publish_layer, read_layer, warehouse_root, write_extract

EVERY_STATE = ("", "all", "us", "usa", "*")
PANEL_KEYS = ("area_fips", "industry_code", "year", "qtr")
PANEL_MEASURES = (
    "qtrly_estabs", "month1_emplvl", "month2_emplvl", "month3_emplvl", "total_qtrly_wages", "avg_wkly_wage",
    "oty_qtrly_estabs_pct_chg", "oty_total_qtrly_wages_pct_chg",
)


def prepared_loans(spark: SparkSession, folder: str, warehouse: str | None = None, path: str | None = None) -> DataFrame:
    """Prepare the loan export, replace the published loan table with it and write it as a CSV extract.

    Fails, and leaves the published table as it was, when no loan remains.
    """
    root = warehouse or warehouse_root(spark)
    publish_layer(require_rows(L.raw_loans(spark, folder), "loan preparation"), root, "raw_loans", "prepared")
    loans = read_layer(spark, root, "raw_loans")
    write_extract(loans, path or new_export_path(spark, "prepared-loans"), [c for c, _ in PREPARED_LOAN_SCHEMA])
    return loans


def _state_codes(states: str | None) -> list[str] | None:
    """Two-digit codes of a comma-separated list; None keeps every state."""
    if states is None or states.strip().lower() in EVERY_STATE:
        return None
    return [code.strip().rjust(2, "0") for code in states.split(",") if code.strip()]


def prepare_panel_extract(
    spark: SparkSession, folder: str, start_year: int = 2023, end_year: int = 2025, sectors=DEFAULT_LOAN_SECTORS,
    states: str | None = "all", path: str | None = None,
) -> DataFrame:
    """Write the raw panel of chosen years, sectors and states as a CSV extract; returns rows per slice."""
    if end_year < start_year:
        raise ValueError(f"end year {end_year} is before start year {start_year}")
    rows = L.raw_panel(spark, folder).where(
        F.col("year").between(start_year, end_year) & F.col("industry_code").isin(*[s.replace("-", "_") for s in sectors]))
    state = F.substring("area_fips", 1, 2)
    codes = _state_codes(states)
    if codes is not None:
        rows = rows.where(state.isin(*codes))
    write_extract(require_rows(rows, "panel extract"), path or new_export_path(spark, "panel"), RAW_PANEL_COLUMNS)
    return rows.groupBy("year", F.col("qtr").alias("quarter"), "industry_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(state).alias("state_count"),
        F.count_distinct("area_fips").alias("county_count"))


def panel_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return market_reviews.panel_ratios(L.staged_panel(spark, folder))


def missingness_by_period_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the raw panel's keys and main measures per quarter and sector."""
    found = missingness_by_group(L.raw_panel(spark, folder), ("year", "qtr", "industry_code"), PANEL_KEYS, PANEL_MEASURES)
    return found.withColumnRenamed("qtr", "quarter")


def top_opportunities_by_state(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The best markets of the latest quarter inside each state."""
    return market_reviews.top_per_state(L.latest_opportunity_mart(spark, folder), k).select(
        "state_fips", "rank_in_state", "state_abbr", "county_fips", "sector_name", "qcew_industry_code", "year", "quarter",
        "qtrly_estabs", "ongoing_growth_score", "expected_growth_score", "underserved_score", "sba_loan_count",
        "sba_gross_approval_amount", "final_opportunity_score", "opportunity_tier")


def lending_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return market_reviews.lending_momentum(
        L.panel_growth_scores(spark, folder), store(L.lending_markets(spark, folder), "lending"))


def neighbor_market_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return market_reviews.neighbor_comparison(
        store(L.latest_opportunity_mart(spark, folder).select("county_fips", "qcew_industry_code", "final_opportunity_score"), "latest"),
        tables.county_gazetteer(spark, folder))


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What revised panel slices changed: the mart from each slice's first landing against its latest."""
    first = stage_panel(ingest_panel_slices(earliest_landing(tables.panel_slices(spark, folder))), spark)
    before = L.opportunity_mart_from_staged(first, L.staged_loans(spark, folder), spark)
    return market_reviews.revision_impact(before, L.opportunity_mart(spark, folder))


def score_weight_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return market_reviews.weight_comparison(L.opportunity_mart(spark, folder))


def loan_reconciliation(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Loans and dollars by outcome; every lost loan goes to the published table ``lost_loans``."""
    every = prepare_loan_extract(
        tables.loan_extract(spark, folder), L.county_lookup(spark, folder), spark,
        source_file_name=f"{tables.LOAN_EXTRACT}.parquet", loaded_at=L.run_time(), sectors=())
    outcomes = store(loan_reviews.loan_outcomes(every, L.opportunity_mart(spark, folder), spark), "loan-outcomes")
    lost = outcomes.where(F.col("outcome") != loan_reviews.IN_MART)
    publish_layer(lost, warehouse or warehouse_root(spark), "lost_loans", "reconciled")
    return loan_reviews.reconcile_loans(outcomes, spark)


def lender_directory(spark: SparkSession, folder: str) -> DataFrame:
    return loan_reviews.lender_directory(L.staged_loans(spark, folder))


def unmatched_county_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return loan_reviews.county_suggestions(L.raw_loans(spark, folder), tables.county_gazetteer(spark, folder))
