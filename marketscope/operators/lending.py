"""Per-market lending totals, top lender and lender concentration.

Loans are reduced in two aggregation levels: first per market x lender (NULL lender kept as its
own group), then per market. Both levels aggregate partially before their shuffle, so a lender
or county holding a large share of all loans collapses to one row per task before any data moves.
Everything the market needs (totals, distinct lenders, top lender, Herfindahl index) comes out of
the second level at once; nothing is joined back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import (
    CONCENTRATION_DEFAULT,
    CONCENTRATION_UNKNOWN,
    DEFAULT_RUN_TIME,
    LENDING_VERSION,
)
from marketscope.functions.numeric import round_ratio, round_ratio_decimal, unscaled
from marketscope.sources.dimensions import with_sector_names, with_state_names

MARKET_KEY = ("state_fips", "county_fips", "qcew_industry_code", "year", "quarter")

LENDING_COLUMNS = (
    "model_version", "modeled_at", "state_fips", "state_abbr", "state_name", "county_fips",
    "qcew_industry_code", "sector_code", "sector_name", "year", "quarter", "period_id",
    "sba_loan_count", "sba_gross_approval_amount", "sba_initial_approval_amount",
    "sba_current_approval_amount", "sba_jobs_supported", "active_lender_count",
    "loans_missing_lender_name", "avg_gross_loan_amount", "top_lender_name", "top_lender_loan_count",
    "top_lender_gross_approval_amount", "top_lender_share_by_count", "top_lender_share_by_amount",
    "lender_hhi_by_amount", "lender_hhi_by_count", "lender_concentration_tier",
    "first_approval_date", "latest_approval_date",
)

MONEY = "decimal(38,2)"


def is_eligible() -> F.Column:
    """Staged loans that count towards a market: all four mapping flags are set."""
    return (
        F.col("has_state_fips") & F.col("has_county_fips") & F.col("county_state_fips_match") & F.col("has_sector_mapping")
    )


def eligible_loans(staged: DataFrame) -> DataFrame:
    """Loans with all four mapping flags; gross and jobs default to 0, initial and current to gross."""
    gross = F.coalesce(F.col("gross_approval_amount"), F.lit(0).cast("decimal(18,2)"))
    return staged.where(is_eligible()).select(
        *MARKET_KEY,
        "lender_name",
        "approval_date",
        gross.alias("gross"),
        F.coalesce(F.col("initial_approval_amount"), gross).alias("initial"),
        F.coalesce(F.col("current_approval_amount"), gross).alias("current"),
        F.coalesce(F.col("jobs_supported"), F.lit(0).cast("bigint")).alias("jobs"),
    )


def market_lender_totals(loans: DataFrame) -> DataFrame:
    """Level one: per market x lender name (exact text, NULL kept) counts, sums and dates."""
    nonzero = F.col("gross") != 0
    return loans.groupBy(*MARKET_KEY, "lender_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").alias("gross"),
        F.sum("initial").alias("initial"),
        F.sum("current").alias("current"),
        F.sum("jobs").alias("jobs"),
        F.sum(F.when(nonzero, F.col("gross"))).alias("nz_gross"),
        F.count(F.when(nonzero, F.lit(1))).alias("nz_n"),
        F.min("approval_date").alias("first_date"),
        F.max("approval_date").alias("last_date"),
    )


def market_totals(pairs: DataFrame) -> DataFrame:
    """Level two: one row per market with totals, top lender and sums of squared lender shares."""
    named = F.col("lender_name").isNotNull()
    gross_units = unscaled(F.col("gross"), 2)
    top_order = F.when(named, F.struct((-F.col("gross")).alias("g"), (-F.col("n")).alias("c"), F.col("lender_name").alias("l")))
    return pairs.groupBy(*MARKET_KEY).agg(
        F.sum("n").alias("sba_loan_count"),
        F.sum("gross").alias("sba_gross_approval_amount"),
        F.sum("initial").alias("sba_initial_approval_amount"),
        F.sum("current").alias("sba_current_approval_amount"),
        F.sum("jobs").alias("sba_jobs_supported"),
        F.count("lender_name").alias("active_lender_count"),
        F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).alias("loans_missing_lender_name"),
        F.sum("nz_gross").alias("_nz_gross"),
        F.sum("nz_n").alias("_nz_n"),
        F.min_by(F.struct("lender_name", "n", "gross"), top_order).alias("_top"),
        F.sum(F.when(named, gross_units * gross_units)).alias("_sq_amount"),
        F.sum(F.when(named, F.col("n") * F.col("n"))).alias("_sq_count"),
        F.min("first_date").alias("first_approval_date"),
        F.max("last_date").alias("latest_approval_date"),
    )


def lending_markets(
    staged: DataFrame, spark: SparkSession, modeled_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Per county x sector x quarter lending totals, top lender, HHI and concentration tier.

    Shares divide by the market total including loans without a lender name. The Herfindahl
    index sums the squared shares of named lenders (NULL without any, or with a zero total).
    Shares and indexes are rounded half-up to 4 places from exact quotients; the tier compares
    the unrounded index exactly.
    """
    totals = market_totals(market_lender_totals(eligible_loans(staged)))
    g_units = unscaled(F.col("sba_gross_approval_amount"), 2)
    g_sq = g_units * g_units
    c_sq = F.col("sba_loan_count").cast("decimal(38,0)") * F.col("sba_loan_count").cast("decimal(38,0)")
    has_named = F.col("active_lender_count") > 0
    sq_amount = F.col("_sq_amount")
    hhi_amount_ok = has_named & (g_units != 0)
    tier = (
        F.when(~hhi_amount_ok, F.lit(CONCENTRATION_UNKNOWN))
        .when(sq_amount * F.lit(4) >= g_sq, F.lit("high_concentration"))
        .when(sq_amount * F.lit(100) >= g_sq * F.lit(15), F.lit("moderate_concentration"))
        .otherwise(F.lit(CONCENTRATION_DEFAULT))
    )
    top = F.col("_top")
    df = totals.select(
        *MARKET_KEY,
        (F.col("year") * 4 + F.col("quarter")).alias("period_id"),
        "sba_loan_count",
        F.col("sba_gross_approval_amount").cast(MONEY).alias("sba_gross_approval_amount"),
        F.col("sba_initial_approval_amount").cast(MONEY).alias("sba_initial_approval_amount"),
        F.col("sba_current_approval_amount").cast(MONEY).alias("sba_current_approval_amount"),
        "sba_jobs_supported",
        "active_lender_count",
        F.col("loans_missing_lender_name").cast("bigint").alias("loans_missing_lender_name"),
        round_ratio_decimal(unscaled(F.col("_nz_gross"), 2), F.col("_nz_n") * F.lit(100), 2).alias("avg_gross_loan_amount"),
        top["lender_name"].alias("top_lender_name"),
        top["n"].alias("top_lender_loan_count"),
        top["gross"].cast(MONEY).alias("top_lender_gross_approval_amount"),
        F.when(top.isNotNull(), round_ratio(top["n"], F.col("sba_loan_count"), 4)).alias("top_lender_share_by_count"),
        F.when(top.isNotNull(), round_ratio(unscaled(top["gross"], 2), g_units, 4)).alias("top_lender_share_by_amount"),
        F.when(hhi_amount_ok, round_ratio(sq_amount, g_sq, 4)).alias("lender_hhi_by_amount"),
        F.when(has_named & (F.col("sba_loan_count") != 0), round_ratio(F.col("_sq_count"), c_sq, 4)).alias("lender_hhi_by_count"),
        tier.alias("lender_concentration_tier"),
        "first_approval_date",
        "latest_approval_date",
    )
    df = with_sector_names(with_state_names(df, spark), spark)
    df = df.withColumn("model_version", F.lit(LENDING_VERSION)).withColumn(
        "modeled_at", F.lit(modeled_at).cast("timestamp_ntz")
    )
    return df.select(*LENDING_COLUMNS)
