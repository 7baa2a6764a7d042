"""Following loans on their way to the mart: outcomes, lenders and county texts that match nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import DEFAULT_LOAN_SECTORS
from marketscope.functions.text import base_key
from marketscope.operators.lending import is_eligible
from marketscope.operators.loans import gazetteer_counties, stage_loans
from marketscope.sources.dimensions import literal_frame

IN_MART = "in_mart"
LOAN_OUTCOMES = (
    "sector_out_of_scope", "no_approval_date", "no_state", "no_county", "county_outside_state",
    "quarter_not_in_panel", "market_not_in_panel", IN_MART,
)
_MARKET = ("state_fips", "county_fips", "qcew_industry_code", "period_id")
_MONEY = "decimal(38,2)"


def loan_outcomes(prepared: DataFrame, mart: DataFrame, spark: SparkSession, sectors=DEFAULT_LOAN_SECTORS) -> DataFrame:
    """Every prepared loan of any sector with ``outcome``: the first reason that keeps it from the mart.

    The loan's own columns are kept, so that a lost one can be repaired. Markets are made distinct
    before they are joined: a loan counts once however many rows its market has.
    """
    loans = prepared.withColumn("_loan", F.struct(*prepared.columns))
    in_scope = F.coalesce(F.col("qcew_industry_code").isin(*sectors), F.lit(False))
    unstaged = loans.where(~in_scope | F.col("approval_date").isNull()).select(
        F.when(~in_scope, "sector_out_of_scope").otherwise("no_approval_date").alias("outcome"), "_loan")
    markets = mart.select(*_MARKET).distinct().withColumn("_in_mart", F.lit(True))
    periods = mart.select("period_id").distinct().withColumn("_in_panel", F.lit(True))
    staged = stage_loans(loans.where(in_scope), spark, carried=("_loan",))
    staged = staged.join(F.broadcast(periods), "period_id", "left").join(markets, list(_MARKET), "left")
    outcome = (
        F.when(~F.col("has_state_fips"), "no_state")
        .when(~F.col("has_county_fips"), "no_county")
        .when(~F.col("county_state_fips_match"), "county_outside_state")
        .when(F.col("_in_panel").isNull(), "quarter_not_in_panel")
        .when(F.col("_in_mart").isNull(), "market_not_in_panel")
        .otherwise(IN_MART)
    )
    return unstaged.unionByName(staged.select(outcome.alias("outcome"), "_loan")).select("outcome", "_loan.*")


def reconcile_loans(outcomes: DataFrame, spark: SparkSession) -> DataFrame:
    """Loans and dollars of each outcome and their share of all; outcomes without loans show 0."""
    found = outcomes.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("_loans"), F.sum("gross_approval_amount").cast(_MONEY).alias("_gross"))
    every = literal_frame(spark, [(name,) for name in LOAN_OUTCOMES], ("outcome",)).join(found, "outcome", "left").select(
        "outcome", F.coalesce("_loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("_gross", F.lit(0)).cast(_MONEY).alias("gross_approval_amount"))
    rows = every.agg(
        F.collect_list(F.struct(*every.columns)).alias("_rows"), F.sum("loans").cast("double").alias("_all"),
        F.sum("gross_approval_amount").cast("double").alias("_all_gross"))
    return rows.select("_all", "_all_gross", F.inline("_rows")).select(
        "outcome", "loans", "gross_approval_amount",
        F.try_divide("loans", "_all").alias("loan_share"),
        F.try_divide(F.col("gross_approval_amount").cast("double"), F.col("_all_gross")).alias("gross_share"))


def lender_directory(staged: DataFrame) -> DataFrame:
    """Each lender's whole lending and reach, with spellings that differ in case or white space as one.

    Loans are first added up per spelling, county and sector, so a lender that makes a third of all
    loans reaches the second shuffle as a few thousand rows.
    """
    gross = F.coalesce(F.col("gross_approval_amount"), F.lit(0))
    eligible = staged.where(is_eligible())
    key = F.trim(F.regexp_replace(F.upper("lender_name"), r"[ \t\r\n]+", " "))
    parts = eligible.where("lender_name IS NOT NULL").groupBy(
        key.alias("lender_key"), "lender_name", "state_fips", "county_fips", "qcew_industry_code"
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum(gross).alias("gross"), F.min("approval_date").alias("first"),
        F.max("approval_date").alias("last"))
    names = parts.groupBy("lender_key", "lender_name").agg(F.sum("n").alias("n")).groupBy("lender_key").agg(
        F.min_by("lender_name", F.struct(-F.col("n"), F.col("lender_name"))).alias("lender_name"),
        F.count(F.lit(1)).alias("spellings"))
    reach = parts.groupBy("lender_key").agg(
        F.sum("n").alias("loans"), F.sum("gross").cast(_MONEY).alias("gross_approval_amount"),
        F.count_distinct("county_fips", "qcew_industry_code").alias("markets"),
        F.count_distinct("state_fips").alias("state_count"), F.count_distinct("county_fips").alias("county_count"),
        F.count_distinct("qcew_industry_code").alias("sector_count"),
        F.min("first").alias("first_approval_date"), F.max("last").alias("latest_approval_date"))
    total = eligible.agg(F.sum(gross).cast("double")).scalar()
    share = F.try_divide(F.col("gross_approval_amount").cast("double"), total)
    return names.join(reach, "lender_key").select(
        "lender_key", "lender_name", "spellings", "loans", "gross_approval_amount", share.alias("gross_share"), "markets",
        "state_count", "county_count", "sector_count", "first_approval_date", "latest_approval_date")


def _loose_key(text):
    """Base key of a county name in which CNTY is dropped and SAINT written ST."""
    upper = F.upper(text)
    return base_key(F.regexp_replace(F.regexp_replace(upper, r"\bCNTY\b", " "), r"\bSAINT\b", "ST"))


def county_suggestions(prepared: DataFrame, gazetteer: DataFrame, most_edits: int = 2) -> DataFrame:
    """County texts that match no county, the money behind them and the county they most resemble.

    A state's counties (bounded by their codes) travel as one array; each text is compared with that
    array in place, so no pair becomes a row.
    """
    texts = prepared.where("state_fips IS NOT NULL AND project_county_clean IS NOT NULL AND county_fips IS NULL").groupBy(
        "state_fips", "project_county_clean"
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("gross_approval_amount"), F.lit(0)).cast(_MONEY).alias("gross_approval_amount"))
    counties = gazetteer_counties(gazetteer).select("state_fips", F.struct(
        _loose_key(F.col("name")).alias("key"), "county_fips").alias("county")).where("county.key != ''")
    counties = counties.groupBy("state_fips").agg(F.collect_set("county").alias("counties"))
    df = texts.join(F.broadcast(counties), "state_fips", "left").withColumn("_key", _loose_key(F.col("project_county_clean")))
    near = F.filter(F.transform("counties", lambda c: F.struct(
        F.levenshtein(F.col("_key"), c["key"], most_edits).alias("edits"), c["county_fips"].alias("county"))),
        lambda c: c["edits"] >= 0)
    df = df.withColumn("_near", F.when(F.col("_key") != "", near)).withColumn("edit_distance", F.array_min("_near")["edits"])
    best = F.array_distinct(F.transform(
        F.filter("_near", lambda c: c["edits"] == F.col("edit_distance")), lambda c: c["county"]))
    df = df.withColumn("_best", best).withColumn(
        "candidate_count", F.when(F.col("_best").isNull(), 0).otherwise(F.size("_best")))
    return df.select(
        "state_fips", "project_county_clean", "loans", "gross_approval_amount", "edit_distance", "candidate_count",
        F.when(F.col("candidate_count") == 1, F.try_element_at("_best", F.lit(1))).alias("suggested_county_fips"))
