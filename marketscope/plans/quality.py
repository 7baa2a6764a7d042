"""Data-quality suites, their status table, history and layer freshness, from an input folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import DEFAULT_RUN_TIME
from marketscope.operators import quality as Q
from marketscope.operators.growth import GROWTH_SCORE_COLUMNS
from marketscope.operators.mart import opportunity_mart as build_opportunity_mart
from marketscope.operators.rules import Rule, run_rules
from marketscope.plans import layers as L
from marketscope.session import ensure_checkpoint_dir, materialize
from marketscope.sources import tables
from marketscope.sources.sinks import append_history, publish_layer, warehouse_root


def panel_quality_checks(spark: SparkSession, folder: str, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return Q.panel_checks(materialize(L.panel_growth_scores(spark, folder)), checked_at)


def lending_quality_checks(spark: SparkSession, folder: str, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return Q.lending_checks(materialize(L.lending_markets(spark, folder)), checked_at)


def mart_quality_checks(spark: SparkSession, folder: str, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    wide = materialize(L.panel_growth_scores(spark, folder, keep_features=True))
    mart = build_opportunity_mart(wide, L.lending_markets(spark, folder))
    return Q.mart_checks(materialize(mart), wide.select(*GROWTH_SCORE_COLUMNS), checked_at)


def checked_mart(spark: SparkSession, folder: str, checked_at: datetime = DEFAULT_RUN_TIME) -> tuple[DataFrame, DataFrame]:
    """The results of all checks and the opportunity mart that they ran on."""
    wide = materialize(L.panel_growth_scores(spark, folder, keep_features=True))
    scores = wide.select(*GROWTH_SCORE_COLUMNS)
    lending = materialize(L.lending_markets(spark, folder))
    mart = materialize(build_opportunity_mart(wide, lending))
    status = Q.check_status(
        Q.panel_checks(scores, checked_at), Q.lending_checks(lending, checked_at), Q.mart_checks(mart, scores, checked_at)
    )
    return status, mart


def check_status(spark: SparkSession, folder: str, checked_at: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return checked_mart(spark, folder, checked_at)[0]


def check_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_status_summary(check_status(spark, folder))


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All checks as reviewed after a refresh: failures first."""
    return Q.check_report(check_status(spark, folder))


def check_failures(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_failures(check_status(spark, folder))


def append_check_history(
    spark: SparkSession, folder: str, run_id: str = "default", history_root: str | None = None
) -> DataFrame:
    """Append this run's 32 check rows, tagged with ``run_id``, to the history under
    ``history_root`` (default: the session's checkpoint folder); returns the appended rows."""
    root = history_root or f"{ensure_checkpoint_dir(spark).rstrip('/')}/marketscope"
    status = check_status(spark, folder)
    return append_history(status, root, "check_history", run_id)


def freshness_summary(
    spark: SparkSession, folder: str, max_age: timedelta = timedelta(days=120), now: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Latest period, approval and load time, rows and match rates per layer."""
    cutoff = now - max_age
    raw_panel = L.raw_panel(spark, folder).agg(
        F.lit("raw_panel").alias("layer"),
        F.count(F.lit(1)).alias("row_count"),
        F.max(F.col("year") * 4 + F.col("qtr")).alias("latest_period_id"),
        F.lit(None).cast("date").alias("latest_approval_date"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.lit(None).cast("double").alias("county_match_rate"),
        F.lit(None).cast("double").alias("sector_match_rate"),
    )
    raw_loans = L.raw_loans(spark, folder).agg(
        F.lit("raw_loans").alias("layer"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(None).cast("int").alias("latest_period_id"),
        F.max("approval_date").alias("latest_approval_date"),
        F.max("loaded_at").alias("latest_loaded_at"),
        (F.count("county_fips") / F.count(F.lit(1))).alias("county_match_rate"),
        (F.count("qcew_industry_code") / F.count(F.lit(1))).alias("sector_match_rate"),
    )

    def modeled(df: DataFrame, name: str, approval: bool) -> DataFrame:
        return df.agg(
            F.lit(name).alias("layer"),
            F.count(F.lit(1)).alias("row_count"),
            F.max("period_id").alias("latest_period_id"),
            (F.max("latest_approval_date") if approval else F.lit(None).cast("date")).alias("latest_approval_date"),
            F.lit(None).cast("timestamp_ntz").alias("latest_loaded_at"),
            F.lit(None).cast("double").alias("county_match_rate"),
            F.lit(None).cast("double").alias("sector_match_rate"),
        )

    frames = [
        raw_panel,
        raw_loans,
        modeled(L.panel_growth_scores(spark, folder), "growth_scores", False),
        modeled(L.lending_markets(spark, folder), "lending_markets", True),
        modeled(L.opportunity_mart(spark, folder), "opportunity_mart", True),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    stale = F.when(F.col("latest_loaded_at").isNotNull(), F.col("latest_loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return out.withColumn("latest_period_id", F.col("latest_period_id").cast("int")).withColumn("is_stale", stale)


#: What staged data must fulfil, by table; any list of rules can take their place.
STAGED_RULES = {
    "stage_panel": (
        Rule("has_rows", "has_rows"),
        Rule("keys_present", "not_null", Q.MARKET_KEY),
        Rule("key_unique", "unique", Q.MARKET_KEY),
        Rule("estabs_not_negative", "not_negative", ("qtrly_estabs",)),
        Rule("yoy_in_range", "in_range", ("oty_qtrly_estabs_pct_chg",), least=-100, most=100),
        Rule("target_sector", "allowed", ("qcew_industry_code",), values=("23", "44_45", "52", "54", "56", "62", "72")),
        Rule("state_coverage", "coverage", ("state_fips",), least=50, period="period_id"),
        Rule("row_parity", "same_row_count", other="ingest_panel_slices"),
    ),
    "stage_loans": (
        Rule("lender_present", "not_blank", ("lender_name",)),
        Rule("gross_total_positive", "positive_total", ("gross_approval_amount",)),
        Rule("mapped_loans_exist", "rows_exist", where="has_state_fips and has_county_fips and county_state_fips_match and has_sector_mapping"),
    ),
}


def declared_checks(spark: SparkSession, folder: str, rules: Mapping[str, Sequence[Rule]] = STAGED_RULES, warehouse: str | None = None) -> DataFrame:
    """Check staged tables against declared rules and publish the failing rows as ``quarantine_<table>``.

    ``rules`` names, for each of the tables below, what holds for it. Failed checks never stop the run.
    """
    known = {"stage_panel": L.staged_panel, "stage_loans": L.staged_loans, "ingest_panel_slices": L.raw_panel, "prepare_loan_extract": L.raw_loans,
             "panel_growth_scores": L.panel_growth_scores, "lending_markets": L.lending_markets, "opportunity_mart": L.opportunity_mart}
    root, found = warehouse or warehouse_root(spark), []
    for table, listed in rules.items():
        others = {r.other: known[r.other](spark, folder) for r in listed if r.other}
        results, failing = run_rules(known[table](spark, folder), listed, others)
        publish_layer(failing, root, f"quarantine_{table}", "checked")
        found += [(name, table, status, rows) for name, status, rows in results]
    return spark.createDataFrame(found, "check_name string, table_name string, check_status string, failed_row_count bigint")


def source_freshness_log(
    spark: SparkSession, folder: str, run_id: str = "default", checked_at: datetime | None = None, max_lag_days: int = 180, history_root: str | None = None,
) -> DataFrame:
    """Log how far each panel sector and the loans have come, and return this run's rows.

    A source is late if the quarter after its latest one ended more than ``max_lag_days`` before the
    check (default: when a slice was last loaded), else it has gaps if quarters in between are missing. A retried
    ``run_id`` replaces its own rows in the log.
    """
    now = F.lit(checked_at).cast("timestamp_ntz") if checked_at else F.col("last_load").cast("timestamp_ntz")
    last_load = tables.panel_slices(spark, folder).agg(F.max("loaded_at").alias("last_load"))
    panel = L.raw_panel(spark, folder).select(
        F.concat(F.lit("panel "), "industry_code").alias("source_name"), F.lit("quarterly").alias("expected_frequency"), "year", F.col("qtr").alias("quarter"), "loaded_at")
    loans = L.staged_loans(spark, folder).select(
        F.lit("loans").alias("source_name"), F.lit("periodic").alias("expected_frequency"), "year", "quarter", F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    period = F.col("year") * 4 + F.col("quarter")
    seen = panel.unionByName(loans).where("source_name is not null and year is not null and quarter is not null").groupBy("source_name", "expected_frequency").agg(
        F.max(period).alias("latest"), (F.max(period) - F.min(period) + 1 - F.count_distinct(period)).cast("int").alias("skipped_quarters"), F.max("loaded_at").alias("latest_loaded_at"))
    year, quarter = F.floor((F.col("latest") - 1) / 4).cast("int"), ((F.col("latest") - 1) % 4 + 1).cast("int")
    next_end = F.last_day(F.add_months(F.make_date(year, quarter * 3, F.lit(1)), 3))
    rows = seen.join(F.broadcast(last_load)).select(
        "source_name", "expected_frequency", F.concat_ws(" Q", year, quarter).alias("latest_source_period"), "latest_loaded_at", now.alias("checked_at"), "skipped_quarters",
        F.when(F.date_diff(now.cast("date"), next_end) > max_lag_days, "late").when(F.col("skipped_quarters") > 0, "gaps").otherwise("fresh").alias("freshness_status"))
    return append_history(rows, history_root or warehouse_root(spark), "source_freshness", run_id).select("run_id", *rows.columns)
