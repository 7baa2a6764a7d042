"""Reports, dashboard queries and profiles, each a function of (session, input folder).

Every report is declared over the model layers, so Catalyst plans the layer and the report as one
job and prunes what the report does not read. Ordered top-k reports always break ties on the
market key, so their output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.config import HIGH_PRIORITY_TIERS, NO_ACTIVITY_TIER, PipelineConfig
from marketscope.operators import exploration as X
from marketscope.operators import profiling as P
from marketscope.operators.growth import SERIES_KEY
from marketscope.operators.mart import SCORE_COLUMNS
from marketscope.operators.panel import RAW_PANEL_COLUMNS
from marketscope.operators.quality import latest_period_rows
from marketscope.plans import layers as L
from marketscope.session import ensure_checkpoint_dir, materialize
from marketscope.sources.sinks import new_export_path, write_extract
from marketscope.sources.dimensions import SECTOR_CODES, literal_frame

DEFAULT = PipelineConfig()
MARKET = ("state_fips", "county_fips", "qcew_industry_code")


def _top(df: DataFrame, order, k: int | None, rank_name: str = "rank_no", rank_type: str = "int") -> DataFrame:
    """Rows in ``order`` with a 1-based position; the first ``k`` when given (top-k via sort-limit)."""
    ordered = df.orderBy(*order)
    if k is not None:
        ordered = ordered.limit(k)
    w = Window.orderBy(*order)
    return ordered.withColumn(rank_name, F.row_number().over(w).cast(rank_type))


def _ranked_all(df: DataFrame, order, rank_name: str, rank_type: str = "bigint") -> DataFrame:
    """Every row with its 1-based position in ``order``, without a single-partition window.

    The frame is sorted (range-partitioned), stamped with its partition and row id and checkpointed
    once; each row's position is the row counts of the partitions before it (one small row per
    partition, broadcast) plus its place inside its own partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    stamped = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted((r["_part"], r["count"]) for r in stamped.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((part, running))
        running += count
    offset_df = literal_frame(spark, offsets or [(0, 0)], ("_part", "_offset"))
    local = F.col("_id") - F.col("_part").cast("bigint") * F.lit(1 << 33) + F.lit(1)
    return (
        stamped.join(F.broadcast(offset_df), "_part", "left")
        .withColumn(rank_name, (F.col("_offset") + local).cast(rank_type))
        .drop("_part", "_id", "_offset")
    )


# ----------------------------------------------------------------------------- mart reports

def shared_mart(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT) -> DataFrame:
    """The opportunity mart, written once per report so that several aggregates can share it."""
    return materialize(L.opportunity_mart(spark, folder, config))


def latest_mart(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT) -> DataFrame:
    return L.latest_opportunity_mart(spark, folder, config)


def top_opportunities(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The k highest final scores of the latest quarter, ties by market key."""
    order = [F.col("final_opportunity_score").desc_nulls_last(), *[F.col(c).asc() for c in MARKET]]
    top = _top(latest_mart(spark, folder), order, k)
    return top.select(
        "rank_no", "state_abbr", "county_fips", "sector_name", "qcew_industry_code", "year", "quarter",
        "qtrly_estabs", "ongoing_growth_score", "expected_growth_score", "underserved_score",
        "sba_loan_count", "sba_gross_approval_amount", "final_opportunity_score", "opportunity_tier",
    )


def dashboard_display_fields(
    spark: SparkSession, folder: str, year=None, quarter=None, period_id=None, state_abbr=None,
    county_fips=None, sector_name=None, opportunity_tier=None, scoring_version=None,
) -> DataFrame:
    """Mart rows with display labels under the eight global filters (period defaults to the latest).

    Filters apply after scoring, so peer groups are never changed by a filter.
    """
    mart = shared_mart(spark, folder)
    latest_id = mart.agg(F.max("period_id")).first()[0]
    df = mart
    df = df.withColumn("is_latest_period", F.coalesce(F.col("period_id") == F.lit(latest_id), F.lit(False)))
    if period_id is None and year is None and quarter is None:
        period_id = latest_id

    def listed(col, value):
        if value is None:
            return None
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        return F.col(col).isin(*values)

    for col, value in (
        ("year", year), ("quarter", quarter), ("period_id", period_id), ("state_abbr", state_abbr),
        ("county_fips", county_fips), ("sector_name", sector_name), ("opportunity_tier", opportunity_tier),
        ("scoring_version", scoring_version),
    ):
        cond = listed(col, value)
        if cond is not None:
            df = df.where(cond)
    ratio = F.col("sba_loans_per_100_establishments")
    return df.select(
        "state_fips", "county_fips", "qcew_industry_code", "year", "quarter", "is_latest_period",
        F.concat_ws(" - ", "state_abbr", "county_fips").alias("county_display"),
        F.concat_ws(" - ", "qcew_industry_code", "sector_name").alias("sector_display"),
        F.when(F.coalesce(F.col("sba_loan_count"), F.lit(0)) == 0, F.lit(NO_ACTIVITY_TIER)).otherwise(F.lit("SBA activity present")).alias("sba_activity_status"),
        F.when(F.col("opportunity_tier").isin(*HIGH_PRIORITY_TIERS), F.lit("High priority")).otherwise(F.lit("Lower priority")).alias("priority_label"),
        F.when(ratio.isNotNull(), F.concat(F.round(ratio, 2).cast("string"), F.lit(" loans per 100 establishments"))).alias("penetration_label"),
        "final_opportunity_score",
    )


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_mart(spark, folder).agg(
        F.max("year").alias("year"),
        F.max("quarter").alias("quarter"),
        F.count_distinct("state_fips").alias("states"),
        F.count_distinct("state_fips", "county_fips").alias("counties"),
        F.count(F.lit(1)).alias("markets"),
        F.count(F.when(F.col("opportunity_tier").isin(*HIGH_PRIORITY_TIERS), F.lit(1))).alias("high_priority"),
        F.avg("final_opportunity_score").alias("mean_final_score"),
    )
    whole = L.opportunity_mart(spark, folder).agg(
        F.max("latest_approval_date").alias("latest_approval"),
        F.when(F.count_distinct("scoring_version") == 1, F.first("scoring_version", ignorenulls=True)).alias("scoring_version"),
    )
    return _one_row_pair(latest, whole)


def _one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side columns of two one-row aggregates, joined on a constant key."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def lending_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return latest_mart(spark, folder).agg(
        F.coalesce(F.sum("sba_loan_count"), F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce(F.sum("sba_gross_approval_amount"), F.lit(0)).cast("decimal(38,2)").alias("gross_approval_amount"),
        F.coalesce(F.sum("sba_jobs_supported"), F.lit(0)).cast("bigint").alias("jobs_supported"),
        F.count(F.when(F.col("sba_loan_count") == 0, F.lit(1))).alias("markets_without_loans"),
        F.avg("lender_hhi_by_amount").alias("mean_hhi_by_amount"),
        F.avg("top_lender_share_by_amount").alias("mean_top_share_by_amount"),
        F.count(F.when(F.col("lender_concentration_tier") == "high_concentration", F.lit(1))).alias("high_concentration_markets"),
    )


def monitoring_kpis(spark: SparkSession, folder: str) -> DataFrame:
    from marketscope.plans.quality import checked_mart

    results, mart = checked_mart(spark, folder)
    status = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("status") == "PASS", F.lit(1))).alias("passed"),
        F.count(F.when((F.col("status") == "FAIL") & (F.col("severity") == "ERROR"), F.lit(1))).alias("failed_error"),
        F.count(F.when((F.col("status") == "FAIL") & (F.col("severity") == "WARN"), F.lit(1))).alias("failed_warn"),
        F.count(F.when((F.col("status") == "FAIL") & (F.col("severity") == "INFO"), F.lit(1))).alias("failed_info"),
    )
    newest = mart.agg(
        F.max("period_id").alias("latest_period_id"),
        F.max("latest_approval_date").alias("latest_approval"),
        F.count(F.lit(1)).alias("mart_rows"),
    )
    return _one_row_pair(status, newest)


def _rollup(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("markets"),
        F.avg("final_opportunity_score").alias("mean_final_score"),
        F.max("final_opportunity_score").alias("max_final_score"),
    )


def score_rollup_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return _rollup(latest_mart(spark, folder), ("state_fips", "county_fips"))


def score_rollup_by_state(spark: SparkSession, folder: str) -> DataFrame:
    df = latest_mart(spark, folder)
    return df.groupBy("state_fips").agg(
        F.first("state_abbr", ignorenulls=True).alias("state_abbr"),
        F.count(F.lit(1)).alias("markets"),
        F.avg("final_opportunity_score").alias("mean_final_score"),
        F.max("final_opportunity_score").alias("max_final_score"),
    )


def score_rollup_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    df = latest_mart(spark, folder)
    return df.groupBy("qcew_industry_code").agg(
        F.first("sector_name", ignorenulls=True).alias("sector_name"),
        F.count(F.lit(1)).alias("markets"),
        F.avg("final_opportunity_score").alias("mean_final_score"),
        F.max("final_opportunity_score").alias("max_final_score"),
    )


def tier_market_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = materialize(latest_mart(spark, folder).select(*MARKET, "opportunity_tier", "lender_concentration_tier"))
    frames = [
        df.where(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("tier")).agg(
            F.count_distinct(*MARKET).alias("markets")
        ).select(F.lit(dim).alias("dimension"), "tier", "markets")
        for dim in ("opportunity_tier", "lender_concentration_tier")
    ]
    return frames[0].unionByName(frames[1])


def _chosen_market(mart: DataFrame) -> DataFrame:
    """Default market for single-market views: the best final score of the latest quarter."""
    order = [F.col("final_opportunity_score").desc_nulls_last(), *[F.col(c).asc() for c in MARKET]]
    return latest_period_rows(mart).orderBy(*order).limit(1).select(*MARKET, "period_id")


def score_breakdown(spark: SparkSession, folder: str, market: dict | None = None) -> DataFrame:
    """Four component scores of one market-quarter in long form (empty when absent)."""
    mart = shared_mart(spark, folder)
    if market is None:
        chosen = _chosen_market(mart)
    else:
        chosen = spark.createDataFrame(
            [(market["state_fips"], market["county_fips"], market["qcew_industry_code"], int(market["period_id"]))],
            "state_fips string, county_fips string, qcew_industry_code string, period_id int",
        )
    rows = mart.join(F.broadcast(chosen), [*MARKET, "period_id"], "left_semi")
    comps = ("ongoing_growth_score", "expected_growth_score", "underserved_score", "low_lending_penetration_score")
    return rows.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("score")) for c in comps]))
    )


def market_score_trend(spark: SparkSession, folder: str, market: dict | None = None) -> DataFrame:
    mart = shared_mart(spark, folder)
    if market is None:
        chosen = _chosen_market(mart).select(*MARKET)
    else:
        chosen = spark.createDataFrame(
            [(market["state_fips"], market["county_fips"], market["qcew_industry_code"])],
            "state_fips string, county_fips string, qcew_industry_code string",
        )
    rows = mart.join(F.broadcast(chosen), list(MARKET), "left_semi")
    return rows.select(
        "period_id", "year", "quarter", "final_opportunity_score", "lending_penetration_score",
        "expected_growth_score", "sba_loan_count",
    ).orderBy("period_id")


PUBLIC_COLUMNS = (
    "scoring_version", "state_fips", "state_abbr", "state_name", "county_fips", "qcew_industry_code",
    "sector_name", "year", "quarter", "period_id", "qtrly_estabs", "avg_monthly_employment",
    "total_qtrly_wages", "ongoing_growth_score", "expected_growth_score", "sba_loan_count",
    "sba_gross_approval_amount", "active_lender_count", "lender_hhi_by_amount",
    "lender_concentration_tier", "final_opportunity_score", "opportunity_tier", "recommendation",
)
# Column names that identify a borrower or a loan; a public view must never carry them.
IDENTITY_COLUMNS = (
    "borrower_name", "loan_name", "borrower_street", "borrower_city", "borrower_zip", "borrower_county",
    "borrstreet", "borrname", "borrcity", "borrzip", "franchisename", "approval_date",
)


def public_view(df: DataFrame, columns=PUBLIC_COLUMNS) -> DataFrame:
    """Allow-listed aggregate columns only; any column outside the list is rejected."""
    bad = [c for c in columns if c not in PUBLIC_COLUMNS or c in IDENTITY_COLUMNS]
    if bad:
        raise ValueError(f"columns outside the public allow-list: {bad}")
    return df.select(*columns)


def public_market_view(spark: SparkSession, folder: str) -> DataFrame:
    return public_view(L.opportunity_mart(spark, folder))


def score_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return P.pearson_pairs(L.opportunity_mart(spark, folder), SCORE_COLUMNS)


def describe_mart_scores(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe(L.opportunity_mart(spark, folder), SCORE_COLUMNS)


def histogram_final_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = materialize(L.opportunity_mart(spark, folder).select("final_opportunity_score"))
    return P.histogram(scores, "final_opportunity_score", 20, spark)


def _ranking(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("markets"),
        F.count(F.when(F.col("opportunity_tier").isin(*HIGH_PRIORITY_TIERS), F.lit(1))).alias("high_or_better"),
        F.avg("final_opportunity_score").alias("mean_final_score"),
        F.avg("underserved_score").alias("mean_underserved_score"),
        F.coalesce(F.sum("qtrly_estabs"), F.lit(0)).cast("bigint").alias("establishments"),
        F.coalesce(F.sum("sba_loan_count"), F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce(F.sum("sba_gross_approval_amount"), F.lit(0)).cast("decimal(38,2)").alias("gross_approval_amount"),
    )


def opportunity_ranking_by_state(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    agg = _ranking(latest_mart(spark, folder), ("state_abbr",))
    order = [F.col("high_or_better").desc(), F.col("mean_final_score").desc_nulls_last(), F.col("state_abbr").asc_nulls_last()]
    return agg.orderBy(*order).limit(k)


def opportunity_ranking_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    agg = _ranking(latest_mart(spark, folder), ("qcew_industry_code", "sector_name"))
    order = [F.col("high_or_better").desc(), F.col("mean_final_score").desc_nulls_last(), F.col("qcew_industry_code").asc_nulls_last()]
    return agg.orderBy(*order)


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.opportunity_mart(spark, folder).groupBy("opportunity_tier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("final_opportunity_score").alias("mean_final"),
        F.avg("ongoing_growth_score").alias("mean_ongoing"),
        F.avg("expected_growth_score").alias("mean_expected"),
        F.avg("underserved_score").alias("mean_underserved"),
        F.avg("sba_loans_per_100_establishments").alias("mean_loans_per_100_estabs"),
        F.avg("sba_dollars_per_establishment").alias("mean_dollars_per_estab"),
    )


def opportunity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of county-sector markets by final score summed over quarters.

    The ranking window runs over one row per market (already aggregated), and the dense rank is
    taken over distinct totals only, so equal totals share a rank.
    """
    totals = shared_mart(spark, folder).groupBy(*MARKET).agg(
        # Scores have two decimals: as decimals, their sum doesn't depend on the order of rows.
        F.sum(F.col("final_opportunity_score").cast("decimal(10,2)")).alias("total_final_score")
    )
    distinct_totals = totals.where(F.col("total_final_score").isNotNull()).select("total_final_score").distinct()
    ranks = _ranked_all(distinct_totals, [F.col("total_final_score").desc()], "opportunity_rank", "int")
    return totals.join(ranks, "total_final_score", "left").select(
        *MARKET, F.col("total_final_score").cast("double").alias("total_final_score"), "opportunity_rank")


def ranked_market_table(spark: SparkSession, folder: str) -> DataFrame:
    order = [
        F.col("final_opportunity_score").desc_nulls_last(), F.col("sba_gross_approval_amount").desc_nulls_last(),
        *[F.col(c).asc() for c in MARKET],
    ]
    ranked = _ranked_all(latest_mart(spark, folder), order, "row_no")
    return ranked.select(
        "row_no", "state_abbr", "county_fips", "sector_name", "final_opportunity_score", "opportunity_tier",
        "underserved_score", "lending_penetration_score", "sba_loan_count", "sba_gross_approval_amount",
        "top_lender_name", "lender_concentration_tier",
    )


def growth_vs_penetration_points(spark: SparkSession, folder: str) -> DataFrame:
    return latest_mart(spark, folder).select(
        *MARKET, "expected_growth_score", "lending_penetration_score", "qtrly_estabs", "opportunity_tier"
    )


def lender_detail(spark: SparkSession, folder: str) -> DataFrame:
    return latest_mart(spark, folder).where(F.col("sba_loan_count") > 0).select(
        *MARKET, "top_lender_name", "top_lender_share_by_amount", "lender_hhi_by_amount",
        "lender_concentration_tier", "active_lender_count", "sba_loan_count", "sba_gross_approval_amount",
        "final_opportunity_score",
    ).orderBy(F.col("final_opportunity_score").desc_nulls_last(), F.col("sba_gross_approval_amount").desc_nulls_last(), *MARKET)


# ----------------------------------------------------------------------------- panel reports

def sector_period_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    staged = L.staged_panel(spark, folder).where(F.col("sector_code").isNotNull())
    return staged.groupBy("qcew_industry_code", "period_id").agg(
        F.count_distinct("state_fips", "county_fips").alias("counties"),
        F.coalesce(F.sum("qtrly_estabs"), F.lit(0)).cast("bigint").alias("establishments"),
        F.median("oty_qtrly_estabs_pct_chg").alias("median_source_yoy"),
    )


def _county_by_sector(df: DataFrame, value, prefix: str) -> DataFrame:
    """One column per sector code from a pivot over the known codes, zero-filled."""
    pivot = df.groupBy("state_fips", "county_fips").pivot("qcew_industry_code", list(SECTOR_CODES)).agg(value)
    return pivot.select(
        "state_fips", "county_fips",
        *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(f"{prefix}_{c}") for c in SECTOR_CODES],
    )


def county_sector_latest_estabs(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_period_rows(materialize(L.panel_growth_features(spark, folder)))
    wide = _county_by_sector(latest, F.coalesce(F.sum("qtrly_estabs"), F.lit(0)), "est")
    total = None
    for c in SECTOR_CODES:
        total = F.col(f"est_{c}") if total is None else total + F.col(f"est_{c}")
    return wide.withColumn("total", total.cast("bigint"))


def county_sector_quarter_counts(spark: SparkSession, folder: str) -> DataFrame:
    feats = L.panel_growth_features(spark, folder)
    wide = _county_by_sector(feats, F.count_distinct("period_id"), "q")
    present = [F.when(F.col(f"q_{c}") > 0, F.col(f"q_{c}")) for c in SECTOR_CODES]
    return wide.withColumn("min_quarters", F.least(*present).cast("bigint"))


def sector_quarter_qoq_median(spark: SparkSession, folder: str) -> DataFrame:
    return L.panel_growth_features(spark, folder).groupBy("qcew_industry_code", "quarter").agg(
        F.median("estabs_qoq_pct_chg").alias("median_estabs_qoq")
    )


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    q = F.col("estabs_qoq_pct_chg")
    return L.panel_growth_features(spark, folder).groupBy("qcew_industry_code", "quarter").agg(
        F.median(q).alias("median_estabs_qoq"),
        F.median("employment_qoq_pct_chg").alias("median_employment_qoq"),
        F.median("wages_qoq_pct_chg").alias("median_wages_qoq"),
        F.avg(q).alias("mean_estabs_qoq"),
        F.when(F.count(q) >= 2, F.stddev_samp(q)).alias("std_estabs_qoq"),
        F.percentile(q, F.array(F.lit(0.25), F.lit(0.75), F.lit(0.9))).alias("_p"),
        (F.lit(100.0) * F.count(F.when(q != 0, F.lit(1))) / F.count(F.lit(1))).alias("pct_nonzero"),
    ).select(
        "qcew_industry_code", "quarter", "median_estabs_qoq", "median_employment_qoq", "median_wages_qoq",
        "mean_estabs_qoq", "std_estabs_qoq", F.col("_p")[0].alias("p25_estabs_qoq"),
        F.col("_p")[1].alias("p75_estabs_qoq"), F.col("_p")[2].alias("p90_estabs_qoq"), "pct_nonzero",
    )


def county_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-quarter establishments per county, largest first, with share and running share.

    Ranks come from range-partitioned offsets; the running share is a window over the per-county
    aggregate, one row per county, never over panel rows.
    """
    latest = latest_period_rows(materialize(L.panel_growth_features(spark, folder)))
    counties = latest.groupBy("state_fips", "county_fips").agg(
        F.coalesce(F.sum("qtrly_estabs"), F.lit(0)).cast("bigint").alias("establishments")
    )
    order = [F.col("establishments").desc(), F.col("state_fips").asc(), F.col("county_fips").asc()]
    ranked = _ranked_all(counties, order, "county_rank")
    total = counties.agg(F.sum("establishments")).first()[0] or 0
    running = F.sum("establishments").over(Window.orderBy("county_rank").rowsBetween(Window.unboundedPreceding, 0))
    share = F.col("establishments").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.select(
        "county_rank", "state_fips", "county_fips", "establishments",
        share.alias("share"),
        (running.cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("cumulative_share"),
    )


def size_flags(spark: SparkSession, folder: str) -> DataFrame:
    e = F.col("qtrly_estabs")
    y = F.col("oty_qtrly_estabs_pct_chg")
    return L.staged_panel(spark, folder).select(
        "state_fips", "county_fips", "qcew_industry_code", "period_id",
        F.coalesce(e < 10, F.lit(False)).alias("lt10"),
        F.coalesce(e < 5, F.lit(False)).alias("lt5"),
        F.coalesce(e == 0, F.lit(False)).alias("is_zero"),
        y.isNull().alias("yoy_missing"),
        F.coalesce(F.abs(y) > 100, F.lit(False)).alias("yoy_extreme"),
    )


def growth_sample_rows(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    order = [F.col(c).asc() for c in (*SERIES_KEY, "period_id")] + [F.col("qtrly_estabs").asc_nulls_first()]
    top = _top(L.panel_growth_features(spark, folder), order, k, "row_no")
    return top.select(
        "row_no", "state_fips", "county_fips", "qcew_industry_code", "period_id", "qtrly_estabs",
        "estabs_prev_qtr", "estabs_qoq_pct_chg", "estabs_4q_avg", "growth_signal_flag",
    )


def _coverage_aggs():
    return (
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_fips").alias("states"),
        F.count_distinct("state_fips", "county_fips").alias("counties"),
        F.count_distinct("qcew_industry_code").alias("sectors"),
        F.sum("qtrly_estabs").cast("bigint").alias("establishments"),
        F.sum("avg_monthly_employment").cast("decimal(38,2)").alias("employment"),
        F.sum("total_qtrly_wages").cast("bigint").alias("wages"),
    )


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return L.panel_growth_features(spark, folder).agg(
        *_coverage_aggs(), F.min("period_id").alias("min_period_id"), F.max("period_id").alias("max_period_id")
    )


def panel_coverage_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return L.panel_growth_features(spark, folder).groupBy("period_id").agg(
        F.first("year").alias("year"), F.first("quarter").alias("quarter"), *_coverage_aggs()
    )


def panel_coverage_by_period_sector(spark: SparkSession, folder: str) -> DataFrame:
    return L.panel_growth_features(spark, folder).groupBy("period_id", "qcew_industry_code").agg(*_coverage_aggs())


def sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_period_rows(materialize(L.panel_growth_scores(spark, folder)))
    high = ("high", "very_high")
    return latest.groupBy("qcew_industry_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_fips", "county_fips").alias("counties"),
        F.sum("qtrly_estabs").cast("bigint").alias("establishments"),
        F.sum("avg_monthly_employment").cast("decimal(38,2)").alias("employment"),
        F.sum("total_qtrly_wages").cast("bigint").alias("wages"),
        F.avg("ongoing_growth_score").alias("mean_ongoing"),
        F.avg("expected_growth_score").alias("mean_expected"),
        F.count(F.when(F.col("ongoing_growth_tier").isin(*high), F.lit(1))).alias("high_ongoing"),
        F.count(F.when(F.col("expected_growth_tier").isin(*high), F.lit(1))).alias("high_expected"),
    )


def growth_signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = L.panel_growth_features(spark, folder).groupBy("growth_signal_flag").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))
    return counts.select("growth_signal_flag", "row_count", (F.col("row_count").cast("double") / total.cast("double")).alias("share"))


def unmapped_sector_counts(spark: SparkSession, folder: str) -> DataFrame:
    staged = L.staged_panel(spark, folder)
    code = F.col("qcew_industry_code")
    return staged.where(code.isNull() | ~code.isin(*SECTOR_CODES)).groupBy("qcew_industry_code").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def top_growth_markets_latest(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    latest = latest_period_rows(materialize(L.panel_growth_scores(spark, folder)))
    order = [F.col("expected_growth_score").desc_nulls_last(), F.col("ongoing_growth_score").desc_nulls_last(), *[F.col(c).asc() for c in MARKET]]
    return _top(latest, order, k).select(
        "rank_no", *MARKET, "period_id", "qtrly_estabs", "expected_growth_score", "ongoing_growth_score",
        "expected_growth_tier", "ongoing_growth_tier",
    )


def top_growth_markets_by_quarter(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    order = [F.col("year").asc(), F.col("quarter").asc(), F.col("ongoing_growth_score").desc_nulls_last(), *[F.col(c).asc() for c in MARKET]]
    return _top(L.panel_growth_scores(spark, folder), order, k).select(
        "rank_no", "year", "quarter", *MARKET, "ongoing_growth_score", "expected_growth_score"
    )


def histogram_log_establishments(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_period_rows(materialize(L.panel_growth_features(spark, folder)))
    values = latest.where(F.col("qtrly_estabs") > 0).select(F.log10(F.col("qtrly_estabs").cast("double")).alias("v"))
    return P.histogram(values, "v", 30, spark)


PANEL_METRICS = (
    "qtrly_estabs", "avg_monthly_employment", "total_qtrly_wages", "avg_wkly_wage", "estabs_qoq_pct_chg",
    "oty_qtrly_estabs_pct_chg",
)


def percentile_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.percentile_table(L.panel_growth_features(spark, folder), ("qcew_industry_code",), PANEL_METRICS)


def approx_percentile_table(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    return P.approx_percentile_table(L.panel_growth_features(spark, folder), PANEL_METRICS, accuracy)


def staging_monitors(spark: SparkSession, folder: str) -> DataFrame:
    staged = L.staged_panel(spark, folder)
    key = ("state_fips", "county_fips", "qcew_industry_code", "year", "quarter")
    dup_rows = staged.groupBy(*key).count().where(F.col("count") > 1).agg(F.sum("count").alias("v"))
    raw_nulls = L.raw_panel(spark, folder).agg(F.count(F.when(F.col("qtrly_estabs").isNull(), F.lit(1))).alias("v"))
    sectors = latest_period_rows(staged).agg(F.count_distinct("qcew_industry_code").alias("v"))
    extreme = staged.agg(
        (F.count(F.when(F.abs("oty_qtrly_estabs_pct_chg") > 100, F.lit(1))) / F.count(F.lit(1))).alias("v")
    )
    parts = [
        (dup_rows, "duplicate_key_rows"), (raw_nulls, "raw_null_establishments"),
        (sectors, "latest_period_sector_count"), (extreme, "extreme_yoy_share"),
    ]
    frames = [df.select(F.lit(name).alias("monitor"), F.coalesce(F.col("v").cast("double"), F.lit(0.0) if name != "extreme_yoy_share" else F.lit(None).cast("double")).alias("value")) for df, name in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_market_keys(spark: SparkSession, folder: str) -> DataFrame:
    key = ("state_fips", "county_fips", "qcew_industry_code", "year", "quarter")
    return L.staged_panel(spark, folder).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def raw_code_frequencies(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    cols = ("own_code", "industry_code", "agglvl_code", "size_code", "disclosure_code")
    return P.value_counts(L.raw_panel(spark, folder), cols, top=k)


def missingness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.missingness(L.raw_panel(spark, folder), RAW_PANEL_COLUMNS)


# ----------------------------------------------------------------------------- lending reports

def top_lenders(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    led = L.lending_markets(spark, folder).where(F.col("top_lender_name").isNotNull())
    agg = led.groupBy("top_lender_name").agg(
        F.count(F.lit(1)).alias("markets_led"),
        F.sum("top_lender_loan_count").cast("bigint").alias("loans"),
        F.sum("top_lender_gross_approval_amount").cast("decimal(38,2)").alias("gross_approval_amount"),
        F.count_distinct("state_fips").alias("state_count"),
        F.count_distinct("state_fips", "county_fips").alias("county_count"),
        F.count_distinct("qcew_industry_code").alias("sector_count"),
    )
    return agg.orderBy(F.col("gross_approval_amount").desc(), F.col("top_lender_name").asc()).limit(k)


def _lending_activity(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state_fips", "county_fips").alias("distinct_counties"),
        F.sum("sba_loan_count").cast("bigint").alias("loans"),
        F.sum("sba_gross_approval_amount").cast("decimal(38,2)").alias("gross_approval_amount"),
        F.sum("active_lender_count").cast("bigint").alias("summed_active_lenders"),
        F.avg("lender_hhi_by_amount").alias("mean_hhi_by_amount"),
        F.avg("top_lender_share_by_amount").alias("mean_top_share_by_amount"),
    )


def lending_activity_by_period(spark: SparkSession, folder: str) -> DataFrame:
    agg = _lending_activity(L.lending_markets(spark, folder), ("period_id", "year", "quarter"))
    return agg


def lending_activity_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return _lending_activity(L.lending_markets(spark, folder), ("qcew_industry_code", "sector_name"))


def lending_activity_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return _lending_activity(L.lending_markets(spark, folder), ("lender_concentration_tier",))


def histogram_loan_amounts(spark: SparkSession, folder: str) -> DataFrame:
    lm = L.lending_markets(spark, folder)
    values = lm.where(F.col("sba_gross_approval_amount") > 0).select(
        F.log10(F.col("sba_gross_approval_amount").cast("double")).alias("v")
    )
    return P.histogram(values, "v", 30, spark)


def loan_mapping_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    flags = ("has_state_fips", "has_county_fips", "county_state_fips_match", "has_sector_mapping")
    counts = L.staged_loans(spark, folder).groupBy(*flags).agg(F.count(F.lit(1)).alias("loan_count"))
    total = F.sum("loan_count").over(Window.partitionBy(F.lit(1)))
    return counts.select(*flags, "loan_count", (F.col("loan_count").cast("double") / total.cast("double")).alias("share"))


# ----------------------------------------------------------------------------- exploration

def exploratory_growth(spark: SparkSession, folder: str) -> DataFrame:
    return X.exploratory_growth(L.staged_panel(spark, folder))


def forward_targets(spark: SparkSession, folder: str) -> DataFrame:
    return X.forward_targets(L.staged_panel(spark, folder))


def prototype_scores(spark: SparkSession, folder: str) -> DataFrame:
    return X.prototype_scores(L.staged_panel(spark, folder))


def reconcile_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return X.reconcile_yoy(L.staged_panel(spark, folder))


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return X.threshold_sensitivity(L.staged_panel(spark, folder), spark)


def yoy_extremes(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k highest and k lowest computed establishment YoY changes, NULLs last both ways."""
    eg = X.with_exploratory_growth(L.staged_panel(spark, folder))
    keys = [F.col(c).asc() for c in (*MARKET, "period_id")]
    sides = []
    for side, order in (("high", F.col("estabs_yoy").desc_nulls_last()), ("low", F.col("estabs_yoy").asc_nulls_last())):
        sides.append(_top(eg, [order, *keys], k, "pos").withColumn("side", F.lit(side)))
    return sides[0].unionByName(sides[1]).select(
        "side", "pos", *MARKET, "period_id", "qtrly_estabs", "estabs_lag4", "estabs_yoy"
    )


TOP_PROTOTYPE_COLUMNS = ("rank_no", *MARKET, "period_id", "proto_yoy", "score_confidence")


def top_prototype_markets(spark: SparkSession, folder: str, k: int = 50, export_path: str | None = None) -> DataFrame:
    """The k latest-quarter markets with the highest prototype YoY score, also exported as a header
    CSV in fixed column order to ``export_path`` (default: a new folder for exports)."""
    ps = latest_period_rows(materialize(X.prototype_scores(L.staged_panel(spark, folder))))
    order = [F.col("proto_yoy").desc_nulls_last(), *[F.col(c).asc() for c in MARKET]]
    top = _top(ps, order, k).select(*TOP_PROTOTYPE_COLUMNS)
    write_extract(top.coalesce(1), export_path or new_export_path(spark, "top-prototype-markets"), TOP_PROTOTYPE_COLUMNS)
    return top


def mart_period_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Each market-quarter's final score and tier against the market's previous scored quarter.

    The previous quarter is the previous row of the market's series (quarters without a panel row
    are skipped); the first quarter of a market has NULL previous values.
    """
    df = shared_mart(spark, folder)
    w = Window.partitionBy(*MARKET).orderBy("period_id", F.col("final_opportunity_score").asc_nulls_first())
    prev_score = F.lag("final_opportunity_score").over(w)
    prev_tier = F.lag("opportunity_tier").over(w)
    out = df.select(
        *MARKET, "period_id", "final_opportunity_score", "opportunity_tier",
        F.lag("period_id").over(w).alias("previous_period_id"),
        prev_score.alias("previous_final_score"),
        prev_tier.alias("previous_tier"),
    )
    change = F.round(F.col("final_opportunity_score").cast("decimal(10,2)") - F.col("previous_final_score").cast("decimal(10,2)"), 2)
    return out.select(
        *MARKET, "period_id", "previous_period_id", "final_opportunity_score", "previous_final_score",
        change.cast("double").alias("score_change"), "opportunity_tier", "previous_tier",
        F.coalesce(F.col("opportunity_tier") != F.col("previous_tier"), F.lit(False)).alias("tier_changed"),
    )


PROTOTYPE_PAIRS = tuple((x, y) for x in ("proto_yoy", "proto_qoq_yoy", "proto_expected") for y in ("proto_yoy", "proto_qoq_yoy", "proto_expected"))


def prototype_spearman(spark: SparkSession, folder: str) -> DataFrame:
    ps = X.prototype_scores(L.staged_panel(spark, folder))
    return P.spearman_pairs(ps, (), PROTOTYPE_PAIRS)


def feature_target_spearman(spark: SparkSession, folder: str) -> DataFrame:
    rows = X.stored_modelling_rows(L.staged_panel(spark, folder))
    pairs = tuple((f, t) for f in X.MODEL_FEATURES for t in ("next1_pct", "next4_pct"))
    return P.spearman_pairs(rows, (), pairs, "feature", "target")


def decile_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Future growth by decile of the prototype YoY score (exact quantile edges, right-closed)."""
    rows = X.stored_modelling_rows(L.staged_panel(spark, folder)).where(F.col("proto_yoy").isNotNull())
    edges = P.quantile_edges(rows, "proto_yoy", 10)
    inner = sorted(set(edges[1:-1])) if edges else []
    x = F.col("proto_yoy")
    decile = F.lit(1)
    for e in inner:
        decile = decile + F.when(x > F.lit(e), F.lit(1)).otherwise(F.lit(0))
    rows = rows.withColumn("decile", decile.cast("int"))
    medians = P.exact_percentiles(rows, ("decile",), "next1_pct", (0.5,)).select("decile", F.col("q")[0].alias("median_next_growth"))
    return rows.groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("proto_yoy").alias("mean_score"),
        F.avg("next1_pct").alias("mean_next_growth"),
        F.avg(F.when(F.col("next1_pct") > 0, 1.0).otherwise(0.0)).alias("positive_rate"),
    ).join(medians, "decile").select("decile", "rows", "mean_score", "median_next_growth", "mean_next_growth", "positive_rate")


def backtest_time_split(spark: SparkSession, folder: str) -> DataFrame:
    from marketscope.operators.backtest import split_summary, time_cut

    rows = X.stored_modelling_rows(L.staged_panel(spark, folder))
    return split_summary(rows, spark, time_cut(rows))


def regression_backtest(spark: SparkSession, folder: str) -> DataFrame:
    from marketscope.operators.backtest import regression_backtest as fit

    return fit(X.stored_modelling_rows(L.staged_panel(spark, folder)), spark)


def classification_backtest(spark: SparkSession, folder: str) -> DataFrame:
    from marketscope.operators.backtest import classification_backtest as fit

    return fit(X.stored_modelling_rows(L.staged_panel(spark, folder)), spark)


def lender_market_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each named lender's share of a county's loans and dollars per quarter, with the change
    against the lender's previous quarter in that county (concentration drift).

    Loans are reduced per county x quarter x lender and per county x quarter before the two are
    joined, so no loan row is shuffled twice; shares are exact half-up quotients to 4 places.
    """
    from marketscope.functions.numeric import round_ratio, unscaled
    from marketscope.operators.lending import eligible_loans

    loans = eligible_loans(L.staged_loans(spark, folder))
    county = ("state_fips", "county_fips", "year", "quarter")
    pairs = loans.groupBy(*county, "lender_name").agg(
        F.count(F.lit(1)).alias("lender_loans"), F.sum("gross").cast("decimal(38,2)").alias("lender_gross")
    )
    totals = pairs.groupBy(*county).agg(
        F.sum("lender_loans").cast("bigint").alias("county_loans"),
        F.sum("lender_gross").cast("decimal(38,2)").alias("county_gross"),
    )
    named = pairs.where(F.col("lender_name").isNotNull()).join(totals, list(county), "inner")
    shares = named.select(
        *county, (F.col("year") * 4 + F.col("quarter")).alias("period_id"), "lender_name", "lender_loans",
        "lender_gross", "county_loans", "county_gross",
        round_ratio(F.col("lender_loans"), F.col("county_loans"), 4).alias("share_by_count"),
        round_ratio(unscaled(F.col("lender_gross"), 2), unscaled(F.col("county_gross"), 2), 4).alias("share_by_amount"),
    )
    w = Window.partitionBy("state_fips", "county_fips", "lender_name").orderBy("period_id")
    return shares.select(
        "state_fips", "county_fips", "lender_name", "period_id", "lender_loans", "lender_gross", "county_loans",
        "county_gross", "share_by_count", "share_by_amount",
        F.lag("period_id").over(w).alias("previous_period_id"),
        F.round(F.col("share_by_amount") - F.lag("share_by_amount").over(w), 4).alias("share_by_amount_change"),
    )
