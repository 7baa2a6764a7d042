"""Growth features over county x sector series and peer-relative growth scores.

A series is one county and sector ordered by quarter; a peer group is every county of one
quarter and sector. Series windows shuffle the panel once on the series key; peer windows
shuffle it once on the peer key and share that partitioning between all percentile and rank
windows. A peer group is bounded by the number of counties, so exact percentiles are safe.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.config import DEFAULT_RUN_TIME, GROWTH_TIER_DEFAULT, GROWTH_TIERS, GrowthWeights
from marketscope.functions.bands import band
from marketscope.functions.numeric import (
    pct_change,
    pct_change_rounded,
    percent_points,
    round9,
    round_ratio,
    trailing_stats,
    unscaled,
    weighted_percent,
)
from marketscope.sources.dimensions import SECTOR_CODES

SERIES_KEY = ("state_fips", "county_fips", "qcew_industry_code")
PEER_KEY = ("period_id", "qcew_industry_code")

# Deterministic order inside a series: quarter first, then the measures, so repeated rows of
# one quarter always line up the same way.
_SERIES_ORDER = (
    "period_id", "qtrly_estabs", "avg_monthly_employment", "total_qtrly_wages", "avg_wkly_wage",
    "oty_qtrly_estabs_pct_chg", "oty_total_qtrly_wages_pct_chg",
)

GROWTH_FEATURE_COLUMNS = (
    "state_fips", "state_abbr", "state_name", "county_fips", "qcew_industry_code", "sector_code",
    "sector_name", "year", "quarter", "period_id", "qtrly_estabs", "avg_monthly_employment",
    "total_qtrly_wages", "avg_wkly_wage", "oty_qtrly_estabs_pct_chg", "oty_total_qtrly_wages_pct_chg",
    "estabs_prev_qtr", "estabs_qoq_pct_chg", "estabs_4q_avg", "employment_prev_qtr",
    "employment_qoq_pct_chg", "employment_4q_avg", "wages_prev_qtr", "wages_qoq_pct_chg",
    "wages_4q_avg", "growth_signal_flag",
)

# Raw feature column of each scored component.
COMPONENT_FEATURES = (
    ("estabs_yoy", "estabs_yoy_growth_raw"),
    ("estabs_qoq", "estabs_qoq_growth_raw"),
    ("employment_qoq", "employment_qoq_growth_raw"),
    ("wages_yoy", "wages_yoy_growth_raw"),
    ("establishment_scale", "establishment_scale_raw"),
    ("estabs_4q_trend", "estabs_4q_trend_raw"),
    ("estabs_acceleration", "estabs_growth_acceleration_raw"),
    ("employment_4q_trend", "employment_4q_trend_raw"),
    ("estabs_stability", "estabs_stability_raw"),
)

GROWTH_SCORE_COLUMNS = (
    "scoring_version", "scored_at", "state_fips", "state_abbr", "state_name", "county_fips",
    "qcew_industry_code", "sector_code", "sector_name", "year", "quarter", "period_id",
    "qtrly_estabs", "avg_monthly_employment", "total_qtrly_wages", "avg_wkly_wage",
    "oty_qtrly_estabs_pct_chg", "oty_total_qtrly_wages_pct_chg", "estabs_qoq_pct_chg",
    "estabs_4q_avg", "employment_qoq_pct_chg", "employment_4q_avg", "wages_qoq_pct_chg",
    "wages_4q_avg", "growth_signal_flag", "estabs_yoy_growth_raw", "estabs_qoq_growth_raw",
    "employment_qoq_growth_raw", "wages_yoy_growth_raw", "establishment_scale_raw",
    "estabs_4q_trend_raw", "estabs_growth_acceleration_raw", "employment_4q_trend_raw",
    "estabs_qoq_volatility_4q",
) + tuple(f"{name}_component_score" for name, _ in COMPONENT_FEATURES) + (
    "ongoing_growth_score", "expected_growth_score", "ongoing_growth_tier", "expected_growth_tier",
)


def series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in _SERIES_ORDER])


def peer_window():
    return Window.partitionBy(*PEER_KEY)


def _trailing_avg(col: str, scale_in: int, w) -> F.Column:
    """Exact half-up mean of the non-NULL values in this and the 3 earlier rows, 2 places."""
    frame = w.rowsBetween(-3, 0)
    total = F.sum(unscaled(F.col(col), scale_in) if scale_in else F.col(col).cast("decimal(38,0)")).over(frame)
    count = F.count(col).over(frame) * F.lit(10**scale_in)
    return round_ratio(total, count, 2)


def growth_features(staged: DataFrame) -> DataFrame:
    """Previous row, rounded QoQ change and trailing 4-row mean of establishments, employment and
    wages per series, plus a four-way growth signal.

    Rows outside the 19-sector dimension are dropped first. "Previous" is the previous row, even
    across missing quarters.
    """
    w = series_window()
    df = staged.where(F.col("qcew_industry_code").isin(*SECTOR_CODES))
    measures = (
        ("estabs", "qtrly_estabs", 0),
        ("employment", "avg_monthly_employment", 2),
        ("wages", "total_qtrly_wages", 0),
    )
    derived = {}
    for name, col, scale in measures:
        prev = F.lag(col).over(w)
        derived[f"{name}_prev_qtr"] = prev.cast("double")
        derived[f"{name}_qoq_pct_chg"] = pct_change_rounded(F.col(col), prev, scale)
        derived[f"{name}_4q_avg"] = _trailing_avg(col, scale, w)
    df = df.withColumns(derived)
    yoy = F.coalesce(F.col("oty_qtrly_estabs_pct_chg"), F.lit(0.0))
    emp = F.coalesce(F.col("employment_qoq_pct_chg"), F.lit(0.0))
    qoq = F.col("estabs_qoq_pct_chg")
    signal = (
        F.when(F.col("estabs_prev_qtr").isNull(), F.lit("insufficient_history"))
        .when((qoq > 0) & (yoy > 0) & (emp >= 0), F.lit("positive_growth"))
        .when((qoq < 0) & (yoy < 0), F.lit("negative_growth"))
        .otherwise(F.lit("mixed_growth"))
    )
    return df.withColumn("growth_signal_flag", signal).select(*GROWTH_FEATURE_COLUMNS)


def _peer_levels(names_raw, lo_q: float, hi_q: float):
    """Column levels for the peer components: quantiles, clipped values, ranks.

    Each feature: impute with the peer median (else 0), clip to the peer quantiles (computed over
    non-NULL values, before imputing), round to 9 places, and rank ascending (``rank - 1``, ties
    take the lowest rank). All windows share the peer partitioning.
    """
    # Built as SQL text: one call per expression instead of one per operator.
    peer = "PARTITION BY " + ", ".join(PEER_KEY)
    quant, clipped, ranks = {}, {}, {}
    for name, raw in names_raw:
        q = f"_{name}_q"
        quant[q] = F.expr(f"percentile(`{raw}`, array({lo_q!r}D, 0.5D, {hi_q!r}D)) OVER ({peer})")
        value = f"coalesce(CAST(`{raw}` AS DOUBLE), {q}[1], 0.0D)"
        value = f"CASE WHEN {q}[0] IS NOT NULL THEN greatest({value}, {q}[0]) ELSE {value} END"
        value = f"CASE WHEN {q}[2] IS NOT NULL THEN least({value}, {q}[2]) ELSE {value} END"
        clipped[f"_{name}_v"] = F.expr(f"round(({value}) * 1e9D, 0) / 1e9D")
        ranks[f"_{name}_r"] = F.expr(f"rank() OVER ({peer} ORDER BY _{name}_v) - 1")
    return quant, clipped, ranks


def growth_scores(
    features: DataFrame,
    weights: GrowthWeights = GrowthWeights(),
    scored_at: datetime = DEFAULT_RUN_TIME,
    keep_features: bool = False,
) -> DataFrame:
    """Ongoing and expected growth scores (0-100) from nine peer-ranked components, with tiers.

    Components are ``100 * (rank - 1) / (n - 1)`` within the peer group; a lone row scores 0.
    Each score is the exact half-up rounding of its weighted blend. ``keep_features`` also
    carries every growth-feature column through, for the mart.
    """
    w = series_window()
    df = features.where(F.col("sector_code").isNotNull())
    qoq_prev = F.lag("estabs_qoq_pct_chg").over(w)
    df = df.withColumns({f"_qoq_l{k}": F.lag("estabs_qoq_pct_chg", k).over(w) for k in (1, 2, 3)})
    _, _, volatility = trailing_stats([F.col("estabs_qoq_pct_chg")] + [F.col(f"_qoq_l{k}") for k in (1, 2, 3)])
    df = df.withColumns({
        "estabs_qoq_volatility_4q": volatility,
        "estabs_yoy_growth_raw": F.col("oty_qtrly_estabs_pct_chg"),
        "estabs_qoq_growth_raw": F.col("estabs_qoq_pct_chg"),
        "employment_qoq_growth_raw": F.col("employment_qoq_pct_chg"),
        "wages_yoy_growth_raw": F.col("oty_total_qtrly_wages_pct_chg"),
        "establishment_scale_raw": F.col("qtrly_estabs").cast("double"),
        "estabs_4q_trend_raw": pct_change(F.col("estabs_4q_avg"), F.lag("estabs_4q_avg").over(w)),
        "estabs_growth_acceleration_raw": F.col("estabs_qoq_pct_chg") - qoq_prev,
        "employment_4q_trend_raw": pct_change(F.col("employment_4q_avg"), F.lag("employment_4q_avg").over(w)),
    })
    df = df.withColumn("estabs_stability_raw", -F.col("estabs_qoq_volatility_4q"))
    quant, clipped, ranks = _peer_levels(COMPONENT_FEATURES, weights.lower_quantile, weights.upper_quantile)
    df = df.withColumns(quant).withColumns(clipped).withColumns(ranks)
    df = df.withColumn("_n1", F.count(F.lit(1)).over(peer_window()) - 1)
    n1 = F.col("_n1")
    scores = {
        f"{name}_component_score": F.expr(
            f"CASE WHEN _n1 = 0 THEN 0.0D ELSE 100.0D * CAST(_{name}_r AS DOUBLE) / CAST(_n1 AS DOUBLE) END"
        )
        for name, _ in COMPONENT_FEATURES
    }
    scores["ongoing_growth_score"] = weighted_percent([(F.col(f"_{n}_r"), percent_points(wt)) for n, wt in weights.ongoing], n1)
    scores["expected_growth_score"] = weighted_percent([(F.col(f"_{n}_r"), percent_points(wt)) for n, wt in weights.expected], n1)
    df = df.withColumns(scores)
    df = df.withColumns({
        "ongoing_growth_tier": band(F.col("ongoing_growth_score"), GROWTH_TIERS, GROWTH_TIER_DEFAULT),
        "expected_growth_tier": band(F.col("expected_growth_score"), GROWTH_TIERS, GROWTH_TIER_DEFAULT),
        "scoring_version": F.lit(weights.version),
        "scored_at": F.lit(scored_at).cast("timestamp_ntz"),
    })
    if keep_features:
        extra = [c for c in GROWTH_FEATURE_COLUMNS if c not in GROWTH_SCORE_COLUMNS]
        return df.select(*GROWTH_SCORE_COLUMNS, *extra)
    return df.select(*GROWTH_SCORE_COLUMNS)
