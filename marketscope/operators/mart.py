"""The county x industry x quarter opportunity mart.

Every growth-score row is kept and the lending market of the same key is attached (loan-only
markets are dropped). Penetration ratios are ranked within the same peer groups as the growth
components; the underserved and final scores are exact decimal blends of rounded scores.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.config import (
    DEFAULT_RUN_TIME,
    NO_ACTIVITY_TIER,
    OPPORTUNITY_DEFAULT,
    OPPORTUNITY_TIERS,
    OpportunityWeights,
)
from marketscope.functions.numeric import decimal_blend, percent_points, round_ratio, safe_ratio
from marketscope.operators.growth import GROWTH_FEATURE_COLUMNS, PEER_KEY
from marketscope.operators.lending import MARKET_KEY

_GROWTH_CARRIED = tuple(c for c in GROWTH_FEATURE_COLUMNS) + (
    "ongoing_growth_score", "expected_growth_score", "ongoing_growth_tier", "expected_growth_tier",
)
_LENDING_CARRIED = (
    "sba_loan_count", "sba_gross_approval_amount", "sba_initial_approval_amount",
    "sba_current_approval_amount", "sba_jobs_supported", "active_lender_count",
    "loans_missing_lender_name", "avg_gross_loan_amount", "top_lender_name", "top_lender_loan_count",
    "top_lender_gross_approval_amount", "top_lender_share_by_count", "top_lender_share_by_amount",
    "lender_hhi_by_amount", "lender_hhi_by_count", "lender_concentration_tier",
    "first_approval_date", "latest_approval_date",
)
_ZERO_FILLED = (
    "sba_loan_count", "sba_gross_approval_amount", "sba_initial_approval_amount",
    "sba_current_approval_amount", "sba_jobs_supported", "active_lender_count",
    "loans_missing_lender_name",
)

MART_COLUMNS = ("scoring_version", "scored_at") + _GROWTH_CARRIED + _LENDING_CARRIED + (
    "sba_loans_per_100_establishments", "sba_dollars_per_establishment",
    "lending_penetration_score", "low_lending_penetration_score", "underserved_score",
    "lender_fragmentation_score", "lending_momentum_score", "final_opportunity_score",
    "opportunity_tier", "recommendation",
)

SCORE_COLUMNS = (
    "ongoing_growth_score", "expected_growth_score", "lending_penetration_score",
    "low_lending_penetration_score", "underserved_score", "lender_fragmentation_score",
    "lending_momentum_score", "final_opportunity_score",
)


def attach_lending(growth: DataFrame, lending: DataFrame) -> DataFrame:
    """Keep every growth row; markets without loans get zero counts and NULL lender detail."""
    right = lending.select(*MARKET_KEY, *_LENDING_CARRIED)
    joined = growth.join(right, list(MARKET_KEY), "left")
    types = dict(lending.dtypes)
    filled = {col: F.coalesce(F.col(col), F.lit(0).cast(types[col])) for col in _ZERO_FILLED}
    filled["lender_concentration_tier"] = F.coalesce(F.col("lender_concentration_tier"), F.lit(NO_ACTIVITY_TIER))
    return joined.withColumns(filled)


def opportunity_tier_entry(score: F.Column, idx: int) -> F.Column:
    """The tier a final score falls in (``idx`` 1) or its recommendation (2)."""
    expr = None
    for entry in OPPORTUNITY_TIERS:
        cond = score >= F.lit(entry[0])
        expr = F.when(cond, F.lit(entry[idx])) if expr is None else expr.when(cond, F.lit(entry[idx]))
    return expr.otherwise(F.lit(OPPORTUNITY_DEFAULT[idx - 1]))


def opportunity_mart(
    scores: DataFrame,
    lending: DataFrame,
    weights: OpportunityWeights = OpportunityWeights(),
    scored_at: datetime = DEFAULT_RUN_TIME,
    carried=(),
) -> DataFrame:
    """The 60-column opportunity table: growth, lending, penetration and final scores, tiers.

    ``carried`` names further columns of ``scores`` to add at the end.
    """
    growth = scores.select(*_GROWTH_CARRIED, *carried)
    df = attach_lending(growth, lending)
    df = df.withColumns({
        "sba_loans_per_100_establishments": safe_ratio(F.col("sba_loan_count") * F.lit(100), F.col("qtrly_estabs")),
        "sba_dollars_per_establishment": safe_ratio(F.col("sba_gross_approval_amount"), F.col("qtrly_estabs")),
    })
    peer = Window.partitionBy(*PEER_KEY)
    zero = F.lit(0.0)
    df = df.withColumns({
        "_lr": F.rank().over(peer.orderBy(F.coalesce(F.col("sba_loans_per_100_establishments"), zero))) - 1,
        "_dr": F.rank().over(peer.orderBy(F.coalesce(F.col("sba_dollars_per_establishment"), zero))) - 1,
        "_n1": F.count(F.lit(1)).over(peer) - 1,
    })
    wl, wd = percent_points(weights.loan_rank), percent_points(weights.dollar_rank)
    blend = F.col("_lr").cast("decimal(38,0)") * F.lit(wl) + F.col("_dr").cast("decimal(38,0)") * F.lit(wd)
    n1 = F.col("_n1")
    hhi = F.col("lender_hhi_by_amount").cast("decimal(10,4)")
    one, nil = F.lit(1).cast("decimal(10,4)"), F.lit(0).cast("decimal(10,4)")
    fragmentation = F.when((F.col("sba_loan_count") == 0) | hhi.isNull(), F.lit(50.0)).otherwise(
        F.round(F.lit(100).cast("decimal(10,4)") * (one - F.least(F.greatest(hhi, nil), one)), 2).cast("double")
    )
    df = df.withColumns({
        "lending_penetration_score": F.when(n1 == 0, F.lit(0.0)).otherwise(round_ratio(blend, n1, 2)),
        "low_lending_penetration_score": F.when(n1 == 0, F.lit(100.0)).otherwise(
            round_ratio(n1.cast("decimal(38,0)") * F.lit(100) - blend, n1, 2)
        ),
        "lender_fragmentation_score": fragmentation,
        "lending_momentum_score": F.lit(float(weights.momentum)),
    })
    df = df.withColumn(
        "underserved_score", decimal_blend([(F.col(c), w) for c, w in weights.underserved], weights.neutral)
    )
    df = df.withColumn(
        "final_opportunity_score", decimal_blend([(F.col(c), w) for c, w in weights.final], weights.neutral)
    )
    final = F.col("final_opportunity_score")
    df = df.withColumns({
        "opportunity_tier": opportunity_tier_entry(final, 1),
        "recommendation": opportunity_tier_entry(final, 2),
        "scoring_version": F.lit(weights.version),
        "scored_at": F.lit(scored_at).cast("timestamp_ntz"),
    })
    return df.select(*MART_COLUMNS, *carried)
