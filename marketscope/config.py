"""Versioned scoring configuration.

Every weight, cut and threshold that shapes a published number lives here. A change to any of
them is a new scoring version: the label travels with every output row so that two runs with
different rules can never be mixed up in a report.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Growth-score model label and weights of the peer-ranked components.
GROWTH_VERSION = "qcew_growth_v1"
# Lending-market model label.
LENDING_VERSION = "sba_lending_v1"
# Opportunity-score label.
OPPORTUNITY_VERSION = "opportunity_score_v1"

# Sectors kept when a loan extract is prepared (two-digit panel codes).
DEFAULT_LOAN_SECTORS = ("23", "52", "54", "56", "62", "72")

# Default stamp for runs that are not given one: a fixed instant keeps reruns identical.
DEFAULT_RUN_TIME = datetime(2025, 10, 1, 0, 0, 0)


@dataclass(frozen=True)
class GrowthWeights:
    """Weights of the nine peer-ranked growth components (each set sums to 1)."""

    ongoing: tuple = (
        ("estabs_yoy", 0.35),
        ("estabs_qoq", 0.15),
        ("employment_qoq", 0.15),
        ("wages_yoy", 0.15),
        ("establishment_scale", 0.20),
    )
    expected: tuple = (
        ("estabs_4q_trend", 0.35),
        ("estabs_acceleration", 0.20),
        ("employment_4q_trend", 0.20),
        ("estabs_stability", 0.15),
        ("wages_yoy", 0.10),
    )
    lower_quantile: float = 0.05
    upper_quantile: float = 0.95
    version: str = GROWTH_VERSION


@dataclass(frozen=True)
class OpportunityWeights:
    """Blend weights of the opportunity mart.

    ``final`` lists (score column, weight); the default keeps fragmentation and momentum out of the
    final score, as the published scoring does. ``DOCUMENTED_OPPORTUNITY_WEIGHTS`` carries the
    five-way blend described for a later version.
    """

    loan_rank: float = 0.60
    dollar_rank: float = 0.40
    underserved: tuple = (
        ("expected_growth_score", 0.55),
        ("ongoing_growth_score", 0.25),
        ("low_lending_penetration_score", 0.20),
    )
    final: tuple = (
        ("ongoing_growth_score", 0.35),
        ("expected_growth_score", 0.35),
        ("underserved_score", 0.30),
    )
    neutral: float = 50.0
    momentum: float = 50.0
    version: str = OPPORTUNITY_VERSION


DOCUMENTED_OPPORTUNITY_WEIGHTS = OpportunityWeights(
    final=(
        ("ongoing_growth_score", 0.30),
        ("expected_growth_score", 0.30),
        ("underserved_score", 0.25),
        ("lender_fragmentation_score", 0.10),
        ("lending_momentum_score", 0.05),
    ),
    version="opportunity_score_documented",
)

# Growth tiers: first threshold the score reaches gives the label.
GROWTH_TIERS = ((80, "very_high"), (60, "high"), (40, "moderate"), (20, "low"))
GROWTH_TIER_DEFAULT = "very_low"

# Lender concentration tiers on the unrounded amount HHI (0-1 scale).
CONCENTRATION_TIERS = ((0.25, "high_concentration"), (0.15, "moderate_concentration"))
CONCENTRATION_DEFAULT = "fragmented"
CONCENTRATION_UNKNOWN = "unknown"
NO_ACTIVITY_TIER = "No SBA activity"

# Opportunity tiers with the recommendation sentence attached to each.
OPPORTUNITY_TIERS = (
    (85, "Very High", "Plan a market entry for this quarter"),
    (70, "High", "Assign to a lending team for a detailed market study"),
    (55, "Moderate", "Review again next quarter next to similar markets"),
    (40, "Watchlist", "No action until growth or unmet demand rises"),
)
OPPORTUNITY_DEFAULT = ("Low", "No action")
HIGH_PRIORITY_TIERS = ("Very High", "High")

# Size-based confidence of the prototype scores.
CONFIDENCE_TIERS = ((25, "high"), (10, "medium"), (5, "low"))
CONFIDENCE_DEFAULT = "very_low"

# Coverage a national run is expected to reach in its latest period.
MIN_STATES = 50
MIN_COUNTIES = 2500
MIN_TARGET_SECTORS = 6


@dataclass(frozen=True)
class PipelineConfig:
    """Everything one refresh needs besides its inputs."""

    growth: GrowthWeights = field(default_factory=GrowthWeights)
    opportunity: OpportunityWeights = field(default_factory=OpportunityWeights)
    loan_sectors: tuple = DEFAULT_LOAN_SECTORS
    loan_state: str | None = None
    run_time: datetime = DEFAULT_RUN_TIME
