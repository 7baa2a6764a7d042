"""Decile lift, time split and backtests against brute-force NumPy recomputations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from marketscope.plans import layers, reports


def _auc(scores, labels):
    """Every positive against every negative."""
    positive, negative = [s for s, y in zip(scores, labels) if y], [s for s, y in zip(scores, labels) if not y]
    return sum((a > b) + 0.5 * (a == b) for a in positive for b in negative) / (len(positive) * len(negative))


def test_approx_percentiles_within_rank_error(spark, oracle_dir):
    feats = layers.panel_growth_features(spark, oracle_dir).select(*reports.PANEL_METRICS).collect()
    got = {r["metric"]: r for r in reports.approx_percentile_table(spark, oracle_dir).collect()}
    for metric in reports.PANEL_METRICS:
        values = sorted(float(r[metric]) for r in feats if r[metric] is not None)
        n = len(values)
        assert got[metric]["n"] == n
        for name, p in zip(("p01", "p05", "p10", "p25", "p50", "p75", "p90", "p95", "p99"), (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)):
            v = got[metric][name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(r - p * n) for r in range(lo, hi + 1)) <= 0.01 * n + 1
