"""Freshness, missing values and the check history, on worked cases."""

from __future__ import annotations

import pytest
from marketscope.operators.profiling import missingness
from marketscope.plans import quality, reports
from marketscope.sources.sinks import read_history


def test_missing_and_zero_counts(spark):
    df = spark.createDataFrame(
        [(0, "0", "x"), (None, "1", "0"), (3, None, "y"), (0, "0.0", None)], "amount int, digits string, words string")
    got = {r["column_name"]: tuple(r)[1:] for r in missingness(df, ("amount", "digits", "words", "absent")).collect()}
    assert got == {
        "amount": (True, 1, 0.25, 2),
        "digits": (True, 1, 0.25, 2),
        "words": (True, 1, 0.25, 0),
        "absent": (False, None, None, None),
    }


def test_history_holds_each_run_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "history")
    for _ in range(2):
        rows = quality.append_check_history(spark, small_dir, "007", root).collect()
        assert len(rows) == 32 and {r["run_id"] for r in rows} == {"007"}
    assert sorted(map(str, read_history(spark, root, "check_history").collect())) == sorted(map(str, rows))


def test_monitoring_summary_builds_the_mart_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(reports, "shared_mart", None)
    found = reports.monitoring_kpis(spark, small_dir).first()
    assert found.checks == 32 and found.mart_rows > 0
