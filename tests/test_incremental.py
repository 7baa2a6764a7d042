"""The incremental mart refresh, partition by partition publishing, retention and the run log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketscope.operators.panel import earliest_landing
from marketscope.plans import incremental, layers
from marketscope.session import store
from marketscope.sources import sinks, tables


def _rows(df):
    return sorted(str(tuple(r)) for r in df.select(*[c for c in sorted(df.columns) if c != "scored_at"]).collect())


def test_mart_follows_revised_slices(spark, oracle_dir, tmp_path):
    root = str(tmp_path)
    slices = store(tables.panel_slices(spark, oracle_dir), "slices")
    lending = store(layers.lending_markets(spark, oracle_dir), "lending")
    first = {r.period_id: r for r in incremental.refresh_mart(spark, earliest_landing(slices), lending, root, "1").collect()}
    assert all(r.rewritten and r.rows_before == 0 for r in first.values())
    before = _rows(incremental.stored_mart(spark, root))
    files = sinks.partition_paths(spark, root, incremental.MART)

    second = {r.period_id: r for r in incremental.refresh_mart(spark, slices, lending, root, "2").collect()}
    full = layers.opportunity_mart(spark, oracle_dir)
    after = _rows(incremental.stored_mart(spark, root))
    assert after == _rows(full) != before
    now = sinks.partition_paths(spark, root, incremental.MART)
    for period, r in second.items():
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
        assert r.rewritten == (now[str(period)] != files.get(str(period))) == (r.rows_added + r.rows_removed > 0)

    again = incremental.refresh_mart(spark, slices, lending, root, "3").collect()
    assert not any(r.rewritten for r in again) and sinks.partition_paths(spark, root, incremental.MART) == now


def test_one_revised_quarter_leaves_earlier_ones_alone(spark, small_dir, tmp_path):
    root = str(tmp_path)
    slices = store(tables.panel_slices(spark, small_dir), "slices")
    lending = store(layers.lending_markets(spark, small_dir), "lending")
    incremental.refresh_mart(spark, slices, lending, root, "1")
    late = slices.where("year = '2025' and qtr = '1' and industry_code = '72'")
    later = late.withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp_ntz")).withColumn("qtrly_estabs", F.lit("77"))
    changes = incremental.refresh_mart(spark, slices.unionByName(later), lending, root, "2").where("rewritten").collect()
    assert changes and min(r.period_id for r in changes) == 2025 * 4 + 1


def test_partitions_switch_together_and_old_versions_go(spark, tmp_path):
    root = str(tmp_path)

    def publish(version, rows, replaced):
        sinks.publish_partitions(spark.createDataFrame(rows, "amount long, q int"), root, "t", version, "q", replaced)

    def found():
        return sorted((r.amount, r.q) for r in sinks.read_partitions(spark, root, "t").collect())

    publish("1", [(1, 1), (2, 2), (3, None)], [])
    publish("2", [(20, 2)], [2, None])
    assert found() == [(1, 1), (20, 2)]
    for k in range(3, 8):
        publish(str(k), [(k, 3)], [3])
        assert sinks.retire(spark, root, "t") == []
    assert found() == [(1, 1), (7, 3), (20, 2)]
    # The first two versions still hold partitions of the current one.
    assert sorted(os.listdir(tmp_path / "t")) == sorted(["_commits", "_drafts", *(f"v={k}" for k in range(1, 8))])
    assert [len(os.listdir(tmp_path / "t" / f"v={k}")) for k in range(1, 8)] == [1, 1, 0, 0, 1, 1, 1]


def test_failed_runs_are_logged(spark, tmp_path):
    root = str(tmp_path)
    with sinks.logged_run(spark, root, "job", "a") as run:
        run["rows"] = 5
    for _ in range(2):
        with pytest.raises(ValueError), sinks.logged_run(spark, root, "job", "b"):
            raise ValueError("no such column")
    log = sorted((r.run, r.status, r.row_count, r.message) for r in sinks.read_history(spark, root, sinks.RUN_LOG).collect())
    assert log == [("a", "done", 5, None)] + 2 * [("b", "failed", None, "ValueError: no such column")]
