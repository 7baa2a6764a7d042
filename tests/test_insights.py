"""Score drivers, freshness log and the panel stream."""

from __future__ import annotations

import os
from datetime import datetime

from marketscope.plans import layers, quality
from marketscope.sources import tables
from marketscope.sources.sinks import read_history
from marketscope.streaming import panel_slices


def test_freshness_log_marks_late_sources_and_keeps_runs_once(spark, small_dir, tmp_path):
    def log(run, **options):
        return {r.source_name: r for r in quality.source_freshness_log(spark, small_dir, run, history_root=str(tmp_path), **options).collect()}

    first = log("a")
    assert log("a").keys() == first.keys() and "loans" in first and first["panel 72"].latest_source_period == "2025 Q3"
    # The quarter after 2025 Q3 ends on 2025-12-31.
    on_time, late = (log(run, checked_at=datetime(2026, 1, day), max_lag_days=9)["panel 72"].freshness_status for run, day in (("b", 9), ("c", 10)))
    assert on_time != "late" and late == "late"
    kept = read_history(spark, str(tmp_path), "source_freshness")
    assert sorted(r[0] for r in kept.select("run_id").collect()) == sorted(list("abc") * len(first))


def test_panel_stream_takes_landings_in_any_order(spark, small_dir, tmp_path):
    slices = tables.panel_slices(spark, small_dir)
    source, root = tmp_path / "landing", str(tmp_path / "panel")

    def found():
        return sorted(map(str, panel_slices.read_panel(spark, root).collect()))

    for k, part in enumerate(slices.randomSplit([0.5, 0.3, 0.2], seed=3)):
        part.coalesce(1).write.parquet(str(source / f"{k}"))
        if k != 1:
            panel_slices.run_stream(spark, str(source), root, str(tmp_path / "checkpoint"))
    expected = sorted(map(str, layers.raw_panel(spark, small_dir).collect()))
    assert found() == expected
    panel_slices.merge_landings(spark, slices, 1, root)
    assert found() == expected
    # A later landing without a row in scope empties its slice.
    name = slices.select("source_file_name").first()[0]
    gone = slices.where(f"source_file_name = '{name}'").selectExpr("* except (loaded_at, own_code)", "timestamp_ntz'2030-01-01' as loaded_at", "'1' as own_code")
    panel_slices.merge_landings(spark, gone, 99, root)
    assert found() == [r for r in expected if name not in r] and os.path.isdir(root)


def test_panel_stream_reads_a_table_of_many_files(spark, small_dir, tmp_path):
    tables.panel_slices(spark, small_dir).repartition(3).write.parquet(tables.table_path(str(tmp_path), tables.PANEL_SLICES))
    streamed = panel_slices.panel_slices_stream(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, layers.raw_panel(spark, small_dir).collect()))
