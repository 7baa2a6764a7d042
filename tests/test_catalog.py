"""Layers published under catalog names."""

from __future__ import annotations

import pytest

from marketscope.plans import catalog, layers, quality
from marketscope.sources.catalog import publish_object
from marketscope.sources.sinks import RUN_LOG, read_history


def test_twelve_objects_by_name(spark, small_dir, tmp_path):
    found = {f"{r.schema_name}.{r.object_name}": (r.object_type, r.row_count) for r in catalog.publish_catalog(spark, small_dir, str(tmp_path)).collect()}
    assert len(found) == 12 and found["ref.us_state"] == ("table", 56) and found["ref.naics_sector"] == ("table", 19)
    expected = {
        catalog.RAW_PANEL: layers.raw_panel, catalog.STAGED_PANEL: layers.staged_panel, catalog.LENDING: layers.lending_markets,
        catalog.MART: layers.opportunity_mart, catalog.STATUS: quality.check_status, catalog.SCORES: layers.panel_growth_scores}
    for name, build in expected.items():
        rows = build(spark, small_dir)
        assert spark.table(name).columns == rows.columns and spark.table(name).exceptAll(rows.withColumns({})).count() == 0
        assert found[name][1] == spark.table(name).count() == rows.count()
    assert [r.status for r in read_history(spark, str(tmp_path), RUN_LOG).collect()] == ["done"]


@pytest.mark.parametrize("kind", ["table", "view"])
def test_readers_get_whole_versions(spark, tmp_path, kind):
    root, name = str(tmp_path), f"shelf.{kind}_of_numbers"
    publish_object(spark.range(10), root, name, "1", kind)
    held = spark.table(name)
    for k in range(2, 5):
        publish_object(spark.range(10 * k), root, name, str(k), kind, keep=3)
        assert spark.table(name).count() == 10 * k
    with pytest.raises(Exception, match="(?i)divide"):
        publish_object(spark.range(5).selectExpr("id div (id - 3) id"), root, name, "broken", kind)
    assert spark.table(name).count() == 40 and held.schema == spark.table(name).schema
    assert publish_object(spark.range(3).selectExpr("id", "'x' word"), root, name, "wider", kind).columns == ["id", "word"]
    assert not (tmp_path / name / "v=1").exists() or not list((tmp_path / name / "v=1").iterdir())
