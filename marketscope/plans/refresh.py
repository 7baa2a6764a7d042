"""Full refresh: rebuild every published layer from the landed inputs, in order.

Layers are published through :mod:`marketscope.sources.sinks`, so each one switches from its old
to its new contents at a single marker write. Each later step reads the published layer before
it, which also cuts the lineage: a lost executor recomputes from the last published layer, not
from the raw files. Checks never stop the run; their results are published like any layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import PipelineConfig
from marketscope.operators.growth import growth_features, growth_scores
from marketscope.operators.lending import lending_markets
from marketscope.operators.loans import build_county_lookup, prepare_loan_extract, require_rows, stage_loans
from marketscope.operators.mart import opportunity_mart
from marketscope.operators.panel import ingest_panel_slices, stage_panel
from marketscope.operators.quality import check_status, lending_checks, mart_checks, panel_checks
from marketscope.session import configure, store
from marketscope.sources import tables
from marketscope.sources.sinks import logged_run, publish_layer, read_layer, warehouse_root

_MODEL_STEPS = ("stage_panel", "stage_loans", "panel_growth_features", "panel_growth_scores", "lending_markets")
#: Published layers in order, with the steps that each is computed by.
LAYER_STEPS = {
    "raw_panel": ("ingest_panel_slices",),
    "raw_loans": ("build_county_lookup", "prepare_loan_extract"),
    "opportunity_mart": _MODEL_STEPS,
    "check_status": (*_MODEL_STEPS, "panel_quality_checks", "lending_quality_checks", "mart_quality_checks"),
}


def skipped_layers(skip) -> set[str]:
    """Layers that keep their old contents when the named steps or layers are skipped.

    A layer is replaced as a whole, so it is left alone when any of its steps is skipped.
    """
    known = set(LAYER_STEPS).union(*LAYER_STEPS.values())
    if unknown := set(skip) - known:
        raise ValueError(f"unknown steps to skip: {', '.join(sorted(unknown))}; steps are {', '.join(sorted(known))}")
    return {layer for layer, steps in LAYER_STEPS.items() if {layer, *steps} & set(skip)}


def run_refresh(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    run_id: str,
    config: PipelineConfig = PipelineConfig(),
    skip=(),
) -> DataFrame:
    """Run the refresh; returns (layer, row_count) for every layer written in this run.

    ``skip`` names steps or layers to leave out (see ``skipped_layers``).
    """
    skip = skipped_layers(skip)
    configure(spark)
    with logged_run(spark, warehouse, "refresh", run_id) as run:
        written = _refresh_layers(spark, folder, warehouse, run_id, config, skip)
        run["rows"], run["message"] = sum(rows for _, rows in written), ", ".join(layer for layer, _ in written)
    return spark.createDataFrame(written, "layer string, row_count bigint")


def _refresh_layers(spark: SparkSession, folder: str, warehouse: str, version: str, config: PipelineConfig, skip: set[str]) -> list[tuple]:
    """Publish all layers but the skipped ones, in order; their names and row counts."""
    written = []

    def publish(df, layer, partition_by=None):
        publish_layer(df, warehouse, layer, version, partition_by)
        current = read_layer(spark, warehouse, layer)
        written.append((layer, current.count()))
        return current

    if "raw_panel" not in skip:
        raw_panel = publish(ingest_panel_slices(tables.panel_slices(spark, folder)), "raw_panel")
    else:
        raw_panel = read_layer(spark, warehouse, "raw_panel")
    if "raw_loans" not in skip:
        lookup = build_county_lookup(tables.county_gazetteer(spark, folder))
        prepared = prepare_loan_extract(
            tables.loan_extract(spark, folder), lookup, spark,
            source_file_name=f"{tables.LOAN_EXTRACT}.parquet", loaded_at=config.run_time,
            sectors=config.loan_sectors, state=config.loan_state,
        )
        raw_loans = publish(require_rows(prepared, "loan preparation"), "raw_loans")
    else:
        raw_loans = read_layer(spark, warehouse, "raw_loans")
    if not {"opportunity_mart", "check_status"} <= skip:
        # The mart and the checks both read these; each is computed once.
        features = growth_features(stage_panel(raw_panel, spark))
        scores = store(growth_scores(features, config.growth, config.run_time, keep_features=True), "growth-scores")
        lending = store(lending_markets(stage_loans(raw_loans, spark), spark, config.run_time), "lending-markets")
    if "opportunity_mart" not in skip:
        publish(opportunity_mart(scores, lending, config.opportunity, config.run_time), "opportunity_mart", ["period_id"])
    if "check_status" not in skip:
        mart = read_layer(spark, warehouse, "opportunity_mart")
        public_scores = scores.select(*[c for c in scores.columns if not c.endswith("_prev_qtr")])
        status = check_status(
            panel_checks(public_scores, config.run_time),
            lending_checks(lending, config.run_time),
            mart_checks(mart, public_scores, config.run_time),
        )
        publish(status, "check_status")
    return written


def full_refresh(spark: SparkSession, folder: str, run_id: str = "refresh", warehouse: str | None = None) -> DataFrame:
    """Refresh into ``warehouse`` (default: a folder under the session's checkpoint folder)."""
    return run_refresh(spark, folder, warehouse or warehouse_root(spark), run_id).select("layer", F.col("row_count").cast("bigint"))
