"""Publish every layer under its catalog name, each built from the published ones before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketscope.config import PipelineConfig
from marketscope.operators.growth import GROWTH_SCORE_COLUMNS, growth_features, growth_scores
from marketscope.operators.lending import lending_markets
from marketscope.operators.loans import build_county_lookup, county_names, prepare_loan_extract, stage_loans
from marketscope.operators.mart import opportunity_mart
from marketscope.operators.panel import ingest_panel_slices, stage_panel
from marketscope.operators.quality import check_status, lending_checks, mart_checks, panel_checks
from marketscope.session import configure, store
from marketscope.sources import tables
from marketscope.sources.catalog import publish_object
from marketscope.sources.dimensions import sectors, states
from marketscope.sources.sinks import KEPT_VERSIONS, logged_run, new_attempt_id, warehouse_root

#: Catalog names and kinds of the layers.
RAW_PANEL, RAW_LOANS = "raw.qcew_county_industry_qtr_raw", "raw.sba_7a_loans_raw"
STAGED_PANEL, STAGED_LOANS = "stg.stg_qcew_county_industry_qtr", "stg.stg_sba_7a_loans"
GROWTH, SCORES, LENDING = "int.int_qcew_county_industry_growth_qtr", "int.int_qcew_growth_scores", "int.int_sba_lending_county_industry_qtr"
MART, STATUS = "mart.county_industry_opportunity_qtr", "dq.vw_dq_current_status"


def publish_catalog(
    spark: SparkSession, folder: str, warehouse: str | None = None, version: str | None = None, keep: int = KEPT_VERSIONS, config: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Publish the reference tables, the raw layers, the mart and the views; one row per object with the rows it has.

    Objects are replaced one after another, each in one step. A stopped run can be repeated: it publishes
    the same objects again.
    """
    configure(spark)
    root, version = warehouse or warehouse_root(spark), version or new_attempt_id()
    found = []

    def publish(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
        current = publish_object(df, root, name, version, kind, keep)
        found.append((*name.split("."), kind, current.count()))
        return current

    with logged_run(spark, root, "publish_catalog", version) as run:
        gazetteer = tables.county_gazetteer(spark, folder)
        publish(states(spark), "ref.us_state", "table")
        publish(sectors(spark), "ref.naics_sector", "table")
        publish(county_names(gazetteer, spark), "ref.us_county", "table")
        panel = publish(ingest_panel_slices(tables.panel_slices(spark, folder)), RAW_PANEL, "table")
        prepared = prepare_loan_extract(
            tables.loan_extract(spark, folder), build_county_lookup(gazetteer), spark,
            source_file_name=f"{tables.LOAN_EXTRACT}.parquet", loaded_at=config.run_time, sectors=config.loan_sectors, state=config.loan_state)
        loans = publish(prepared, RAW_LOANS, "table")
        growth = publish(growth_features(publish(stage_panel(panel, spark), STAGED_PANEL)), GROWTH)
        lending = publish(lending_markets(publish(stage_loans(loans, spark), STAGED_LOANS), spark, config.run_time), LENDING)
        wide = store(growth_scores(growth, config.growth, config.run_time, keep_features=True), "growth-scores")
        scores = publish(wide.select(*GROWTH_SCORE_COLUMNS), SCORES)
        mart = publish(opportunity_mart(wide, lending, config.opportunity, config.run_time), MART, "table")
        publish(check_status(panel_checks(scores), lending_checks(lending), mart_checks(mart, scores)), STATUS)
        run["rows"] = sum(rows for *_, rows in found)
    return spark.createDataFrame(found, "schema_name string, object_name string, object_type string, row_count bigint")
