"""The model layers, each built from a folder of landed input tables.

Each function takes a session and the folder holding ``panel_slices``, ``loan_extract`` and
``county_gazetteer`` and returns a DataFrame; nothing is computed until an action runs. Layers
compose into one logical plan, so a report over the mart is planned (and pruned) as one job.

Building a layer's plan is memoized per (session, folder, config) and state of the input files:
reports that share the mart reuse one plan object instead of rebuilding it, while every action
still executes in full. A file added, replaced or removed gives new plans.
"""

from __future__ import annotations

from datetime import datetime
from functools import lru_cache, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import DEFAULT_RUN_TIME, PipelineConfig
from marketscope.operators.growth import growth_features, growth_scores
from marketscope.operators.lending import lending_markets as build_lending_markets
from marketscope.operators.loans import build_county_lookup, prepare_loan_extract, stage_loans
from marketscope.operators.mart import opportunity_mart as build_opportunity_mart
from marketscope.operators.panel import ingest_panel_slices, stage_panel
from marketscope.session import configure
from marketscope.sources import tables

DEFAULT_CONFIG = PipelineConfig()


def _inputs_state(spark: SparkSession, folder: str) -> tuple:
    """Size, number of files and last change of each input table."""
    state = []
    for name in (tables.PANEL_SLICES, tables.LOAN_EXTRACT, tables.COUNTY_GAZETTEER):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.table_path(folder, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            size = files.getContentSummary(path)
            state.append((name, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def _memoized(build):
    """Keep a layer's plan for as long as its input files stay the same."""
    known = lru_cache(maxsize=128)(lambda state, spark, folder, *args, **options: build(spark, folder, *args, **options))

    @wraps(build)
    def layer(spark: SparkSession, folder: str, *args, **options) -> DataFrame:
        return known(_inputs_state(spark, folder), spark, folder, *args, **options)

    layer.cache_clear = known.cache_clear
    return layer


@_memoized
def raw_panel(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return ingest_panel_slices(tables.panel_slices(spark, folder))


@_memoized
def county_lookup(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return build_county_lookup(tables.county_gazetteer(spark, folder))


@_memoized
def raw_loans(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    configure(spark)
    return prepare_loan_extract(
        tables.loan_extract(spark, folder),
        county_lookup(spark, folder),
        spark,
        source_file_name=f"{tables.LOAN_EXTRACT}.parquet",
        loaded_at=config.run_time,
        sectors=config.loan_sectors,
        state=config.loan_state,
    )


@_memoized
def staged_panel(spark: SparkSession, folder: str) -> DataFrame:
    return stage_panel(raw_panel(spark, folder), spark)


@_memoized
def staged_loans(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage_loans(raw_loans(spark, folder, config), spark)


@_memoized
def panel_growth_features(spark: SparkSession, folder: str) -> DataFrame:
    return growth_features(staged_panel(spark, folder))


@_memoized
def panel_growth_scores(
    spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT_CONFIG, keep_features: bool = False
) -> DataFrame:
    return growth_scores(
        panel_growth_features(spark, folder), config.growth, config.run_time, keep_features=keep_features
    )


@_memoized
def lending_markets(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return build_lending_markets(staged_loans(spark, folder, config), spark, config.run_time)


@_memoized
def opportunity_mart(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    scores = panel_growth_scores(spark, folder, config, keep_features=True)
    return build_opportunity_mart(scores, lending_markets(spark, folder, config), config.opportunity, config.run_time)


@_memoized
def latest_opportunity_mart(spark: SparkSession, folder: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The mart's latest quarter, planned for that quarter alone.

    Peer groups never cross quarters, so panel rows are filtered before they are ranked (but after the
    series windows, which look back) and loans before they are added up.
    """
    latest = panel_growth_features(spark, folder).agg(F.max("period_id")).first()[0]
    in_latest = F.col("period_id") == F.lit(latest).cast("int")
    scores = panel_growth_scores(spark, folder, config, keep_features=True).where(in_latest)
    lending = build_lending_markets(staged_loans(spark, folder, config).where(in_latest), spark, config.run_time)
    return build_opportunity_mart(scores, lending, config.opportunity, config.run_time)


def run_time(config: PipelineConfig = DEFAULT_CONFIG) -> datetime:
    return config.run_time or DEFAULT_RUN_TIME


def opportunity_mart_from_staged(
    panel: DataFrame, loans: DataFrame, spark: SparkSession, config: PipelineConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The mart from an already staged panel and staged loans (any source that has their columns)."""
    configure(spark)
    scores = growth_scores(growth_features(panel), config.growth, config.run_time, keep_features=True)
    lending = build_lending_markets(loans, spark, config.run_time)
    return build_opportunity_mart(scores, lending, config.opportunity, config.run_time)


def forget_plans() -> None:
    """Drop every memoized layer plan (frees their memory)."""
    for fn in (raw_panel, county_lookup, raw_loans, staged_panel, staged_loans, panel_growth_features,
               panel_growth_scores, lending_markets, opportunity_mart, latest_opportunity_mart):
        fn.cache_clear()
