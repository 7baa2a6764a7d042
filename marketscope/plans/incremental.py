"""Bring the stored opportunity mart up to date with revised panel slices, quarter by quarter.

A revised slice changes its own quarter, and through trailing means and changes up to a few later
rows of each series. Peer ranks then carry it to every county of those quarters. So the quarters that
may change are known from the keys alone; only they are computed, and only those that really
differ are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.config import PipelineConfig
from marketscope.operators.growth import growth_features, growth_scores
from marketscope.operators.mart import opportunity_mart
from marketscope.operators.panel import ingest_panel_slices, stage_panel
from marketscope.session import configure, store
from marketscope.sources.sinks import logged_run, publish_layer, publish_partitions, read_layer, read_partitions, retire

MART, SLICES = "opportunity_mart_by_quarter", "opportunity_mart_slices"
#: Rows of a series that a row's scores look back on, and one more.
_LOOK_BACK = 5
_CELL = ("qcew_industry_code", "period_id")


def _within(quarters: list) -> Column:
    """Rows of the given quarters; None stands for rows without one."""
    return F.coalesce("period_id", F.lit(-1)).isin([-1 if q is None else q for q in quarters])


def used_slices(raw: DataFrame) -> DataFrame:
    """Which landing of each slice a raw panel holds, and the sectors and quarters it has rows in."""
    period = (F.col("year") * 4 + F.col("qtr")).cast("int")
    return raw.select("source_file_name", "loaded_at", F.col("industry_code").alias(_CELL[0]), period.alias(_CELL[1])).distinct()


def affected_quarters(before: DataFrame, after: DataFrame, revised: DataFrame) -> list:
    """Quarters whose scores may change, given all market keys before and after and the revised cells.

    Within each series the rows that follow a revised one closely look back on it. A row that vanished
    still marks its place there.
    """
    keys = before.select("county_fips", *_CELL).unionByName(after.select("county_fips", *_CELL)).distinct()
    marked = keys.join(revised.select(*_CELL).distinct().withColumn("revised", F.lit(1)), list(_CELL), "left")
    near = Window.partitionBy("county_fips", _CELL[0]).orderBy("period_id").rowsBetween(-_LOOK_BACK, 0)
    touched = marked.withColumn("touched", F.max("revised").over(near)).where("touched = 1 or period_id is null")
    return [r[0] for r in touched.select("period_id").distinct().collect()]


def quarter_changes(before: DataFrame, after: DataFrame, ignored=("scored_at",)) -> DataFrame:
    """Rows of each quarter before and after, and how many of them have no equal row on the other side.

    All columns but the ignored ones count; NULL equals NULL, and repeated rows are paired one to one.
    """
    columns = [c for c in after.columns if c not in ignored]
    sides = [df.select(*columns, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new")) for df, old in ((before, 1), (after, 0))]
    rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    surplus = F.col("_new") - F.col("_old")
    return rows.groupBy("period_id").agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("rows_added"), F.sum(F.greatest(-surplus, F.lit(0))).alias("rows_removed"))


def refresh_mart(
    spark: SparkSession, slices: DataFrame, lending: DataFrame, warehouse: str, run_id: str, config: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Make the stored mart that of the latest landings in ``slices``; returns what changed in each quarter.

    ``lending`` holds the lending markets, which must be the same in every run on one warehouse. The first run builds the
    whole mart. Quarters without a changed row keep their files. All changed quarters switch at once, so
    after a stop the mart is the old one or the new one, and the next run does what is left.
    """
    configure(spark)
    with logged_run(spark, warehouse, "refresh_mart", run_id) as run:
        raw = ingest_panel_slices(slices)
        now = store(used_slices(raw), "slices")
        features = growth_features(stage_panel(raw, spark))
        mart = opportunity_mart(growth_scores(features, config.growth, config.run_time, keep_features=True), lending, config.opportunity, config.run_time)
        stored = read_partitions(spark, warehouse, MART)
        if stored is None:
            fresh, old = store(mart, "quarters"), mart.limit(0)
            counts = fresh.limit(0)
        else:
            used = read_layer(spark, warehouse, SLICES)
            revised = now.exceptAll(used).unionByName(used.exceptAll(now))
            quarters = affected_quarters(stored, features, revised)
            stored = stored.select(*mart.columns)
            fresh, old = store(mart.where(_within(quarters)), "quarters"), stored.where(_within(quarters))
            counts = stored.where(~_within(quarters))
        untouched = counts.groupBy("period_id").agg(F.count(F.lit(1)).alias("rows_before")).withColumns(
            {"rows_after": F.col("rows_before"), "rows_added": F.lit(0), "rows_removed": F.lit(0)})
        report = quarter_changes(old, fresh).unionByName(untouched)
        report = store(report.withColumn("rewritten", F.col("rows_added") + F.col("rows_removed") > 0), "report")

        changed = [r[0] for r in report.where("rewritten").select("period_id").collect()]
        if changed:
            publish_partitions(fresh.where(_within(changed)), warehouse, MART, run_id, "period_id", changed)
            retire(spark, warehouse, MART)
        # Written last: a run that stops before this finds the same slices revised again, and nothing to rewrite.
        publish_layer(now, warehouse, SLICES, run_id)
        retire(spark, warehouse, SLICES)
        run["rows"] = report.agg(F.sum("rows_added")).first()[0] or 0
        run["message"] = f"{len(changed)} quarters rewritten"
    return report.select(
        "period_id", *[F.col(c).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "rows_added", "rows_removed")], "rewritten")


def stored_mart(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The mart as the last finished refresh left it."""
    return read_partitions(spark, warehouse, MART)
