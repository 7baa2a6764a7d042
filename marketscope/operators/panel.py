"""Quarterly county x industry panel: typed raw load and staging.

The raw panel keeps the landed columns, typed, for private-ownership, all-size county rows of the
latest landing of each slice. Staging turns it into one row per county, sector and quarter with a
quarter ordinal and dimension names. Both are narrow projections over the scan except the
latest-landing step, which aggregates one row per slice and joins it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.numeric import round_ratio_decimal
from marketscope.sources.dimensions import with_sector_names, with_state_names

# The 50 raw panel columns in load order, with their types.
RAW_PANEL_SCHEMA = (
    ("source_file_name", "string"), ("source_url", "string"), ("loaded_at", "timestamp_ntz"),
    ("area_fips", "string"), ("own_code", "string"), ("industry_code", "string"),
    ("agglvl_code", "string"), ("size_code", "string"), ("year", "int"), ("qtr", "int"),
    ("disclosure_code", "string"), ("area_title", "string"), ("own_title", "string"),
    ("industry_title", "string"), ("agglvl_title", "string"), ("size_title", "string"),
    ("qtrly_estabs", "bigint"), ("month1_emplvl", "bigint"), ("month2_emplvl", "bigint"),
    ("month3_emplvl", "bigint"), ("total_qtrly_wages", "bigint"), ("taxable_qtrly_wages", "bigint"),
    ("qtrly_contributions", "bigint"), ("avg_wkly_wage", "bigint"), ("lq_disclosure_code", "string"),
    ("lq_qtrly_estabs", "double"), ("lq_month1_emplvl", "double"), ("lq_month2_emplvl", "double"),
    ("lq_month3_emplvl", "double"), ("lq_total_qtrly_wages", "double"), ("lq_taxable_qtrly_wages", "double"),
    ("lq_qtrly_contributions", "double"), ("lq_avg_wkly_wage", "double"), ("oty_disclosure_code", "string"),
    ("oty_qtrly_estabs_chg", "bigint"), ("oty_qtrly_estabs_pct_chg", "double"),
    ("oty_month1_emplvl_chg", "bigint"), ("oty_month1_emplvl_pct_chg", "double"),
    ("oty_month2_emplvl_chg", "bigint"), ("oty_month2_emplvl_pct_chg", "double"),
    ("oty_month3_emplvl_chg", "bigint"), ("oty_month3_emplvl_pct_chg", "double"),
    ("oty_total_qtrly_wages_chg", "bigint"), ("oty_total_qtrly_wages_pct_chg", "double"),
    ("oty_taxable_qtrly_wages_chg", "bigint"), ("oty_taxable_qtrly_wages_pct_chg", "double"),
    ("oty_qtrly_contributions_chg", "bigint"), ("oty_qtrly_contributions_pct_chg", "double"),
    ("oty_avg_wkly_wage_chg", "bigint"), ("oty_avg_wkly_wage_pct_chg", "double"),
)
RAW_PANEL_COLUMNS = tuple(c for c, _ in RAW_PANEL_SCHEMA)
REQUIRED_SLICE_COLUMNS = ("area_fips", "own_code", "industry_code", "size_code", "year", "qtr")
TITLE_COLUMNS = ("area_title", "own_title", "industry_title", "agglvl_title", "size_title")
_TRIMMED_CODES = ("area_fips", "own_code", "industry_code", "size_code")

STAGED_PANEL_COLUMNS = (
    "state_fips", "state_abbr", "state_name", "county_fips", "qcew_industry_code", "sector_code",
    "sector_name", "year", "quarter", "period_id", "qtrly_estabs", "avg_monthly_employment",
    "total_qtrly_wages", "avg_wkly_wage", "oty_qtrly_estabs_pct_chg", "oty_total_qtrly_wages_pct_chg",
)
MARKET_KEY = ("state_fips", "county_fips", "qcew_industry_code", "year", "quarter")


class MissingColumnsError(ValueError):
    """A landed input lacks columns the job cannot do without."""


def require_columns(df: DataFrame, required, what: str) -> None:
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _landing(slices: DataFrame, pick) -> DataFrame:
    """Rows of the landing of each slice whose load time ``pick`` (an aggregate) selects.

    One load time per slice is computed with map-side partial aggregation and joined
    back on (slice, load time). The per-slice table has one row per slice file, so adaptive
    execution broadcasts it once its measured size is known; no slice is ever gathered into one task.
    """
    chosen = slices.groupBy("source_file_name").agg(pick("loaded_at").alias("loaded_at"))
    return slices.join(chosen, ["source_file_name", "loaded_at"], "left_semi")


def latest_landing(slices: DataFrame) -> DataFrame:
    """Rows of each slice's latest landing; a later landing replaces an earlier one wholly."""
    return _landing(slices, F.max)


def earliest_landing(slices: DataFrame) -> DataFrame:
    """Rows of each slice as it first landed, before any revision."""
    return _landing(slices, F.min)


_TOKENS_SQL = "(" + ", ".join("'" + t + "'" for t in ("", "NULL", "null", "NaN", "nan")) + ")"


def typed_column_sql(col: str, dtype: str) -> str:
    """SQL text of one typed raw column (kept as text so the whole projection is one call)."""
    ref = f"`{col}`"
    if dtype == "string":
        if col == "industry_code":
            return f"replace(trim({ref}), '-', '_')"
        if col in _TRIMMED_CODES:
            return f"trim({ref})"
        return f"CASE WHEN trim({ref}) IN {_TOKENS_SQL} THEN NULL ELSE {ref} END"
    if dtype == "timestamp_ntz":
        return f"try_cast({ref} AS timestamp_ntz)"
    return f"try_cast(CASE WHEN trim({ref}) IN {_TOKENS_SQL} THEN NULL ELSE trim({ref}) END AS {dtype})"


def ingest_panel_slices(slices: DataFrame) -> DataFrame:
    """Typed raw panel: latest landing per slice, private ownership, all sizes, county areas only.

    One output row per kept input row; repeated lines stay repeated. The five title columns are
    NULL when the landing does not carry them.
    """
    require_columns(slices, REQUIRED_SLICE_COLUMNS, "panel slice")
    present = set(slices.columns)
    for col in ("source_file_name", "source_url", "loaded_at"):
        if col not in present:
            slices = slices.withColumn(col, F.lit(None).cast("string"))
            present.add(col)
    landed = latest_landing(slices)
    exprs = []
    for col, dtype in RAW_PANEL_SCHEMA:
        value = typed_column_sql(col, dtype) if col in present else "NULL"
        exprs.append(f"CAST({value} AS {dtype}) AS {col}")
    typed = landed.selectExpr(*exprs)
    return typed.where(
        "own_code = '5' AND size_code = '0' AND area_fips RLIKE '^[0-9]{5}$' AND length(area_fips) = 5 "
        "AND NOT endswith(area_fips, '000') AND qtr BETWEEN 1 AND 4"
    )


def stage_panel(raw: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per raw row, keyed by county, sector and quarter, with dimension names.

    ``avg_monthly_employment`` is the exact half-up rounding of the three-month mean with
    missing months counted as zero. Unknown sectors keep their rows with NULL names.
    """
    months = (
        F.coalesce(F.col("month1_emplvl"), F.lit(0))
        + F.coalesce(F.col("month2_emplvl"), F.lit(0))
        + F.coalesce(F.col("month3_emplvl"), F.lit(0))
    )
    staged = raw.select(
        F.substring(F.trim("area_fips"), 1, 2).alias("state_fips"),
        F.trim("area_fips").alias("county_fips"),
        F.regexp_replace(F.trim("industry_code"), "-", "_").alias("qcew_industry_code"),
        F.col("year"),
        F.col("qtr").alias("quarter"),
        (F.col("year") * 4 + F.col("qtr")).alias("period_id"),
        F.col("qtrly_estabs"),
        round_ratio_decimal(months, F.lit(3), 2).alias("avg_monthly_employment"),
        F.col("total_qtrly_wages"),
        F.col("avg_wkly_wage"),
        F.col("oty_qtrly_estabs_pct_chg"),
        F.col("oty_total_qtrly_wages_pct_chg"),
    )
    staged = with_sector_names(with_state_names(staged, spark), spark)
    return staged.select(*STAGED_PANEL_COLUMNS)
