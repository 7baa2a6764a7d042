"""Loan-level jobs: county lookup, extract preparation and staging.

Loans are the large fact: every step here is a projection, a filter or a broadcast join to a
lookup whose size is bounded by the number of counties or states. Loan rows are shuffled once, as
text and before they are cleaned: an export often arrives as one file that only one task can read.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.config import DEFAULT_LOAN_SECTORS, DEFAULT_RUN_TIME
from marketscope.functions.text import (
    base_key,
    blank_to_null,
    clean_amount,
    clean_integer,
    clean_key,
    digits_only,
    exact_key,
    parse_date,
    sector_from_naics,
)
from marketscope.operators.panel import require_columns
from marketscope.sources.dimensions import sectors as sector_dim
from marketscope.sources.dimensions import state_aliases, states, with_state_names

# The prepared loan table: 26 columns in order.
PREPARED_LOAN_SCHEMA = (
    ("source_file_name", "string"), ("loaded_at", "timestamp_ntz"), ("program", "string"),
    ("loan_name", "string"), ("borrower_name", "string"), ("borrower_city", "string"),
    ("borrower_state", "string"), ("borrower_zip", "string"), ("borrower_county", "string"),
    ("naics_code", "string"), ("naics_description", "string"), ("approval_date", "date"),
    ("fiscal_year", "bigint"), ("gross_approval_amount", "decimal(18,2)"),
    ("initial_approval_amount", "decimal(18,2)"), ("current_approval_amount", "decimal(18,2)"),
    ("lender_name", "string"), ("lender_city", "string"), ("lender_state", "string"),
    ("jobs_supported", "bigint"), ("project_county", "string"), ("project_state", "string"),
    ("project_county_clean", "string"), ("state_fips", "string"), ("county_fips", "string"),
    ("qcew_industry_code", "string"),
)
PREPARED_LOAN_COLUMNS = tuple(c for c, _ in PREPARED_LOAN_SCHEMA)

# Header aliases of the loan export: each target takes the first alias present.
LOAN_COLUMN_ALIASES = {
    "program": ("program",),
    "loan_name": ("loanname", "borrname", "borrowername"),
    "borrower_name": ("borrname", "borrowername"),
    "borrower_city": ("borrcity", "borrowercity"),
    "borrower_state": ("borrstate", "borrowerstate"),
    "borrower_zip": ("borrzip", "borrowerzip"),
    "borrower_county": ("borrcounty", "borrowercounty"),
    "naics_code": ("naicscode", "naics"),
    "naics_description": ("naicsdescription",),
    "approval_date": ("approvaldate",),
    "fiscal_year": ("approvalfiscalyear", "fiscalyear"),
    "gross_approval_amount": ("grossapproval", "grossapprovalamount"),
    "initial_approval_amount": ("initialapprovalamount",),
    "current_approval_amount": ("currentapprovalamount",),
    "lender_name": ("bankname", "lendername"),
    "lender_city": ("bankcity", "lendercity"),
    "lender_state": ("bankstate", "lenderstate"),
    "jobs_supported": ("jobssupported",),
    "project_county": ("projectcounty",),
    "project_state": ("projectstate",),
}

STAGED_LOAN_COLUMNS = (
    "state_fips", "state_abbr", "state_name", "county_fips", "qcew_industry_code", "sector_code",
    "sector_name", "year", "quarter", "period_id", "approval_date", "gross_approval_amount",
    "initial_approval_amount", "current_approval_amount", "lender_name", "jobs_supported",
    "has_state_fips", "has_county_fips", "county_state_fips_match", "has_sector_mapping",
)

class EmptyResultError(RuntimeError):
    """A job whose output must not be empty produced no rows."""


def normalize_header(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def header_sources(columns, aliases=LOAN_COLUMN_ALIASES) -> dict[str, str | None]:
    """The header column that each target is read from: the first alias present, or None.

    Headers compare lower-cased with non-alphanumerics removed.
    """
    lookup = {normalize_header(col): col for col in columns}
    return {target: next((lookup[a] for a in names if a in lookup), None) for target, names in aliases.items()}


def harmonize_columns(df: DataFrame, aliases=LOAN_COLUMN_ALIASES) -> DataFrame:
    """One column per target, from the first alias present in the header (else NULL).

    The choice depends on the header only, never on row values.
    """
    cols = []
    for target, source in header_sources(df.columns, aliases).items():
        value = F.col(f"`{source}`").cast("string") if source else F.lit(None).cast("string")
        cols.append(value.alias(target))
    return df.select(*cols)


def gazetteer_counties(gazetteer: DataFrame, *columns: str) -> DataFrame:
    """One row per gazetteer row: state and five-digit county code, trimmed ``geoid``, ``name`` and ``columns``."""
    require_columns(gazetteer, ("geoid", "name", *columns), "county gazetteer")
    cols = {c.lower(): c for c in gazetteer.columns}
    geoid = F.trim(F.col(f"`{cols['geoid']}`").cast("string"))
    county = F.when(F.length(geoid) >= 5, geoid).otherwise(F.lpad(geoid, 5, "0"))
    return gazetteer.select(
        F.substring(county, 1, 2).alias("state_fips"),
        county.alias("county_fips"),
        geoid.alias("geoid"),
        F.col(f"`{cols['name']}`").cast("string").alias("name"),
        *[F.col(f"`{cols[c]}`").alias(c) for c in columns],
    )


def county_names(gazetteer: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per county code: its state, name, and the name as it is compared."""
    name = F.trim("name")
    counties = gazetteer_counties(gazetteer).groupBy("county_fips").agg(F.min("state_fips").alias("state_fips"), F.max(name).alias("county_name"))
    return with_state_names(counties, spark).select("county_fips", "state_fips", "state_abbr", "county_name", clean_key(F.col("county_name")).alias("county_name_clean"))


def build_county_lookup(gazetteer: DataFrame) -> DataFrame:
    """Index counties by (state, normalized name) for exact and unambiguous base-name matches.

    'exact' rows: one per (state_fips, exact key); colliding names keep the greatest county code.
    'base' rows: one per (state_fips, base key) that names exactly one county.
    """
    named = gazetteer_counties(gazetteer).select(
        "state_fips",
        "county_fips",
        exact_key(F.col("name")).alias("exact_key"),
        base_key(F.col("name")).alias("base_key"),
    )
    exact = (
        named.where(F.col("exact_key") != "")
        .groupBy("state_fips", F.col("exact_key").alias("name_key"))
        .agg(F.max("county_fips").alias("county_fips"))
        .select(F.lit("exact").alias("key_kind"), "state_fips", "name_key", "county_fips")
    )
    base = (
        named.where(F.col("base_key") != "")
        .groupBy("state_fips", F.col("base_key").alias("name_key"))
        .agg(F.min("county_fips").alias("lo"), F.max("county_fips").alias("county_fips"))
        .where(F.col("lo") == F.col("county_fips"))
        .select(F.lit("base").alias("key_kind"), "state_fips", "name_key", "county_fips")
    )
    return exact.unionByName(base)


def _resolve_county(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exact key within the state, else the unambiguous base key, else NULL."""
    # County codes have five digits, which bounds the lookup; loans then needn't be shuffled for it.
    lookup = F.broadcast(lookup)
    exact = lookup.where(F.col("key_kind") == "exact").select(
        F.col("state_fips").alias("_es"), F.col("name_key").alias("_ek"), F.col("county_fips").alias("_ec")
    )
    base = lookup.where(F.col("key_kind") == "base").select(
        F.col("state_fips").alias("_bs"), F.col("name_key").alias("_bk"), F.col("county_fips").alias("_bc")
    )
    keyed = df.withColumn("_x", exact_key(F.col("project_county")))
    joined = keyed.join(exact, (keyed["state_fips"] == exact["_es"]) & (keyed["_x"] == exact["_ek"]), "left")
    joined = joined.withColumn("_b", F.when(F.col("_ec").isNull(), base_key(F.col("project_county")))).join(
        base, (F.col("state_fips") == base["_bs"]) & (F.col("_b") == base["_bk"]), "left"
    )
    return joined.withColumn("county_fips", F.coalesce("_ec", "_bc")).drop(
        "_x", "_b", "_es", "_ek", "_ec", "_bs", "_bk", "_bc"
    )


def prepare_loan_extract(
    extract: DataFrame,
    lookup: DataFrame,
    spark: SparkSession,
    source_file_name: str = "loan_extract",
    loaded_at: datetime = DEFAULT_RUN_TIME,
    sectors=DEFAULT_LOAN_SECTORS,
    state: str | None = None,
) -> DataFrame:
    """The raw loan export as the 26-column prepared loan table.

    Headers are harmonized, text trimmed (blank is NULL), project state and county fall back to
    the borrower's independently, state and county codes are resolved, the sector is derived from
    NAICS and restricted to ``sectors`` (empty keeps all), and amounts, dates and integers are
    typed with junk as NULL. Blank initial and current amounts take the gross amount. ``state``
    optionally keeps one project state (``all``, ``us``, ``national`` or blank keep every row).
    Repeated rows stay: the export has no loan id and equal rows are distinct loans.
    """
    # Columns that every use of the loans reads; together they differ from loan to loan.
    h = harmonize_columns(extract).repartition("approval_date", "gross_approval_amount", "naics_code", "project_county")
    text = {c: blank_to_null(F.col(c)) for c in LOAN_COLUMN_ALIASES}
    borrower_state = F.upper(text["borrower_state"])
    project_state = F.coalesce(F.upper(text["project_state"]), borrower_state)
    project_county = F.coalesce(text["project_county"], text["borrower_county"])
    naics = F.nullif(digits_only(F.col("naics_code")), F.lit(""))

    def filled(name: str):
        return clean_amount(F.coalesce(text[name], F.col("gross_approval_amount")))

    df = h.select(
        text["program"].alias("program"),
        text["loan_name"].alias("loan_name"),
        text["borrower_name"].alias("borrower_name"),
        text["borrower_city"].alias("borrower_city"),
        borrower_state.alias("borrower_state"),
        text["borrower_zip"].alias("borrower_zip"),
        text["borrower_county"].alias("borrower_county"),
        naics.alias("naics_code"),
        text["naics_description"].alias("naics_description"),
        parse_date(F.col("approval_date")).alias("approval_date"),
        clean_integer(F.col("fiscal_year")).alias("fiscal_year"),
        clean_amount(F.col("gross_approval_amount")).alias("gross_approval_amount"),
        filled("initial_approval_amount").alias("initial_approval_amount"),
        filled("current_approval_amount").alias("current_approval_amount"),
        text["lender_name"].alias("lender_name"),
        text["lender_city"].alias("lender_city"),
        F.upper(text["lender_state"]).alias("lender_state"),
        clean_integer(F.col("jobs_supported")).alias("jobs_supported"),
        project_county.alias("project_county"),
        project_state.alias("project_state"),
        blank_to_null(clean_key(project_county)).alias("project_county_clean"),
        # From the raw text: this is filtered on, so Spark works it out again for rows yet to be shuffled.
        sector_from_naics(F.col("naics_code")).alias("qcew_industry_code"),
        clean_key(project_state).alias("_state_key"),
    )
    if state is not None and state.strip().lower() not in ("", "all", "us", "usa", "national", "*"):
        df = df.where(F.coalesce(F.col("project_state"), F.lit("")) == state.strip().upper())
    if sectors:
        df = df.where(F.col("qcew_industry_code").isin(*sectors))
    aliases = F.broadcast(
        state_aliases(spark, include_territories=False).select(
            F.col("alias").alias("_state_key"), F.col("state_fips")
        )
    )
    df = df.join(aliases, "_state_key", "left").drop("_state_key")
    df = _resolve_county(df, lookup)
    df = df.withColumn("source_file_name", F.lit(source_file_name)).withColumn(
        "loaded_at", F.lit(loaded_at).cast("timestamp_ntz")
    )
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in PREPARED_LOAN_SCHEMA])


def stage_loans(prepared: DataFrame, spark: SparkSession, carried=()) -> DataFrame:
    """Standardized loans with a resolved state, sector, approval quarter and mapping flags.

    The state is the first known of: the given code, the county code's prefix, the project state
    and the borrower state (each matched to a postal code or an upper-cased name). Undated loans
    are dropped; every remaining loan is kept, repeats included. ``carried`` names further columns to keep.
    """
    aliases = F.broadcast(state_aliases(spark))
    proj = aliases.select(F.col("alias").alias("_pa"), F.col("state_fips").alias("_pf"))
    borr = aliases.select(F.col("alias").alias("_ba"), F.col("state_fips").alias("_bf"))
    base = prepared.select(
        blank_to_null(F.col("state_fips")).alias("_given_state"),
        blank_to_null(F.col("county_fips")).alias("county_fips"),
        F.upper(blank_to_null(F.col("project_state"))).alias("_project_state"),
        F.upper(blank_to_null(F.col("borrower_state"))).alias("_borrower_state"),
        F.coalesce(
            blank_to_null(F.col("qcew_industry_code")), sector_from_naics(F.col("naics_code"))
        ).alias("qcew_industry_code"),
        "approval_date",
        "gross_approval_amount",
        "initial_approval_amount",
        "current_approval_amount",
        blank_to_null(F.col("lender_name")).alias("lender_name"),
        "jobs_supported",
        *carried,
    ).where(F.col("approval_date").isNotNull())
    resolved = (
        base.join(proj, base["_project_state"] == proj["_pa"], "left")
        .join(borr, F.col("_borrower_state") == borr["_ba"], "left")
        .withColumn(
            "state_fips",
            F.coalesce("_given_state", F.substring("county_fips", 1, 2), "_pf", "_bf"),
        )
    )
    st = F.broadcast(states(spark).withColumnRenamed("state_fips", "_sf"))
    secn = F.broadcast(
        sector_dim(spark).select(F.col("qcew_industry_code").alias("_ic"), "sector_code", "sector_name")
    )
    out = (
        resolved.join(st, resolved["state_fips"] == st["_sf"], "left")
        .join(secn, F.col("qcew_industry_code") == secn["_ic"], "left")
        .select(
            "state_fips", "state_abbr", "state_name", "county_fips", "qcew_industry_code",
            "sector_code", "sector_name",
            F.year("approval_date").alias("year"),
            F.quarter("approval_date").alias("quarter"),
            (F.year("approval_date") * 4 + F.quarter("approval_date")).alias("period_id"),
            "approval_date", "gross_approval_amount", "initial_approval_amount",
            "current_approval_amount", "lender_name", "jobs_supported",
            F.col("state_fips").isNotNull().alias("has_state_fips"),
            F.col("county_fips").isNotNull().alias("has_county_fips"),
            F.coalesce(
                F.substring("county_fips", 1, 2) == F.col("state_fips"), F.lit(False)
            ).alias("county_state_fips_match"),
            F.col("sector_code").isNotNull().alias("has_sector_mapping"),
            *carried,
        )
    )
    return out


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` is empty (checked with a one-row probe, not a full count)."""
    if not df.take(1):
        raise EmptyResultError(f"{what} produced no rows")
    return df
