"""Reference dimensions: industry sectors and US states and territories.

Both are small fixed lists, built once per session from literals and always joined by broadcast.
Each key occurs once, so joining them can never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 19 two-digit NAICS sectors: sector code, name, panel industry code, core-target flag.
SECTORS = (
    ("11", "Agriculture, Forestry, Fishing and Hunting", "11", False),
    ("21", "Mining, Quarrying, and Oil and Gas Extraction", "21", False),
    ("22", "Utilities", "22", False),
    ("23", "Construction", "23", True),
    ("31-33", "Manufacturing", "31_33", True),
    ("42", "Wholesale Trade", "42", True),
    ("44-45", "Retail Trade", "44_45", True),
    ("48-49", "Transportation and Warehousing", "48_49", True),
    ("51", "Information", "51", True),
    ("52", "Finance and Insurance", "52", True),
    ("53", "Real Estate and Rental and Leasing", "53", True),
    ("54", "Professional, Scientific, and Technical Services", "54", True),
    ("55", "Management of Companies and Enterprises", "55", True),
    ("56", "Administrative and Support and Waste Management", "56", True),
    ("61", "Educational Services", "61", True),
    ("62", "Health Care and Social Assistance", "62", True),
    ("71", "Arts, Entertainment, and Recreation", "71", True),
    ("72", "Accommodation and Food Services", "72", True),
    ("81", "Other Services", "81", True),
)

# The 56 state and territory FIPS codes with postal code and name, in FIPS order.
STATES = (
    ("01", "AL", "Alabama"),
    ("02", "AK", "Alaska"),
    ("04", "AZ", "Arizona"),
    ("05", "AR", "Arkansas"),
    ("06", "CA", "California"),
    ("08", "CO", "Colorado"),
    ("09", "CT", "Connecticut"),
    ("10", "DE", "Delaware"),
    ("11", "DC", "District of Columbia"),
    ("12", "FL", "Florida"),
    ("13", "GA", "Georgia"),
    ("15", "HI", "Hawaii"),
    ("16", "ID", "Idaho"),
    ("17", "IL", "Illinois"),
    ("18", "IN", "Indiana"),
    ("19", "IA", "Iowa"),
    ("20", "KS", "Kansas"),
    ("21", "KY", "Kentucky"),
    ("22", "LA", "Louisiana"),
    ("23", "ME", "Maine"),
    ("24", "MD", "Maryland"),
    ("25", "MA", "Massachusetts"),
    ("26", "MI", "Michigan"),
    ("27", "MN", "Minnesota"),
    ("28", "MS", "Mississippi"),
    ("29", "MO", "Missouri"),
    ("30", "MT", "Montana"),
    ("31", "NE", "Nebraska"),
    ("32", "NV", "Nevada"),
    ("33", "NH", "New Hampshire"),
    ("34", "NJ", "New Jersey"),
    ("35", "NM", "New Mexico"),
    ("36", "NY", "New York"),
    ("37", "NC", "North Carolina"),
    ("38", "ND", "North Dakota"),
    ("39", "OH", "Ohio"),
    ("40", "OK", "Oklahoma"),
    ("41", "OR", "Oregon"),
    ("42", "PA", "Pennsylvania"),
    ("44", "RI", "Rhode Island"),
    ("45", "SC", "South Carolina"),
    ("46", "SD", "South Dakota"),
    ("47", "TN", "Tennessee"),
    ("48", "TX", "Texas"),
    ("49", "UT", "Utah"),
    ("50", "VT", "Vermont"),
    ("51", "VA", "Virginia"),
    ("53", "WA", "Washington"),
    ("54", "WV", "West Virginia"),
    ("55", "WI", "Wisconsin"),
    ("56", "WY", "Wyoming"),
    ("60", "AS", "American Samoa"),
    ("66", "GU", "Guam"),
    ("69", "MP", "Northern Mariana Islands"),
    ("72", "PR", "Puerto Rico"),
    ("78", "VI", "U.S. Virgin Islands"),
)

# Territories that loan preparation does not resolve (it knows the 50 states, DC and PR).
UNPREPARED_TERRITORIES = ("AS", "GU", "MP", "VI")

SECTOR_CODES = tuple(s[2] for s in SECTORS)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return repr(value)
    if isinstance(value, float):
        return f"CAST({value!r} AS DOUBLE)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_frame(spark: SparkSession, rows, columns) -> DataFrame:
    """A small fixed table as a JVM-side local relation (``VALUES``), with no Python tasks."""
    if not rows:
        raise ValueError("literal_frame needs at least one row")
    body = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({', '.join(columns)})")


def sectors(spark: SparkSession) -> DataFrame:
    return literal_frame(spark, SECTORS, ("sector_code", "sector_name", "qcew_industry_code", "is_core_target"))


def states(spark: SparkSession) -> DataFrame:
    return literal_frame(spark, STATES, ("state_fips", "state_abbr", "state_name"))


def state_aliases(spark: SparkSession, include_territories: bool = True) -> DataFrame:
    """One row per (alias, state_fips): the postal code and the upper-cased name of each state.

    Turns the "abbreviation OR name" match into two plain equi-joins on one broadcast table.
    """
    rows = []
    for fips, abbr, name in STATES:
        if not include_territories and abbr in UNPREPARED_TERRITORIES:
            continue
        rows.append((abbr, fips))
        rows.append((name.upper(), fips))
    return literal_frame(spark, rows, ("alias", "state_fips"))


def with_state_names(df: DataFrame, spark: SparkSession, key: str = "state_fips") -> DataFrame:
    """Left-join state postal code and name on ``key``."""
    dim = F.broadcast(states(spark).withColumnRenamed("state_fips", "_sf"))
    return df.join(dim, df[key] == dim["_sf"], "left").drop("_sf")


def with_sector_names(df: DataFrame, spark: SparkSession, key: str = "qcew_industry_code") -> DataFrame:
    """Left-join sector code and name on the panel industry code ``key``."""
    dim = F.broadcast(
        sectors(spark).select(F.col("qcew_industry_code").alias("_ic"), "sector_code", "sector_name")
    )
    return df.join(dim, df[key] == dim["_ic"], "left").drop("_ic")
