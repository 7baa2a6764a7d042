"""Text cleaning expressions shared by the loan, gazetteer and panel jobs.

They name their argument once wherever they can: nested in one another, every second mention would double the work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens a landed file uses for a missing value.
NULL_TOKENS = ("", "NULL", "null", "NaN", "nan")

# Whole words dropped from a county name to form its base key.
COUNTY_NAME_WORDS = ("CITY OF", "COUNTY", "PARISH", "BOROUGH", "CENSUS AREA", "MUNICIPIO", "MUNICIPALITY")

_BASE_WORDS_RE = r"\b(" + "|".join(w.replace(" ", r"\s") for w in COUNTY_NAME_WORDS) + r")\b"


def blank_to_null(col: Column) -> Column:
    """Trim and turn empty text into NULL."""
    return F.nullif(F.trim(col), F.lit(""))


def null_tokens(col: Column) -> Column:
    """NULL when the raw value is a missing-value token (compared after trimming)."""
    return F.when(~F.trim(col).isin(*NULL_TOKENS), col)


def clean_key(col: Column) -> Column:
    """Upper-case; every character other than A-Z, 0-9 and white space becomes a space;
    white space runs collapse to one space; trimmed. NULL becomes empty text."""
    up = F.upper(F.coalesce(col, F.lit("")))
    spaced = F.regexp_replace(up, r"[^A-Z0-9\s]", " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def exact_key(col: Column) -> Column:
    """Clean key without spaces."""
    return F.regexp_replace(F.upper(F.coalesce(col, F.lit(""))), r"[^A-Z0-9]+", "")


def base_key(col: Column) -> Column:
    """Clean key with the county-type words removed, without spaces."""
    stripped = F.regexp_replace(clean_key(col), _BASE_WORDS_RE, " ")
    return F.regexp_replace(stripped, r"[^A-Z0-9]", "")


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]+", "")


def sector_from_naics(naics: Column) -> Column:
    """First two NAICS digits as a panel industry code, with 44 and 45 merged into ``44_45``; NULL without a digit."""
    two = F.get(F.regexp_extract_all(digits_only(naics), F.lit("^[0-9]{1,2}"), F.lit(0)), F.lit(0))
    return F.regexp_replace(two, "^4[45]$", "44_45")


def clean_amount(col: Column) -> Column:
    """Money text to ``decimal(18,2)``: drop ``$`` and ``,``; ``(x)`` means ``-x``; junk is NULL."""
    t = F.trim(F.translate(col, "$,", ""))
    t = F.regexp_replace(t, r"^\((.*)\)$", "-$1")
    return t.try_cast("decimal(18,2)")


def clean_integer(col: Column) -> Column:
    """Integer text that may hold thousands separators; junk is NULL."""
    return F.trim(F.translate(col, ",", "")).try_cast("bigint")


def parse_date(col: Column, formats=("M/d/yyyy", "yyyy-MM-dd")) -> Column:
    """First of the listed formats that parses; otherwise NULL."""
    t = F.trim(col)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])
