"""Raw texts that could not be read as a number or date, and the rows that hold them.

A text is unreadable if it says something but its reader gives NULL. Each table is scanned once: its
rows are marked with the columns concerned, and only marked rows go on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.text import NULL_TOKENS, blank_to_null, clean_amount, clean_integer, parse_date
from marketscope.operators.loans import header_sources
from marketscope.operators.panel import RAW_PANEL_SCHEMA, typed_column_sql

MARKS = "unreadable_columns"
#: How the prepared loan table reads its typed columns.
LOAN_READERS = {
    "gross_approval_amount": clean_amount, "initial_approval_amount": clean_amount, "current_approval_amount": clean_amount,
    "approval_date": parse_date, "fiscal_year": clean_integer, "jobs_supported": clean_integer,
}


def panel_tests(slices: DataFrame) -> dict[str, Column]:
    """Whether a row's text is unreadable, for each slice column that becomes a number.

    The tokens of landed files for a missing value are not unreadable.
    """
    present = {c.lower(): c for c in slices.columns}
    return {
        present[name]: ~F.trim(F.col(name)).isin(*NULL_TOKENS) & F.expr(typed_column_sql(name, dtype)).isNull()
        for name, dtype in RAW_PANEL_SCHEMA if dtype in ("int", "bigint", "double") and name in present}


def loan_tests(extract: DataFrame) -> dict[str, Column]:
    """Whether a row's text is unreadable, for each column of the loan export that is read as amount, date or integer."""
    sources = header_sources(extract.columns)
    texts = {source: (reader, F.col(f"`{source}`")) for target, reader in LOAN_READERS.items() if (source := sources[target])}
    return {source: blank_to_null(text).isNotNull() & reader(text).isNull() for source, (reader, text) in texts.items()}


def unreadable_rows(df: DataFrame, tests: Mapping[str, Column]) -> DataFrame:
    """Whole rows with an unreadable text, repeated ones too, and the names of their columns with one."""
    marks = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]).cast("array<string>"))
    return df.withColumn(MARKS, marks).where(F.size(MARKS) > 0)


def unreadable_counts(rows: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows for each column and exact text among rows that ``unreadable_rows`` found."""
    texts = [
        F.when(F.array_contains(MARKS, name), F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("string").alias("raw_text")))
        for name in columns]
    found = rows.select(F.explode(F.array_compact(F.array(*texts))).alias("found"))
    counts = found.groupBy("found.column_name", "found.raw_text").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.lit(table).alias("table_name"), "column_name", "raw_text", "row_count")
