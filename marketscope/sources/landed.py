"""Readers for landed text files: panel slice CSVs, the loan export CSV and the county gazetteer.

All values are read as text (leading zeros matter); typing happens in the jobs. Lineage columns
record which file a row came from and when it was loaded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.panel import REQUIRED_SLICE_COLUMNS, MissingColumnsError

_BOM = "﻿"


def _clean_header(name: str) -> str:
    return name.replace(_BOM, "").strip().lower()


def read_panel_slices(
    spark: SparkSession, paths, loaded_at: datetime, source_url: str | None = None
) -> DataFrame:
    """Slice CSVs as text with trimmed, lower-cased headers and lineage columns.

    Files are grouped by header so that each group is one CSV scan; groups are unioned by name,
    missing columns becoming NULL. A file whose header lacks a required column is rejected.
    """
    if isinstance(paths, str):
        paths = [paths]
    by_header: dict[tuple, list[str]] = {}
    for path in paths:
        header = spark.read.option("header", True).csv(path).columns
        by_header.setdefault(tuple(_clean_header(c) for c in header), []).append(path)
    frames = []
    for header, files in by_header.items():
        missing = [c for c in REQUIRED_SLICE_COLUMNS if c not in header]
        if missing:
            raise MissingColumnsError(f"slice files {files} lack required columns: {', '.join(missing)}")
        raw = (
            spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(files)
        )
        renamed = raw.toDF(*header)
        frames.append(
            renamed.select(
                F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file_name"),
                (F.lit(source_url) if source_url else F.col("_metadata.file_path")).alias("source_url"),
                F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
                *[F.col(f"`{c}`") for c in header],
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_loan_extract(spark: SparkSession, path: str) -> DataFrame:
    """The loan export CSV as text; rows with more fields than the header are left to ``rejected_rows``.

    Quoted fields may contain doubled quotes; a byte-order mark on the first header is removed.
    Short rows are kept with NULLs, as the export pads missing trailing fields; so is a row that only
    ends in a comma too many.
    """
    header = [_clean_header(c) for c in spark.read.option("header", True).csv(path).columns]
    schema = ", ".join(f"`{c}` string" for c in header) + ", _more string"
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.where(F.col("_more").isNull()).drop("_more")


def rejected_rows(spark: SparkSession, path: str, pad_short_rows: bool = True) -> DataFrame:
    """Rows of header CSV files that don't have the header's number of fields: source_file, reason and the row's text.

    With ``pad_short_rows`` only over-long rows are listed: exactly those that ``read_loan_extract`` leaves out.
    Without it, short ones are too: those for which ``load_loans_raw`` stops. All files of ``path`` need the same header.
    """
    columns = spark.read.option("header", True).csv(path).columns
    fields = ", ".join(f"f{k} string" for k in range(len(columns)))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("record"))
    header = lines.first()
    if header is None:
        return lines.select("source_file", F.lit("").alias("reason"), "record")

    def parsed(schema: str):
        return F.from_csv("record", schema, {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "wrong"})

    too_long = parsed(f"{fields}, more string")["more"].isNotNull()
    uneven = parsed(f"{fields}, wrong string")["wrong"].isNotNull()
    reason = F.when(too_long, "too many fields")
    if not pad_short_rows:
        reason = reason.when(uneven, "wrong number of fields")
    rows = lines.where((F.trim("record") != "") & (F.col("record") != header["record"]))
    return rows.withColumn("reason", reason).where("reason is not null").select("source_file", "reason", "record")


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """A tab- or pipe-delimited gazetteer text file with an upper-cased header row.

    Returns every column as text; ``GEOID`` and ``NAME`` are required.
    """
    lines = spark.read.text(path)
    first = lines.first()
    if first is None:
        raise MissingColumnsError("gazetteer file is empty")
    header = [h.replace(_BOM, "").strip().upper() for h in _split_line(first["value"])]
    for required in ("GEOID", "NAME"):
        if required not in header:
            raise MissingColumnsError(f"gazetteer lacks column {required}")
    parts = F.split(F.col("value"), r"\t|\|")
    body = lines.where(F.col("value") != first["value"])
    return body.select(*[F.trim(parts[i]).alias(h.lower()) for i, h in enumerate(header)])


def _split_line(line: str) -> list[str]:
    import re

    return re.split(r"\t|\|", line)


def load_panel_raw(spark: SparkSession, path: str, file_glob: str = "*.csv*") -> DataFrame:
    """Positional typed load of raw-panel CSV files (plain or gzip) written in raw column order.

    Missing-value tokens become NULL, unparsable numbers become NULL, and rows with too few or too
    many fields are kept with the fields they have.
    """
    from marketscope.operators.panel import RAW_PANEL_SCHEMA, typed_column_sql

    text_schema = ", ".join(f"`{c}` string" for c, _ in RAW_PANEL_SCHEMA)
    raw = (
        spark.read.schema(text_schema).option("header", True).option("escape", '"')
        .option("mode", "PERMISSIVE").option("pathGlobFilter", file_glob).csv(path)
    )
    return raw.selectExpr(*[f"CAST({typed_column_sql(c, t)} AS {t}) AS {c}" for c, t in RAW_PANEL_SCHEMA])


def load_loans_raw(spark: SparkSession, path: str) -> DataFrame:
    """Positional typed load of the prepared loan CSV; a row with the wrong number of fields aborts.

    Fields are trimmed; empty text, ``NULL`` and ``null`` become NULL; unparsable values become NULL.
    """
    from marketscope.operators.loans import PREPARED_LOAN_SCHEMA

    text_schema = ", ".join(f"`{c}` string" for c, _ in PREPARED_LOAN_SCHEMA)
    raw = (
        spark.read.schema(text_schema).option("header", True).option("escape", '"')
        .option("mode", "FAILFAST").option("enforceSchema", True)
        .option("columnPruning", False)  # rows are checked whichever columns are read
        .csv(path)
    )
    exprs = []
    for col, dtype in PREPARED_LOAN_SCHEMA:
        value = f"CASE WHEN trim(`{col}`) IN ('', 'NULL', 'null') THEN NULL ELSE trim(`{col}`) END"
        exprs.append(f"{value} AS {col}" if dtype == "string" else f"try_cast({value} AS {dtype}) AS {col}")
    return raw.selectExpr(*exprs)
