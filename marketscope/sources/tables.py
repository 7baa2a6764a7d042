"""Reading the landed input tables.

Inputs arrive as one Parquet dataset per table in a folder (``<folder>/<name>.parquet``), all
columns text as exported. Readers only declare the scan; column pruning and filter pushdown are
left to the optimizer, so a job that needs three columns reads three columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PANEL_SLICES = "panel_slices"
LOAN_EXTRACT = "loan_extract"
COUNTY_GAZETTEER = "county_gazetteer"
#: About how much of its files a stream takes into one batch.
BATCH_BYTES = 512 << 20


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_files(spark: SparkSession, path: str, file_glob: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at or below ``path`` as a stream.

    A batch has ``files_per_batch`` files, or about ``BATCH_BYTES``: its fixed cost is then not paid for every small file.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": file_glob}
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    schema = spark.read.options(**options).parquet(path).schema
    return spark.readStream.schema(schema).options(**options, **limit).parquet(path)


def panel_slices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PANEL_SLICES)


def loan_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOAN_EXTRACT)


def county_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTY_GAZETTEER)
