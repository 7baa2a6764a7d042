"""Per-market loan totals kept current while the loan export arrives as a stream.

New export files are read with Structured Streaming. Each micro-batch is prepared and staged like
the batch job and reduced to market x lender sums, which are stored as a small table of their own:
a batch costs what its own rows cost, however long the history is. Once ``MERGED`` tables of one level have
gathered, they are added up into one of the next level, so a sum is rewritten only as often as there are
levels (their number grows with the logarithm of the batches), and readers add up few tables.

A table is named by the batches that it covers and counts once it is committed. A batch replayed after a
restart is known by its number and not added again; an unfinished merge leaves the tables it read as they
were, and a later batch makes up for it. Totals do not depend on batch boundaries or row order because they
are sums and counts.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.lending import MARKET_KEY, eligible_loans
from marketscope.operators.loans import build_county_lookup, prepare_loan_extract, stage_loans
from marketscope.session import configure, ensure_checkpoint_dir
from marketscope.sources import tables
from marketscope.sources.sinks import append_history, history_paths

SUMS = "market_lender_sums"
SUMS_SCHEMA = (
    "state_fips string, county_fips string, qcew_industry_code string, year int, quarter int, lender_name string, "
    "n bigint, gross decimal(38,2), initial decimal(38,2), current decimal(38,2), jobs bigint"
)
#: Tables of one level that are added up into one of the next.
MERGED = 8
TOTAL_COLUMNS = MARKET_KEY + (
    "sba_loan_count", "sba_gross_approval_amount", "sba_initial_approval_amount",
    "sba_current_approval_amount", "sba_jobs_supported", "active_lender_count",
    "loans_missing_lender_name",
)


def batch_partials(batch: DataFrame, lookup: DataFrame, spark: SparkSession) -> DataFrame:
    """Per market x lender sums of one batch of raw export rows."""
    staged = stage_loans(prepare_loan_extract(batch, lookup, spark), spark)
    return eligible_loans(staged).groupBy(*MARKET_KEY, "lender_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross").cast("decimal(38,2)").alias("gross"),
        F.sum("initial").cast("decimal(38,2)").alias("initial"),
        F.sum("current").cast("decimal(38,2)").alias("current"),
        F.sum("jobs").cast("bigint").alias("jobs"),
    )


def added_up(sums: DataFrame) -> DataFrame:
    """Market x lender sums of several tables, one row a key."""
    return sums.groupBy(*MARKET_KEY, "lender_name").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("gross").cast("decimal(38,2)").alias("gross"),
        F.sum("initial").cast("decimal(38,2)").alias("initial"),
        F.sum("current").cast("decimal(38,2)").alias("current"),
        F.sum("jobs").cast("bigint").alias("jobs"),
    )


def market_totals(state: DataFrame) -> DataFrame:
    """Market rows from market x lender sums with one row a key."""
    named = F.col("lender_name").isNotNull()
    return state.groupBy(*MARKET_KEY).agg(
        F.sum("n").cast("bigint").alias("sba_loan_count"),
        F.sum("gross").cast("decimal(38,2)").alias("sba_gross_approval_amount"),
        F.sum("initial").cast("decimal(38,2)").alias("sba_initial_approval_amount"),
        F.sum("current").cast("decimal(38,2)").alias("sba_current_approval_amount"),
        F.sum("jobs").cast("bigint").alias("sba_jobs_supported"),
        F.count("lender_name").alias("active_lender_count"),
        F.coalesce(F.sum(F.when(~named, F.col("n"))), F.lit(0)).cast("bigint").alias("loans_missing_lender_name"),
    ).select(*TOTAL_COLUMNS)


class Sums(NamedTuple):
    """A stored table of sums: the batches it covers, how often its rows were merged, and where it lies."""

    first: int
    last: int
    level: int
    path: str


def stored_sums(spark: SparkSession, state_root: str) -> list[Sums]:
    """The tables that together hold every batch once, in order of batches."""
    found = [Sums(*map(int, name.split("-")), path) for name, path in history_paths(spark, state_root, SUMS).items()]
    # A merged table begins with the first batch it covers and replaces all tables up to its last.
    found.sort(key=lambda t: (t.first, -t.last, -t.level))
    current: list[Sums] = []
    for table in found:
        if not current or table.first > current[-1].last:
            current.append(table)
    return current


def _read(spark: SparkSession, stored: list[Sums]) -> DataFrame:
    if not stored:
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(SUMS_SCHEMA).parquet(*[table.path for table in stored])


def _write(sums: DataFrame, state_root: str, first: int, last: int, level: int) -> None:
    append_history(sums, state_root, SUMS, f"{first:012d}-{last:012d}-{level}")


def merge_sums(spark: SparkSession, state_root: str) -> None:
    """Add up the newest tables wherever ``MERGED`` neighbours of one level have gathered."""
    while True:
        stored = stored_sums(spark, state_root)
        newest = [table for table in stored[-MERGED:] if table.level == stored[-1].level]
        if len(newest) < MERGED:
            return
        _write(added_up(_read(spark, newest)), state_root, newest[0].first, newest[-1].last, newest[0].level + 1)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lookup: DataFrame, state_root: str) -> None:
    """Add one micro-batch to the totals, unless it is in them already."""
    merge_sums(spark, state_root)
    stored = stored_sums(spark, state_root)
    if not stored or batch_id > stored[-1].last:
        _write(batch_partials(batch, lookup, spark), state_root, batch_id, batch_id, 0)


def run_stream(
    spark: SparkSession,
    source_dir: str,
    gazetteer: DataFrame,
    state_root: str,
    checkpoint: str,
    file_glob: str = f"{tables.LOAN_EXTRACT}*.parquet",
    files_per_batch: int | None = 1,
) -> None:
    """Process every export file present now (available-now trigger) and stop.

    A state folder belongs to the checkpoint it was started with; another one is refused.
    """
    configure(spark)
    if stored_sums(spark, state_root) and not _exists(spark, checkpoint):
        # Batch ids start at 0 again under a new checkpoint and would pass for merged ones.
        raise ValueError(f"{state_root} holds totals of another stream; use its checkpoint, or a new state folder")
    lookup = build_county_lookup(gazetteer)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, lookup, state_root)

    query = (
        tables.stream_files(spark, source_dir, file_glob, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """Per-market totals of all batches so far."""
    return market_totals(added_up(_read(spark, stored_sums(spark, state_root))))


def loan_market_totals_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the loan export of ``folder`` into per-market totals and return the final table.

    ``work_dir`` holds the stream checkpoint and the stored sums; by default a fresh folder under
    the session's checkpoint folder.
    """
    root = work_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/loan-stream-{uuid.uuid4().hex[:12]}"
    run_stream(
        spark, tables.table_path(folder, tables.LOAN_EXTRACT), tables.county_gazetteer(spark, folder), f"{root}/state",
        f"{root}/checkpoint", file_glob="*", files_per_batch=None)
    return read_totals(spark, f"{root}/state")
