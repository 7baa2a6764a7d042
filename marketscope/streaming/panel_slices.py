"""The raw panel kept current while slice files land one after another.

A later landing of a slice replaces the earlier one, in whatever order and batches they arrive. The panel
is stored by slice, and a batch rewrites only the slices that it brings. All of them switch together,
under the batch's number, so a batch that is replayed after a stop counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.panel import RAW_PANEL_COLUMNS, ingest_panel_slices
from marketscope.session import configure, ensure_checkpoint_dir, store
from marketscope.sources import tables
from marketscope.sources.sinks import current_version, publish_layer, publish_partitions, read_layer, read_partitions

PANEL, LANDINGS = "panel_by_slice", "slice_landings"
_SLICE = "source_file_name"


def merge_landings(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Bring one batch of raw rows into the stored panel, unless it is there already."""
    if batch_id <= int(current_version(spark, root, PANEL) or -1):
        return
    batch = store(batch, "landed")
    # The landings of a batch that was stopped before its panel rows count as not seen yet.
    known = read_layer(spark, root, LANDINGS, before=str(batch_id))
    landed = batch.groupBy(_SLICE).agg(F.max("loaded_at").alias("loaded_at"))
    if known is None:
        known = landed.limit(0)
    both = store(landed.join(known.withColumnRenamed("loaded_at", "had"), _SLICE, "full"), "slices")
    current = both.where("had is null or loaded_at >= had")
    rows = ingest_panel_slices(batch).join(current.select(_SLICE), _SLICE, "left_semi")
    stored = read_partitions(spark, root, PANEL)
    if stored is not None:
        # More rows of a landing that came in parts join those that are there.
        same = current.where("loaded_at = had").select(_SLICE)
        rows = rows.unionByName(stored.join(same, _SLICE, "left_semi").select(*rows.columns))
    rows = store(rows, "merged")
    replaced = [r[0] for r in current.select(_SLICE).collect()]
    publish_layer(both.select(_SLICE, F.greatest("loaded_at", "had").alias("loaded_at")), root, LANDINGS, str(batch_id))
    publish_partitions(rows, root, PANEL, str(batch_id), _SLICE, replaced)


def run_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = 1, file_glob: str = "*.parquet") -> None:
    """Take in every slice file that is there now and stop; a later call goes on from ``checkpoint``."""
    configure(spark)
    stream = tables.stream_files(spark, source, file_glob, files_per_batch)
    query = stream.writeStream.foreachBatch(lambda batch, batch_id: merge_landings(spark, batch, batch_id, root))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_panel(spark: SparkSession, root: str) -> DataFrame | None:
    """The raw panel as the last batch left it."""
    found = read_partitions(spark, root, PANEL)
    return found.select(*RAW_PANEL_COLUMNS) if found is not None else None


def panel_slices_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed slices of ``folder`` into a raw panel and return it.

    ``work_dir`` holds the stream's checkpoint and the panel; by default a new folder under the session's
    checkpoint folder.
    """
    root = work_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/panel-stream-{uuid.uuid4().hex[:12]}"
    run_stream(spark, tables.table_path(folder, tables.PANEL_SLICES), f"{root}/panel", f"{root}/checkpoint", files_per_batch=None, file_glob="*")
    return read_panel(spark, f"{root}/panel")
