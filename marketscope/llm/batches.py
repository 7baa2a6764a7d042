"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_of(column: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bounded(batches: Iterable[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column`` each, never cutting a row.

    Working arrays are several times as large as the text, so this bounds a task's memory whatever
    the batch size and text lengths are. Only a single longer text exceeds the limit.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
        after = np.cumsum(sizes)
        begin = 0
        while begin < batch.num_rows:
            read = int(after[begin] - sizes[begin])
            end = max(begin + 1, int(np.searchsorted(after, read + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list array of ``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values).cast(kind))


def binaries(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A string or binary array of the bytes of ``data`` cut at ``offsets``."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(np.ascontiguousarray(data))])


def with_text_columns(
    documents: DataFrame, add: Callable[..., Sequence[pa.Array]], fields: str, keep: Sequence[str] | None = None, text: str = "text", given: Sequence[str] = (),
) -> DataFrame:
    """Columns ``keep`` of ``documents`` (default: all) and new ones computed from whole texts.

    ``add`` turns a string array (NULL read as the empty text), and the arrays of the columns ``given``, into
    an array for each of ``fields``, a DDL string. New columns replace kept ones of the same name. Rows are neither shuffled nor reordered,
    so a filter on a new column keeps whole documents without moving them.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in (documents.columns if keep is None else keep) if c not in new.names]
    carried = StructType([StructField(f"kept{k}", documents.schema[c].dataType) for k, c in enumerate(keep)])
    # A text that is kept as it is goes to Python once.
    again = text in keep and isinstance(documents.schema[text].dataType, StringType)
    source = f"kept{keep.index(text)}" if again else "text"
    rows = documents.select(
        *[F.col(f"`{c}`").alias(f"kept{k}") for k, c in enumerate(keep)], *([] if again else [text_of(f"`{text}`").alias("text")]),
        *[F.col(f"`{c}`").alias(f"given{k}") for k, c in enumerate(given)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, source):
            added = add(batch.column(source).fill_null(""), *batch.columns[batch.num_columns - len(given):])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *added], names=[*carried.names, *new.names])

    return rows.mapInArrow(run, StructType([*carried, *new])).toDF(*keep, *new.names)
