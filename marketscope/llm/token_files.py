"""Token ids as flat binary files that training jobs memory-map.

A data set is a folder with three files for each of its parts, numbered in ascending key order:

- ``<part>.tokens``: the ids of all documents end to end, little-endian unsigned integers of two
  bytes, or of four where the vocabulary needs them;
- ``<part>.offsets``: unsigned 64-bit integers, where each document begins in the part, then its end;
- ``<part>.keys``: signed 64-bit integers, the documents' keys.

A manifest names the parts and how many tokens lie before each: a prefix sum over the part sizes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm import bpe
from marketscope.llm.batches import binaries, bounded, text_of
from marketscope.llm.tokens import _encoder
from marketscope.session import store

#: Stands for a NULL key in the files.
NO_KEY = np.iinfo(np.int64).min


def _local(folder: str) -> str:
    """The path of a folder that all executors mount; memory maps need one."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {url.scheme}://")
    return url.path


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, into token files; returns the manifest.

    Documents lie in ascending ``key`` order, NULL keys first; equal keys lie side by side in any
    order. NULL and empty texts are the end id alone. An attempt of a task writes files of its own
    name, and the manifest holds the attempt that succeeded, so a lost executor leaves no gap.
    """
    target = _local(folder)
    vocabulary = bpe.load_vocabulary(tokenizer)
    width = 2 if max(len(vocabulary.tokens.lengths) - 1, end_id) < 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer, None), TaskContext.get().partitionId()
        os.makedirs(target, exist_ok=True)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        files = {kind: open(os.path.join(target, f"{name}.{kind}"), "wb") for kind in ("tokens", "offsets", "keys")}
        documents = total = 0
        for batch in bounded(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            files["tokens"].write(ids.astype(f"<u{width}").tobytes())
            files["offsets"].write((total + offsets[:-1] + np.arange(batch.num_rows)).astype("<u8").tobytes())
            files["keys"].write(np.asarray(batch.column("key").fill_null(NO_KEY)).astype("<i8").tobytes())
            documents, total = documents + batch.num_rows, total + len(ids)
        files["offsets"].write(np.array([total], dtype="<u8").tobytes())
        for file in files.values():
            file.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents, "tokens": total}])

    rows = documents.select(F.col(key).cast("long").alias("key"), text_of(text).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
    written = store(ordered.mapInArrow(run, "part long, file string, documents long, tokens long"), "token-parts")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return written.select("*", F.coalesce(before, F.lit(0)).alias("base"), F.lit(width).alias("width"))


def read_token_files(manifest: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of token files: ``key``, start, n_tokens, tokens.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the ids as little-endian
    unsigned 32-bit integers.
    """
    source = _local(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["documents"]:
                continue
            path = os.path.join(source, row["file"])
            ids = np.memmap(f"{path}.tokens", dtype=f"<u{row['width']}", mode="r")
            offsets = np.memmap(f"{path}.offsets", dtype="<u8", mode="r").astype(np.int64)
            keys = np.memmap(f"{path}.keys", dtype="<i8", mode="r")
            begin = 0
            while begin < len(keys):
                end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + (1 << 20), "right")) - 1)
                cut = offsets[begin: end + 1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[begin:end], mask=keys[begin:end] == NO_KEY),
                    pa.array(cut[:-1] + row["base"]),
                    pa.array(np.diff(cut)),
                    binaries(ids[cut[0]: cut[-1]].astype("<u4").view(np.uint8), 4 * (cut - cut[0]), pa.binary()),
                ], names=[key, "start", "n_tokens", "tokens"])
                begin = end

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(parts, "part").mapInArrow(run, f"`{key}` long, start long, n_tokens long, tokens binary")
