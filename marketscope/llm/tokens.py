"""BPE encoding and decoding of a document table.

The words of all documents are counted, and the most frequent ones are compiled into an automaton
file that every worker memory-maps (see ``bpe``). All other words are merged exactly, so the number
of compiled words sets the speed and never the ids.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import bpe
from marketscope.llm.batches import binaries, bounded, lists, text_of
from marketscope.llm.wordhash import text_bytes
from marketscope.session import store

FREQUENT_WORDS = 30_000
LONGEST_WORD = 32


@lru_cache(maxsize=2)
def _encoder(path: str, lexicon: str | None) -> bpe.Encoder:
    """One encoder a worker, so that merged words are remembered from task to task."""
    return bpe.Encoder(path, bpe.Lexicon.open(SparkFiles.get(lexicon)) if lexicon else None)


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of up to 32 bytes occurs in all texts: word (binary), n (long)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts = bpe.word_starts(data, bounds)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            short = ends - starts <= LONGEST_WORD
            found = bpe.byte_words(data, starts[short], ends[short]).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    found = documents.select(text_of(text).alias("text")).mapInArrow(count, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_word_file(documents: DataFrame, tokenizer: str, text: str = "text", words: int = FREQUENT_WORDS) -> str:
    """Compile the ``words`` most frequent words and ship the file to all executors; its name there.

    Only these words reach the driver. Ties go to the word that sorts first.
    """
    # A histogram of counts, 8 steps a doubling, tells which words can be among them: without it every
    # task would send its own most frequent ones.
    counts = store(word_counts(documents, text).where("n > 1").withColumn("step", F.floor(8 * F.log2("n"))), "word-counts")
    least = seen = 0
    for row in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        least, seen = row["step"], seen + row["count"]
        if seen >= words:
            break
    top = counts.where(F.col("step") >= least).coalesce(8).orderBy(F.desc("n"), "word").limit(words).collect()
    vocabulary = bpe.load_vocabulary(tokenizer)
    name = f"words-{uuid.uuid4().hex}.automaton"
    path = os.path.join(tempfile.mkdtemp(prefix="marketscope-words-"), name)
    bpe.Lexicon.compile((bytes(row.word) for row in top), vocabulary).save(path)
    documents.sparkSession.sparkContext.addFile(path)
    return name


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, lexicon: str | None, key: str) -> Iterator[pa.RecordBatch]:
    """Batches of key and text as batches of ``key`` and ids."""
    encoder = _encoder(tokenizer, lexicon)
    for batch in bounded(batches, "text"):
        ids, offsets = encoder.encode(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("key"), lists(ids, offsets, pa.int32())], names=[key, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer: str, ids: str) -> Iterator[pa.RecordBatch]:
    """The same batches with the text of their ids as a last column."""
    vocabulary = bpe.load_vocabulary(tokenizer)
    for whole in batches:
        for batch in (whole.slice(at, 300) for at in range(0, whole.num_rows, 300)):
            column = pa.concat_arrays([batch.column(ids)])
            sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0)).astype(np.int64)
            data, at = vocabulary.tokens.join(np.asarray(column.flatten()).astype(np.int64))
            offsets = at[np.append(0, np.cumsum(sizes))]
            raw = binaries(data, offsets, pa.binary())
            try:
                text = raw.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, "decoded"])


def encode(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", lexicon: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``key``, ids (array<int>).

    NULL and empty texts have no ids. A special token's string in a text gives its id, as the
    tokenizers library does by default. Repeated rows and NULL keys stay as they are; other columns
    are left out. ``lexicon`` is a file from ``frequent_word_file``; ids don't depend on it.
    """
    rows = documents.select(F.col(key).alias("key"), text_of(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encoded(batches, tokenizer, lexicon, key), f"`{key}` {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its token ids, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters; NULL ids give an empty text.
    """
    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(lambda batches: _decoded(batches, tokenizer, ids), f"{fields}, decoded string")


def round_trip(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", lexicon: str | None = None) -> DataFrame:
    """``decode(encode(documents))`` in one pass: ``key``, ids, decoded.

    Each task needs one Python worker rather than two, and ids don't travel back to be decoded.
    """
    rows = documents.select(F.col(key).alias("key"), text_of(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _decoded(_encoded(batches, tokenizer, lexicon, key), tokenizer, "ids"),
        f"`{key}` {kind}, ids array<int>, decoded string",
    )
