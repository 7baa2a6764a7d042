"""From raw documents to packed training sequences: each stage works on what the one before kept.

A stage takes the session, the documents so far and the input folder, and returns documents with the
same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.llm import exact_dedup, language_id, near_dedup, packing, toxicity
from marketscope.llm.queries import tokenizer_path
from marketscope.session import store

#: Documents at or above this toxicity are left out.
MOST_TOXIC = 0.3


_ROW = "corpus_row"
_FOUND = "corpus_found"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, written with a number for each row: ``doc_id`` may be NULL or repeated."""
    return store(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered")


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Numbered rows whose number is in ``kept``, without the number."""
    return rows.join(kept.select(_ROW), _ROW, "left_semi").drop(_ROW)


def _keep_first(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The numbered row with the smallest ``doc_id`` of each group; one without an id only if all are."""
    members = groups.select(_ROW, F.col(group).alias("group")).join(rows.select(_ROW, "doc_id"), _ROW)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _ROW)
    return _keep(rows, members.groupBy("group").agg(F.min(order).alias("first")).select(f"first.{_ROW}"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that their most similar labelled examples call toxic.

    Every whole text is read, however long. NULL and empty ones stay unless most such examples are toxic.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, score=_FOUND, evidence=f"{_FOUND}_by")
    return scored.where(F.col(_FOUND) < MOST_TOXIC).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without a letter, so NULL and empty texts too.

    Text in a language that the model doesn't know stays.
    """
    found = language_id.identify(docs, language_id.fit_languages(docs), language=_FOUND, score=f"{_FOUND}_score")
    return found.where(~F.col(_FOUND).eqNullSafe(language_id.UNKNOWN)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of equal texts."""
    rows = _numbered(docs)
    return _keep_first(rows, exact_dedup.duplicate_groups(rows, key=_ROW), "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share 80 % of their five-word shingles."""
    rows = _numbered(docs)
    return _keep_first(rows, near_dedup.near_duplicates(rows, key=_ROW), "component_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of 1024."""
    return packing.pack(packing.document_pieces(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
