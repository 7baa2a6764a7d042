"""Exact duplicates: texts that are equal once white-space runs count as one space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import text_of


def normalized(text: Column) -> Column:
    """Each run of spaces and tab..carriage return as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which row stays of each group of equal texts: ``key``, keep_id, group_size, kept, text_sha256.

    Rows are grouped by a 128-bit content hash, and the texts of a group are compared byte by byte,
    so a hash collision never joins different texts. Every row is returned. The smallest key stays;
    repeated rows that bear it are all marked kept, and so are the rows of a group in which every key
    is NULL. NULL counts as the empty text. Copies are counted before the shuffle, so a text that a
    large share of all rows repeats moves once per task.
    """
    clean = normalized(text_of(text))
    rows = documents.select(F.col(key).alias("key"), clean.alias("clean")).select("key", "clean", content_hash(F.col("clean")).alias("hash"))
    texts = rows.groupBy("hash", "clean").agg(F.min("key").alias("keep"), F.count(F.lit(1)).alias("size"))
    # SHA-256 tells apart texts that share the content hash; it need not be compared within a group.
    copies = texts.where("size > 1").select("hash", F.sha2("clean", 256).alias("sha"), "keep", "size")
    digests = rows.select("key", "hash", F.sha2("clean", 256).alias("sha"))
    return digests.join(copies, ["hash", "sha"], "left").select(
        F.col("key").alias(key),
        F.coalesce("keep", F.when(F.col("size").isNull(), F.col("key"))).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("key") == F.col("keep"), F.col("keep").isNull()).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
