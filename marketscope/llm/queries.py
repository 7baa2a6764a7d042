"""One function of (session, input folder) for each job, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.llm import exact_dedup, fingerprints, html_text, infilling, language_id, near_dedup, packing, passages, token_files, tokens, toxicity
from marketscope.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(divisor: int) -> Column:
    """CRC-32 of the document's number as text, modulo ``divisor``: splits off held-out rows."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; number of tokens and digests of ids and decoded text."""
    documents = _table(spark, folder, "documents")
    lexicon = tokens.frequent_word_file(documents, tokenizer_path())
    return tokens.round_trip(documents, tokenizer_path(), lexicon=lexicon).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files and read them back with their checksums."""
    target = work_folder(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, folder, "documents"), target, tokenizer_path())
    back = token_files.read_token_files(manifest, target)
    return back.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 tokens."""
    return packing.pack(packing.document_pieces(_table(spark, folder, "documents"), tokenizer_path()))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(_remainder(4) != 2))
    scored = toxicity.score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    documents = _table(spark, folder, "documents")
    model = language_id.fit_languages(documents.where(_remainder(3) != 1))
    return language_id.identify(documents, model, keep=["doc_id"]).select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), size=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 13 words that a document with a smaller number holds too."""
    cut = passages.without_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put back."""
    made = infilling.restore(infilling.fill_in_middle(_table(spark, folder, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
