"""The operators applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns its operator's full
result, one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import near_duplicates as duplicates
from shoplens.llm import (alignment, decontamination, fingerprints, hard_negatives, main_text, packing,
                          token_counts, url_rules)
from shoplens.llm import perspectives as dialogues
from shoplens.llm.common import table
from shoplens.llm.quality import QualityModel, fit_quality, with_quality
from shoplens.llm.token_files import read_token_files, write_token_files
from shoplens.llm.tokens import with_ids_crc32
from shoplens.session import run_dir

GOOD_ENOUGH = 0.3  # quality score from which a document is kept
HOST_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, on which no model is fitted."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fitted on the folder's labelled documents that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", "quality")
    return fit_quality(table(spark, folder, "documents"), labels)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies among all documents and mark the one to keep."""
    return duplicates.near_duplicates(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = packing.encoded_pieces(table(spark, folder, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"))
    return packing.placed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality and say which are good enough."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_quality(docs, quality_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in all documents, also with changed values."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "share", "changed").distinct()


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url. Rules are mined from the labels of
    those documents whose number ends a page's path."""
    pages = table(spark, folder, "pages")
    number = F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.select("url", F.when(number != "", number.cast("long")).alias("doc_id"))
    rules = url_rules.mined_rules(labelled.join(labels, "doc_id").select("url", "bad"))
    return url_rules.judged_urls(pages, HOST_RULES, rules)


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each speaker's point of view."""
    return dialogues.perspectives(table(spark, folder, "conversations"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it."""
    return fingerprints.fingerprints_with_next(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every page's main text."""
    pages = table(spark, folder, "pages")
    return main_text.extracted_pages(pages, main_text.fit_block_classifier(pages))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and describe what they hold."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return with_ids_crc32(read_token_files(spark, path))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two tokenizers over every document."""
    return alignment.aligned_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and mark those over 512."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for one embedding in a hundred among all. A seventh
    of the labels moves on by one, so that close vectors also differ in label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)
