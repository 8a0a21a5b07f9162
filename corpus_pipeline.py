"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage takes what the one before it
kept, as (doc_id, text, lang, source, n_chars), and is written to the shared
folder, so a lost executor never costs more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm import decontamination, near_duplicates, packing, queries
from shoplens.llm.common import stored, table, unused
from shoplens.llm.quality import with_quality


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text scores as bad."""
    score = unused(docs, "score")
    return (with_quality(docs, queries.quality_model(spark, sf_dir), score)
            .where(F.col(score) >= queries.GOOD_ENOUGH).select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, alike to 80 % or more."""
    return near_duplicates.distinct_documents(docs, percent=80)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, ``ids``, with their places in training sequences."""
    pieces = packing.encoded_pieces(docs, queries.tokenizer_file("byte_bpe_50k.json"))
    return packing.placed(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
