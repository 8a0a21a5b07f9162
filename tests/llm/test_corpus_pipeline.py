"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline
from shoplens.llm import packing


def test_copies_alike_to_80_percent_are_dropped(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:-20] + [f"x{i}" for i in range(20)]),
             " ".join(words[:-60] + [f"y{i}" for i in range(60)])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"] for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()}
    assert len(kept) == 2 and 2 in kept


def test_packed_documents_hold_their_tokens(spark):
    docs = spark.createDataFrame([(i, f"Some words of text {i}. " * 9 * i) for i in range(40)], "doc_id long, text string")
    placed = corpus_pipeline.packed_sequences(spark, docs, "")
    lengths = {r["sequence_id"]: r["n"] for r in placed.groupBy("sequence_id").agg({"length": "sum"}).toDF(
        "sequence_id", "n").collect()}
    found = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(placed).collect()}
    assert found == lengths and max(found.values()) <= packing.CAPACITY
