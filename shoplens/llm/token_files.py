"""Token ids of a corpus in Parquet files that can be read in parts.

One row per document, ascending by id: ``ids`` is a list column with
dictionary encoding (a few bits per id), the ascending numbers are delta
encoded. Row groups and pages are small enough that Parquet's page index lets
a reader skip to a range of documents, and a reader of the counts alone never
touches the ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import slices
from shoplens.llm.tokens import encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each and write them
    in ascending order of doc_id (null ids first, equal ids by their text's
    hash). Null and empty texts are ``end_id`` alone."""
    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, sizes = encoder(tokenizer, end_id).encode(batch["text"])
            ends = np.append(0, np.cumsum(sizes))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.full(len(sizes), part, np.int32)),
                pa.array(start + ends[:-1]), pa.array(sizes),
                pa.ListArray.from_arrays(ends.astype(np.int32), ids)],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
     .mapInArrow(run, f"doc_id {kind}, part int, start_in_part long, n_tokens long, ids array<int>")
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#start_in_part", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``. Filters on doc_id and unused columns are not read."""
    files = spark.read.parquet(path)
    # One row for each file.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    return files.join(F.broadcast(begins), "part").select(
        "doc_id", (F.col("begin") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
