"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.session import run_dir

SLICE_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of these files, not a
    recomputation, and later steps that use the table twice compute it once.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that what
    a Python worker makes of a batch stays small; a longer text is one batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)
        # Workers live on between tasks; their unused memory should not.
        pa.default_memory_pool().release_unused()
