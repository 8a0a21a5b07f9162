"""Readers for the raw tables, as batch or as stream, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLES
from shoplens.session import configure


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Scan one raw table with its declared schema; filters and projections
    applied later reach the Parquet scan.

    The session gets the settings that the jobs rely on (UTC days among
    them), also when the caller built it. A scan splits by file and row group;
    for a table written as one group, ``partitions`` deals its rows out anew.
    """
    configure(spark)
    rows = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return rows.repartition(partitions) if partitions else rows


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of landed Parquet files.

    ``root/<name>.parquet`` may be a single file or a folder that keeps
    receiving files; either way new files become new micro-batches, oldest
    first.
    """
    configure(spark)
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_file(spark, path):
        # A single landed file: stream its folder, restricted to that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
