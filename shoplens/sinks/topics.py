"""Publish routed records to message-broker topics.

The collector and the change router name each record's topic in a
``topic`` column; with a Kafka broker the same rows go straight to those
topics. Where no broker exists the keyed Parquet topic tables of
:mod:`shoplens.plans.jobs` hold the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def to_kafka_rows(routed: DataFrame, key: str | None = None) -> DataFrame:
    """Kafka sink rows: ``topic``, ``value`` and an optional ``key`` column
    (records are unkeyed by default, spreading them over topic partitions)."""
    cols = ["topic", "value"] + ([f"CAST({key} AS STRING) AS key"] if key else [])
    return routed.selectExpr(*cols)


def write_kafka(routed: DataFrame, servers: str, key: str | None = None) -> None:
    """Append a batch of routed rows to their topics."""
    (to_kafka_rows(routed, key).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def stream_to_kafka(routed: DataFrame, servers: str, checkpoint: str,
                    key: str | None = None) -> StreamingQuery:
    """Continuously append a stream of routed rows to their topics."""
    return (to_kafka_rows(routed, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).start())
