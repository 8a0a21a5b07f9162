"""Topic records as job input.

A broker's record is named by its topic, partition and offset together:
offsets of different partitions overlap, and a record may be delivered again.
The jobs read landed tables, whose rows carry one number in log order. Here
records become such rows. Records of one device, order, line or user share a
partition, so the number keeps their order, and a second delivery gets the
same number, which the jobs' keyed merges count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json import is_object, with_parsed
from shoplens.operators.changes import ROUTES, ROW_DATA, SHOP_SCHEMA
from shoplens.operators.logs import EVENT, STARTUP
from shoplens.session import configure

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
LOG_TOPICS = [STARTUP, EVENT]
# Each topic's table and an operation that the router sends there.
CHANGE_TOPICS = {topic: (table, op) for table, op, topic in reversed(ROUTES)}

# Room in a record's number; offsets take the remaining 51 bits.
PARTITIONS, TOPICS = 1 << 10, 1 << 2


def read_kafka_topics(spark: SparkSession, servers: str, topics: list[str],
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to topics of JSON strings. Needs the Kafka connector on the
    classpath; starts at the given offsets when the checkpoint holds none."""
    configure(spark)
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORDS]))


def read_landed_records(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Records that a broker's sink landed as Parquet files, as a stream."""
    configure(spark)
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def record_number(topics: list[str]) -> Column:
    """One number for a record's offset, partition and topic, rising with the
    offset. Fails where a partition or an offset is too large for it."""
    place = F.array_position(F.lit(topics), F.col("topic")).cast("long") - 1
    number = F.col("offset") * (PARTITIONS * TOPICS) + F.col("partition") * TOPICS + place
    fits = (F.col("partition").between(0, PARTITIONS - 1)
            & F.col("offset").between(0, (1 << 51) - 1))
    return F.when(fits, number).otherwise(F.raise_error(F.concat_ws(
        " ", F.lit("no number for record"), "topic", "partition", "offset")).cast("long"))


def logs_of(records: DataFrame) -> DataFrame:
    """Records of the log topics as received app logs: the record's time is the
    receive time, its value the body."""
    return records.where(F.col("topic").isin(LOG_TOPICS)).select(
        record_number(LOG_TOPICS).alias("log_id"), F.col("timestamp").alias("received_at"),
        F.col("value").alias("body"))


def changes_of(records: DataFrame) -> DataFrame:
    """Records of the change topics as change entries of one row each. Topics
    don't say whether a user was inserted or updated; the jobs treat both alike."""
    def named(part: int) -> Column:
        pairs = [F.lit(x) for topic, route in CHANGE_TOPICS.items() for x in (topic, route[part])]
        return F.create_map(*pairs)[F.col("topic")]
    return records.where(F.col("topic").isin(list(CHANGE_TOPICS))).select(
        record_number(list(CHANGE_TOPICS)).alias("change_id"), F.col("timestamp").alias("executed_at"),
        F.lit(SHOP_SCHEMA).alias("database_name"), named(0).alias("table_name"),
        F.lit(ROW_DATA).alias("entry_type"), named(1).alias("op"), F.array("value").alias("rows"))


def unusable_records(records: DataFrame) -> DataFrame:
    """Records of any topic whose value is not a JSON object."""
    parsed = with_parsed(records, "value", [])
    return parsed.where(~is_object(F.col("_p"), F.col("value"))).drop("_p")
