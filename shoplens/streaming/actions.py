"""What people do in the app, with posts that the app sent again counted once.

A post is a retry if the same body came at most ``span`` before it. Posts may
land days late and in any order, so a landed post can turn a later one into a
retry after that was counted. Events are therefore kept by day, and a
micro-batch counts anew the days that its posts can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.json import fields, is_object, with_parsed
from shoplens.functions.values import epoch_millis, utc_day
from shoplens.operators.logs import is_startup
from shoplens.sinks.keyed import KeyedTable, exists
from shoplens.sources.tables import read_stream
from shoplens.streaming.jobs import start

SPAN_MS = 60_000
DAY_MS = 86_400_000


def posted_events(app_logs: DataFrame) -> DataFrame:
    """Named events: ``log_id``, ``ts``, ``day``, ``evid`` and ``body_id``, a
    digest that equal bodies share."""
    parsed = with_parsed(app_logs.select("log_id", "received_at", "body"), "body", ["type", "evid"])
    ts, body = epoch_millis(F.col("received_at")), fields(F.col("_p"))
    return (parsed.where(is_object(F.col("_p"), F.col("body")) & ~is_startup(body["type"]) & body["evid"].isNotNull())
            .select("log_id", ts.alias("ts"), utc_day(ts).alias("day"), body["evid"].alias("evid"),
                    F.sha2("body", 256).alias("body_id")))


def action_counts(events: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """Posts and actions for each day and kind of event.

    Time is cut into pieces as long as the span. Of equal bodies in one piece
    only the first can be an action, and only the last one of the piece before
    can make it a retry. So a body posted over and over is two numbers a piece.
    """
    piece = F.floor(F.col("ts") / max(span_ms, 1))
    pieces = events.groupBy("body_id", "evid", piece.alias("piece")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = pieces.select("body_id", (F.col("piece") + 1).alias("piece"), F.col("last").alias("before"))
    actions = (pieces.join(before, ["body_id", "piece"], "left")
               .where(F.col("before").isNull() | (F.col("first") - F.col("before") > span_ms))
               .groupBy(utc_day(F.col("first")).alias("log_date"), "evid").agg(F.count(F.lit(1)).alias("actions")))
    posts = events.groupBy(F.col("day").alias("log_date"), "evid").agg(F.count(F.lit(1)).alias("posts"))
    return posts.join(actions, ["log_date", "evid"], "left").select(
        "log_date", "evid", "posts", F.coalesce("actions", F.lit(0)).alias("actions"))


def event_store(out: str) -> KeyedTable:
    """Named events by day, keyed by ``log_id``."""
    return KeyedTable(f"{out}/posted_events", ["log_id"], ["ts"], ["log_id", "ts", "day", "evid", "body_id"],
                      partition="day")


def counts_path(out: str) -> str:
    """The counts, one folder per day."""
    return f"{out}/action_counts"


def update_action_counts(spark: SparkSession, app_logs: DataFrame, out: str, batch_id: int,
                         span_ms: int = SPAN_MS) -> None:
    """Merge one micro-batch's events and count anew the days it touches: its
    own, and those that begin within the span after its posts."""
    events = event_store(out)
    events.write_batch(posted_events(app_logs), batch_id)
    written = events.batch_rows(spark, batch_id)
    if written is None:
        return
    reach = -(-span_ms // DAY_MS)

    def shifted(days: DataFrame, first: int, last: int) -> DataFrame:
        offset = F.explode(F.sequence(F.lit(first), F.lit(last)))
        return days.select("day", offset.alias("by")).select(
            F.date_format(F.date_add("day", F.col("by")), "yyyy-MM-dd").alias("day")).distinct()
    touched = shifted(written.select("day").distinct(), 0, reach)
    stored = (events.raw(spark).join(shifted(touched, -reach, 0), "day", "left_semi")
              .dropDuplicates(["log_id"]))
    counts = action_counts(stored, span_ms).join(touched.withColumnRenamed("day", "log_date"), "log_date", "left_semi")
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(counts_path(out)))


def read_action_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts as stored; none before the first event has landed."""
    schema = "evid string, posts bigint, actions bigint, log_date string"
    if not exists(spark, counts_path(out)):
        return spark.createDataFrame([], schema).select("log_date", "evid", "posts", "actions")
    return spark.read.schema(schema).parquet(counts_path(out)).select("log_date", "evid", "posts", "actions")


def start_action_counts(spark: SparkSession, source_root: str, out: str, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the counts current from landed app logs."""
    logs = read_stream(spark, source_root, "app_logs", max_files_per_trigger)
    return start(spark, logs, update_action_counts, out, "action_counts", available_now)
