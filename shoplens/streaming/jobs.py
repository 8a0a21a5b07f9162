"""Structured Streaming jobs over landed app logs and change-log files.

Every job is a ``foreachBatch`` query: each micro-batch is decoded with the
batch operators and merged into keyed tables with the micro-batch id as the
batch id, so a replayed micro-batch rewrites exactly what it wrote before
and a restarted query resumes from its checkpoint without loss or
duplicates. Late rows need no watermark: a merge is keyed, so a row landing
days late still lands in its key, and the final tables equal the batch jobs
over the same input.

The checkpoint of each query lives next to its tables under ``out``; the
tables' batch ids belong to that checkpoint, so a table is always written
by one query with one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import activity
from shoplens.plans import jobs
from shoplens.sinks.keyed import KeyedTable
from shoplens.sources import topics
from shoplens.sources.tables import read_stream
from shoplens.streaming import incremental

# The dashboard's refresh interval, and the trigger of the continuous jobs.
TRIGGER_INTERVAL = "5 seconds"

# Tables compacted, or jobs merging a batch, at the same time: one alone often
# leaves cores idle.
AT_ONCE = 5

Handler = Callable[[SparkSession, DataFrame, str, int], None]
TableOf = Callable[[str], KeyedTable]


def arrival_dau_table(out: str) -> KeyedTable:
    """Daily active devices keeping the first launch to land (smallest
    ``log_id``) per ``(logDate, mid)``."""
    return KeyedTable(f"{out}/dau_arrival", ["logDate", "mid"], ["log_id"],
                      jobs.DAU_COLUMNS, partition="logDate", keep="min")


def write_arrival_dau(spark: SparkSession, app_logs: DataFrame, out: str,
                      batch_id: int = 0) -> None:
    """Merge a batch's first-landed launches; a stored row is never replaced
    by a launch that landed after it."""
    arrival_dau_table(out).write_batch(activity.arrival_first_launches(app_logs), batch_id)


def reads_once(handler: Handler) -> bool:
    """Whether a job's handler reads its micro-batch a single time; what it
    needs again, it keeps decoded or reads back from its tables."""
    return handler in (incremental.update_dau, write_arrival_dau, incremental.update_alerts,
                       jobs.write_users, write_record_rejects)


def with_persisted_batch(handler: Handler, tables: list[TableOf] | None = None,
                         compact_every: int | None = None) -> Handler:
    """Run ``handler`` on a persisted copy of the micro-batch, since most
    handlers read their input more than once (several outputs). Those of
    :func:`reads_once` get the batch itself: a copy would only take memory.

    With ``compact_every``, every that many micro-batches the job's own
    ``tables`` are compacted after the merge, which bounds the number of
    batch folders a read has to list.
    """
    def run(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> None:
        if reads_once(handler):
            handler(spark, batch, out, batch_id)
        else:
            batch.persist()
            try:
                handler(spark, batch, out, batch_id)
            finally:
                batch.unpersist()
        if compact_every and tables and batch_id > 0 and batch_id % compact_every == 0:
            for table_of in tables:
                table_of(out).compact(spark)
    return run


def start(spark: SparkSession, source: DataFrame, handler: Handler, out: str, name: str,
          available_now: bool = False, checkpoint: str | None = None,
          tables: list[TableOf] | None = None, compact_every: int | None = None
          ) -> StreamingQuery:
    """Start ``handler`` as a ``foreachBatch`` query writing under ``out``.

    By default the query triggers every five seconds; ``available_now``
    processes what has landed, in as many micro-batches as the source
    options ask for, and stops. ``tables`` and ``compact_every`` turn on
    periodic compaction of the job's tables.
    """
    run = with_persisted_batch(handler, tables, compact_every)
    writer = (source.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoints/{name}")
              .foreachBatch(lambda batch, batch_id: run(batch.sparkSession, batch, out,
                                                        batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=TRIGGER_INTERVAL)
    return writer.start()


# Each job: (raw table it reads, micro-batch handler).
JOBS: dict[str, tuple[str, Handler]] = {
    "collector": ("app_logs", jobs.write_collected_logs),
    "dau": ("app_logs", incremental.update_dau),
    "dau_arrival": ("app_logs", write_arrival_dau),
    "alerts": ("app_logs", incremental.update_alerts),
    "changes": ("db_changes", jobs.write_captured_changes),
    "orders": ("db_changes", jobs.write_orders),
    "users": ("db_changes", jobs.write_users),
    "sales": ("db_changes", incremental.update_sales),
}


# The keyed tables each job writes, for periodic compaction.
JOB_TABLES: dict[str, list[TableOf]] = {
    "collector": [jobs.topic_store, jobs.archive_store, jobs.log_reject_store],
    "dau": [jobs.dau_table, jobs.first_day_table, incremental.dedup_count_store],
    "dau_arrival": [arrival_dau_table],
    "alerts": [incremental.alert_event_store, incremental.stream_alert_store],
    "changes": [jobs.change_topic_store, jobs.change_reject_store],
    "orders": [jobs.order_store, jobs.order_reject_store],
    "users": [jobs.user_store],
    "sales": [incremental.order_head_store, incremental.line_store,
              incremental.user_version_store, incremental.stream_sale_store],
}


def compact(spark: SparkSession, out: str, jobs_run: list[str]) -> dict[str, KeyedTable]:
    """Compact the tables that the named jobs keep under ``out``, side by side;
    those that hold rows are returned by their folder's name."""
    tables = [table_of(out) for job in jobs_run for table_of in JOB_TABLES[job]]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        compacted = list(pool.map(lambda table: table.compact(spark), tables))
    return {table.root.rsplit("/", 1)[-1]: table for table, path in zip(tables, compacted) if path}


def start_job(spark: SparkSession, job: str, source_root: str, out: str,
              available_now: bool = False, max_files_per_trigger: int | None = None,
              compact_every: int | None = None) -> StreamingQuery:
    """Start one named job reading its raw table under ``source_root`` as a stream."""
    table, handler = JOBS[job]
    source = read_stream(spark, source_root, table, max_files_per_trigger)
    return start(spark, source, handler, out, job, available_now,
                 tables=JOB_TABLES[job], compact_every=compact_every)


def start_all(spark: SparkSession, source_root: str, out: str, available_now: bool = False,
              max_files_per_trigger: int | None = None,
              compact_every: int | None = None) -> list[StreamingQuery]:
    """Start every job: the log collector, change routing, active devices
    (earliest and first-landed), orders, alerts, users and sales."""
    return [start_job(spark, job, source_root, out, available_now, max_files_per_trigger,
                      compact_every) for job in JOBS]


def record_reject_store(out: str) -> KeyedTable:
    """Topic records that are not JSON objects, keyed by what names a record."""
    return KeyedTable(f"{out}/record_rejects", ["topic", "partition", "offset"], ["timestamp"],
                      topics.TOPIC_RECORDS.names)


def write_record_rejects(spark: SparkSession, records: DataFrame, out: str,
                         batch_id: int = 0) -> None:
    """Set aside a batch's unusable topic records."""
    record_reject_store(out).write_batch(topics.unusable_records(records), batch_id)


def start_topic_jobs(spark: SparkSession, records: DataFrame, out: str,
                     available_now: bool = False) -> list[StreamingQuery]:
    """Start the device, alert, order, user and sale jobs on a stream of topic
    records (see :mod:`shoplens.sources.topics`), and one that sets aside
    records that are not JSON objects."""
    rows = {"app_logs": topics.logs_of(records), "db_changes": topics.changes_of(records)}
    started = [start(spark, rows[table], handler, out, job, available_now)
               for job, (table, handler) in JOBS.items()
               if job in ("dau", "alerts", "orders", "users", "sales")]
    return [*started, start(spark, records, write_record_rejects, out, "record_rejects", available_now)]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``available_now`` queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
