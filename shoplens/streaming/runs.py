"""Run the streaming jobs over a folder of raw tables until they catch up,
then read back the tables they maintain.

Each function starts its job(s) with an ``availableNow`` trigger into a
fresh folder under the session's shared folder, waits for the stream to
process everything that has landed, and returns the maintained table as
readers see it. The same jobs run continuously with :func:`shoplens.
streaming.jobs.start_all`.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from shoplens.operators import orders
from shoplens.operators.search_index import indexed_hits
from shoplens.plans import jobs, reports
from shoplens.plans.stored import DEFAULT_REPORT_DATE
from shoplens.session import run_dir
from shoplens.sources.tables import read_table
from shoplens.streaming import actions, expired, incremental, search_index
from shoplens.streaming.jobs import (AT_ONCE, JOBS, arrival_dau_table, compact, run_to_end, start_all,
                                     start_job)


# Where the compaction run splits its input into two batches.
MIDDLE = "2026-12-16 00:00:00"
COMPACTED = ["dau", "alerts", "orders", "users", "sales"]


def _caught_up(spark: SparkSession, root: str, *names: str,
               max_files_per_trigger: int | None = None) -> str:
    out = run_dir(spark, "stream-" + "-".join(names))
    run_to_end([start_job(spark, n, root, out, available_now=True,
                          max_files_per_trigger=max_files_per_trigger) for n in names])
    return out


def _indexed_sales(spark: SparkSession, root: str) -> str:
    out = run_dir(spark, "search-index")
    search_index.update_indexed_sales(spark, read_table(spark, root, "db_changes"), out, 0)
    return out


def search_index_job(spark: SparkSession, root: str) -> DataFrame:
    """The word index of each day's sales, stored together with them."""
    return search_index.indexed_words(spark, _indexed_sales(spark, root))


def indexed_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every search's hits, answered from the stored word index."""
    out = _indexed_sales(spark, root)
    return indexed_hits(read_table(spark, root, "search_requests"), search_index.indexed_words(spark, out),
                        search_index.indexed_word_sales(spark, out))


def stream_dau(spark: SparkSession, root: str) -> DataFrame:
    """The daily-active-device table kept by the streaming job."""
    return jobs.dau_table(_caught_up(spark, root, "dau")).read(spark)


def stream_dau_arrival_first(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices keeping the first launch to land."""
    return arrival_dau_table(_caught_up(spark, root, "dau_arrival")).read(spark)


def stream_dau_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hourly first-activity counts the streaming job keeps current."""
    return incremental.read_hourly_dau(spark, _caught_up(spark, root, "dau"))


def stream_coupon_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert store kept by the streaming alert job."""
    return incremental.stream_alert_store(_caught_up(spark, root, "alerts")).read(spark)


def stream_log_collector(spark: SparkSession, root: str) -> DataFrame:
    """The topics filled by the streaming log collector."""
    return jobs.topic_store(_caught_up(spark, root, "collector")).read(spark)


def stream_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """The topics filled by the streaming change router."""
    return jobs.change_topic_store(_caught_up(spark, root, "changes")).read(spark)


def stream_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order table kept by the streaming order job."""
    return jobs.order_store(_caught_up(spark, root, "orders")).read(spark)


def stream_order_amount_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly order amounts from the streamed order table."""
    return orders.order_amount_by_hour(jobs.order_store(_caught_up(spark, root, "orders"))
                                       .read(spark))


def stream_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The current-user table kept by the streaming user job."""
    return jobs.user_store(_caught_up(spark, root, "users")).read(spark)


def stream_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    """The sale table kept by the streaming sale job."""
    return incremental.stream_sale_store(_caught_up(spark, root, "sales")).read(spark)


def stream_expired_order_parts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines whose other half did not come within the hour."""
    out = run_dir(spark, "stream-expired")
    run_to_end([expired.start_expired(spark, root, out, available_now=True)])
    return expired.expired_store(out).read(spark)


def stream_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and actions per day and kind of event."""
    out = run_dir(spark, "stream-actions")
    run_to_end([actions.start_action_counts(spark, root, out, available_now=True)])
    return actions.read_action_counts(spark, out)


def stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every date's totals from the streamed device and order tables."""
    out = _caught_up(spark, root, "dau", "orders")
    return reports.totals_from(jobs.dau_table(out).read(spark),
                               jobs.order_store(out).read(spark))


def dashboard_refresh(spark: SparkSession, root: str,
                      day: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """The dashboard's figures for one date, read from the tables that the
    device and order streams keep."""
    out = _caught_up(spark, root, "dau", "orders")
    return reports.dashboard_refresh(jobs.dau_table(out), jobs.first_day_table(out),
                                     jobs.order_store(out), spark, day)


def start_all_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Start every job as a continuous query with the five-second trigger, let
    each catch up with what has landed, stop them, and report per job the
    micro-batches and input rows of the whole run."""
    counts = _Counts()
    spark.streams.addListener(counts)
    queries = start_all(spark, root, run_dir(spark, "all-jobs"))
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
        # Events arrive in order, each query's last being its end.
        counts.wait(len(queries))
        spark.streams.removeListener(counts)
    rows = [(q.name, *counts.seen.get(str(q.runId), (0, 0))) for q in queries]
    return spark.createDataFrame(rows, "job string, micro_batches int, input_rows bigint")


class _Counts(StreamingQueryListener):
    """Micro-batches with input and their rows, by run. A query itself only
    remembers its latest progress."""

    def __init__(self):
        self.seen: dict[str, tuple[int, int]] = {}
        self.ended = threading.Semaphore(0)

    def wait(self, queries: int, seconds: float = 60) -> None:
        for _ in range(queries):
            self.ended.acquire(timeout=seconds)

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryProgress(self, event):
        if event.progress.numInputRows:
            batches, rows = self.seen.get(str(event.progress.runId), (0, 0))
            self.seen[str(event.progress.runId)] = (batches + 1, rows + event.progress.numInputRows)

    def onQueryTerminated(self, event):
        self.ended.release()


def compact_keyed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Fill the tables of active devices, alerts, orders, users and sales in
    two micro-batches (before and after the middle of the month), compact
    every one, and report how many keys each then holds."""
    out = run_dir(spark, "compact")

    def fill(job: str) -> None:
        table, handler = JOBS[job]
        time = "received_at" if table == "app_logs" else "executed_at"
        for batch_id, half in enumerate([F.col(time) < MIDDLE, F.col(time) >= MIDDLE]):
            handler(spark, read_table(spark, root, table).where(half), out, batch_id)

    # The jobs keep separate tables; only a job's own batches must follow each other.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(fill, COMPACTED))
    report = None
    for name, table in compact(spark, out, COMPACTED).items():
        keys = table.read(spark, table.key).agg(F.count(F.lit(1)).alias("keys")).select(
            F.lit(name).alias("table"), F.lit(True).alias("compacted"), "keys")
        report = keys if report is None else report.unionByName(keys)
    return report


def stream_new_devices(spark: SparkSession, root: str) -> DataFrame:
    """New devices per day from the first-day table the active-device
    stream keeps, where a device moves to an earlier day when an earlier
    launch lands late."""
    first_days = jobs.first_day_table(_caught_up(spark, root, "dau")).read(spark)
    return first_days.groupBy("logDate").agg(F.count(F.lit(1)).alias("new_mid"))
