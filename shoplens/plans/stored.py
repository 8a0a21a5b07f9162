"""Run a storing job over a folder of raw tables and read its table back.

Each function runs one job as a single batch into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and returns the stored
table as the job's readers see it: one row per key. The reports that answer
for one date read those stored tables, pruned to the date's partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import audiences, rings, search
from shoplens.plans import jobs, reports
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

# Date the single-date reports answer for when none is given.
DEFAULT_REPORT_DATE = date(2026, 12, 12)


def dau_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily-active-device table and read it back."""
    out = run_dir(spark, "dau")
    jobs.write_dau(spark, read_table(spark, root, "app_logs"), out)
    return jobs.dau_table(out).read(spark)


def rolling_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Store each day's active devices as bits and count spans of days from them."""
    out = run_dir(spark, "active-bits")
    audiences.write_active_bits(spark, dau_job(spark, root), out)
    return audiences.rolling_active_devices(audiences.read_active_bits(spark, out))


def approx_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Store one sketch per day and compare every two days by their sketches."""
    path = f"{run_dir(spark, 'sketches')}/active_sketches"
    audiences.daily_sketches(dau_job(spark, root)).write.parquet(path)
    return audiences.audience_overlap(spark.read.schema("logDate string, sketch binary").parquet(path))


def order_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the order table and read it back."""
    out = run_dir(spark, "orders")
    jobs.write_orders(spark, read_table(spark, root, "db_changes"), out)
    return jobs.order_store(out).read(spark)


def user_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the current-user table and read it back."""
    out = run_dir(spark, "users")
    jobs.write_users(spark, read_table(spark, root, "db_changes"), out)
    return jobs.user_store(out).read(spark)


def sale_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Store users, then the wide sale table, and read the sales back."""
    out = run_dir(spark, "sales")
    jobs.write_sales(spark, read_table(spark, root, "db_changes"), out)
    return jobs.sale_store(out).read(spark)


def coupon_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """Store coupon alerts and read them back."""
    out = run_dir(spark, "alerts")
    jobs.write_alerts(spark, read_table(spark, root, "app_logs"), out)
    return jobs.alert_store(out).read(spark)


def coupon_abuse_rings(spark: SparkSession, root: str) -> DataFrame:
    """Group the devices and accounts that stored alerts name into rings."""
    return rings.abuse_rings(coupon_alert_job(spark, root))


def log_collector(spark: SparkSession, root: str) -> DataFrame:
    """Run the log collector and read back the topics it filled."""
    out = run_dir(spark, "collector")
    jobs.write_collected_logs(spark, read_table(spark, root, "app_logs"), out)
    return jobs.topic_store(out).read(spark)


def change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Run the change router and read back the topics it filled."""
    out = run_dir(spark, "changes")
    jobs.write_captured_changes(spark, read_table(spark, root, "db_changes"), out)
    return jobs.change_topic_store(out).read(spark)


def shop_replica_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the change log into a copy of the shop's tables and read it."""
    out = run_dir(spark, "replica")
    jobs.write_replica(spark, read_table(spark, root, "db_changes"), out)
    return jobs.replica_store(out).read(spark)


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Store orders matched with their settlements and read them back."""
    out = run_dir(spark, "reconciliation")
    jobs.write_reconciliation(spark, read_table(spark, root, "db_changes"),
                              read_table(spark, root, "payments"), out)
    return jobs.reconciliation_store(out).read(spark)


def user_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every user version and read them with their periods."""
    out = run_dir(spark, "user-history")
    jobs.write_user_history(spark, read_table(spark, root, "db_changes"), out)
    return jobs.user_history(spark, out)


def order_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Store orders with the app launches they are credited to and read them back."""
    out = run_dir(spark, "attribution")
    jobs.write_attribution(spark, read_table(spark, root, "db_changes"),
                           read_table(spark, root, "app_logs"), out)
    return jobs.attribution_store(out).read(spark)


def _report_tables(spark: SparkSession, root: str) -> str:
    out = run_dir(spark, "reports")
    jobs.write_dau(spark, read_table(spark, root, "app_logs"), out)
    jobs.write_orders(spark, read_table(spark, root, "db_changes"), out)
    return out


def daily_totals_report(spark: SparkSession, root: str,
                        day: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Daily totals for one date, from the stored tables."""
    out = _report_tables(spark, root)
    return reports.daily_totals(jobs.dau_table(out), jobs.first_day_table(out),
                                jobs.order_store(out), spark, day)


def hourly_comparison_report(spark: SparkSession, root: str,
                             day: date = DEFAULT_REPORT_DATE) -> DataFrame:
    """Hour-by-hour comparison of one date with the day before."""
    out = _report_tables(spark, root)
    return reports.hourly_comparison(jobs.dau_table(out), jobs.order_store(out), spark, day)


def daily_totals_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals for every date."""
    return reports.daily_totals_all_days(read_table(spark, root, "app_logs"),
                                         read_table(spark, root, "db_changes"))


def hourly_comparison_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Hour-by-hour comparison for every date."""
    return reports.hourly_comparison_all_days(read_table(spark, root, "app_logs"),
                                              read_table(spark, root, "db_changes"))


def sale_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer every dashboard search from the stored sale table: hit count,
    gender and age-band shares and the requested page of sale ids."""
    out = run_dir(spark, "search")
    jobs.write_sales(spark, read_table(spark, root, "db_changes"), out)
    sale_rows = jobs.sale_store(out).read(spark)
    requests = read_table(spark, root, "search_requests")
    return search.search_report(search.search_hits(sale_rows, requests), requests)
