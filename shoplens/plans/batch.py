"""Batch queries over a folder of raw tables.

Each function takes a session and ``root``, the folder holding
``app_logs.parquet``, ``db_changes.parquet``, ``search_requests.parquet`` and
``provinces.parquet``, and returns a DataFrame; nothing is collected. Jobs
that store tables live in :mod:`shoplens.plans.jobs`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (activity, alerts, buyers, changes, engagement, logs, orders, payments,
                                sales, search, statuses)
from shoplens.sources.tables import read_table

# Incremental-load cut used when none is given: launches received before it
# count as already loaded.
DEFAULT_LOAD_CUT = datetime(2026, 12, 16, 12, 0, 0, tzinfo=timezone.utc)


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_logs")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "db_changes")


# App logs ------------------------------------------------------------------

def decode_startups(spark: SparkSession, root: str) -> DataFrame:
    """Typed launch records, one per distinct log."""
    return logs.decoded_startups(_logs(spark, root))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed in-app event records, one per distinct log."""
    return logs.decoded_events(_logs(spark, root))


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Received logs whose body is not a JSON object."""
    return logs.rejected_logs(_logs(spark, root))


def dau_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per day."""
    return activity.dau_by_day(activity.first_launch_times(_logs(spark, root)))


def dau_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Devices per day and hour of their first launch that day."""
    return activity.dau_by_hour(activity.first_launch_times(_logs(spark, root)))


def new_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose first ever launch falls on each day."""
    return activity.new_devices(activity.first_launch_times(_logs(spark, root)))


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of active devices per day."""
    return activity.approx_daily_devices(_logs(spark, root))


def approx_hourly_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of devices sending any log, per hour."""
    return activity.approx_hourly_active_devices(_logs(spark, root))


def unseen_devices(spark: SparkSession, root: str,
                   t0: datetime = DEFAULT_LOAD_CUT) -> DataFrame:
    """New startups whose device was not yet counted that day before ``t0``."""
    return activity.unseen_devices(_logs(spark, root), t0)


def dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Startups per hourly batch before and after the seen-device filter."""
    return activity.dedup_counts(_logs(spark, root))


# Alerts --------------------------------------------------------------------

def device_window_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per device and sliding window: coupon accounts, items, events, clicks."""
    return alerts.device_window_activity(_logs(spark, root))


def coupon_alert_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every window flagged for coupon abuse, with its evidence."""
    return alerts.alert_windows(_logs(spark, root)).drop("ts")


def coupon_abuse_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts named in coupon-abuse alerts, with alert and device counts."""
    return alerts.abused_accounts(alerts.coupon_alerts(_logs(spark, root)))


def alerts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and alerted devices per day."""
    return alerts.alerts_by_day(alerts.coupon_alerts(_logs(spark, root)))


# Change log ----------------------------------------------------------------

def after_images(spark: SparkSession, root: str) -> DataFrame:
    """Every row image of the shop schema's row changes."""
    return changes.after_images(_changes(spark, root))


def change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Routed change rows that cannot be used, with the reason."""
    return changes.change_rejects(_changes(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per source and reason."""
    log_part = (logs.rejected_logs(_logs(spark, root))
                .agg(F.count(F.lit(1)).alias("rejected"))
                .where(F.col("rejected") > 0)
                .select(F.lit("app_logs").alias("source"), F.lit("bad_json").alias("reason"),
                        "rejected"))
    change_part = (changes.change_rejects(_changes(spark, root)).groupBy("reason")
                   .agg(F.count(F.lit(1)).alias("rejected"))
                   .select(F.lit("db_changes").alias("source"), "reason", "rejected"))
    return log_part.unionByName(change_part)


def decode_orders(spark: SparkSession, root: str) -> DataFrame:
    """Usable order inserts, one per change row."""
    return changes.decode_orders(_changes(spark, root))


def decode_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Usable order-line inserts, one per change row."""
    return changes.decode_order_lines(_changes(spark, root))


def decode_users(spark: SparkSession, root: str) -> DataFrame:
    """Usable user inserts and updates, one per change row."""
    return changes.decode_users(_changes(spark, root))


# Orders --------------------------------------------------------------------

def order_amount_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and gross amount per creation day."""
    return orders.order_amount_by_day(orders.order_amounts(_changes(spark, root)))


def order_amount_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Gross amount per creation day and hour."""
    return orders.order_amount_by_hour(orders.order_amounts(_changes(spark, root)))


def sales_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per creation day and province."""
    return orders.sales_by_province(orders.order_amounts(_changes(spark, root)),
                                    read_table(spark, root, "provinces"))


def region_amount_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per creation day and sales region."""
    return orders.region_amount_by_day(orders.order_amounts(_changes(spark, root)),
                                       read_table(spark, root, "provinces"))


# Sales ---------------------------------------------------------------------

def order_line_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines paired at any distance, unmatched sides kept."""
    db = _changes(spark, root)
    return sales.order_line_pairs(sales.latest_order_heads(db), sales.latest_lines(db))


def interval_sale_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Lines matched to their order within an hour either way."""
    db = _changes(spark, root)
    return sales.interval_pairs(sales.latest_order_heads(db), sales.latest_lines(db))


def unjoined_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that never become sales, and why."""
    db = _changes(spark, root)
    return sales.unjoined_lines(sales.latest_order_heads(db), sales.latest_lines(db))


# Search --------------------------------------------------------------------

def _hits(spark: SparkSession, root: str, sale_rows: DataFrame | None = None):
    requests = read_table(spark, root, "search_requests")
    sale_rows = sale_rows if sale_rows is not None else sales.sale_detail(_changes(spark, root))
    return search.search_hits(sale_rows, requests), requests


def search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every search's hits: request and sale ids."""
    hits, _ = _hits(spark, root)
    return hits.select("request_id", "order_detail_id")


def gender_facet(spark: SparkSession, root: str) -> DataFrame:
    """Per search, the two largest buyer-gender groups."""
    hits, _ = _hits(spark, root)
    return search.gender_facet(hits)


def age_facet(spark: SparkSession, root: str) -> DataFrame:
    """Per search, the hundred most frequent buyer ages."""
    hits, _ = _hits(spark, root)
    return search.age_facet(hits)


def gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Per search, male and female shares of all hits."""
    hits, requests = _hits(spark, root)
    return search.gender_share(search.hit_stats(hits, requests))


def age_band_share(spark: SparkSession, root: str) -> DataFrame:
    """Per search, the age-band shares of all hits."""
    hits, requests = _hits(spark, root)
    return search.age_band_share(search.hit_stats(hits, requests))


def search_page(spark: SparkSession, root: str) -> DataFrame:
    """Per search, the requested page of hits."""
    hits, requests = _hits(spark, root)
    return search.search_page(hits, requests)


# Engagement, products and payments -------------------------------------------

def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new devices come back on later days."""
    return engagement.device_retention(_logs(spark, root))


def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every device's visits, parted by pauses of over half an hour."""
    return engagement.sessions(_logs(spark, root))


def daily_account_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per day from any activity to an order."""
    return engagement.account_funnel(_logs(spark, root), payments.order_totals(_changes(spark, root)))


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """What sells: every product's orders, pieces, amount and place per day."""
    return sales.daily_product_sales(_changes(spark, root))


def buyer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Sales, orders and buyers per day by gender, age band and level."""
    return buyers.buyer_breakdown(sales.sale_detail(_changes(spark, root)))


def order_status_flow(spark: SparkSession, root: str) -> DataFrame:
    """How orders move from status to status, and how long each step takes."""
    return statuses.status_flow(_changes(spark, root))


def paid_versus_ordered_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Amounts ordered and paid per day of the orders."""
    return payments.paid_versus_ordered(payments.reconciled(
        payments.order_totals(_changes(spark, root)),
        payments.settlements(read_table(spark, root, "payments"))))
