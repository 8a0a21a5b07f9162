"""Dashboard reports: daily totals and the hour-by-hour day-over-day comparison.

The single-date reports read the stored tables written by the jobs and touch
only the partitions of the dates asked for. The all-days forms compute every
date at once from the raw tables, with one aggregate per metric and no
per-date loop on the driver.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.values import utc_day
from shoplens.operators import activity, orders
from shoplens.sinks.keyed import KeyedTable

METRICS = ["dau", "order_amount"]
LABELS = {"dau": "Active devices", "new_mid": "New devices", "order_amount": "Order amount"}
HOURS = [f"{h:02d}" for h in range(24)]


def _as_date(d: str | date) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


def daily_totals(dau_table: KeyedTable, first_day_table: KeyedTable, order_table: KeyedTable,
                 spark: SparkSession, day: str | date) -> DataFrame:
    """Three rows for one date: active devices, new devices and gross order
    amount (null when no order of the date has a known amount)."""
    d = _as_date(day).isoformat()
    dau = (dau_table.read_where(spark, F.col("logDate") == d, ["mid"])
           .agg(F.count(F.lit(1)).cast("double").alias("value")))
    new = (first_day_table.read_where(spark, F.col("logDate") == d, ["mid"])
           .agg(F.count(F.lit(1)).cast("double").alias("value")))
    amount = (order_table.read_where(spark, F.col("create_date") == d, ["total_amount"])
              .agg(F.sum("total_amount").cast("double").alias("value")))
    rows = [(dau, "dau"), (new, "new_mid"), (amount, "order_amount")]
    out = None
    for frame, metric in rows:
        part = frame.select(F.lit(metric).alias("id"), F.lit(LABELS[metric]).alias("name"),
                            "value")
        out = part if out is None else out.unionByName(part)
    return out


def _hour_grid() -> DataFrame:
    return F.explode(F.array(*[F.lit(h) for h in HOURS]))


def hourly_comparison(dau_table: KeyedTable, order_table: KeyedTable, spark: SparkSession,
                      day: str | date, metrics: list[str] | None = None) -> DataFrame:
    """48 rows for one date (24 per metric): the date's value and the day
    before's per hour, 0 where an hour has nothing. One scan covers both
    days; an unknown metric raises."""
    metrics = metrics or METRICS
    for m in metrics:
        if m not in METRICS:
            raise ValueError(f"unknown metric {m!r}; expected one of {METRICS}")
    today = _as_date(day)
    d, y = today.isoformat(), (today - timedelta(days=1)).isoformat()
    parts = []
    if "dau" in metrics:
        first = dau_table.read_where(spark, F.col("logDate").isin(d, y), ["logDate", "logHour"])
        parts.append(first.groupBy(F.col("logHour").alias("hour")).agg(
            F.count_if(F.col("logDate") == d).cast("double").alias("today"),
            F.count_if(F.col("logDate") == y).cast("double").alias("yesterday"))
            .withColumn("metric", F.lit("dau")))
    if "order_amount" in metrics:
        rows = order_table.read_where(spark, F.col("create_date").isin(d, y),
                                      ["create_date", "create_hour", "total_amount"])
        parts.append(rows.groupBy(F.col("create_hour").alias("hour")).agg(
            F.sum(F.when(F.col("create_date") == d, F.col("total_amount"))).cast("double")
            .alias("today"),
            F.sum(F.when(F.col("create_date") == y, F.col("total_amount"))).cast("double")
            .alias("yesterday"))
            .withColumn("metric", F.lit("order_amount")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    spark_metrics = F.array(*[F.lit(m) for m in metrics])
    grid = (spark.range(1).select(F.explode(spark_metrics).alias("metric"))
            .select("metric", _hour_grid().alias("hour")))
    return (grid.join(values, ["metric", "hour"], "left")
            .select("metric", "hour", F.coalesce("today", F.lit(0.0)).alias("today"),
                    F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def dashboard_refresh(dau_table: KeyedTable, first_day_table: KeyedTable, order_table: KeyedTable,
                      spark: SparkSession, day: str | date) -> DataFrame:
    """One date and the day before side by side: the three daily totals as
    hour ``all``, then active devices and order amount for every hour."""
    today = _as_date(day)

    def totals(of: date, name: str) -> DataFrame:
        return daily_totals(dau_table, first_day_table, order_table, spark, of).select(
            "id", F.col("value").alias(name))
    both = totals(today, "today").join(totals(today - timedelta(days=1), "yesterday"), "id")
    hours = hourly_comparison(dau_table, order_table, spark, today)
    return both.select("id", F.lit("all").alias("hour"), "today", "yesterday").unionByName(
        hours.withColumnRenamed("metric", "id"))


def _daily_metrics(app_logs: DataFrame, db_changes: DataFrame):
    first = activity.first_launch_times(app_logs)
    order_rows = orders.order_amounts(db_changes)
    return first, order_rows


def daily_totals_all_days(app_logs: DataFrame, db_changes: DataFrame) -> DataFrame:
    """Every date with an active device or an order: ``dau``, ``new_mid``
    (0 when none) and the exact ``order_amount`` (null when unknown)."""
    first, order_rows = _daily_metrics(app_logs, db_changes)
    return totals_from(first, order_rows)


def totals_from(first: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Daily totals from first launches and the order table."""
    dau = activity.dau_by_day(first).withColumnRenamed("logDate", "date")
    new = activity.new_devices(first).withColumnRenamed("logDate", "date")
    amount = (orders.order_amount_by_day(order_rows).withColumnRenamed("create_date", "date")
              .select("date", "order_amount"))
    joined = dau.join(new, "date", "full_outer").join(amount, "date", "full_outer")
    return joined.select("date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
                         F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"),
                         F.col("order_amount").cast(orders.AMOUNT).alias("order_amount"))


def hourly_comparison_all_days(app_logs: DataFrame, db_changes: DataFrame) -> DataFrame:
    """For every date of the daily totals, 48 rows: metric, hour, the
    date's value and the day before's, 0 where nothing.

    Hourly values are computed once per (date, metric, hour); the grid of
    dates × metrics × hours is generated per date row (no cross join), and
    today and yesterday are two equi joins on that grid.
    """
    first, order_rows = _daily_metrics(app_logs, db_changes)
    dau = (activity.dau_by_hour(first)
           .select(F.col("logDate").alias("date"), F.lit("dau").alias("metric"),
                   F.col("logHour").alias("hour"), F.col("dau").cast("double").alias("value")))
    amount = (orders.order_amount_by_hour(order_rows)
              .select(F.col("create_date").alias("date"), F.lit("order_amount").alias("metric"),
                      F.col("create_hour").alias("hour"),
                      F.col("order_amount").cast("double").alias("value")))
    values = dau.unionByName(amount)
    # A date has a launch or an order exactly when it has an hourly value.
    dates = values.select("date").distinct()
    grid = (dates.select("date", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
            .select("date", "metric", _hour_grid().alias("hour"))
            .withColumn("prev", F.date_format(F.date_sub(F.to_date("date"), 1), "yyyy-MM-dd")))
    today = values.withColumnRenamed("value", "today")
    before = values.select(F.col("date").alias("prev"), "metric", "hour",
                           F.col("value").alias("yesterday"))
    return (grid.join(today, ["date", "metric", "hour"], "left")
            .join(before, ["prev", "metric", "hour"], "left")
            .select("date", "metric", "hour", F.coalesce("today", F.lit(0.0)).alias("today"),
                    F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def day_figures(dau: DataFrame, orders: DataFrame, alerts: DataFrame, sales: DataFrame) -> DataFrame:
    """What the stored tables hold for each date: active devices, orders and
    their known amount, alerts (by the day of their ``ts``) and sales."""
    def counted(rows: DataFrame, day, name: str, *more) -> DataFrame:
        return rows.groupBy(day.alias("date")).agg(F.count(F.lit(1)).alias(name), *more)
    amount = F.sum("total_amount").cast("decimal(28,2)").alias("order_amount")
    parts = [counted(dau, F.col("logDate"), "dau"),
             counted(orders, F.col("create_date"), "orders", amount),
             counted(alerts, utc_day(F.col("ts")), "alerts"),
             counted(sales, F.col("dt"), "sales")]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # One row of each part for a date.
    return every.groupBy("date").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("dau", "orders")],
        F.max("order_amount").alias("order_amount"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("alerts", "sales")])
