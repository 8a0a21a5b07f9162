"""Daily active devices: first launches, day and hour counts, new devices.

A device's first launch of a day is a minimum over ``(ts, log_id)``, so it is
computed as a grouped ``min`` of a struct rather than a ranked window: the
aggregate combines partially on the map side, and a device that sends a
large share of all launches (a shared kiosk) costs one partial row per task
instead of one oversized window partition. Landing copies of a log are
identical rows, so the minimum is the same with or without them and these
operators skip the ``log_id`` dedup shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.values import utc_day, utc_hour
from shoplens.operators.logs import parsed_logs, startups, with_log_time
from shoplens.schemas import DAU_COLUMNS, STARTUP_FIELDS

# Relative standard deviation asked of the HyperLogLog++ sketches. A 5%
# error bound is five standard deviations away at this setting.
SKETCH_RSD = 0.01


def launches(app_logs: DataFrame) -> DataFrame:
    """Startups with a device, with ``logDate`` and ``logHour``; copies kept."""
    return with_log_time(startups(app_logs, dedup=False).where(F.col("mid").isNotNull()))


def first_launches(app_logs: DataFrame) -> DataFrame:
    """One row per ``(logDate, mid)``: the launch with the smallest ``ts``,
    ties to the smallest ``log_id``, with the daily-active-device columns
    plus that ``log_id``."""
    return earliest_per_device_day(launches(app_logs))


def first_launch_times(app_logs: DataFrame) -> DataFrame:
    """``logDate``, ``mid``, ``ts`` and ``logHour`` of each device's first
    launch of a day, for counts that need nothing else of it."""
    return (launches(app_logs).groupBy("logDate", "mid").agg(F.min("ts").alias("ts"))
            .withColumn("logHour", utc_hour(F.col("ts"))))


def earliest_per_device_day(launch_rows: DataFrame) -> DataFrame:
    """Keep the earliest ``(ts, log_id)`` launch per ``(logDate, mid)``."""
    payload = [c for c in STARTUP_FIELDS if c != "mid"]
    best = F.min(F.struct("ts", "log_id", *payload)).alias("_first")
    return (launch_rows.groupBy("logDate", "mid").agg(best)
            .select("logDate", "mid", *[F.col(f"_first.{c}").alias(c) for c in payload],
                    utc_hour(F.col("_first.ts")).alias("logHour"),
                    F.col("_first.ts").alias("ts"), F.col("_first.log_id").alias("log_id")))


def arrival_first_launches(app_logs: DataFrame) -> DataFrame:
    """One row per ``(logDate, mid)``: the launch that landed first, that is
    the smallest ``log_id``, whatever its time; with that ``log_id``."""
    payload = [c for c in STARTUP_FIELDS if c != "mid"]
    best = F.min(F.struct("log_id", "ts", *payload)).alias("_first")
    return (launches(app_logs).groupBy("logDate", "mid").agg(best)
            .select("logDate", "mid", *[F.col(f"_first.{c}").alias(c) for c in payload],
                    utc_hour(F.col("_first.ts")).alias("logHour"),
                    F.col("_first.ts").alias("ts"), F.col("_first.log_id").alias("log_id")))


def dau_rows(first: DataFrame) -> DataFrame:
    """The daily-active-device table's columns, in order."""
    return first.select(*DAU_COLUMNS)


def dau_by_day(first: DataFrame) -> DataFrame:
    """Active devices per day from first launches (one row per device and day)."""
    return first.groupBy("logDate").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(first: DataFrame) -> DataFrame:
    """Devices per day and hour of their first launch that day; empty hours absent."""
    return first.groupBy("logDate", "logHour").agg(F.count(F.lit(1)).alias("dau"))


def device_first_days(first: DataFrame) -> DataFrame:
    """Each device's first active day over the whole input, with ``ts``,
    its earliest launch."""
    return (first.groupBy("mid").agg(F.min("ts").alias("ts"))
            .select("mid", utc_day(F.col("ts")).alias("logDate"), "ts"))


def new_devices(first: DataFrame) -> DataFrame:
    """Devices whose first ever launch falls on each day."""
    return (device_first_days(first).groupBy("logDate")
            .agg(F.count(F.lit(1)).alias("new_mid")))


def approx_daily_devices(app_logs: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct launching devices per day.

    The sketch merges partially per task, so a day of any size costs one
    fixed-size register array per task and key.
    """
    return (launches(app_logs).groupBy("logDate")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices")))


def approx_hourly_active_devices(app_logs: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices sending any log, per hour."""
    logs = parsed_logs(app_logs, ["mid"]).where(F.col("is_object") & F.col("mid").isNotNull())
    return (logs.select(utc_day(F.col("ts")).alias("logDate"),
                        utc_hour(F.col("ts")).alias("logHour"), "mid")
            .groupBy("logDate", "logHour")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices")))


def unseen_devices(app_logs: DataFrame, t0: datetime | str | Column) -> DataFrame:
    """Startups received at or after ``t0`` whose device was not already
    counted that day by startups received before ``t0``.

    This is the incremental-load anti join: the already-loaded side is cut
    to distinct ``(logDate, mid)`` keys before the join, and the new side is
    deduplicated by ``log_id`` afterwards, on the rows that survive.
    """
    cut = t0 if isinstance(t0, Column) else F.lit(t0).cast("timestamp")
    rows = startups(app_logs, dedup=False).where(F.col("mid").isNotNull())
    rows = rows.withColumn("logDate", utc_day(F.col("ts")))
    seen = (rows.where(F.col("ts") < F.unix_millis(cut))
            .select("logDate", "mid").distinct())
    new = rows.where(F.col("ts") >= F.unix_millis(cut))
    return (new.join(seen, ["logDate", "mid"], "left_anti")
            .select("log_id", "logDate", "mid", "ts").dropDuplicates(["log_id"]))


def dedup_counts(app_logs: DataFrame) -> DataFrame:
    """Startups per hourly batch before and after dropping devices already
    counted that day in an earlier batch.

    Launches are first reduced to one row per ``(logDate, mid, hour)`` with
    the number of distinct logs, so the per-device step that finds each
    key's first hour sees at most 24 rows per device and day.
    """
    rows = launches(app_logs).withColumn(
        "batch_start", F.date_trunc("hour", F.timestamp_millis(F.col("ts"))))
    per_hour = (rows.groupBy("logDate", "mid", "batch_start")
                .agg(F.count_distinct("log_id").alias("n")))
    device_day = Window.partitionBy("logDate", "mid")
    marked = per_hour.withColumn("first_batch", F.min("batch_start").over(device_day))
    return (marked.groupBy("batch_start")
            .agg(F.sum("n").cast("bigint").alias("before"),
                 F.sum(F.when(F.col("batch_start") == F.col("first_batch"), F.col("n"))
                       .otherwise(F.lit(0))).cast("bigint").alias("after")))
