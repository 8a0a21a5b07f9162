"""Micro-batch merges whose result depends on rows of earlier batches.

Coupon alerts and sale rows are not per-row functions of their input: a late
click can veto a window that already raised an alert, and an order line can
arrive an hour before or after its order. Both are kept exact whatever the
arrival order by storing the decoded inputs as keyed tables and, in each
micro-batch, recomputing only the keys the batch can affect, from every
stored row those keys depend on. The outputs carry a version (the batch id)
and a delete marker, so a recomputed key replaces what an earlier batch
stored, or removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.values import age_in_years, real_date, utc_day
from shoplens.operators import activity, alerts, changes, sales
from shoplens.operators.history import latest_before
from shoplens.plans import jobs
from shoplens.schemas import ALERT_COLUMNS, SALE_COLUMNS
from shoplens.sinks.keyed import BATCH, LIVE, KeyedTable, exists

VERSION = "_version"
EVENT_COLUMNS = ["log_id", "mid", "uid", "evid", "itemid", "ts", "slot", "day"]
ORDER_HEAD_COLUMNS = ["id", "order_status", "create_time", "user_id", "executed_at",
                      "change_id", "pos"]
LINE_STORE_COLUMNS = sales.LINE_COLUMNS + ["executed_at", "change_id", "pos"]
USER_VERSION_COLUMNS = changes.USER_COLUMNS + ["executed_at", "change_id", "pos"]
USER_VERSION_DDL = ", ".join(f"{c} string" for c in changes.USER_COLUMNS) + \
    ", executed_at timestamp, change_id bigint, pos int"

# Slot arithmetic of the alert windows. An alert's minute ``m`` collects the
# windows whose first slot runs from 12 m - 59 to 12 m - 48; those windows
# read slots 12 m - 59 to 12 m + 11, which lie in event minutes m - 5 to m.
_SLOTS_PER_MINUTE = 60_000 // alerts.SLIDE_MS
_MINUTES_READ = -(-(alerts.SLOTS - 1) // _SLOTS_PER_MINUTE)


# Coupon alerts ---------------------------------------------------------------

def alert_event_store(out: str) -> KeyedTable:
    """Decoded events with a device, by day, keyed by ``log_id``."""
    return KeyedTable(f"{out}/alert_events", ["log_id"], ["ts"], EVENT_COLUMNS, partition="day")


def stream_alert_store(out: str) -> KeyedTable:
    """Alerts keyed by id; the newest recomputation wins and may delete."""
    return KeyedTable(f"{out}/alerts", ["id"], [VERSION], ALERT_COLUMNS, deletes=True)


def update_alerts(spark: SparkSession, app_logs: DataFrame, out: str, batch_id: int) -> None:
    """Merge one micro-batch of app logs into the alert store.

    The batch's events are stored first. Every ``(mid, minute)`` alert id
    that a new event's 60 windows can reach is then recomputed from all
    stored events in the 71 slots those minutes read, and written as the
    alert, or as a delete when no window of that minute is flagged any more.
    """
    events = alert_event_store(out)
    first_batch = events.raw(spark) is None
    batch = alerts.event_slots(app_logs).withColumn("day", utc_day(F.col("ts")))
    events.write_batch(batch, batch_id)
    written = events.batch_rows(spark, batch_id)
    if first_batch and written is not None:
        # Nothing was stored before: every alert comes from this batch alone.
        per_slot = alerts.slot_activity(written)
        flagged = alerts.last_of_minute(alerts.flagged_windows(per_slot))
        found = alerts.throttle(alerts.alert_windows_of(per_slot, flagged))
        rows = found.select("id", "mid", "uids", "itemIds", "events", "ts",
                            F.lit(True).alias(LIVE), F.lit(int(batch_id)).alias(VERSION))
        stream_alert_store(out).write_batch(rows, batch_id)
        return
    if written is None:
        return
    new = written.select("mid", "slot").distinct()
    # The windows holding slot s start at slots s - 59 .. s; their alert
    # minutes form a short contiguous range.
    reach = F.sequence(alerts.alert_minute(F.col("slot") - (alerts.SLOTS - 1)), alerts.alert_minute(F.col("slot")))
    touched = new.select("mid", F.explode(reach).alias("minute")).distinct()
    needed = (touched.select("mid", "minute",
                             F.explode(F.sequence(F.lit(0), F.lit(_MINUTES_READ))).alias("_k"))
              .select("mid", (F.col("minute") - F.col("_k")).alias("emin"))
              .distinct()
              .withColumn("day", utc_day(F.col("emin") * 60_000)))
    stored = (events.raw(spark)
              .withColumn("emin", F.floor(F.col("slot") / _SLOTS_PER_MINUTE))
              .join(needed, ["day", "mid", "emin"], "left_semi"))
    per_slot = alerts.slot_activity(stored)
    # Only windows of touched minutes read all the slots they cover.
    flagged = (alerts.flagged_windows(per_slot)
               .withColumn("minute", alerts.alert_minute(F.col("wslot")))
               .join(touched, ["mid", "minute"], "left_semi").select("mid", "wslot"))
    found = alerts.throttle(alerts.alert_windows_of(per_slot, alerts.last_of_minute(flagged)))
    ids = touched.select(F.concat(F.col("mid"), F.lit("_"), F.col("minute").cast("string"))
                         .alias("id"), "mid")
    rows = (ids.join(found.drop("mid"), "id", "left")
            .select("id", "mid", "uids", "itemIds", "events", "ts",
                    F.col("ts").isNotNull().alias(LIVE), F.lit(int(batch_id)).alias(VERSION)))
    stream_alert_store(out).write_batch(rows, batch_id)


# Sale rows -------------------------------------------------------------------

def order_head_store(out: str) -> KeyedTable:
    """Newest version of every order, the columns a sale row needs."""
    return KeyedTable(f"{out}/sale_orders", ["id"], ["executed_at", "change_id", "pos"],
                      ORDER_HEAD_COLUMNS)


def line_store(out: str) -> KeyedTable:
    """Newest version of every order line."""
    return KeyedTable(f"{out}/sale_lines", ["id"], ["executed_at", "change_id", "pos"],
                      LINE_STORE_COLUMNS)


def user_version_store(out: str) -> KeyedTable:
    """Every user version, for as-of lookups."""
    return KeyedTable(f"{out}/user_versions", ["id", "change_id", "pos"], ["executed_at"],
                      USER_VERSION_COLUMNS)


def stream_sale_store(out: str) -> KeyedTable:
    """Sale rows keyed by line id; the newest recomputation wins and may delete."""
    return KeyedTable(f"{out}/sales", ["order_detail_id"], [VERSION], SALE_COLUMNS,
                      partition="dt", deletes=True, track_moves=True)


def users_as_of(pairs: DataFrame, versions: DataFrame) -> DataFrame:
    """For each sale, the newest version of its user executed at or before
    the sale's ``paired_at``."""
    profile = ["gender", "user_level", "birthday"]
    v = versions.select(F.col("id").alias("user_id"), F.col("executed_at").alias("paired_at"),
                        F.struct("executed_at", "change_id", "pos", *profile).alias("version"))
    found = latest_before(pairs.select("order_detail_id", "user_id", "paired_at"), v, "user_id", "paired_at")
    return found.select("order_detail_id", *[F.col(f"version.{c}").alias(c) for c in profile])


def update_sales(spark: SparkSession, db_changes: DataFrame, out: str, batch_id: int) -> None:
    """Merge one micro-batch of the change log into the sale store.

    Orders, lines and user versions of the batch are stored first. The
    lines to recompute are the batch's own, those whose order changed, and
    those whose user changed; each is re-paired with the newest version of
    its order within the hour, enriched with its user as of the later of the
    two times, and written, or deleted when it no longer pairs.
    """
    orders_t, lines_t, users_t = order_head_store(out), line_store(out), user_version_store(out)
    orders_t.write_batch(sales.latest_order_heads(db_changes), batch_id)
    lines_t.write_batch(sales.latest_lines(db_changes), batch_id)
    users_t.write_batch(changes.user_versions(db_changes, dedup=False), batch_id)

    def ids_of(table: KeyedTable) -> DataFrame:
        rows = table.batch_rows(spark, batch_id)
        empty = spark.createDataFrame([], "id string")
        return empty if rows is None else rows.select("id").distinct()

    all_lines = lines_t.raw(spark)
    if all_lines is None or orders_t.raw(spark) is None:
        return
    new_orders, new_users = ids_of(orders_t), ids_of(users_t)
    affected = (ids_of(lines_t)
                .unionByName(all_lines.join(new_orders.withColumnRenamed("id", "order_id"),
                                            "order_id", "left_semi").select("id")))
    sale_t = stream_sale_store(out)
    if sale_t.raw(spark) is not None:
        by_user = sale_t.read(spark).join(new_users.withColumnRenamed("id", "user_id"),
                                          "user_id", "left_semi")
        affected = affected.unionByName(by_user.select(F.col("order_detail_id").alias("id")))
    affected = affected.distinct()
    lines = lines_t.current(spark, affected)
    heads = orders_t.current(spark, lines.select(F.col("order_id").alias("id")))
    pairs = sales.sale_rows(heads, lines)
    versions = users_t.raw(spark)
    if versions is None:
        versions = spark.createDataFrame([], USER_VERSION_DDL)
    users = users_as_of(pairs, versions)
    joined = pairs.join(users, "order_detail_id", "left")
    age = age_in_years(real_date(F.col("birthday")), F.to_date(F.col("dt"), "yyyy-MM-dd"))
    enriched = joined.select(*[F.col("gender").alias("user_gender") if c == "user_gender"
                               else age.alias("user_age") if c == "user_age"
                               else F.col(c) for c in SALE_COLUMNS])
    rows = (affected.select(F.col("id").alias("order_detail_id"))
            .join(enriched, "order_detail_id", "left")
            .select(*SALE_COLUMNS, F.col("order_id").isNotNull().alias(LIVE),
                    F.lit(int(batch_id)).alias(VERSION)))
    sale_t.write_batch(rows, batch_id)


def current_sales(spark: SparkSession, out: str) -> DataFrame:
    """The stored sales with their users' current profiles, from the user
    table, instead of those of the time when order and line were paired."""
    users = jobs.user_store(out).read(spark)
    return sales.with_users(stream_sale_store(out).read(spark).drop(
        "user_gender", "user_age", "user_level"), users)


# Active devices --------------------------------------------------------------

def hourly_dau_path(out: str) -> str:
    """The hourly first-activity counts, one folder per day."""
    return f"{out}/dau_by_hour"


def dedup_count_store(out: str) -> KeyedTable:
    """Per micro-batch: launches before and after dropping devices already
    counted that day."""
    return KeyedTable(f"{out}/dedup_counts", ["batch_id"], ["before", "after"],
                      ["batch_id", "before", "after"])


def update_dau(spark: SparkSession, app_logs: DataFrame, out: str, batch_id: int) -> None:
    """Merge one micro-batch of app logs into the active-device tables.

    Before the merge, the batch's launches are counted, and counted again
    without devices the table already holds for that day (the job's own
    throughput check). After it, the hourly counts of the days the batch
    touched are recomputed from the table and replace those days' folders,
    so the hourly chart stays current, a device moving to an earlier hour
    when an earlier launch lands late.
    """
    dau = jobs.dau_table(out)
    decoded = activity.launches(app_logs).persist()
    try:
        launches = decoded.select("log_id", "logDate", "mid").distinct()
        seen = dau.raw(spark, with_batch=True)
        if seen is None:
            after = F.count(F.lit(1))
            counted = launches
        else:
            # A replayed batch is compared with the other batches only.
            others = seen.where(F.col(BATCH) != int(batch_id)).select("logDate", "mid").distinct()
            counted = launches.join(others.withColumn("_seen", F.lit(True)),
                                    ["logDate", "mid"], "left")
            after = F.count_if(F.col("_seen").isNull())
        counts = counted.agg(F.count(F.lit(1)).alias("before"), after.alias("after")).select(
            F.lit(int(batch_id)).alias("batch_id"), "before", "after")
        dedup_count_store(out).write_batch(counts, batch_id)
        jobs.write_dau(spark, app_logs, out, batch_id, launches=decoded)
    finally:
        decoded.unpersist()
    written = dau.batch_rows(spark, batch_id)
    if written is None:
        return
    days = written.select("logDate").distinct()
    first = dau.read(spark, ["logDate", "logHour"]).join(days, "logDate", "left_semi")
    (activity.dau_by_hour(first).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("logDate")
     .parquet(hourly_dau_path(out)))


def read_hourly_dau(spark: SparkSession, out: str) -> DataFrame:
    """The hourly first-activity counts kept by :func:`update_dau`; none
    before the first launch has landed."""
    if not exists(spark, hourly_dau_path(out)):
        return spark.createDataFrame([], "logDate string, logHour string, dau bigint")
    return (spark.read.parquet(hourly_dau_path(out))
            .select(F.col("logDate").cast("string").alias("logDate"), "logHour", "dau"))
