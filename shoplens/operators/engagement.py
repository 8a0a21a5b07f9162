"""How people use the app: returning devices, visits, and the way to an order.

Devices and accounts can be very busy (a kiosk sends a large share of all
logs), so nothing here orders all rows of one device in one task: logs are
looked at per device and hour, and hours are then joined up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.values import utc_day
from shoplens.operators.activity import launches
from shoplens.operators.alerts import CLICK
from shoplens.operators.logs import is_startup, parsed_logs

CART = "addCart"
PAUSE_MS = 30 * 60_000
HOUR_MS = 3_600_000


def device_retention(app_logs: DataFrame) -> DataFrame:
    """For devices new on ``first_date``, how many are active again
    ``days_after`` days later, and their share of all new ones."""
    active = launches(app_logs).select("mid", F.to_date("logDate").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("mid"))
    counts = (active.withColumn("first", first)
              .groupBy("first", F.datediff("day", "first").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("devices")))
    # Every device is active on its own first day.
    new = counts.where("days_after = 0").select("first", F.col("devices").alias("new"))
    return counts.join(new, "first").select(
        F.date_format("first", "yyyy-MM-dd").alias("first_date"), "days_after", "devices",
        (F.col("devices") / F.col("new")).alias("share"))


def sessions(app_logs: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Visits of every device: a log that follows the one before by more than
    ``pause_ms`` begins a new one.

    Pauses within an hour are found among that hour's logs. Whether an hour
    begins with a new visit, or continues one, follows from one row per hour.
    """
    logs = (parsed_logs(app_logs, ["mid", "uid", "type", "pgid"])
            .where(F.col("is_object") & F.col("mid").isNotNull())
            .select("log_id", "mid", "uid", "pgid", "ts", is_startup(F.col("type")).alias("launch"))
            .dropDuplicates(["log_id"])
            .withColumn("hour", F.floor(F.col("ts") / HOUR_MS)))
    in_hour = Window.partitionBy("mid", "hour").orderBy("ts", "log_id")
    begins = F.when(F.col("ts") - F.lag("ts").over(in_hour) > pause_ms, F.col("ts"))
    logs = (logs.withColumn("begins", begins)
            .withColumn("visit", F.max("begins").over(in_hour)))

    by_hour = Window.partitionBy("mid").orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = logs.groupBy("mid", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                                            F.max("begins").alias("latest"))
    before = F.lag("last").over(by_hour)
    hours = hours.withColumn("opens", F.when(
        before.isNull() | (F.col("first") - before > pause_ms), F.col("first")))
    # The visit that an hour's first logs belong to: its own, or the latest begun before.
    latest_before = F.lag(F.coalesce("latest", "opens")).over(by_hour)
    hours = hours.withColumn("begun", latest_before)
    hours = hours.select("mid", "hour", F.coalesce(
        "opens", F.max("begun").over(earlier)).alias("continued"))
    return (logs.join(hours, ["mid", "hour"])
            .groupBy("mid", F.coalesce("visit", "continued").alias("start_ts"))
            .agg(F.max("ts").alias("end_ts"), F.count_if("launch").alias("launches"),
                 F.count_if(~F.col("launch")).alias("events"),
                 F.count_distinct(F.when(F.col("uid") != "", F.col("uid"))).alias("accounts"),
                 F.count_distinct(F.when(~F.col("launch"), F.col("pgid"))).alias("pages"))
            .select("mid", "start_ts", "end_ts", "launches", "events", "accounts", "pages"))


def account_funnel(app_logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Per UTC day: accounts with any log, those that clicked an item, of
    these those that filled the cart, and of these those that ordered.
    ``orders`` has ``user_id`` and ``create_date``."""
    logs = (parsed_logs(app_logs, ["uid", "type", "evid"])
            .where(F.col("is_object") & (F.col("uid") != "")))

    def did(event: str):
        return F.coalesce(F.bool_or(~is_startup(F.col("type")) & (F.col("evid") == event)), F.lit(False))
    accounts = (logs.groupBy(utc_day(F.col("ts")).alias("date"), "uid")
                .agg(did(CLICK).alias("clicked"), did(CART).alias("carted")))
    buyers = orders.select(F.col("create_date").alias("date"), F.col("user_id").alias("uid"),
                           F.lit(True).alias("bought")).distinct()
    carted = F.col("clicked") & F.col("carted")
    return (accounts.join(buyers, ["date", "uid"], "left").groupBy("date")
            .agg(F.count(F.lit(1)).alias("active"), F.count_if("clicked").alias("clicked"),
                 F.count_if(carted).alias("carted"),
                 F.count_if(carted & F.col("bought").isNotNull()).alias("ordered")))
