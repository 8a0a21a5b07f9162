"""Orders credited to the buyer's last app launch before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.values import DATE_TIME_FORMAT
from shoplens.operators.history import latest_before

LAUNCH_COLUMNS = ["mid", "ch", "vs", "os", "area"]
ATTRIBUTED_COLUMNS = ["order_id", "user_id", "total_amount", "create_date", "launched_at",
                      *LAUNCH_COLUMNS]


def credited_orders(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Every order with the latest launch, by ``(ts, log_id)``, of its buyer up
    to its creation, on whatever device and however long ago. Orders without
    a buyer, or whose buyer had not launched the app, have nulls there.

    ``launches`` are decoded startups; landing copies change nothing.
    """
    made = orders.select(
        F.col("id").alias("order_id"), "user_id", "total_amount", "create_date",
        F.nullif("user_id", F.lit("")).alias("uid"),
        F.to_timestamp("create_time", DATE_TIME_FORMAT).alias("at"))
    versions = launches.where("uid <> ''").select(
        "uid", F.timestamp_millis("ts").alias("at"), F.struct("ts", "log_id", *LAUNCH_COLUMNS).alias("version"))
    return latest_before(made, versions, "uid", "at").select(
        "order_id", "user_id", "total_amount", "create_date", F.col("version.ts").alias("launched_at"),
        *[F.col(f"version.{c}").alias(c) for c in LAUNCH_COLUMNS])
