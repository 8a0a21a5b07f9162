"""How orders move from status to status, and how long each step takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.changes import identified_rows

DELETED = "deleted"
# Durations are first counted per hour, to find the hour that holds the median.
HOUR_MS = 3_600_000


def status_changes(db_changes: DataFrame) -> DataFrame:
    """Each change of an order with the ``status`` it leaves: the text in the
    row, empty where it has none, or ``deleted``."""
    rows = identified_rows(db_changes, table="order_info", also=["order_status"])
    return rows.where(F.col("id").isNotNull()).select(
        "id", "executed_at", "change_id", "pos",
        F.when(F.col("op") == "DELETE", F.lit(DELETED))
        .otherwise(F.coalesce("order_status", F.lit(""))).alias("status"))


def _with_previous(changes: DataFrame, *slices: str) -> DataFrame:
    """Changes that begin a status, with the status and time before, ordered
    within each id (and slice); the first change of each has nulls there."""
    order = Window.partitionBy("id", *slices).orderBy("executed_at", "change_id", "pos")
    begun = changes.withColumn("before", F.lag("status").over(order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")))
    return begun.withColumn("since", F.lag("executed_at").over(order))


def moves(changes: DataFrame) -> DataFrame:
    """Every move of an order: ``id``, ``from_status``, ``to_status`` and
    ``ms``, the time since the old status began.

    Changes that keep the status are first dropped within each day, so that an
    order that is updated all the time is not ordered as a whole.
    """
    daily = _with_previous(changes.withColumn("day", F.to_date("executed_at")), "day")
    begun = _with_previous(daily.drop("before", "since", "day"))
    return begun.where(F.col("before").isNotNull()).select(
        "id", F.col("before").alias("from_status"), F.col("status").alias("to_status"),
        (F.unix_millis("executed_at") - F.unix_millis("since")).alias("ms"))


def medians(counts: DataFrame, keys: list[str], value: str, width: int = HOUR_MS) -> DataFrame:
    """The exact median of ``value`` per group, from rows of ``keys``, ``value``
    and ``n``, how often it occurs; the mean of the middle two for an even count.

    Values are ranked by their range of ``width`` first, and then only within
    the ranges that hold the middle, so no group is ever sorted as a whole.
    """
    ranged = counts.withColumn("range", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    ranges = (ranged.groupBy(*keys, "range").agg(F.sum("n").alias("in_range"))
              .withColumn("upto", F.sum("in_range").over(group.orderBy("range")))
              .withColumn("total", F.sum("in_range").over(group))
              .withColumn("low", F.floor((F.col("total") + 1) / 2))
              .withColumn("high", F.floor(F.col("total") / 2) + 1)
              .withColumn("below", F.col("upto") - F.col("in_range"))
              .where((F.col("below") < F.col("high")) & (F.col("upto") >= F.col("low"))))
    middle = ranged.join(ranges.select(*keys, "range", "below", "low", "high"), [*keys, "range"])
    last = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))

    def at(rank: str):
        return F.max(F.when((F.col("last") - F.col("n") < F.col(rank)) & (F.col("last") >= F.col(rank)),
                            F.col(value)))
    return (middle.withColumn("last", last).groupBy(*keys)
            .agg(((at("low") + at("high")) / 2).alias("median")))


def status_flow(db_changes: DataFrame) -> DataFrame:
    """Per old and new status: moves, the orders that made one, and the median
    time the old status had lasted."""
    pair = ["from_status", "to_status"]
    found = moves(status_changes(db_changes))
    counts = (found.groupBy(*pair, "id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*pair).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("orders")))
    lasted = found.groupBy(*pair, "ms").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(medians(lasted, pair, "ms"), pair).select(
        *pair, "moves", "orders", (F.col("median") / 1000).alias("median_seconds"))
