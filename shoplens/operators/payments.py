"""Settlements of the payment provider against the shop's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.values import date_part, money
from shoplens.operators.changes import decode_orders, latest_per_id
from shoplens.operators.orders import AMOUNT

RECONCILED_COLUMNS = ["order_id", "ordered", "settlements", "paid", "last_settled_at", "status"]


def order_totals(db_changes: DataFrame) -> DataFrame:
    """The newest insert of every order: ``id``, ``user_id``,
    ``total_amount`` and ``create_date``."""
    rows = decode_orders(db_changes, dedup=False).select(
        "change_id", "pos", "executed_at", "id", "user_id", "total_amount",
        date_part(F.col("create_time")).alias("create_date"))
    return latest_per_id(rows, ["id", "user_id", "total_amount", "create_date"]).select(
        "id", "user_id", "total_amount", "create_date")


def settlements(payments: DataFrame) -> DataFrame:
    """Each reported settlement once, with ``known``, its amount if that is a
    plain decimal number."""
    return payments.dropDuplicates(["payment_id"]).withColumn("known", money(F.col("amount")))


def without_order_id(settled: DataFrame) -> DataFrame:
    """Settlements that name no order."""
    return settled.where(F.coalesce("order_id", F.lit("")) == "")


def reconciled(orders: DataFrame, settled: DataFrame) -> DataFrame:
    """One row per order id of either side: what was ordered and paid and
    whether they agree, with the order's ``create_date``.

    Settlements are summed per order before the join, so an order paid in
    very many parts costs one row.
    """
    paid = settled.where("order_id <> ''").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("settlements"), F.sum("known").alias("paid"),
        F.count_if(F.col("known").isNull()).alias("unclear"), F.max("settled_at").alias("last_settled_at"))
    placed = orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("ordered"),
                           "create_date", F.lit(True).alias("placed"))
    both = placed.join(paid, "order_id", "full_outer").withColumn(
        "paid", F.coalesce("paid", F.lit(0)).cast(AMOUNT))
    status = (F.when(F.col("placed").isNull(), "no_order")
              .when(F.col("settlements").isNull(), "unpaid")
              .when(F.col("ordered").isNull() | (F.col("unclear") > 0), "unknown")
              .when(F.col("paid") == F.col("ordered"), "paid")
              .when(F.col("paid") < F.col("ordered"), "short")
              .otherwise("over"))
    return both.select("order_id", "ordered", F.coalesce("settlements", F.lit(0)).alias("settlements"),
                       "paid", "last_settled_at", status.alias("status"), "create_date")


def paid_versus_ordered(reconciled_orders: DataFrame) -> DataFrame:
    """Amounts ordered and paid per day on which the orders were created."""
    return (reconciled_orders.where("status <> 'no_order'").groupBy("create_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("settlements") > 0).alias("settled_orders"),
                 F.sum("ordered").cast(AMOUNT).alias("ordered_amount"),
                 F.sum("paid").cast(AMOUNT).alias("paid_amount")))
