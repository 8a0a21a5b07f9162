"""Orders: the stored order table and the amounts built on it.

Amounts are exact decimals, summed per creation day, hour, province or
region. Every sum is a plain grouped aggregate, so Spark combines it
partially per task; the province list is a dimension joined after the
aggregate, when the order side is already down to one row per day and
province.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.values import date_part, hour_part, mask_phone
from shoplens.operators.changes import ORDER_COLUMNS, decode_orders, latest_per_id

# Columns of the stored order table, in order.
ORDER_TABLE_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour"]

AMOUNT = "decimal(28,2)"


def latest_orders(db_changes: DataFrame) -> DataFrame:
    """One row per order id: the insert with the greatest
    ``(executed_at, change_id, pos)``, with its ``executed_at``."""
    return latest_per_id(decode_orders(db_changes, dedup=False), ORDER_COLUMNS)


def order_rows(orders: DataFrame) -> DataFrame:
    """Shape orders for storage: masked phone, creation date and hour split
    from the text of ``create_time`` with no zone shift. The version
    columns (``executed_at``, ``change_id``, ``pos``) ride along."""
    cols = [mask_phone(F.col(c)).alias(c) if c == "consignee_tel" else F.col(c)
            for c in ORDER_COLUMNS]
    return orders.select(*cols, date_part(F.col("create_time")).alias("create_date"),
                         hour_part(F.col("create_time")).alias("create_hour"),
                         "executed_at", "change_id", "pos")


def order_table(db_changes: DataFrame) -> DataFrame:
    """The stored order table computed from the whole change log."""
    return order_rows(latest_orders(db_changes))


def order_amounts(db_changes: DataFrame) -> DataFrame:
    """Each order's ``total_amount``, ``province_id`` and creation day and
    hour, without the wide rest of the order table."""
    columns = ["id", "province_id", "total_amount", "create_time"]
    rows = decode_orders(db_changes, dedup=False).select("executed_at", "change_id", "pos", *columns)
    return latest_per_id(rows, columns).select(
        "id", "province_id", "total_amount", date_part(F.col("create_time")).alias("create_date"),
        hour_part(F.col("create_time")).alias("create_hour"))


def _amount():
    return F.sum("total_amount").cast(AMOUNT).alias("order_amount")


def order_amount_by_day(orders: DataFrame) -> DataFrame:
    """Orders and gross amount per creation day; null when no amount is known."""
    return orders.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"), _amount())


def order_amount_by_hour(orders: DataFrame) -> DataFrame:
    """Gross amount per creation day and hour; hours without orders absent."""
    return orders.groupBy("create_date", "create_hour").agg(_amount())


def _with_province(orders: DataFrame, provinces: DataFrame, columns: list[str]) -> DataFrame:
    """Left lookup of the province whose id, written in decimal, is the
    order's ``province_id`` text exactly."""
    names = provinces.select(F.col("province_id").cast("string").alias("_pid"), *columns)
    return orders.join(names, orders["province_id"] == names["_pid"], "left").drop("_pid")


def sales_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and amount per creation day and province text, with its name."""
    per = (orders.groupBy("create_date", "province_id")
           .agg(F.count(F.lit(1)).alias("orders"), _amount()))
    named = _with_province(per, provinces, ["province_name"])
    return named.select("create_date", "province_id", "province_name", "orders", "order_amount")


def region_amount_by_day(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and amount rolled up to sales regions per creation day.

    Orders are first reduced per day and province text, then mapped to
    regions, so the join sees one row per day and province.
    """
    per = (orders.groupBy("create_date", "province_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")))
    regions = _with_province(per, provinces, ["region"])
    return (regions.groupBy("create_date", "region")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("amount").cast(AMOUNT).alias("order_amount")))
