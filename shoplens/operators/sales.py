"""Sale rows: order lines joined to their orders and to the ordering user.

Orders and lines are first reduced to one version per id, so the join on
the order id is one-to-many and each line meets at most one order. The
one-hour bound is a filter on that equi join: Spark plans it as a shuffled
or broadcast hash join on the id, never a range join. The user dimension
joins last, on the narrow sale rows; a reseller account that places a large
share of orders is a skewed key there, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.values import age_in_years, date_part, real_date
from shoplens.operators.changes import (decode_order_lines, decode_orders, latest_per_id,
                                        latest_users)
from shoplens.schemas import SALE_COLUMNS

# Orders and lines pair when executed at most this far apart, bounds included.
PAIR_WITHIN_SECONDS = 3600

LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price",
                "sku_num", "create_time"]
ORDER_KEEP = ["id", "order_status", "create_time", "user_id"]


def latest_lines(db_changes: DataFrame) -> DataFrame:
    """One version per line id, the greatest ``(executed_at, change_id, pos)``."""
    return latest_per_id(decode_order_lines(db_changes, dedup=False), LINE_COLUMNS)


def latest_order_heads(db_changes: DataFrame) -> DataFrame:
    """One version per order id, only the columns a sale row needs."""
    orders = decode_orders(db_changes, dedup=False).select(
        "change_id", "pos", "executed_at", *ORDER_KEEP)
    return latest_per_id(orders, ORDER_KEEP)


def _lag_ms(line_at: Column, order_at: Column) -> Column:
    return F.unix_millis(line_at) - F.unix_millis(order_at)


def order_line_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer pairing on the order id at any distance in time."""
    o = orders.select(F.col("id").alias("_oid"), F.col("executed_at").alias("order_executed_at"))
    line = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_lid"),
                        F.col("executed_at").alias("line_executed_at"))
    joined = o.join(line, o["_oid"] == line["_lid"], "full_outer")
    return joined.select(F.coalesce("_oid", "_lid").alias("order_id"), "order_detail_id",
                         "order_executed_at", "line_executed_at")


def within_hour(line_at: Column, order_at: Column,
                seconds: int = PAIR_WITHIN_SECONDS) -> Column:
    """True when the two times are at most ``seconds`` apart, bounds included."""
    return F.abs(_lag_ms(line_at, order_at)) <= seconds * 1000


def interval_pairs(orders: DataFrame, lines: DataFrame,
                   seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """Lines with their order when both were executed within the bound:
    ``order_detail_id``, ``order_id``, both times and ``lag_ms``."""
    o = orders.select(F.col("id").alias("order_id"), F.col("executed_at").alias("order_executed_at"))
    line = lines.select(F.col("id").alias("order_detail_id"), "order_id",
                        F.col("executed_at").alias("line_executed_at"))
    joined = line.join(o, "order_id").where(
        within_hour(F.col("line_executed_at"), F.col("order_executed_at"), seconds))
    return joined.select("order_detail_id", "order_id", "order_executed_at", "line_executed_at",
                         _lag_ms(F.col("line_executed_at"), F.col("order_executed_at"))
                         .alias("lag_ms"))


def unjoined_lines(orders: DataFrame, lines: DataFrame,
                   seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """Lines in no sale and why: ``no_order`` or ``outside_window``."""
    o = orders.select(F.col("id").alias("_oid"), F.col("executed_at").alias("_oat"))
    line = lines.select(F.col("id").alias("order_detail_id"), "order_id",
                        F.col("executed_at").alias("_lat"))
    joined = line.join(o, line["order_id"] == o["_oid"], "left")
    lag = _lag_ms(F.col("_lat"), F.col("_oat"))
    missed = joined.where(F.col("_oid").isNull() | ~within_hour(F.col("_lat"), F.col("_oat"),
                                                                seconds))
    return missed.select(
        "order_detail_id", "order_id",
        F.when(F.col("_oid").isNull(), F.lit("no_order")).otherwise(F.lit("outside_window"))
        .alias("reason"),
        F.when(F.col("_oid").isNotNull(), lag).alias("lag_ms"))


def sale_rows(orders: DataFrame, lines: DataFrame,
              seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """Sale rows before user enrichment: one per line paired with its order
    within the bound, with ``dt`` and the later ``executed_at`` of the two."""
    o = orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id",
                      F.col("executed_at").alias("_oat"))
    line = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                        F.col("order_price").alias("sku_price"), F.col("executed_at").alias("_lat"))
    joined = line.join(o, "order_id").where(within_hour(F.col("_lat"), F.col("_oat"), seconds))
    return joined.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "sku_price", "sku_name", date_part(F.col("create_time")).alias("dt"),
        F.greatest("_lat", "_oat").alias("paired_at"))


def with_users(sales: DataFrame, users: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left lookup of each sale's user: gender, level and age in whole
    years of 365 days at the sale's ``dt``. No user, or a bad birthday,
    gives age 0."""
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     F.col("user_level"), real_date(F.col("birthday")).alias("_birthday"))
    joined = sales.join(u, "user_id", "left")
    age = age_in_years(F.col("_birthday"), F.to_date(F.col("dt"), "yyyy-MM-dd"))
    return joined.withColumn("user_age", age).select(*SALE_COLUMNS, *(keep or []))


def sale_detail(db_changes: DataFrame) -> DataFrame:
    """The wide sale table from the whole change log, with current users."""
    sales = sale_rows(latest_order_heads(db_changes), latest_lines(db_changes))
    return with_users(sales, latest_users(db_changes))


def daily_product_sales(db_changes: DataFrame) -> DataFrame:
    """Per creation day of the order and product: orders, pieces, amount and
    the product's place among the day's by pieces.

    A place is one more than the number of products with more pieces. These
    are summed over the day's distinct piece counts, which are far fewer than
    its products.
    """
    lines = latest_lines(db_changes).where("sku_id <> ''").select(
        "order_id", "sku_id", "sku_name", "sku_num",
        (F.col("order_price") * F.col("sku_num")).alias("value"))
    days = latest_order_heads(db_changes).select(
        F.col("id").alias("order_id"), date_part(F.col("create_time")).alias("create_date"))
    sold = lines.join(days, "order_id").groupBy("create_date", "sku_id").agg(
        F.min("sku_name").alias("sku_name"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).alias("pieces"),
        F.sum("value").cast("decimal(28,2)").alias("amount"))
    more = Window.partitionBy("create_date").orderBy(F.desc("pieces")).rowsBetween(
        Window.unboundedPreceding, -1)
    places = (sold.groupBy("create_date", "pieces").agg(F.count(F.lit(1)).alias("products"))
              .select("create_date", "pieces", (F.coalesce(F.sum("products").over(more), F.lit(0)) + 1)
                      .cast("int").alias("place")))
    return sold.join(places, ["create_date", "pieces"]).select(
        "create_date", "sku_id", "sku_name", "orders", "pieces", "amount", "place")
