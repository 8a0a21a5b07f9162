"""Who buys: sales, orders and buyers by their traits, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each trait's name in a report, and its column.
TRAITS = {"gender": "user_gender", "age": "age_band", "level": "user_level"}


def buyer_breakdown(sales: DataFrame) -> DataFrame:
    """Per day and each choice of traits, named in ``traits`` (``total`` for
    none): sales, distinct orders and distinct buyers of every group. Null and
    empty traits are groups of their own; sales without a buyer count as sales.

    Sales are first counted per order and buyer, and only these counts are
    repeated for the eight choices.
    """
    age = F.col("user_age")
    band = F.when(age < 20, "under_20").when(age <= 30, "20_to_30").when(age > 30, "over_30")
    columns = list(TRAITS.values())
    bought = (sales.withColumn("age_band", band).groupBy("dt", *columns, "order_id", "user_id")
              .agg(F.count(F.lit(1)).alias("n")))
    choices = [list(c) for size in range(len(TRAITS) + 1) for c in combinations(TRAITS, size)]
    chosen = [F.when(F.grouping(column) == 0, F.lit(name)) for name, column in TRAITS.items()]
    return (bought.groupingSets([[F.col(c) for c in ["dt", *(TRAITS[t] for t in choice)]] for choice in choices],
                                "dt", *columns)
            .agg(F.concat_ws("+", *chosen).alias("traits"), F.sum("n").alias("sales"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct(F.nullif("user_id", F.lit(""))).alias("buyers"))
            .select("dt", F.when(F.col("traits") == "", "total").otherwise(F.col("traits")).alias("traits"),
                    *columns, "sales", "orders", "buyers"))
