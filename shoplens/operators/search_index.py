"""A word index of sales, and searches answered from it.

A search begins with the keyword's token that the fewest sales of the day
have, and looks the other tokens up only for those sales, so neither the
sale table nor the rows of a common word are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import tokens
from shoplens.operators.search import valid_requests

WORD_COLUMNS = ["dt", "token", "order_detail_id", "occurrences"]


def sale_words(sales: DataFrame) -> DataFrame:
    """One row per sale and token of its ``sku_name``, with how often the name
    has it. Names without a token, or null, give none."""
    return (sales.select("dt", "order_detail_id", F.explode(tokens(F.col("sku_name"))).alias("token"))
            .groupBy("dt", "token", "order_detail_id")
            .agg(F.count(F.lit(1)).cast("int").alias("occurrences")).select(WORD_COLUMNS))


def word_sales(words: DataFrame) -> DataFrame:
    """How many sales have each token, per day."""
    return words.groupBy("dt", "token").agg(F.count(F.lit(1)).alias("sales"))


def indexed_hits(requests: DataFrame, words: DataFrame, counts: DataFrame) -> DataFrame:
    """``request_id`` and ``order_detail_id`` of each valid request's hits: the
    day's sales that have every token of its keyword.

    ``counts`` are the :func:`word_sales` of ``words``. A request with a token
    that no sale of its day has ends there.
    """
    asked = valid_requests(requests).select(
        "request_id", "dt", F.size("tokens").alias("asked"), F.explode("tokens").alias("token"))
    found = (asked.join(counts, ["dt", "token"]).groupBy("request_id", "dt", "asked")
             .agg(F.min(F.struct("sales", "token"))["token"].alias("token"), F.collect_set("token").alias("all"))
             .where(F.size("all") == F.col("asked")))
    first = found.join(words, ["dt", "token"]).select(
        "request_id", "dt", "order_detail_id", F.array_remove("all", F.col("token")).alias("others"))
    hit = ["request_id", "order_detail_id"]
    rest = first.select(*hit, "dt", F.size("others").alias("left"), F.explode("others").alias("token"))
    full = (rest.join(words, ["dt", "token", "order_detail_id"]).groupBy(*hit, "left")
            .agg(F.count(F.lit(1)).alias("n")).where("n = left"))
    return first.where(F.size("others") == 0).select(hit).unionByName(full.select(hit))
