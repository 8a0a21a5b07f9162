"""The word index kept beside the sale table, and one search answered from both.

The index lies in one folder per day, its rows in order of their tokens, so a
search of one day opens that day's folder and skips the row groups of other
words. When sales are stored, the days they belong to, or have left, are
indexed anew from the sale table; doing that again changes nothing. A day's
files are replaced as a whole, so searches should not run while it is written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import distinct_tokens
from shoplens.operators import search, search_index
from shoplens.schemas import SEARCH_REQUESTS
from shoplens.sinks.keyed import exists
from shoplens.streaming.incremental import stream_sale_store, update_sales

WORDS = "token string, order_detail_id string, occurrences int, dt string"
COUNTS = "token string, sales long, dt string"


def update_indexed_sales(spark: SparkSession, db_changes: DataFrame, out: str, batch_id: int) -> None:
    """Merge one micro-batch of the change log into the sale table and its index."""
    update_sales(spark, db_changes, out, batch_id)
    store = stream_sale_store(out)
    written = store.batch_rows(spark, batch_id)
    if written is None:
        return
    days = written.select("dt").where("dt is not null").distinct()
    stored = store.latest(store.raw(spark).join(days, "dt", "left_semi"), ["dt", "sku_name"]).where("_live")
    # A row without a token for each day, as days that lost all their sales must be written too.
    words = search_index.sale_words(stored).unionByName(days, allowMissingColumns=True)
    _write(words.repartitionByRange("dt", "token", "order_detail_id"), f"{out}/sale_words")
    written_words = _read(spark, f"{out}/sale_words", WORDS).join(days, "dt", "left_semi")
    counts = search_index.word_sales(written_words.where("token is not null"))
    _write(counts.unionByName(days, allowMissingColumns=True).repartitionByRange("dt", "token"),
           f"{out}/word_sales")


def _write(rows: DataFrame, path: str) -> None:
    (rows.sortWithinPartitions("dt", "token").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def indexed_words(spark: SparkSession, out: str) -> DataFrame:
    """The index: day, token, sale and how often its name has the token."""
    return _read(spark, f"{out}/sale_words", WORDS).where("token is not null").select(
        search_index.WORD_COLUMNS)


def indexed_word_sales(spark: SparkSession, out: str) -> DataFrame:
    """How many sales have each token, per day."""
    return _read(spark, f"{out}/word_sales", COUNTS).where("token is not null")


def search_day(spark: SparkSession, out: str, day: date, keyword: str, page_no: int = 1,
               page_size: int = 20) -> DataFrame:
    """Answer one search of one day's sales: hits, shares of buyers and the sale
    ids of the page, in one row; none for a page or size below 1.

    Only the day's folders are read, and of the index only the keyword's words.
    """
    asked = spark.range(1).select(distinct_tokens(F.lit(keyword))).first()[0] or []
    here = F.col("dt") == day.isoformat()
    request = spark.createDataFrame([(0, None, day.isoformat(), keyword, page_no, page_size)], SEARCH_REQUESTS)
    mine = here & F.col("token").isin(asked)
    hits = search_index.indexed_hits(request, indexed_words(spark, out).where(mine),
                                     indexed_word_sales(spark, out).where(mine))
    buyers = stream_sale_store(out).read_where(spark, here, ["order_detail_id", "user_gender", "user_age"])
    return search.search_report(hits.join(buyers, "order_detail_id"), request).drop("request_id")
