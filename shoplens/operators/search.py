"""Keyword search over a day's sales: hits, facets, shares and pages.

A hit is a sale of the request's day whose product-name tokens include every
keyword token. Rather than pairing each request with every sale of its day,
each request is joined only to the sales that hold one of its tokens (the
longest, usually the rarest) on ``(dt, token)``; the remaining tokens are
then checked on those candidates. Sale names are tokenized once.

Pages are the hits sorted by ``order_detail_id``. A request's hits are
never ranked in one task: hits are first cut to the requested depth within
salted sub-groups, then the survivors (at most salts × depth rows per
request) are ranked together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import distinct_tokens
from shoplens.functions.values import real_date, share_pct

GENDER_FACET_SIZE = 2
AGE_FACET_SIZE = 100
PAGE_SALTS = 16

MALE = "M"
FEMALE = "F"
AGE_BANDS = [("under_20", None, 19), ("20_to_30", 20, 30), ("over_30", 31, None)]


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a real ``yyyy-MM-dd`` day and page number and size of
    at least 1, with their distinct keyword ``tokens`` and ``anchor``, the
    longest token (ties to the smallest)."""
    ok = (real_date(F.col("dt")).isNotNull()
          & (F.col("page_no") >= 1) & (F.col("page_size") >= 1))
    toks = distinct_tokens(F.col("keyword"))
    by_length = F.array_sort(
        F.transform(toks, lambda t: F.struct((-F.length(t)).alias("l"), t.alias("t"))))
    return (requests.where(ok)
            .select("request_id", "dt", "page_no", "page_size", toks.alias("tokens"),
                    F.get(by_length, 0)["t"].alias("anchor")))


def sale_tokens(sales: DataFrame) -> DataFrame:
    """Each sale once per distinct token of its ``sku_name``, with all its tokens."""
    toks = distinct_tokens(F.col("sku_name"))
    return (sales.select("order_detail_id", "dt", "user_gender", "user_age",
                         toks.alias("name_tokens"))
            .withColumn("token", F.explode("name_tokens")))


def search_hits(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per valid request and hit: ``request_id``,
    ``order_detail_id``, the buyer's ``user_gender`` and ``user_age``."""
    req = valid_requests(requests).where(F.col("anchor").isNotNull())
    tok = sale_tokens(sales).withColumnRenamed("dt", "sale_dt")
    cand = req.join(tok, (req["dt"] == tok["sale_dt"]) & (req["anchor"] == tok["token"]))
    hits = cand.where(F.forall("tokens", lambda t: F.array_contains("name_tokens", t)))
    return hits.select("request_id", "order_detail_id", "user_gender", "user_age")


def _top(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Keep the ``n`` largest groups per request, ties to the smaller key.
    Groups per request are few (genders, ages), so the window is small."""
    rank = F.row_number().over(Window.partitionBy("request_id")
                               .orderBy(F.desc("hits"), F.asc(key)))
    return counts.withColumn("_r", rank).where(F.col("_r") <= n).drop("_r")


def gender_facet(hits: DataFrame, n: int = GENDER_FACET_SIZE) -> DataFrame:
    """Hits by buyer gender (null left out), the ``n`` largest groups."""
    counts = (hits.where(F.col("user_gender").isNotNull())
              .groupBy("request_id", "user_gender").agg(F.count(F.lit(1)).alias("hits")))
    return _top(counts, "user_gender", n)


def age_facet(hits: DataFrame, n: int = AGE_FACET_SIZE) -> DataFrame:
    """Hits by buyer age, the ``n`` most frequent ages."""
    counts = hits.groupBy("request_id", "user_age").agg(F.count(F.lit(1)).alias("hits"))
    return _top(counts, "user_age", n)


def _band(low, high):
    age = F.col("user_age")
    cond = F.lit(True)
    if low is not None:
        cond = cond & (age >= low)
    if high is not None:
        cond = cond & (age <= high)
    return cond


def hit_stats(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, in one aggregate: ``total`` hits and the counts
    behind the gender and age-band shares. Requests without hits get 0."""
    counts = hits.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("user_gender") == MALE).alias("_m"),
        F.count_if(F.col("user_gender") == FEMALE).alias("_f"),
        *[F.count_if(_band(lo, hi)).alias(f"_b_{name}") for name, lo, hi in AGE_BANDS])
    req = valid_requests(requests).select("request_id", "page_no", "page_size")
    stats = req.join(counts, "request_id", "left").na.fill(
        0, ["total", "_m", "_f"] + [f"_b_{name}" for name, _, _ in AGE_BANDS])
    return stats.select(
        "request_id", "page_no", "page_size", F.col("total").cast("bigint").alias("total"),
        share_pct(F.col("_m"), F.col("total")).alias("male_pct"),
        share_pct(F.col("_f"), F.col("total")).alias("female_pct"),
        *[share_pct(F.col(f"_b_{name}"), F.col("total")).alias(f"_pct_{name}")
          for name, _, _ in AGE_BANDS])


def gender_share(stats: DataFrame) -> DataFrame:
    """Two rows per request: ``M`` and ``F`` as a percentage of all hits."""
    return stats.select("request_id", F.explode(F.array(
        F.struct(F.lit(MALE).alias("name"), F.col("male_pct").alias("pct")),
        F.struct(F.lit(FEMALE).alias("name"), F.col("female_pct").alias("pct")))).alias("_s")) \
        .select("request_id", "_s.name", "_s.pct")


def age_band_share(stats: DataFrame) -> DataFrame:
    """Three rows per request: the age bands as percentages of all hits."""
    bands = [F.struct(F.lit(name).alias("name"), F.col(f"_pct_{name}").alias("pct"))
             for name, _, _ in AGE_BANDS]
    return (stats.select("request_id", F.explode(F.array(*bands)).alias("_s"))
            .select("request_id", "_s.name", "_s.pct"))


def search_page(hits: DataFrame, requests: DataFrame, salts: int = PAGE_SALTS) -> DataFrame:
    """The requested page of each request's hits sorted by
    ``order_detail_id``: ``request_id``, ``rank`` within the page and
    ``order_detail_id``; a page past the end gives no rows."""
    page_no = F.col("page_no").cast("long")
    req = valid_requests(requests).select(
        "request_id", ((page_no - 1) * F.col("page_size")).alias("_lo"),
        (page_no * F.col("page_size")).alias("_hi"))
    ranked = hits.select("request_id", "order_detail_id").join(req, "request_id")
    order = F.asc("order_detail_id")
    salt = F.pmod(F.xxhash64("order_detail_id"), F.lit(salts))
    local = (ranked.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("request_id", "_salt").orderBy(order)))
             .where(F.col("_r") <= F.col("_hi")))
    overall = local.withColumn("_g", F.row_number().over(
        Window.partitionBy("request_id").orderBy(order)))
    page = overall.where((F.col("_g") > F.col("_lo")) & (F.col("_g") <= F.col("_hi")))
    return page.select("request_id", (F.col("_g") - F.col("_lo")).cast("int").alias("rank"),
                       "order_detail_id")


def search_report(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per valid request: total, gender and age-band shares and
    ``detail``, the page's sale ids in order (empty past the end)."""
    stats = hit_stats(hits, requests)
    pages = (search_page(hits, requests)
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "order_detail_id")))
                  .alias("_page")))
    joined = stats.join(pages, "request_id", "left")
    detail = F.coalesce(F.transform("_page", lambda p: p["order_detail_id"]),
                        F.array().cast("array<string>"))
    return joined.select("request_id", "total", "male_pct", "female_pct",
                         F.col("_pct_under_20").alias("under_20_pct"),
                         F.col("_pct_20_to_30").alias("age_20_to_30_pct"),
                         F.col("_pct_over_30").alias("over_30_pct"),
                         detail.alias("detail"))
