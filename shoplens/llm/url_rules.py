"""URL filtering by mined association rules and a list of host rules.

FP-growth finds combinations of URL tokens (host labels, words of the path,
names of query parameters) that go with bad pages often enough and reliably
enough. A rule is looked up under its rarest token, so a URL only meets rules
that share it. Rules of the list, where one fits, take precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

SUPPORT = 20        # labelled bad URLs that a rule must cover
CONFIDENCE = 0.6    # share of bad ones among the labelled URLs it covers
BAD = "\tbad"       # an item that no URL token equals
HostRule = tuple[str, str, str]  # action, host, path


def host_of(url: Column) -> Column:
    """Between ``://`` and the next ``/ ? #``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens: ``host:`` labels and suffix, ``path:`` words, ``query:``
    names. Numbers say nothing about other URLs and are left out."""
    def marked(mark: str, words: Column) -> Column:
        useful = F.filter(words, lambda w: (w != "") & ~w.rlike(r"^\d+$"))
        return F.transform(useful, lambda w: F.concat(F.lit(mark), w))
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(
        marked("host:", F.split(host_of(url), r"[.\-:@]")),
        marked("path:", F.split(F.lower(path_of(url)), r"[/.\-_]")),
        marked("query:", F.transform(F.split(query, "&"), lambda p: F.split(p, "=")[0]))))


def mined_rules(labelled: DataFrame, support: int = SUPPORT,
                confidence: float = CONFIDENCE) -> DataFrame:
    """``labelled`` (url, bad boolean) -> rules (``tokens``, ``confidence``).

    Repeated rows count once each; null labels are left out.
    """
    baskets = labelled.where("bad is not null").select(F.when(
        F.col("bad"), F.array_append(url_tokens(F.col("url")), F.lit(BAD)))
        .otherwise(url_tokens(F.col("url"))).alias("items"))
    rows = baskets.count()
    if rows < support:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=support / rows, minConfidence=confidence).fit(baskets)
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
            .select(F.col("antecedent").alias("tokens"), "confidence"))


def judged_urls(pages: DataFrame, host_rules: Sequence[HostRule], rules: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) -> ``page_id``, ``host``, ``path``, ``rule``
    (the longest fitting one of the list, as host and path, else null) and
    ``verdict``: that rule's action, else ``block`` where a mined rule matches
    and ``allow`` otherwise.

    A host rule fits its host and all subdomains if the path starts with the
    rule's. Null urls and those without ``://`` have an empty host and path.
    Every row keeps its own result, repeated ones too.
    """
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"))
    fitting = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for what, host, path in sorted(host_rules, key=lambda r: len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))
        fitting = F.when(fits, host + path).otherwise(fitting)
        action = F.when(fits, what).otherwise(action)

    # Verdicts depend on the url alone, so each distinct one is looked up once.
    urls = parsed.where("url is not null").select("url").distinct()
    tokens = urls.select("url", url_tokens(F.col("url")).alias("own"))
    token = F.explode("tokens").alias("token")
    usage = rules.select(token).groupBy("token").agg(F.count("*").alias("uses"))
    key = (rules.withColumn("rule_tokens", F.col("tokens")).select("rule_tokens", token)
           .join(usage, "token").groupBy("rule_tokens")
           .agg(F.min(F.struct("uses", "token"))["token"].alias("token")))
    blocked = (tokens.select("url", "own", F.explode("own").alias("token")).join(key, "token")
               .where(F.size(F.array_except("rule_tokens", "own")) == 0)
               .select("url").distinct().withColumn("mined", F.lit("block")))
    return parsed.join(blocked, "url", "left").select(
        "page_id", "host", "path", fitting.alias("rule"),
        F.coalesce(action, "mined", F.lit("allow")).alias("verdict"))
