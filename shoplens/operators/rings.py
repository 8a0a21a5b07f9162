"""Rings: devices and accounts that coupon-abuse alerts join, directly or through others.

Finding the connected groups of a graph takes rounds of joins. Each round links
every member to the smallest member it knows of, first among its larger
neighbours, then among its smaller ones, until each ring is a star around its
smallest member. The number of rounds grows with the logarithm of the longest
chain. Only minima are aggregated, so a shop's reseller account or a kiosk with
very many links never gathers them in one task. Every round's links are
written to the shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_dir

# What precedes a name in the graph; devices come first, so a ring's smallest
# member is its smallest device.
DEVICE, ACCOUNT = "0", "1"


def alert_links(alerts: DataFrame) -> DataFrame:
    """Each alert's device linked with its accounts, once, as ``low`` and
    ``high``. Empty text names no account."""
    return (alerts.select(F.concat(F.lit(DEVICE), "mid").alias("low"), F.explode("uids").alias("uid"))
            .where(F.col("low").isNotNull() & (F.col("uid") != ""))
            .select("low", F.concat(F.lit(ACCOUNT), "uid").alias("high")).distinct())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every member's larger neighbours with the smallest of its
    neighbours and itself."""
    both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    smallest = both.groupBy("low").agg(F.least(F.min("high"), "low").alias("smallest"))
    return (links.join(smallest, "low")
            .select(F.col("smallest").alias("low"), "high").distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every member and its smaller neighbours with the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    others = links.join(smallest, "high").where(F.col("low") != F.col("smallest")).select(
        F.col("smallest").alias("low"), F.col("low").alias("high"))
    return others.unionByName(smallest.select(F.col("smallest").alias("low"), "high")).distinct()


def stars(links: DataFrame) -> DataFrame:
    """``links`` (low < high, as text) -> one row for each member but the
    smallest of its connected group: ``low``, that smallest member, and ``high``."""
    spark = links.sparkSession
    root, seen, step = run_dir(spark, "rings"), None, 0
    while True:
        path = f"{root}/{step}"
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        # Links that a round leaves as they were stay so.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == seen:
            return links
        seen, step = now, step + 1
        links = _to_smaller(_to_larger(links))


def abuse_rings(alerts: DataFrame) -> DataFrame:
    """Every device and account that alerts link, with its ring's smallest
    device and how many devices and accounts the ring has. Names compare
    exactly; a device and an account of equal name are two members."""
    found = stars(alert_links(alerts))
    members = found.select("low", F.col("high").alias("member")).unionByName(
        found.select("low", F.col("low").alias("member")).distinct())
    is_device = F.col("member").startswith(DEVICE)
    sizes = members.groupBy("low").agg(F.count_if(is_device).alias("ring_devices"),
                                       F.count_if(~is_device).alias("ring_accounts"))

    def name(c: str):
        return F.expr(f"substring({c}, 2)")
    return members.join(sizes, "low").select(
        F.when(is_device, "device").otherwise("account").alias("kind"), name("member").alias("member"),
        name("low").alias("ring_id"), "ring_devices", "ring_accounts")
