"""What was known at a time: each row with the latest version before it.

The versions of one key can be many (a shared account launches the app all
day), so rows never meet all versions of their key, and one key's rows are
not ordered in one task: they are looked at per key and day, and days are
then joined up by one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` with ``version``, the greatest one of the same ``key`` whose
    time ``at`` is not after the row's; null without one or without a key.

    ``versions`` has ``key``, ``at`` and ``version``, a struct that begins with
    what orders it by time. It is read twice.
    """
    version_type = versions.schema["version"].dataType
    row = F.struct(*rows.columns)
    keyed = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, at, F.lit(None).cast(version_type).alias("version"), row.alias("row"))
    nothing = F.lit(None).cast(keyed.schema["row"].dataType)
    both = (versions.where(F.col(key).isNotNull()).select(key, at, "version", nothing.alias("row"))
            .unionByName(keyed).withColumn("day", F.to_date(at)))

    # Ordered windows include rows of the same time.
    in_day = Window.partitionBy(key, "day").orderBy(at)
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (both.groupBy(key, "day").agg(F.max("version").alias("version"))
            .select(key, "day", F.max("version").over(earlier).alias("earlier")))
    found = (both.withColumn("version", F.max("version").over(in_day))
             .where(F.col("row").isNotNull()).join(days, [key, "day"])
             .select("row.*", F.coalesce("version", "earlier").alias("version")))
    rest = rows.where(F.col(key).isNull() | F.col(at).isNull())
    return found.unionByName(rest.withColumn("version", F.lit(None).cast(version_type)))


def periods(versions: DataFrame, key: str = "id") -> DataFrame:
    """Versions with ``valid_to``, the ``valid_from`` of the same key's next
    version; null for the current one."""
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.withColumn("valid_to", following)
