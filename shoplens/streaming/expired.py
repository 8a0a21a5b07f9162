"""Orders and order lines whose other half did not come within the hour.

A full outer join of two streams keeps each row as state until no match can
come any more, then gives it out alone. Time is that of the change log itself:
its latest entry, of whatever table, is the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.changes import ROW_DATA, SHOP_SCHEMA, usable_images
from shoplens.operators.sales import PAIR_WITHIN_SECONDS
from shoplens.sinks.keyed import KeyedTable
from shoplens.sources.tables import read_stream
from shoplens.streaming.jobs import start

EXPIRED_COLUMNS = ["change_id", "pos", "kind", "order_id", "order_detail_id", "executed_at"]


def expired_store(out: str) -> KeyedTable:
    """Reported rows, keyed by what names a change row."""
    return KeyedTable(f"{out}/expired_order_parts", ["change_id", "pos"], ["executed_at"], EXPIRED_COLUMNS)


def order_parts(db_changes: DataFrame) -> DataFrame:
    """A stream of changes -> its usable inserted orders and lines, with ``at``,
    the time that the watermark follows.

    ``at`` runs at twice the speed of ``executed_at``, in milliseconds. A row is
    late if it is before the latest entry by a millisecond, not if it is equal
    to it, and expires a millisecond after its last possible match; the half
    steps in between keep the two apart.

    Spark moves filters on a stream's own columns below the watermark, where
    entries of other tables would no longer advance it. So nothing is filtered
    by them: other entries have no rows to take apart.
    """
    clock = F.timestamp_millis(2 * F.unix_millis("executed_at"))
    routed = ((F.col("database_name") == SHOP_SCHEMA) & (F.col("entry_type") == ROW_DATA)
              & (F.col("op") == "INSERT") & F.col("table_name").isin("order_info", "order_detail"))
    table = F.col("table_name")
    images = F.when(routed, F.transform("rows", lambda image: F.struct(table.alias("table_name"), image.alias("image"))))
    rows = (db_changes.withColumn("at", clock).withWatermark("at", "1 millisecond")
            .select("change_id", "executed_at", "at", F.posexplode_outer(images).alias("pos", "row"))
            .where(F.col("pos").isNotNull()).select("change_id", "pos", "executed_at", "at", "row.*"))
    return usable_images(rows, ["id", "order_id", "create_time"])


def expired_parts(db_changes: DataFrame, seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """A stream of changes -> orders and lines that match nothing, each when
    more than ``seconds`` have passed in the log since it was written. A repeated
    entry repeats its rows."""
    def part(table: str, prefix: str, order_id: str) -> DataFrame:
        return order_parts(db_changes).where(F.col("table_name") == table).select(
            *[F.col(c).alias(prefix + c) for c in ("change_id", "pos", "executed_at", "at")],
            F.col("_p.id").alias(prefix + "id"), F.col(f"_p.{order_id}").alias(prefix + "order_id"))
    orders, lines = part("order_info", "o_", "id"), part("order_detail", "l_", "order_id")
    reach = F.expr(f"interval {2 * seconds} seconds")
    joined = orders.join(lines, (F.col("o_order_id") == F.col("l_order_id"))
                         & (F.col("l_at") >= F.col("o_at") - reach) & (F.col("l_at") <= F.col("o_at") + reach),
                         "full_outer")
    alone = joined.where(F.col("o_change_id").isNull() | F.col("l_change_id").isNull())
    return alone.select(
        F.coalesce("o_change_id", "l_change_id").alias("change_id"), F.coalesce("o_pos", "l_pos").alias("pos"),
        F.when(F.col("l_change_id").isNull(), "order").otherwise("line").alias("kind"),
        F.coalesce("o_order_id", "l_order_id").alias("order_id"), F.col("l_id").alias("order_detail_id"),
        F.coalesce("o_executed_at", "l_executed_at").alias("executed_at"))


def write_expired(spark: SparkSession, expired: DataFrame, out: str, batch_id: int) -> None:
    expired_store(out).write_batch(expired, batch_id)


def start_expired(spark: SparkSession, source_root: str, out: str, available_now: bool = False,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Report expired orders and lines continuously. The change log must arrive
    in its own order."""
    changes = read_stream(spark, source_root, "db_changes", max_files_per_trigger)
    return start(spark, expired_parts(changes), write_expired, out, "expired_order_parts", available_now)
