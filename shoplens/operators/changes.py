"""Database change-log operators: flatten, route, validate and decode row images.

An entry of the change log holds a list of row images. Entries are filtered
on their own columns (schema, entry type, table, op) before the list is
exploded, so the Parquet scan skips everything the job does not route, and
each image is parsed once into exactly the keys its table needs. Landing
copies of an entry share ``change_id``; they are dropped on the narrow
``(change_id, pos)`` key after routing, not on the whole entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import fields as json_fields, is_object, with_parsed
from shoplens.functions.values import money, real_date, real_date_time, whole_number
from shoplens.schemas import LINE_FIELDS, ORDER_FIELDS, USER_FIELDS

SHOP_SCHEMA = "shop"
ROW_DATA = "ROWDATA"

# Routed change rows: (table, op) to topic.
ROUTES = [
    ("order_info", "INSERT", "order"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user"),
    ("user_info", "UPDATE", "user"),
]

# Order columns of the decoded order record, in output order.
ORDER_COLUMNS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                 "order_status", "payment_way", "user_id", "img_url", "total_amount",
                 "expire_time", "delivery_address", "create_time", "operate_time",
                 "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]

USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email",
                "user_level", "birthday", "gender", "create_time", "operate_time"]


def _route_condition(routes=ROUTES) -> Column:
    cond = F.lit(False)
    for table, op, _ in routes:
        cond = cond | ((F.col("table_name") == table) & (F.col("op") == op))
    return cond


def topic_of() -> Column:
    """Topic of a change entry by table and op; null for what is not routed."""
    expr = None
    for table, op, topic in ROUTES:
        cond = (F.col("table_name") == table) & (F.col("op") == op)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def change_rows(db_changes: DataFrame, where: Column | None = None,
                dedup: bool = True) -> DataFrame:
    """One row per row image of the shop schema's row-change entries:
    ``change_id``, ``pos`` (0-based), ``executed_at``, ``table_name``,
    ``op`` and ``image``, the element's text as stored.

    ``where`` narrows the entries before the explode. ``dedup=False`` keeps
    landing copies, for consumers that keep a maximum per key anyway.
    """
    entries = db_changes.where((F.col("database_name") == SHOP_SCHEMA)
                               & (F.col("entry_type") == ROW_DATA))
    if where is not None:
        entries = entries.where(where)
    rows = entries.select("change_id", "executed_at", "table_name", "op",
                          F.posexplode("rows").alias("pos", "image"))
    rows = rows.select("change_id", F.col("pos").cast("int").alias("pos"), "executed_at",
                       "table_name", "op", "image")
    return rows.dropDuplicates(["change_id", "pos"]) if dedup else rows


def routed_rows(db_changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Change rows that go to a topic, with ``topic``."""
    return (change_rows(db_changes, _route_condition(), dedup)
            .withColumn("topic", topic_of()))


def captured_changes(db_changes: DataFrame) -> DataFrame:
    """The change router's output: ``change_id``, ``pos``, ``topic``,
    ``executed_at`` and ``value``, the row image unchanged."""
    return routed_rows(db_changes).select(
        "change_id", "pos", "topic", "executed_at", F.col("image").alias("value"))


def after_images(db_changes: DataFrame) -> DataFrame:
    """Every row image of every table and op, deletes included."""
    return change_rows(db_changes)


def _parsed(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_p``, the struct of the named keys, and ``_object``, whether
    the image is a JSON object, from one parse of the image."""
    return (with_parsed(rows, "image", names, "_raw")
            .withColumn("_object", is_object(F.col("_raw"), F.col("image")))
            .withColumn("_p", json_fields(F.col("_raw"))).drop("_raw"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def reject_reason() -> Column:
    """First reason a routed row is unusable, or null; reads ``_p`` and
    ``_object`` from :func:`_parsed`."""
    bad_json = ~F.col("_object")
    missing_id = (_blank(F.col("_p.id"))
                  | ((F.col("table_name") == "order_detail") & _blank(F.col("_p.order_id"))))
    bad_time = ((F.col("table_name") == "order_info")
                & ~real_date_time(F.col("_p.create_time")))
    return (F.when(bad_json, F.lit("bad_json"))
            .when(missing_id, F.lit("missing_id"))
            .when(bad_time, F.lit("bad_time")))


def change_rejects(db_changes: DataFrame) -> DataFrame:
    """Routed rows that cannot be used, with the first reason that applies.
    Copies are dropped among these few, so that usable images aren't shuffled."""
    rows = _parsed(routed_rows(db_changes, dedup=False), ["id", "order_id", "create_time"])
    return (rows.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("change_id", "pos", "table_name", "reason", "image")
            .dropDuplicates(["change_id", "pos"]))


def usable_images(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows with ``table_name`` and ``image`` -> those that can be used, with
    ``_p``, the struct of the named keys, which include ``id``, ``order_id``
    and ``create_time``."""
    return _parsed(rows, names).where(reject_reason().isNull())


def _decoded(db_changes: DataFrame, table: str, ops: list[str], fields: list[str],
             dedup: bool) -> DataFrame:
    where = (F.col("table_name") == table) & F.col("op").isin(*ops)
    return usable_images(change_rows(db_changes, where, dedup),
                         sorted(set(fields) | {"id", "order_id", "create_time"}))


def decode_orders(db_changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Usable order inserts, one per change row: fields as text,
    ``total_amount`` as decimal(18,2) or null."""
    rows = _decoded(db_changes, "order_info", ["INSERT"], ORDER_FIELDS, dedup)
    cols = [money(F.col("_p.total_amount")).alias(c) if c == "total_amount"
            else F.col(f"_p.{c}").alias(c) for c in ORDER_COLUMNS]
    return rows.select("change_id", "pos", "executed_at", *cols)


def decode_order_lines(db_changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Usable order-line inserts: price as money, quantity as int."""
    rows = _decoded(db_changes, "order_detail", ["INSERT"], LINE_FIELDS, dedup)
    return rows.select(
        "change_id", "pos", "executed_at",
        *[F.col(f"_p.{c}").alias(c) for c in ["id", "order_id", "sku_id", "sku_name", "img_url"]],
        money(F.col("_p.order_price")).alias("order_price"),
        whole_number(F.col("_p.sku_num")).alias("sku_num"),
        F.col("_p.create_time").alias("create_time"))


def user_versions(db_changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Usable user inserts and updates, fields as text, with ``op``."""
    rows = _decoded(db_changes, "user_info", ["INSERT", "UPDATE"], USER_FIELDS, dedup)
    return rows.select("change_id", "pos", "executed_at", "op",
                       *[F.col(f"_p.{c}").alias(c) for c in USER_COLUMNS])


def decode_users(db_changes: DataFrame) -> DataFrame:
    """Typed user versions: ``birthday`` as a date when it is a real
    ``yyyy-MM-dd`` date, else null."""
    cols = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
            "birthday", "gender", "create_time", "operate_time"]
    return user_versions(db_changes).select(
        "change_id", "pos", "executed_at", "op",
        *[real_date(F.col(c)).alias(c) if c == "birthday" else F.col(c) for c in cols])


def latest_per_id(rows: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """One row per ``key``: the version with the greatest
    ``(executed_at, change_id, pos)``.

    A grouped ``max`` of a struct, so it combines partially per task and a
    key with many versions never gathers them in one place.
    """
    payload = [c for c in columns if c != key]
    best = F.max(F.struct("executed_at", "change_id", "pos", *payload)).alias("_v")
    return (rows.groupBy(key).agg(best)
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in payload],
                    F.col("_v.executed_at").alias("executed_at"),
                    F.col("_v.change_id").alias("change_id"), F.col("_v.pos").alias("pos")))


def latest_users(db_changes: DataFrame) -> DataFrame:
    """The user dimension: the newest version of every user by log time,
    with ``version_at``. Deletes are ignored, so deleted users stay."""
    latest = latest_per_id(user_versions(db_changes, dedup=False), USER_COLUMNS)
    return latest.select(*USER_COLUMNS, F.col("executed_at").alias("version_at"))


def identified_rows(db_changes: DataFrame, table: str | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Inserted, updated and deleted rows of every table, or of ``table``, with
    their ``id``, null where the image is no JSON object or names none, and the
    keys of ``also`` as text. Copies are kept."""
    applied = F.col("op").isin("INSERT", "UPDATE", "DELETE")
    if table:
        applied = applied & (F.col("table_name") == table)
    rows = _parsed(change_rows(db_changes, applied, dedup=False), ["id", *also])
    return rows.select("change_id", "pos", "executed_at", "table_name", "op", "image",
                       F.when(F.col("_object") & (F.col("_p.id") != ""), F.col("_p.id")).alias("id"),
                       *[F.col(f"_p.{name}").alias(name) for name in also])
