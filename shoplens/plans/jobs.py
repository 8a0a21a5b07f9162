"""Jobs that store tables: active devices, orders, users, sales, alerts,
collected logs and captured changes.

Every job writes one batch of a :class:`~shoplens.sinks.keyed.KeyedTable`
under ``out``; the batch id makes the write idempotent, so a re-run or a
replayed micro-batch leaves every table as it was. The same functions serve
the batch jobs (one batch over the whole input) and the streaming jobs
(called from ``foreachBatch`` with the micro-batch id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, alerts, attribution, changes, history, logs, orders, payments, sales
from shoplens.schemas import ALERT_COLUMNS, DAU_COLUMNS, SALE_COLUMNS
from shoplens.sinks.keyed import LIVE, KeyedTable

USER_TABLE_COLUMNS = changes.USER_COLUMNS + ["version_at"]
STAMPED_COLUMNS = ["log_id", "topic", "ts", "log_date", "value"]
CAPTURED_COLUMNS = ["change_id", "pos", "topic", "executed_at", "value"]
REJECTED_LOG_COLUMNS = ["log_id", "received_at", "body"]
REPLICA_COLUMNS = ["table_name", "id", "image", "changed_at"]
CHANGE_REJECT_COLUMNS = ["change_id", "pos", "table_name", "reason", "image"]


# Tables ----------------------------------------------------------------------

def dau_table(out: str) -> KeyedTable:
    """Daily active devices, keyed by ``(logDate, mid)``; the earliest
    ``(ts, log_id)`` wins; partitioned by ``logDate``."""
    return KeyedTable(f"{out}/dau", ["logDate", "mid"], ["ts", "log_id"], DAU_COLUMNS,
                      partition="logDate", keep="min")


def first_day_table(out: str) -> KeyedTable:
    """Each device's first active day, keyed by ``mid``; the earliest launch
    wins. Partitioned by that day, so a day's new devices are one
    partition; a device that moves to an earlier day leaves a delete marker
    in its old one."""
    return KeyedTable(f"{out}/device_first_day", ["mid"], ["ts"], ["mid", "logDate"],
                      partition="logDate", keep="min", deletes=True, track_moves=True)


def order_store(out: str) -> KeyedTable:
    """Orders keyed by ``id``; the newest change wins; partitioned by ``create_date``."""
    return KeyedTable(f"{out}/orders", ["id"], ["executed_at", "change_id", "pos"],
                      orders.ORDER_TABLE_COLUMNS, partition="create_date", deletes=True,
                      track_moves=True)


def user_store(out: str) -> KeyedTable:
    """Current users keyed by ``id``; the newest version by log time wins."""
    return KeyedTable(f"{out}/users", ["id"], ["version_at", "change_id", "pos"],
                      USER_TABLE_COLUMNS)


def user_history_store(out: str) -> KeyedTable:
    """Every version of every user, keyed by ``id`` and ``valid_from``; of
    versions of the same time the last one wins."""
    return KeyedTable(f"{out}/user_history", ["id", "valid_from"], ["change_id", "pos"],
                      changes.USER_COLUMNS + ["valid_from"])


def attribution_store(out: str) -> KeyedTable:
    """Orders with the launch they are credited to, keyed by ``order_id`` and
    partitioned by ``create_date``; the last run wins."""
    return KeyedTable(f"{out}/attribution", ["order_id"], ["run"], attribution.ATTRIBUTED_COLUMNS,
                      partition="create_date", deletes=True, track_moves=True)


def sale_store(out: str) -> KeyedTable:
    """Sale rows keyed by ``order_detail_id``, partitioned by ``dt``."""
    return KeyedTable(f"{out}/sales", ["order_detail_id"], ["paired_at"], SALE_COLUMNS,
                      partition="dt")


def alert_store(out: str) -> KeyedTable:
    """Coupon alerts keyed by ``id``; the latest alert of the minute wins."""
    return KeyedTable(f"{out}/alerts", ["id"], ["ts"], ALERT_COLUMNS)


def topic_store(out: str) -> KeyedTable:
    """Stamped logs by topic, keyed by ``log_id``."""
    return KeyedTable(f"{out}/topics", ["log_id"], ["ts"], STAMPED_COLUMNS, partition="topic")


def archive_store(out: str) -> KeyedTable:
    """Stamped logs by day, keyed by ``log_id``."""
    return KeyedTable(f"{out}/archive", ["log_id"], ["ts"], STAMPED_COLUMNS,
                      partition="log_date")


def log_reject_store(out: str) -> KeyedTable:
    """Received logs whose body is not a JSON object, keyed by ``log_id``."""
    return KeyedTable(f"{out}/log_rejects", ["log_id"], ["received_at"], REJECTED_LOG_COLUMNS)


def change_topic_store(out: str) -> KeyedTable:
    """Routed change rows by topic, keyed by ``(change_id, pos)``."""
    return KeyedTable(f"{out}/change_topics", ["change_id", "pos"], ["executed_at"],
                      CAPTURED_COLUMNS, partition="topic")


def change_reject_store(out: str, name: str = "change_rejects") -> KeyedTable:
    """Unusable routed change rows, keyed by ``(change_id, pos)``."""
    return KeyedTable(f"{out}/{name}", ["change_id", "pos"], ["reason"],
                      CHANGE_REJECT_COLUMNS)


def order_reject_store(out: str) -> KeyedTable:
    """Order rows the order job set aside: no id, or a bad ``create_time``."""
    return change_reject_store(out, "order_rejects")


def replica_store(out: str) -> KeyedTable:
    """Current rows of every shop table, keyed by table and id."""
    return KeyedTable(f"{out}/replica", ["table_name", "id"], ["changed_at", "change_id", "pos"],
                      REPLICA_COLUMNS, deletes=True, keep_markers=True)


def replica_reject_store(out: str) -> KeyedTable:
    """Change rows that name no row to apply them to."""
    return KeyedTable(f"{out}/replica_rejects", ["change_id", "pos"], ["executed_at"],
                      ["change_id", "pos", "executed_at", "table_name", "op", "image"])


def reconciliation_store(out: str) -> KeyedTable:
    """Orders against settlements, keyed by order id; the last run wins."""
    return KeyedTable(f"{out}/reconciliation", ["order_id"], ["run"], payments.RECONCILED_COLUMNS)


def unassigned_payment_store(out: str) -> KeyedTable:
    """Settlements without an order id, keyed by ``payment_id``."""
    return KeyedTable(f"{out}/unassigned_payments", ["payment_id"], ["settled_at"],
                      ["payment_id", "settled_at", "payment_way", "amount"])


# Jobs ------------------------------------------------------------------------

def write_dau(spark: SparkSession, app_logs: DataFrame, out: str, batch_id: int = 0,
              launches: DataFrame | None = None) -> None:
    """Store each device's first launch per day, then each device's first day.

    ``launches`` may pass the batch's launches already decoded
    (:func:`activity.launches`). The first-day rows are derived from the
    batch just written, read back from storage, so the JSON decode runs once
    and lineage is cut there.
    """
    dau = dau_table(out)
    if launches is None:
        launches = activity.launches(app_logs)
    dau.write_batch(activity.earliest_per_device_day(launches), batch_id)
    written = dau.batch_rows(spark, batch_id)
    if written is not None:
        first_day_table(out).write_batch(activity.device_first_days(written), batch_id)


def write_orders(spark: SparkSession, db_changes: DataFrame, out: str,
                 batch_id: int = 0) -> None:
    """Store the newest insert of every order, and quarantine unusable order rows."""
    order_store(out).write_batch(orders.order_table(db_changes), batch_id)
    rejects = changes.change_rejects(db_changes.where(F.col("table_name") == "order_info"))
    order_reject_store(out).write_batch(rejects, batch_id)


def write_users(spark: SparkSession, db_changes: DataFrame, out: str,
                batch_id: int = 0) -> None:
    """Store the newest version of every user seen in the batch."""
    versions = changes.user_versions(db_changes, dedup=False)
    latest = changes.latest_per_id(versions, changes.USER_COLUMNS)
    user_store(out).write_batch(latest.withColumnRenamed("executed_at", "version_at"), batch_id)


def write_user_history(spark: SparkSession, db_changes: DataFrame, out: str, batch_id: int = 0) -> None:
    """Store every user version of the batch, in whatever order they arrive."""
    store = user_history_store(out)
    versions = changes.user_versions(db_changes, dedup=False).withColumnRenamed("executed_at", "valid_from")
    store.write_batch(store.latest(versions), batch_id)


def user_history(spark: SparkSession, out: str) -> DataFrame:
    """User versions with the period in which each was valid. A period ends where
    the next stored version begins, so a late change splits the one it falls into."""
    return history.periods(user_history_store(out).read(spark))


def write_attribution(spark: SparkSession, db_changes: DataFrame, app_logs: DataFrame, out: str,
                      run: int = 0) -> None:
    """Store every order with its buyer's last launch before it."""
    launches = logs.startups(app_logs, dedup=False).select("uid", "ts", "log_id", *attribution.LAUNCH_COLUMNS)
    launches = launches.where("uid <> ''").persist()  # read twice, parsed once
    try:
        credited = attribution.credited_orders(orders.order_table(db_changes), launches)
        attribution_store(out).write_batch(credited.withColumn("run", F.lit(run)), run)
    finally:
        launches.unpersist()


def write_sales(spark: SparkSession, db_changes: DataFrame, out: str,
                batch_id: int = 0) -> None:
    """Apply the batch's user changes first, then pair lines with orders
    and enrich them from the stored user table."""
    write_users(spark, db_changes, out, batch_id)
    pairs = sales.sale_rows(sales.latest_order_heads(db_changes),
                            sales.latest_lines(db_changes))
    users = user_store(out).read(spark)
    sale_store(out).write_batch(sales.with_users(pairs, users, keep=["paired_at"]), batch_id)


def write_alerts(spark: SparkSession, app_logs: DataFrame, out: str, batch_id: int = 0) -> None:
    """Store coupon alerts; an alert with an existing id overwrites it. An
    empty result creates no batch folder."""
    alert_store(out).write_batch(alerts.coupon_alerts(app_logs), batch_id)


def write_collected_logs(spark: SparkSession, app_logs: DataFrame, out: str,
                         batch_id: int = 0) -> None:
    """The log collector: stamped logs to their topic and to the day
    archive, and bodies that are not JSON objects to the rejects.

    The stamped rows are written once to the topic table and the archive is
    filled from that written copy, so the body is parsed and stamped once.
    """
    topics = topic_store(out)
    topics.write_batch(logs.stamped_logs(app_logs), batch_id)
    written = topics.batch_rows(spark, batch_id)
    if written is not None:
        archive_store(out).write_batch(written, batch_id)
    log_reject_store(out).write_batch(logs.rejected_logs(app_logs), batch_id)


def write_captured_changes(spark: SparkSession, db_changes: DataFrame, out: str,
                           batch_id: int = 0) -> None:
    """The change router: routed rows to their topic, unusable ones to the rejects."""
    change_topic_store(out).write_batch(changes.captured_changes(db_changes), batch_id)
    change_reject_store(out).write_batch(changes.change_rejects(db_changes), batch_id)


def write_replica(spark: SparkSession, db_changes: DataFrame, out: str, batch_id: int = 0) -> None:
    """Apply inserts, updates and deletes to the copy of the shop's tables.
    Changes may arrive in any order: the newest of a row decides."""
    rows = changes.identified_rows(db_changes)
    store = replica_store(out)
    versions = rows.where("id is not null").withColumnRenamed("executed_at", "changed_at")
    store.write_batch(store.latest(versions.withColumn(LIVE, F.col("op") != "DELETE")), batch_id)
    replica_reject_store(out).write_batch(
        rows.where("id is null").dropDuplicates(["change_id", "pos"]), batch_id)


def write_reconciliation(spark: SparkSession, db_changes: DataFrame, settled: DataFrame, out: str,
                         run: int = 0) -> None:
    """Store what every order was paid, and the settlements that name no order."""
    once = payments.settlements(settled)
    rows = payments.reconciled(payments.order_totals(db_changes), once)
    reconciliation_store(out).write_batch(rows.withColumn("run", F.lit(run)), run)
    unassigned_payment_store(out).write_batch(payments.without_order_id(once), run)
