"""The log collector's three outputs: topics, day archive and rejects."""

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F

from compare import diff
from shoplens.operators import orders
from shoplens.plans import jobs, sql
from shoplens.sources.tables import read_table


def test_compaction_keeps_every_key(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "tables")
    logs = read_table(spark, root, "app_logs")
    jobs.write_dau(spark, logs.where("received_at < '2026-12-16'"), out, 0)
    jobs.write_dau(spark, logs.where("received_at >= '2026-12-16'"), out, 1)
    table = jobs.dau_table(out)
    before = sorted(table.read(spark).collect())
    snapshot = table.compact(spark)
    assert os.path.exists(os.path.join(snapshot, "_COMPLETE"))
    assert sorted(table.read(spark).collect()) == before
    jobs.write_dau(spark, logs, out, 2)
    assert sorted(table.read(spark).collect()) == before


def test_order_moving_day_leaves_old_day(spark, tmp_path):
    """An order inserted again with another creation day is read from its new
    day only, also when reads are pruned to one day; a replay keeps that."""
    out = str(tmp_path / "tables")
    table = jobs.order_store(out)
    cols = orders.ORDER_TABLE_COLUMNS
    base = {c: "x" for c in cols}

    def version(day, at, amount):
        row = dict(base, id="7", total_amount=amount, create_time=f"{day} 10:00:00",
                   create_date=day, create_hour="10")
        return row | {"executed_at": at, "change_id": 1, "pos": 0}

    schema = ", ".join(f"{c} string" for c in cols if c != "total_amount") \
        .replace("order_status string", "order_status string, total_amount decimal(18,2)")
    ddl = schema + ", executed_at timestamp, change_id bigint, pos int"
    t1, t2 = datetime.datetime(2026, 12, 1, 10), datetime.datetime(2026, 12, 2, 10)
    first = spark.createDataFrame([version("2026-12-01", t1, Decimal("5.00"))], ddl)
    second = spark.createDataFrame([version("2026-12-02", t2, Decimal("9.00"))], ddl)
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    table.write_batch(second, 1)
    assert [r.create_date for r in table.read(spark).collect()] == ["2026-12-02"]
    assert table.read_where(spark, F.col("create_date") == "2026-12-01").count() == 0
    assert table.read_where(spark, F.col("create_date") == "2026-12-02").count() == 1
    table.write_batch(first, 2)
    assert table.read_where(spark, F.col("create_date") == "2026-12-01").count() == 0


def test_empty_batches_read_as_empty_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "tables")
    nothing = read_table(spark, root, "app_logs").where("false")
    jobs.write_alerts(spark, nothing, out, 0)
    alerts = jobs.alert_store(out).read(spark)
    assert alerts.count() == 0
    assert alerts.columns == ["id", "mid", "uids", "itemIds", "events", "ts"]
    jobs.write_dau(spark, nothing, out, 0)
    assert jobs.dau_table(out).read(spark).count() == 0
    assert jobs.first_day_table(out).read(spark).columns == ["mid", "logDate"]


def test_device_moving_to_an_earlier_first_day(spark, tmp_path):
    """A launch landing late on an earlier day moves the device's first day;
    one-day reads see it on the new day only, also after a replay."""
    table = jobs.first_day_table(str(tmp_path / "tables"))
    ddl = "mid string, logDate string, ts bigint"
    later = spark.createDataFrame([("mid_5", "2026-12-05", 1796472000000),
                                   ("mid_6", "2026-12-05", 1796472000001)], ddl)
    earlier = spark.createDataFrame([("mid_5", "2026-12-03", 1796299200000)], ddl)
    table.write_batch(later, 0)
    table.write_batch(earlier, 1)
    table.write_batch(earlier, 1)
    rows = sorted((r.mid, r.logDate) for r in table.read(spark).collect())
    assert rows == [("mid_5", "2026-12-03"), ("mid_6", "2026-12-05")]
    day5 = table.read_where(spark, F.col("logDate") == "2026-12-05", ["mid"]).collect()
    assert [r.mid for r in day5] == ["mid_6"]
    day3 = table.read_where(spark, F.col("logDate") == "2026-12-03", ["mid"]).collect()
    assert [r.mid for r in day3] == ["mid_5"]
    table.write_batch(later, 2)
    assert sorted((r.mid, r.logDate) for r in table.read(spark).collect()) == rows
