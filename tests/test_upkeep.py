"""Compacted tables hold what the batch jobs store; one-day reads stay right."""

import os
import threading
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplens.operators import changes
from shoplens.plans import stored
from shoplens.schemas import DB_CHANGES
from shoplens.session import run_dir
from shoplens.sinks.keyed import KeyedTable
from shoplens.streaming import incremental, jobs, runs


def test_compacted_tables_hold_every_key_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    keys = {r.table: r["keys"] for r in runs.compact_keyed_tables(spark, root).collect()}
    for table, job in {"dau": stored.dau_job, "alerts": stored.coupon_alert_job, "orders": stored.order_job,
                       "users": stored.user_dimension_job, "sales": stored.sale_detail_job}.items():
        assert keys[table] == job(spark, root).count(), table


def test_a_sale_that_moves_leaves_its_old_day(spark):
    out = run_dir(spark, "moved-sale")

    def write(number, table, image):
        at = datetime(2026, 12, 1) + timedelta(minutes=number)
        rows = spark.createDataFrame([(number, at, "shop", table, "ROWDATA", "INSERT", [image])], DB_CHANGES)
        incremental.update_sales(spark, rows, out, number)
    write(0, "order_info", '{"id":"o","create_time":"2026-12-01 10:00:00"}')
    write(1, "order_detail", '{"id":"l","order_id":"o"}')
    sales = incremental.stream_sale_store(out)
    assert sales.read_where(spark, F.col("dt") == "2026-12-01").count() == 1
    write(2, "order_info", '{"id":"o","create_time":"2026-12-02 10:00:00"}')
    assert sales.read_where(spark, F.col("dt") == "2026-12-01").count() == 0
    assert [r.dt for r in sales.read(spark).collect()] == ["2026-12-02"]


def test_no_hourly_counts_before_the_first_launch(spark):
    assert incremental.read_hourly_dau(spark, run_dir(spark, "no-launch")).count() == 0


def test_rejects_are_found_before_any_shuffle(spark):
    # Change rows made up for the test, one of them landing twice.
    at = datetime(2026, 12, 1)
    rows = [(1, at, "shop", "user_info", "ROWDATA", "INSERT", ['{"id":"1"}', '{"id":""}', "{"])]
    rejects = changes.change_rejects(spark.createDataFrame(rows * 2, DB_CHANGES))
    assert sorted((r.pos, r.reason) for r in rejects.collect()) == [(1, "missing_id"), (2, "bad_json")]
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("from_json")
    assert plan.count("Aggregate") == 1 and plan.lstrip().startswith("Aggregate")


def test_tables_are_compacted_side_by_side(monkeypatch):
    both = threading.Barrier(2, timeout=20)

    def compact(table, spark):
        if table.root in ("out/orders", "out/users"):
            both.wait()
            return table.root
    monkeypatch.setattr(KeyedTable, "compact", compact)
    assert list(jobs.compact(None, "out", ["orders", "users"])) == ["orders", "users"]
