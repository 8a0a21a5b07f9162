"""Laws the results obey whatever the data: sums, coverage and independence
from row order and partitioning."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, alerts, orders, search, sales
from shoplens.plans import jobs, reports
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_hours_sum_to_days(spark, odd):
    logs = read_table(spark, odd, "app_logs")
    first = activity.first_launches(logs)
    by_hour = activity.dau_by_hour(first).groupBy("logDate").agg(F.sum("dau").alias("s"))
    by_day = activity.dau_by_day(first)
    joined = by_hour.join(by_day, "logDate", "full_outer")
    assert joined.where("s IS NULL OR dau IS NULL OR s <> dau").count() == 0
    new = activity.new_devices(first).agg(F.sum("new_mid")).first()[0]
    assert new == first.select("mid").distinct().count()


def test_amount_hours_sum_to_days(spark, odd):
    table = orders.order_table(read_table(spark, odd, "db_changes"))
    hours = orders.order_amount_by_hour(table).groupBy("create_date").agg(
        F.sum("order_amount").alias("h"))
    days = orders.order_amount_by_day(table)
    bad = hours.join(days, "create_date", "full_outer").where(
        "NOT (h <=> order_amount)")
    assert bad.count() == 0


def test_pages_cover_hits_once(spark, odd):
    db = read_table(spark, odd, "db_changes")
    sale_rows = sales.sale_detail(db)
    requests = read_table(spark, odd, "search_requests")
    hits = search.search_hits(sale_rows, requests)
    size = 3
    pages = []
    deepest = hits.groupBy("request_id").count().agg(F.max("count")).first()[0] or 0
    for page_no in range(1, deepest // size + 3):
        asked = requests.select("request_id", "requested_at", "dt", "keyword",
                                F.lit(page_no).alias("page_no"), F.lit(size).alias("page_size"))
        pages.extend((r.request_id, r.order_detail_id)
                     for r in search.search_page(hits, asked).collect())
    expected = sorted((r.request_id, r.order_detail_id) for r in hits.collect())
    assert sorted(pages) == expected


def test_results_ignore_row_order_and_partitions(spark, odd):
    logs = read_table(spark, odd, "app_logs")
    shuffled = logs.repartition(7).sortWithinPartitions(F.rand(3))
    one = sorted(activity.first_launches(logs.coalesce(1)).collect())
    many = sorted(activity.first_launches(shuffled).collect())
    assert one == many
    db = read_table(spark, odd, "db_changes")
    a = sorted(sales.sale_detail(db.coalesce(1)).collect())
    b = sorted(sales.sale_detail(db.repartition(5)).collect())
    assert a == b


def test_one_date_report_prunes_partitions(spark, odd, tmp_path):
    out = str(tmp_path / "tables")
    jobs.write_dau(spark, read_table(spark, odd, "app_logs"), out)
    jobs.write_orders(spark, read_table(spark, odd, "db_changes"), out)
    df = reports.daily_totals(jobs.dau_table(out), jobs.first_day_table(out),
                              jobs.order_store(out), spark, "2026-12-12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(logDate" in plan or "(logDate" in plan
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert any("2026-12-12" in s and "logDate" in s for s in scans)
    assert any("2026-12-12" in s and "create_date" in s for s in scans)
    assert sum("2026-12-12" in s and "logDate" in s for s in scans) == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_unseen_devices_against_brute_force(spark, odd):
    logs = read_table(spark, odd, "app_logs")
    cut = datetime(2026, 12, 10, 6, 30, tzinfo=timezone.utc)
    cut_ms = int(cut.timestamp() * 1000)
    launches = [r for r in activity.launches(logs).select("log_id", "logDate", "mid", "ts")
                .distinct().collect()]
    seen = {(r.logDate, r.mid) for r in launches if r.ts < cut_ms}
    expected = sorted({(r.log_id, r.logDate, r.mid, r.ts) for r in launches
                       if r.ts >= cut_ms and (r.logDate, r.mid) not in seen})
    got = sorted(tuple(r) for r in activity.unseen_devices(logs, cut).collect())
    assert got == expected


def test_window_activity_shuffles_slots_not_windows(spark):
    # Made-up logs: 60 windows each, of which they share 59.
    body = '{"type":"event","mid":"d","uid":"%s","evid":"%s","itemid":7}'
    rows = [(1, datetime(2026, 12, 1, 0, 4, 58), body % ("a", "coupon")),
            (2, datetime(2026, 12, 1, 0, 5, 3), body % ("b", "coupon")),
            (2, datetime(2026, 12, 1, 0, 5, 3), body % ("b", "coupon"))]
    logs = spark.createDataFrame(rows, "log_id bigint, received_at timestamp, body string")
    windows = alerts.device_window_activity(logs)
    seen = windows.groupBy("coupon_accounts", "coupon_items", "events", "clicked").count().collect()
    assert sorted(map(tuple, seen)) == [(1, 1, 1, False, 2), (2, 1, 2, False, 59)]
    assert windows.select("window_start").distinct().count() == 61
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(mid" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "wslot" in line]
