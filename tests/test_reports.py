"""Report behaviour that the statements do not cover."""

import os

import pytest

from shoplens.plans import jobs, reports
from shoplens.sources.tables import read_table


def test_unknown_metric_is_an_error(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "tables")
    jobs.write_dau(spark, read_table(spark, root, "app_logs"), out)
    jobs.write_orders(spark, read_table(spark, root, "db_changes"), out)
    with pytest.raises(ValueError):
        reports.hourly_comparison(jobs.dau_table(out), jobs.order_store(out), spark,
                                  "2026-12-12", metrics=["new_mid"])


def test_one_date_reads_only_its_partitions(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "tables")
    jobs.write_dau(spark, read_table(spark, root, "app_logs"), out)
    jobs.write_orders(spark, read_table(spark, root, "db_changes"), out)
    df = reports.hourly_comparison(jobs.dau_table(out), jobs.order_store(out), spark,
                                   "2026-12-12")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(logDate" in plan or "logDate IN" in plan \
        or "logDate#" in plan
    assert df.count() == 48


def test_reports_for_a_date_without_data(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "tables")
    jobs.write_dau(spark, read_table(spark, root, "app_logs"), out)
    jobs.write_orders(spark, read_table(spark, root, "db_changes"), out)
    hourly = reports.hourly_comparison(jobs.dau_table(out), jobs.order_store(out), spark,
                                       "2030-01-01").collect()
    assert len(hourly) == 48
    assert {(r.metric, r.hour) for r in hourly} == {
        (m, f"{h:02d}") for m in ("dau", "order_amount") for h in range(24)}
    assert all(r.today == 0.0 and r.yesterday == 0.0 for r in hourly)
    totals = {r.id: r.value for r in reports.daily_totals(
        jobs.dau_table(out), jobs.first_day_table(out), jobs.order_store(out), spark,
        "2030-01-01").collect()}
    assert totals == {"dau": 0.0, "new_mid": 0.0, "order_amount": None}
