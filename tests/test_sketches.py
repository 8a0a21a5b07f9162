"""Sketch estimates stay within the stated 5% of the exact distinct counts."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, logs
from shoplens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_devices_within_bound(spark, data_dir, scale):
    app_logs = read_table(spark, os.path.join(data_dir, scale), "app_logs")
    exact = activity.dau_by_day(activity.first_launches(app_logs))
    approx = activity.approx_daily_devices(app_logs)
    rows = exact.join(approx, "logDate", "full_outer").collect()
    assert rows
    for r in rows:
        assert r.dau is not None and r.devices is not None
        assert abs(r.devices - r.dau) <= 0.05 * r.dau


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_active_devices_within_bound(spark, data_dir, scale):
    app_logs = read_table(spark, os.path.join(data_dir, scale), "app_logs")
    parsed = logs.parsed_logs(app_logs, ["mid"]).where(F.col("is_object") & F.col("mid").isNotNull())
    exact = (logs.with_log_time(parsed).groupBy("logDate", "logHour")
             .agg(F.count_distinct("mid").alias("exact")))
    approx = activity.approx_hourly_active_devices(app_logs)
    rows = exact.join(approx, ["logDate", "logHour"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.exact is not None and r.devices is not None
        assert abs(r.devices - r.exact) <= 0.05 * r.exact
