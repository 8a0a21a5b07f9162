"""Versions in time: the latest before a row, periods, medians and moves of orders."""

import json
import random
import statistics
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplens.operators import buyers, statuses
from shoplens.operators.history import latest_before
from shoplens.plans import jobs
from shoplens.schemas import DB_CHANGES, SALE_COLUMNS
from shoplens.session import run_dir

START = datetime(2026, 12, 1)


def _entry(change_id, hours, table, op, **row):
    return (change_id, START + timedelta(hours=hours), "shop", table, "ROWDATA", op, [json.dumps(row)])


def test_latest_before_equals_a_plain_search(spark):
    pick = random.Random(5)
    # One busy key, one without versions, none at all; times that often coincide, over several days.
    versions = [(pick.choice("aaab"), pick.randrange(200), n) for n in range(300)]
    rows = [(n, pick.choice(["a", "a", "b", "c", None]), pick.randrange(-5, 210)) for n in range(300)]
    rows.append((300, "a", None))
    at = (F.timestamp_seconds(F.lit(1_765_000_000) + F.col("hour") * 3600)).alias("at")
    found = latest_before(
        spark.createDataFrame(rows, "n int, key string, hour int").select("n", "key", at),
        spark.createDataFrame(versions, "key string, hour int, v int").select("key", at, F.struct("hour", "v").alias("version")),
        "key", "at")
    want = {n: max(((h, v) for k, h, v in versions if k == key and h <= hour), default=None) if hour is not None else None
            for n, key, hour in rows}
    got = [(r.n, r.version and tuple(r.version)) for r in found.collect()]
    assert len(got) == len(rows) and dict(got) == want


def test_a_late_change_splits_its_period(spark):
    out = run_dir(spark, "history-test")

    def write(batch_id, *entries):
        jobs.write_user_history(spark, spark.createDataFrame(list(entries), DB_CHANGES), out, batch_id)
        return sorted((r.user_level, r.valid_from.hour, r.valid_to and r.valid_to.hour)
                      for r in jobs.user_history(spark, out).collect())

    first = [_entry(1, 1, "user_info", "INSERT", id="u", user_level="1"), _entry(4, 9, "user_info", "UPDATE", id="u", user_level="3"),
             _entry(5, 10, "user_info", "DELETE", id="u")]
    zone = START.astimezone().utcoffset()
    assert not zone  # hours above are read in UTC
    assert write(0, *first) == [("1", 1, 9), ("3", 9, None)]
    late = _entry(2, 5, "user_info", "UPDATE", id="u", user_level="x"), _entry(3, 5, "user_info", "UPDATE", id="u", user_level="2")
    split = [("1", 1, 5), ("2", 5, 9), ("3", 9, None)]
    assert write(1, *late) == split
    assert write(1, *late, *late) == split


def test_medians_equal_sorting(spark):
    pick = random.Random(3)
    values = {g: [pick.randrange(limit) for _ in range(size)]
              for g, limit, size in (("odd", 10**8, 101), ("even", 10**8, 100), ("ties", 3, 50), ("one", 9, 1), ("two", 10**9, 2))}
    counts = (spark.createDataFrame([(g, v) for g, all_of in values.items() for v in all_of], "g string, v long")
              .groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")))
    for width in (7, 1000, 3_600_000):
        got = {r.g: r.median for r in statuses.medians(counts, ["g"], "v", width).collect()}
        assert got == {g: statistics.median(all_of) for g, all_of in values.items()}


def test_moves_of_an_order(spark):
    entries = [_entry(1, 0, "order_info", "INSERT", id="o", order_status="new"),
               _entry(2, 1, "order_info", "UPDATE", id="o", order_status="new"),
               _entry(3, 50, "order_info", "UPDATE", id="o", order_status="new"),
               _entry(4, 60, "order_info", "UPDATE", id="o"),
               _entry(5, 61, "order_info", "DELETE", id="o", order_status="new"),
               _entry(6, 63, "order_info", "INSERT", id="o", order_status="new"),
               _entry(7, 64, "user_info", "UPDATE", id="o", order_status="other")]
    random.Random(1).shuffle(entries)
    flow = statuses.status_flow(spark.createDataFrame(entries + entries[:3], DB_CHANGES))
    assert {tuple(r) for r in flow.collect()} == {
        ("new", "", 1, 1, 60 * 3600.0), ("", "deleted", 1, 1, 3600.0), ("deleted", "new", 1, 1, 7200.0)}


def test_breakdown_keeps_unknown_traits_apart_from_subtotals(spark):
    row = dict.fromkeys(SALE_COLUMNS)
    rows = [row | {"order_detail_id": str(n), "order_id": o, "user_id": u, "user_gender": g, "user_age": age, "dt": "d"}
            for n, (o, u, g, age) in enumerate([("1", "a", "M", 20), ("1", "a", "M", 20), ("2", "", None, 0), ("3", None, "", 31)])]
    types = {"user_age": "int"}
    sales = spark.createDataFrame([tuple(r[c] for c in SALE_COLUMNS) for r in rows],
                                  ", ".join(f"{c} {types.get(c, 'string')}" for c in SALE_COLUMNS))
    got = {(r.traits, r.user_gender, r.age_band): (r.sales, r.orders, r.buyers)
           for r in buyers.buyer_breakdown(sales).where("traits in ('total', 'gender', 'age')").collect()}
    assert got == {("total", None, None): (4, 3, 1), ("gender", "M", None): (2, 1, 1), ("gender", None, None): (1, 1, 0),
                   ("gender", "", None): (1, 1, 0), ("age", None, "20_to_30"): (2, 1, 1), ("age", None, "under_20"): (1, 1, 0),
                   ("age", None, "over_30"): (1, 1, 0)}
