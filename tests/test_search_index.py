"""The word index against searches of the whole sale table, and its upkeep."""

import json
import os
from datetime import date, datetime, timedelta

from compare import spark_rows
from shoplens.operators import search
from shoplens.plans import batch
from shoplens.schemas import DB_CHANGES, SEARCH_REQUESTS
from shoplens.session import run_dir
from shoplens.streaming import runs, search_index
from shoplens.streaming.incremental import stream_sale_store

START = datetime(2026, 12, 1, 9)


def _entry(change_id, table, **row):
    at = START + timedelta(minutes=change_id)
    return (change_id, at, "shop", table, "ROWDATA", "INSERT", [json.dumps(row)])


def _order(change_id, order_id, day):
    return _entry(change_id, "order_info", id=order_id, user_id="u", create_time=f"2026-12-{day} 09:00:00")


def _line(change_id, line_id, order_id, name):
    return _entry(change_id, "order_detail", id=line_id, order_id=order_id, sku_name=name)


def test_index_answers_as_the_sale_table_does(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        want = spark_rows(batch.search_hits(spark, root))
        assert want and spark_rows(runs.indexed_search_hits(spark, root)) == want


def test_sales_stored_anew_replace_their_words(spark):
    out = run_dir(spark, "index-test")

    def write(batch_id, *entries):
        search_index.update_indexed_sales(spark, spark.createDataFrame(list(entries), DB_CHANGES), out, batch_id)

    def words():
        return {tuple(r) for r in search_index.indexed_words(spark, out).collect()}

    write(0, _order(1, "o", "01"), _order(2, "p", "02"), _line(3, "a", "o", "Red red TEA"),
          _line(4, "b", "p", "茶叶 tea-pot"), _line(5, "c", "p", None), _line(6, "d", "p", "--"))
    first = {("2026-12-01", "red", "a", 2), ("2026-12-01", "tea", "a", 1), ("2026-12-02", "茶", "b", 1),
             ("2026-12-02", "叶", "b", 1), ("2026-12-02", "tea", "b", 1), ("2026-12-02", "pot", "b", 1)}
    assert words() == first
    # The only sale of the first day moves to the second, and another is renamed.
    second = _order(10, "o", "02"), _line(11, "b", "p", "cup")
    moved = {("2026-12-02", "red", "a", 2), ("2026-12-02", "tea", "a", 1), ("2026-12-02", "cup", "b", 1)}
    for _ in range(2):
        write(1, *second)
        assert words() == moved
        counts = {tuple(r) for r in search_index.indexed_word_sales(spark, out).select("dt", "token", "sales").collect()}
        assert counts == {("2026-12-02", word, 1) for word in ("red", "tea", "cup")}


def test_one_search_of_one_day(spark, data_dir):
    out = run_dir(spark, "day-test")
    changes = spark.read.parquet(os.path.join(data_dir, "sf0.001", "db_changes.parquet"))
    search_index.update_indexed_sales(spark, changes, out, 0)
    sales = stream_sale_store(out).read(spark)
    top = search_index.indexed_word_sales(spark, out).orderBy("sales", ascending=False).first()
    for keyword, page_no in ((top.token.upper(), 2), (f"{top.token} nosuchword", 1), ("--", 1), (None, 1)):
        request = spark.createDataFrame([(0, None, top.dt, keyword, page_no, 3)], SEARCH_REQUESTS)
        want = search.search_report(search.search_hits(sales, request), request).drop("request_id").collect()
        found = search_index.search_day(spark, out, date.fromisoformat(top.dt), keyword, page_no, 3)
        assert found.collect() == want
        assert (want[0].total > 3) == (keyword == top.token.upper())
    assert search_index.search_day(spark, out, date.fromisoformat(top.dt), "tea", 0).count() == 0


def test_a_search_opens_one_day(spark, data_dir):
    out = runs._indexed_sales(spark, os.path.join(data_dir, "sf0.001"))
    day = search_index.indexed_words(spark, out).first().dt
    read = search_index.indexed_words(spark, out).where(f"dt = '{day}' and token = 'tea'")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "(dt#" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "EqualTo(token,tea)" in plan
