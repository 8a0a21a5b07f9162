"""Column functions on small rows built here, odd rows included."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.json import fields, is_object, parse_object, with_key, with_parsed
from shoplens.functions.text import distinct_tokens, tokens
from shoplens.functions.values import (age_in_years, mask_phone, money, real_date,
                                       real_date_time, share_pct, whole_number)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_json_object_check(spark):
    # Made-up bodies: valid objects, and cut-off, array, scalar and padded forms.
    cases = {
        '{"a":"x"}': True, ' {"a":1} ': True, '{}': True, '{"a":{"b":[1,2]}}': True,
        '{"a":1': False, '[{"a":1}]': False, '"x"': False, '7': False, '': False,
        'null': False, '{"a":1}{"b":2}': False, '{"a":1} x': False, '{"a":1}]': False,
        "{'a':1}": False, '{"a":NaN}': False, '{"a":007}': False,
    }
    df = with_parsed(one_column(spark, list(cases)), "v", ["a"])
    got = {r.v: r.ok for r in df.select("v", is_object(F.col("_p"), F.col("v")).alias("ok"))
           .collect()}
    assert got == cases


def test_fields_as_text(spark):
    df = with_parsed(one_column(spark, ['{"a":7,"b":"7","c":null,"d":{"e":1},"f":true}']), "v",
                     ["a", "b", "c", "d", "f", "g"])
    r = df.select(fields(F.col("_p")).alias("p")).first().p
    assert (r.a, r.b, r.c, r.d, r.f, r.g) == ("7", "7", None, '{"e":1}', "true", None)


def test_with_key_sets_ts_and_keeps_the_rest(spark):
    df = one_column(spark, ['{"type":"event","ts":1,"ext":{"ts":5},"n":null}', '{"a":[1,2]}'])
    out = [json.loads(r.s) for r in df.select(with_key(F.col("v"), "ts", F.lit(42)).alias("s"))
           .collect()]
    assert out[0] == {"type": "event", "ts": 42, "ext": {"ts": 5}, "n": None}
    assert out[1] == {"a": [1, 2], "ts": 42}
    odd = one_column(spark, ['{}', ' { } ', '\n{"a":"x"}', '{"t\\u0073":1,"b":2}',
                             '{"ts":null}', '{"k":"ts"}'])
    got = [json.loads(r.s) for r in odd.select(with_key(F.col("v"), "ts", F.lit(7)).alias("s"))
           .collect()]
    assert got == [{"ts": 7}, {"ts": 7}, {"a": "x", "ts": 7}, {"ts": 7, "b": 2}, {"ts": 7},
                   {"k": "ts", "ts": 7}]


def test_with_key_keeps_long_numbers(spark):
    long = "9" * 50
    bodies = [f'{{"a":{long},"b":{{"c":[{long}]}}}}', f'{{"ts":5,"a":{long},"b":{{"ts":[{long}]}},"s":"{long}"}} ',
              '{ }', '{"\\u0074s":1,"n":null,"q\\"":"x"}', '{"b":{"ts":1.5}}\n']
    rows = spark.createDataFrame([(b,) for b in bodies], "v string").select(
        with_key(F.col("v"), "ts", F.lit(42)).alias("s")).collect()
    for body, row in zip(bodies, rows, strict=True):
        assert row.s.count('"ts":42') == 1
        assert json.loads(row.s) == json.loads(body) | {"ts": 42}


def test_tokens(spark):
    df = one_column(spark, ["Lumo 白色 Smart-Gear 2pack", "  ÉCOLE,,max  ", None, "!!"])
    got = [r.t for r in df.select(tokens(F.col("v")).alias("t")).collect()]
    assert got[0] == ["lumo", "白", "色", "smart", "gear", "2pack"]
    assert got[1] == ["école", "max"]
    assert got[2] is None
    assert got[3] == []
    dup = one_column(spark, ["gear Gear GEAR"]).select(distinct_tokens(F.col("v")).alias("t"))
    assert dup.first().t == ["gear"]


def test_money_and_numbers(spark):
    df = one_column(spark, ["12.50", "7", "-3.1", "", "N/A", "1e3", " 5", "12.345", None])
    got = [r.m for r in df.select(money(F.col("v")).alias("m")).collect()]
    assert got == [Decimal("12.50"), Decimal("7.00"), Decimal("-3.10"), None, None, None, None,
                   Decimal("12.35"), None]
    nums = [r.n for r in one_column(spark, ["3", "-2", "2.0", "x", None])
            .select(whole_number(F.col("v")).alias("n")).collect()]
    assert nums == [3, -2, None, None, None]


def test_real_times_and_dates(spark):
    times = ["2026-12-01 10:00:00", "2026-02-30 10:00:00", "2026-12-01 24:00:00",
             "2026/12/01 10:00", "2026-12-01 10:00", "", None]
    got = [r.ok for r in one_column(spark, times)
           .select(real_date_time(F.col("v")).alias("ok")).collect()]
    assert got == [True, False, False, False, False, False, False]
    dates = ["1990-05-17", "0000-00-00", "1990/05/17", "2023-02-29", ""]
    got = [r.d for r in one_column(spark, dates).select(real_date(F.col("v")).alias("d"))
           .collect()]
    assert [d.isoformat() if d else None for d in got] == ["1990-05-17", None, None, None, None]


def test_mask_phone(spark):
    # Made-up phone numbers, including a short one and a prefixed one.
    got = [r.m for r in one_column(spark, ["10012345678", "12", "", None, "+99 1234"])
           .select(mask_phone(F.col("v")).alias("m")).collect()]
    assert got == ["1001*******", "12*******", "*******", None, "+99 *******"]


def test_share_and_age(spark):
    df = spark.createDataFrame([(23, 80), (0, 0), (1, 3), (2, 3)], "c int, n int")
    got = [r.p for r in df.select(share_pct(F.col("c"), F.col("n")).alias("p")).collect()]
    assert got == [28.8, 0.0, 33.3, 66.7]
    ages = spark.createDataFrame([("2000-03-01", "2026-12-12"), (None, "2026-12-12"),
                                  ("2027-01-01", "2026-12-12")], "b string, d string")
    got = [r.a for r in ages.select(age_in_years(F.to_date("b"), F.to_date("d")).alias("a"))
           .collect()]
    assert got == [26, 0, 0]


def test_object_check_sees_past_brackets_and_any_key(spark):
    # Bodies made up for the test, some deliberately broken.
    good = ['{"_bad":"x","a":1}', '{"a":[1,{"b":[]}]}', ' {"a":"]"} ', '{"n":{"k":1,"k":2}}']
    bad = ['{"a":1}]junk}', '{"a":1}]', '{"a":1},{"b":2}', '[{"a":1}]', '{"a":[1}', '{"a":1']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = parse_object(F.col("t"), ["a"])
    rows = df.select(is_object(parsed, F.col("t")), with_key(F.col("t"), "ts", F.lit(5)).alias("v")).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert all(r["v"] for r in rows[:len(good)])


def test_numbers_before_a_line_feed_are_not_plain(spark):
    df = spark.createDataFrame([("12.50\n", "7\n"), ("12.50", "7")], "m string, n string")
    rows = df.select(money(F.col("m")), whole_number(F.col("n"))).collect()
    assert [tuple(r) for r in rows][0] == (None, None) and rows[1][1] == 7
