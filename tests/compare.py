"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["app_logs", "db_changes", "search_requests", "provinces", "payments"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables as views, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if json_text and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def spark_rows(df: DataFrame, json_columns=()) -> Counter:
    """Rows of a Spark result; timestamps go through epoch micros so the
    Python zone never matters."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    names = [f.name for f in df.schema.fields]
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(_norm(r[i], names[i] in json_columns) for i in range(len(names)))] += 1
    return out


def duck_rows(con, sql: str, json_columns=()) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    cols = [f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"'
            for n, t in zip(names, types)]
    rel = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})")
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i], names[i] in json_columns) for i in range(len(names)))] += 1
    return names, out


def diff(spark_df: DataFrame, con, sql: str, json_columns=()) -> str | None:
    """None when both sides hold the same rows with the same column names,
    else a short description of the difference."""
    names, want = duck_rows(con, sql, json_columns)
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = spark_rows(spark_df, json_columns)
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return (f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}")
