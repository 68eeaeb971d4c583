"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["form_files", "form_pages", "record_store", "keyword_rules", "cell_rules", "item_rules"]


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(v) for v in r) for r in df.collect())


def assert_same(df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols
    only_spark = s_rows - d_rows
    only_duck = d_rows - s_rows
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])
