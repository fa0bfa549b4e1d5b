"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ["trending_csv", "api_responses", "category_files", "fetch_attempts"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    pdf = df.select(*columns).toArrow().to_pylist()
    return sorted((tuple(_norm(r[c]) for c in columns) for r in pdf), key=_key)


def duck_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    tbl = duck(root).sql(sql).to_arrow_table().to_pylist()
    return sorted((tuple(_norm(r[c]) for c in columns) for r in tbl), key=_key)


def assert_same(df: DataFrame, root: str, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    a = spark_rows(df, columns)
    b = duck_rows(root, sql, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ; first: {diffs[0]}"
