"""Comparing Spark results with DuckDB results as bags of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ("city_temps", "major_city_temps", "state_temps", "country_temps", "global_temps", "country_indicators")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, _dt.datetime):
        return value.isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_bag(spark_rows: list[tuple], sql_rows: list[tuple], label: str = "") -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"
