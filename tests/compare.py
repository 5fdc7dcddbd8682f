"""Comparing a Spark result with the rows of an SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("pa_requests", "payers", "procedures", "providers", "denial_reasons", "auth_candidates")


def sql_engine(data_dir: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", repr(float(value)))
    if isinstance(value, int):
        return ("f", repr(float(value)))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("m", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if value is None:
        return ("n", "")
    return ("s", str(value))


def normalized_rows(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, show=5):
    got = normalized_rows(spark_rows(df))
    want = normalized_rows(sql_rows(con, sql))
    if got != want:
        missing = [r for r in want if r not in set(got)][:show]
        extra = [r for r in got if r not in set(want)][:show]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\nonly in sql: {missing}\nonly in spark: {extra}"
        )



