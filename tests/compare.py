"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tenantfold.catalog import TABLES

EXTRA_TABLES = ("customer", "orders", "lineitem", "nation", "part")


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLES, "agent_member"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else f"{float(v):.6f}"
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized(cur.fetchall())


def assert_same_rows(spark_df, con, sql: str) -> None:
    cols, expected = duckdb_rows(con, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} != {cols}"
    got = spark_rows(spark_df)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
