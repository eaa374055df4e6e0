"""Helpers to compare a Spark result with DuckDB SQL or with expected rows."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duckdb_rows(root: str, sql: str, extra: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<root>/<name>.parquet`` registered as view ``name``,
    plus the pandas frames in ``extra`` under their keys."""
    con = duckdb.connect()
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_df, sql_columns: list[str], sql_rows: list[tuple]) -> None:
    """The Spark frame holds exactly the SQL rows (as a multiset), column by column name."""
    assert set(spark_df.columns) == set(sql_columns), (spark_df.columns, sql_columns)
    got = normalised(spark_rows(spark_df, sql_columns))
    want = normalised(sql_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
