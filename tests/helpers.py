"""Comparison helpers: multisets of rows with floats rounded, and DuckDB over a study folder."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from cohortlens.sources import EXTRACTS


def norm(v, digits: int = 6):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, digits))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", str(v))


def rows(records, digits: int = 6):
    return sorted(tuple(norm(x, digits) for x in r) for r in records)


def spark_rows(df, digits: int = 6):
    return rows([tuple(r) for r in df.collect()], digits)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same(df, sql: str, data_dir: str, digits: int = 6):
    rel = duck(data_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = spark_rows(df, digits), rows(rel.fetchall(), digits)
    if got != want:
        only_spark = [r for r in got if r not in want][:3]
        only_sql = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark only {only_spark}; sql only {only_sql}")
