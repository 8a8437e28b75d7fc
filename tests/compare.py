"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from martforge.sources.tables import SCHEMAS


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con


def _norm(v):
    """Exact form of a value; non-integral numbers are returned as floats for tolerant matching."""
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _split(row):
    """(exact part, numeric part): numbers are matched with a tolerance, everything else exactly."""
    exact, approx = [], []
    for v in row:
        n = _norm(v)
        if isinstance(v, (float, decimal.Decimal)) and n != "nan":
            exact.append("<num>")
            approx.append(n)
        else:
            exact.append(n)
    return tuple(exact), tuple(approx)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def rows_of(records) -> dict:
    groups: dict = {}
    for r in records:
        exact, approx = _split(r)
        groups.setdefault(exact, []).append(approx)
    return {k: sorted(v) for k, v in groups.items()}


def spark_rows(df) -> dict:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> dict:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()])


def _diff(got: dict, want: dict) -> tuple[list, list]:
    missing, extra = [], []
    for key in set(got) | set(want):
        g, w = got.get(key, []), want.get(key, [])
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            if len(g) == len(w) and _close_unordered(g, w):
                continue
            missing.append((key, w[:2]))
            extra.append((key, g[:2]))
    return missing, extra


def _close_unordered(g: list, w: list) -> bool:
    left = list(w)
    for a in g:
        for i, b in enumerate(left):
            if _close(a, b):
                del left[i]
                break
        else:
            return False
    return not left


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing, extra = _diff(got, want)
    assert not missing and not extra, (
        f"{len(missing)} row groups differ; e.g. expected {missing[:2]} got {extra[:2]}")


__all__ = ["SCHEMAS", "assert_same", "data_root", "duck", "duck_rows", "spark_rows"]
