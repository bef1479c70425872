"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("decline_messages", "customer_accounts", "decline_rules")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, bytes)) and pd.isna(x)) else x) for x in rec))
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 4):.4f}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def diff(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two multisets of rows, floats equal within ``rel``."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(ref_rows, key=_sort_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{x} != {y}")
                    break
            elif u != v:
                problems.append(f"{x} != {y}")
                break
        if len(problems) > 5:
            break
    return problems


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement's result."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duckdb_frame(folder, sql), columns)
    return diff(got, want)
