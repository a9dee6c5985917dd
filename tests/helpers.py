"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["agent_events", "event_records", "message_log", "agent_runs", "transcript_lines", "hook_records",
          "session_changes", "task_graph_writes", "session_pairs", "model_prices", "call_retries", "task_attempts"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view under its name, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, dt.date):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.datetime):
        return a == b.date()
    return a == b


def _sort_key(row: tuple):
    return tuple("" if v is None else str(v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns, and the same multiset of rows up to ``tol`` on numbers."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, b = sorted(rows_of(actual), key=_sort_key), sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, tol), f"row differs:\n  got      {x}\n  expected {y}"
