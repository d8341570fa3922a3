"""Helpers that run reference SQL in DuckDB and compare it with a DataFrame."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table in ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _normalise(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.copy()
    for col in frame.columns:
        series = frame[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            frame[col] = series.astype("datetime64[us]")
        elif series.dtype.kind == "f":
            frame[col] = series.round(6)
        elif series.map(lambda v: isinstance(v, datetime.date)).any():
            frame[col] = pd.to_datetime(series).astype("datetime64[us]")
    frame = frame.astype(object).where(frame.notna(), None)
    rows = map(tuple, frame.itertuples(index=False))
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal column names and equal rows as a multiset (floats to 6 places)."""
    assert list(actual.columns) == list(expected.columns)
    got, want = _normalise(actual), _normalise(expected)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}, unexpected {extra}")
