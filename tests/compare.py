"""Compare a Spark result with a DuckDB reference result by key."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from tidemark.sources.tables import RAW_TABLES, table_path


def duck_query(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime() if (v.hour or v.minute or v.second or v.microsecond) else v.date()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v if (v.hour or v.minute or v.second or v.microsecond) else v.date()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6) -> None:
    """Same rows (matched on ``key``) and values within ``tol`` in every column."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    got_rows = {tuple(r[: len(key)]): r for r in rows_of(got, key + [c for c in columns if c not in key])}
    exp_rows = {tuple(r[: len(key)]): r for r in rows_of(expected, key + [c for c in columns if c not in key])}
    assert len(got_rows) == len(got), "duplicate keys in result"
    assert set(got_rows) == set(exp_rows), (
        f"keys differ: only got {list(set(got_rows) - set(exp_rows))[:5]}, "
        f"only expected {list(set(exp_rows) - set(got_rows))[:5]}"
    )
    names = key + [c for c in columns if c not in key]
    bad = []
    for k, g in got_rows.items():
        e = exp_rows[k]
        for name, a, b in zip(names, g, e):
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                ok = a == b or abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
            else:
                ok = a == b
            if not ok:
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:8]}"
