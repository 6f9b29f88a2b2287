"""Small source folders built from rows in a test (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from tidemark.sources.tables import RAW_TABLES, SCHEMAS, table_path

D = dt.date


def ts(day: dt.date, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def account(account_id, signup, churn=None, segment="smb", seats=10, term=12, mrr="100.00", country="DE"):
    return (account_id, f"Company {account_id}", segment, "retail", country, signup, "business", seats,
            Decimal(mrr), term, None, False, churn)


def usage(account_id, day, users=3, sessions=10, api=5, features=2, errors=1, workspace="W1", loaded=None):
    return (account_id, workspace, day, users, sessions, api, features, errors, loaded or ts(day, 23))


def write_source(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table (empty when not given) to a new folder; return its path."""
    folder = tempfile.mkdtemp(prefix="tidemark-src-")
    for name in RAW_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def daily_usage(account_id, start: dt.date, days: int, **kw) -> list[tuple]:
    return [usage(account_id, start + dt.timedelta(days=i), **kw) for i in range(days)]
