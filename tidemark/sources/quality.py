"""Data-quality reports over the raw tables: declared constraints and row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contract import EVENT_TYPES, INVOICE_STATUSES, PRIORITIES, SEGMENTS

USAGE_COUNTS = ("active_users", "sessions", "api_calls", "features_used", "error_events")


def _not_in(col: Column, allowed: tuple[str, ...]) -> Column:
    return ~F.coalesce(col.isin(*allowed), F.lit(False))


def _counts(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per check: rows of ``df`` failing it (all checks in one scan)."""
    agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) as (`check`, violations)").select(
        F.lit(table).alias("table_name"), "check", F.col("violations").cast("bigint")
    )


def _with_known(df: DataFrame, accounts: DataFrame) -> DataFrame:
    known = accounts.select("account_id", F.lit(True).alias("_known")).distinct()
    return df.join(known, "account_id", "left")


def _surplus(table: str, check: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows beyond the first per key."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), "violations")
    )


def source_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source system's declared constraints, raw values as stored."""
    acc = raw["accounts"]
    orphan = F.col("_known").isNull()
    negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in USAGE_COUNTS])
    parts = [
        _counts("accounts", acc, {
            "bad_segment": _not_in(F.col("segment"), SEGMENTS),
            "seats_not_positive": F.col("seats") <= 0,
            "mrr_negative": F.col("mrr_eur") < 0,
            "churn_not_after_signup": F.col("churn_date") <= F.col("signup_date"),
        }),
        _counts("usage_daily", raw["usage_daily"], {"negative_count": negative}),
        _surplus("usage_daily", "duplicate_key", raw["usage_daily"],
                 ["account_id", "workspace_id", "usage_date"]),
        _counts("support_tickets", _with_known(raw["support_tickets"], acc), {
            "bad_priority": _not_in(F.col("priority"), PRIORITIES),
            "bad_satisfaction": F.col("satisfaction").isNotNull() & ~F.col("satisfaction").between(1, 5),
            "orphan": orphan,
        }),
        _counts("invoices", _with_known(raw["invoices"], acc), {
            "bad_status": _not_in(F.col("status"), INVOICE_STATUSES),
            "orphan": orphan,
        }),
        _surplus("invoices", "duplicate_key", raw["invoices"], ["invoice_id"]),
        _counts("nps_responses", _with_known(raw["nps_responses"], acc), {
            "bad_score": F.col("score").isNull() | ~F.col("score").between(0, 10),
            "orphan": orphan,
        }),
        _counts("account_events", _with_known(raw["account_events"], acc), {
            "bad_event_type": _not_in(F.col("event_type"), EVENT_TYPES),
            "orphan": orphan,
        }),
        _surplus("model_versions", "extra_production",
                 raw["model_versions"].where(F.col("stage") == "production"), ["model_name"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of each raw table, duplicates and dirty rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)
