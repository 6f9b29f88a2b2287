"""Histories read from the registry's and the drift checks' logs, and constraint counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns that may be null.
OPTIONAL = {
    "accounts": {"renewal_date", "churn_date"},
    "support_tickets": {"closed_at", "satisfaction"},
    "invoices": {"paid_at"},
    "training_runs": {"finished_at"},
    "model_versions": {"promoted_at", "archived_at", "notes"},
    "prediction_log": {"expected_value_eur", "latency_ms"},
}
ALLOWED = {
    ("training_runs", "status"): ("RUNNING", "SUCCESS", "FAILED"),
    ("model_versions", "stage"): ("candidate", "production", "archived", "rejected"),
    ("drift_checks", "status"): ("OK", "WARN", "ALERT"),
}
UNIQUE = {
    "accounts": ("account_id",),
    "nps_responses": ("response_id",),
    "account_events": ("event_id",),
    "prediction_log": ("prediction_id",),
    "drift_checks": ("check_id",),
    "model_versions": ("model_name", "version"),
    "evaluations": ("model_name", "version", "split", "segment", "metric"),
}
CHECKED_TABLES = (
    "accounts", "usage_daily", "support_tickets", "invoices", "nps_responses", "account_events",
    "prediction_log", "training_runs", "model_versions", "evaluations", "drift_checks",
)


def stage_history(changes: DataFrame) -> DataFrame:
    """Every stage change with the version's state after it; late entries take their place in time."""
    version = Window.partitionBy("model_name", "version")
    order = version.orderBy("changed_at", "change_id")
    last = lambda stage: F.max(F.when(F.col("stage") == stage, F.col("changed_at"))).over(order)
    return changes.select(
        "change_id", "model_name", "version", "stage", "changed_at",
        F.lag("stage").over(order).alias("previous_stage"),
        last("production").alias("promoted_at"), last("archived").alias("archived_at"),
        F.lead("change_id").over(order).isNull().alias("latest"),
    )


def drift_history(checks: DataFrame) -> DataFrame:
    """One row per feature and check, repeated appends merged, next to the previous value."""
    key = ["model_name", "version", "feature", "checked_at"]
    values = ["psi", "status", "baseline_start", "baseline_end", "current_start", "current_end"]
    kept = checks.groupBy(*key).agg(F.max_by(F.struct(*values), "check_id").alias("v")).select(*key, "v.*")
    previous = F.lag("psi").over(Window.partitionBy(*key[:3]).orderBy("checked_at")).alias("previous_psi")
    return kept.select(*key, "psi", "status", previous, *values[2:])


def table_violations(name: str, table: DataFrame) -> DataFrame:
    """Rows of one table that break each declared rule, in one pass: table_name, column_name, rule, violations."""
    counts: list[tuple[str, str, Column]] = [
        (c, "required", F.count_if(F.col(c).isNull())) for c in table.columns if c not in OPTIONAL.get(name, ())
    ]
    counts += [(c, "allowed", F.count_if(~F.col(c).isin(*values))) for (t, c), values in ALLOWED.items() if t == name]
    if name == "prediction_log":
        counts.append(("probability", "range", F.count_if(~F.col("probability").between(0, 1))))
    if key := UNIQUE.get(name):
        complete = F.count(F.when(F.concat(*[F.col(c).cast("string") for c in key]).isNotNull(), 1))
        counts.append((",".join(key), "unique", complete - F.count_distinct(*key)))
    row = table.agg(*[n.alias(f"n{i}") for i, (_, _, n) in enumerate(counts)])
    rules = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"n{i}").alias("violations"))
             for i, (c, r, _) in enumerate(counts)]
    return row.select(F.inline(F.array(*rules)))
