"""Declared schemas of the raw tables and their reader.

Tables are always read with these schemas, never inferred, so a file with a
drifting type fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _TS = T.StringType(), T.DateType(), T.TimestampType()
_I, _L, _SH, _DB, _B = T.IntegerType(), T.LongType(), T.ShortType(), T.DoubleType(), T.BooleanType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EXPLANATION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("group", _S, True),
            T.StructField("label", _S, True),
            T.StructField("contribution", _DB, True),
            T.StructField("driver", _S, True),
            T.StructField("driver_value", _DB, True),
        ]
    ),
    True,
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", _S), ("company_name", _S), ("segment", _S), ("industry", _S),
        ("country", _S), ("signup_date", _D), ("plan", _S), ("seats", _I), ("mrr_eur", _MONEY),
        ("contract_term_months", _I), ("renewal_date", _D), ("has_csm", _B), ("churn_date", _D),
    ),
    "usage_daily": _schema(
        ("account_id", _S), ("workspace_id", _S), ("usage_date", _D), ("active_users", _I),
        ("sessions", _I), ("api_calls", _L), ("features_used", _I), ("error_events", _I),
        ("loaded_at", _TS),
    ),
    "support_tickets": _schema(
        ("ticket_id", _S), ("account_id", _S), ("opened_at", _TS), ("closed_at", _TS),
        ("priority", _S), ("category", _S), ("satisfaction", _SH), ("updated_at", _TS),
    ),
    "invoices": _schema(
        ("invoice_id", _S), ("account_id", _S), ("issued_at", _D), ("due_at", _D),
        ("paid_at", _D), ("amount_eur", _MONEY), ("status", _S),
    ),
    "nps_responses": _schema(
        ("response_id", _S), ("account_id", _S), ("responded_at", _D), ("score", _SH),
    ),
    "account_events": _schema(
        ("event_id", _S), ("account_id", _S), ("occurred_at", _D), ("event_type", _S),
        ("detail", _S),
    ),
    "prediction_log": _schema(
        ("prediction_id", _L), ("model_name", _S), ("version", _I), ("account_id", _S),
        ("reference_date", _D), ("scored_at", _TS), ("probability", _DB), ("decision", _B),
        ("threshold", T.DecimalType(6, 5)), ("expected_value_eur", _MONEY),
        ("top_features", EXPLANATION_TYPE), ("latency_ms", T.DecimalType(8, 2)),
    ),
    "training_runs": _schema(
        ("run_id", _S), ("model_name", _S), ("algorithm", _S), ("feature_version", _S),
        ("dataset_fingerprint", _S), ("params", _S), ("metrics", _S), ("train_rows", _I),
        ("train_start", _D), ("train_end", _D), ("test_start", _D), ("test_end", _D),
        ("status", _S), ("started_at", _TS), ("finished_at", _TS), ("recorded_at", _TS),
    ),
    "model_versions": _schema(
        ("model_name", _S), ("version", _I), ("run_id", _S), ("stage", _S),
        ("artifact_path", _S), ("decision_threshold", T.DecimalType(6, 5)),
        ("feature_version", _S), ("metrics", _S), ("created_at", _TS), ("promoted_at", _TS),
        ("archived_at", _TS), ("notes", _S),
    ),
    "evaluations": _schema(
        ("model_name", _S), ("version", _I), ("split", _S), ("segment", _S), ("metric", _S),
        ("value", _DB), ("n_rows", _I), ("n_positives", _I), ("recorded_at", _TS),
    ),
}

# The six operational tables the feature store is built from.
SOURCE_TABLES = (
    "accounts",
    "usage_daily",
    "support_tickets",
    "invoices",
    "nps_responses",
    "account_events",
)
# The platform's own tables.
PLATFORM_TABLES = ("prediction_log", "training_runs", "model_versions", "evaluations")
RAW_TABLES = SOURCE_TABLES + PLATFORM_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def table_exists(source_dir: str, name: str) -> bool:
    path = table_path(source_dir, name)
    if "://" in path and not path.startswith("file:"):
        return True
    return os.path.exists(path.removeprefix("file:"))
