"""Jobs over the registry's and the monitoring logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import workspace
from tidemark.jobs.drift import drift_checks
from tidemark.jobs.registered import Registry
from tidemark.plans import history
from tidemark.sources.tables import table_path


def stage_history(spark: SparkSession, source_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Stage changes with each version's promotion and archiving times after them.

    With ``registry_dir`` the changes appended there count too.
    """
    changes = spark.read.parquet(table_path(source_dir, "stage_changes"))
    if registry_dir:
        changes = changes.unionByName(Registry(workspace(spark, source_dir), registry_dir).stage_changes())
    return history.stage_history(changes)


def drift_history(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """Drift checks over time, each next to the feature's previous value.

    With ``history_path`` the checks that drift reports appended there count too.
    """
    return history.drift_history(drift_checks(workspace(spark, source_dir), history_path))


def constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of required columns, allowed codes, probability range and unique keys."""
    parts = [history.table_violations(t, spark.read.parquet(table_path(source_dir, t))) for t in history.CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts)
