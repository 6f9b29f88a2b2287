"""Registry jobs: current state, comparisons, the promotion gate and stage changes."""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tidemark.jobs.common import predictions, workspace
from tidemark.plans import registry

CHALLENGER_VERSION = 4


def next_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version number the next registration of each model receives."""
    return registry.next_version(workspace(spark, source_dir).raw("model_versions"))


def current_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production version per model, flagging models with several."""
    return registry.current_production(workspace(spark, source_dir).raw("model_versions")).drop("metrics")


def list_versions(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Registered versions, newest first per model, at most 50 rows."""
    return registry.list_versions(workspace(spark, source_dir).raw("model_versions"), model)


def compare_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline metrics, algorithm and stage of every version."""
    ws = workspace(spark, source_dir)
    return registry.compare_versions(ws.raw("model_versions"), ws.raw("training_runs"))


def registry_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling references, duplicate production and stale feature versions."""
    ws = workspace(spark, source_dir)
    return registry.registry_integrity(ws.raw("model_versions"), ws.raw("evaluations"), ws.raw("training_runs"))


def training_run_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each training run (latest written row wins)."""
    return registry.training_run_latest(workspace(spark, source_dir).raw("training_runs"))


def recent_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most recently started runs in their current state."""
    return registry.recent_runs(workspace(spark, source_dir).raw("training_runs"))


def evaluation_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stored evaluation per key after repeated registrations."""
    return registry.evaluation_latest(workspace(spark, source_dir).raw("evaluations"))
