"""Streaming jobs over a source folder; each run keeps its own checkpoint unless given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import workspace
from tidemark.streaming import loads


def _dirs(spark: SparkSession, source_dir: str, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or workspace(spark, source_dir).run_folder(name)
    return f"{base}/table", f"{base}/checkpoint"


def usage_stream_rollup(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Account-day usage kept up to date from a stream of workspace rows."""
    table, ck = _dirs(spark, source_dir, "usage-stream", state_dir)
    return loads.usage_stream_rollup(spark, source_dir, table, ck)


def ticket_stream_latest(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest state of every ticket from a stream of ticket versions."""
    table, ck = _dirs(spark, source_dir, "ticket-stream", state_dir)
    return loads.ticket_stream_latest(spark, source_dir, table, ck)


def prediction_stream_batch_stats(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running per-batch statistics of the prediction log."""
    table, ck = _dirs(spark, source_dir, "prediction-stream", state_dir)
    return loads.prediction_stream_batch_stats(spark, source_dir, table, ck)
