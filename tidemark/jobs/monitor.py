"""The monitoring job (drift, outcome maturation, live quality, prediction drift), and the alarms raised after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import drift, scores
from tidemark.jobs.common import outcome_rows, predictions, workspace
from tidemark.plans import alerts, outcomes


def monitor_run(spark: SparkSession, source_dir: str, state_dir: str | None = None, log_path: str | None = None) -> DataFrame:
    """Run every monitoring step; one summary row per step and finding.

    Columns: step, subject, status, value. Drift rows carry the PSI, live
    rows the PR-AUC of each deployed version, prediction drift the ratio of
    batch means; maturation reports the outcomes inserted. Scores that were
    appended at ``log_path`` are monitored like those of the given log.
    """
    ws = workspace(spark, source_dir)
    base = state_dir or ws.run_folder("monitor")
    report = drift.drift_report(spark, source_dir, history_path=f"{base}/drift_history")
    log = predictions(ws, log_path)
    matured = scores.outcome_maturation(spark, source_dir, outcome_path=f"{base}/outcome", log=log)
    live = outcomes.live_performance(log, outcome_rows(ws, log_path))
    pdrift = outcomes.prediction_drift(log)
    version = F.concat_ws(" v", "model_name", F.col("version").cast("string"))
    parts = [
        report.select(F.lit("drift").alias("step"), F.col("feature").alias("subject"), "status",
                      F.col("psi").alias("value")),
        matured.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("outcome_maturation").alias("step"), F.lit("inserted").alias("subject"),
            F.lit("OK").alias("status"), F.col("n").cast("double").alias("value")),
        live.select(F.lit("live_performance").alias("step"), version.alias("subject"),
                    F.when(F.col("pr_auc").isNull(), "one_class").otherwise("OK").alias("status"),
                    F.col("pr_auc").alias("value")),
        pdrift.select(F.lit("prediction_drift").alias("step"), version.alias("subject"),
                      F.col("status"), F.col("ratio").alias("value")),
    ]
    return reduce(DataFrame.unionByName, parts)


def monitoring_alerts(
    spark: SparkSession, source_dir: str, log_path: str | None = None, registry_dir: str | None = None, low: float = 0.5, high: float = 2.0
) -> DataFrame:
    """The five conditions that call for a look at the production model, and which of them hold.

    Scores appended at ``log_path``, by earlier sessions too, count like those
    of the given log; ``registry_dir`` is where this library's versions are kept.
    """
    ws = workspace(spark, source_dir)
    model, version = drift.production_version(ws, registry_dir=registry_dir)
    ours = (F.col("model_name") == model) & (F.col("version") == F.lit(version).cast("int"))
    log = predictions(ws, log_path).where(ours)
    batches = outcomes.score_summary(log).select("reference_date", "scored", "flagged")
    return alerts.monitoring_alerts(
        drift.drift_report(spark, source_dir), outcomes.prediction_drift(log), outcomes.live_performance(log, outcome_rows(ws, log_path)),
        batches, low, high,
    )
