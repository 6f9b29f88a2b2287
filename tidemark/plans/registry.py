"""Model registry queries, the promotion gate and stage changes.

Registry tables are append-only logs; "current state" is a fold (latest row
per key wins), computed with grouped ``max_by`` rather than updates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tidemark.operators.ranking import exact_quantiles

EVAL_KEY = ["model_name", "version", "split", "segment", "metric"]


def metric(metrics_json: Column, key: str) -> Column:
    """A number from a metrics JSON text (null when the key is missing)."""
    return F.get_json_object(metrics_json, f"$.{key}").cast("double")


def distinct_versions(model_versions: DataFrame) -> DataFrame:
    return model_versions.dropDuplicates(["model_name", "version"])


def next_version(model_versions: DataFrame) -> DataFrame:
    return model_versions.groupBy("model_name").agg(
        (F.max("version") + 1).cast("int").alias("next_version")
    )


def current_production(model_versions: DataFrame) -> DataFrame:
    """Production version per model: latest promoted_at (nulls last), then highest version."""
    prod = distinct_versions(model_versions).where(F.col("stage") == "production")
    order = F.struct(
        F.col("promoted_at").isNotNull(), F.col("promoted_at"), F.col("version")
    )
    row = F.struct("version", "decision_threshold", "feature_version", "promoted_at", "metrics")
    return prod.groupBy("model_name").agg(
        F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("production_rows")
    ).select(
        "model_name", "r.version", "r.decision_threshold", "r.feature_version", "r.promoted_at",
        F.col("production_rows").cast("bigint"), F.col("r.metrics").alias("metrics"),
    )


def list_versions(model_versions: DataFrame, model: str | None = None, limit: int = 50) -> DataFrame:
    rows = distinct_versions(model_versions)
    if model is not None:
        rows = rows.where(F.col("model_name") == model)
    top = rows.orderBy(F.col("model_name"), F.col("version").desc()).limit(limit)
    # At most ``limit`` rows remain; number them in the same order.
    order = Window.orderBy(F.col("model_name"), F.col("version").desc())
    return top.select(
        F.row_number().over(order).alias("position"),
        "model_name", "version", "stage", "decision_threshold", "created_at",
    )


def training_run_latest(training_runs: DataFrame) -> DataFrame:
    cols = ["model_name", "algorithm", "status", "train_rows", "started_at", "finished_at", "metrics"]
    return training_runs.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), F.col("recorded_at")).alias("r")
    ).select("run_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def recent_runs(training_runs: DataFrame, limit: int = 20) -> DataFrame:
    latest = training_run_latest(training_runs)
    top = latest.orderBy(F.col("started_at").desc(), F.col("run_id")).limit(limit)
    order = Window.orderBy(F.col("started_at").desc(), F.col("run_id"))
    return top.select(
        F.row_number().over(order).alias("position"), "run_id", "model_name", "status", "started_at"
    )


def evaluation_latest(evaluations: DataFrame) -> DataFrame:
    """Latest value and positives per key; the row count of the first write."""
    return evaluations.groupBy(*EVAL_KEY).agg(
        F.max_by(F.struct("value", "n_positives"), F.col("recorded_at")).alias("last"),
        F.min_by(F.col("n_rows"), F.col("recorded_at")).alias("n_rows"),
    ).select(*EVAL_KEY, "last.value", "n_rows", "last.n_positives")


def compare_versions(model_versions: DataFrame, training_runs: DataFrame) -> DataFrame:
    runs = training_run_latest(training_runs).select("run_id", "algorithm")
    mv = distinct_versions(model_versions).join(runs, "run_id", "left")
    m = F.col("metrics")
    return mv.select(
        "model_name", "version", "algorithm", "stage",
        metric(m, "test_pr_auc").alias("test_pr_auc"),
        metric(m, "test_roc_auc").alias("test_roc_auc"),
        metric(m, "test_brier").alias("test_brier"),
        metric(m, "validation_expected_value_per_1000").alias("validation_ev_per_1000"),
    )


@dataclass
class PromotionOutcome:
    allowed: bool
    forced: bool
    failed_checks: list[str]
    stages: DataFrame  # model_name, version, stage after the decision
    events: DataFrame  # stage changes appended to the registry history


def stage_events_for_promotion(
    versions: DataFrame, model: str, version: int, at: dt.datetime, notes: str | None
) -> DataFrame:
    """Stage changes of a promotion: the version to production, other productions archived."""
    same = versions.where(F.col("model_name") == model)
    promoted = same.where(F.col("version") == version).select(
        "model_name", "version", F.lit("production").alias("stage"),
        F.lit(at).cast("timestamp").alias("changed_at"), F.lit(notes).cast("string").alias("notes"),
    )
    archived = same.where((F.col("version") != version) & (F.col("stage") == "production")).select(
        "model_name", "version", F.lit("archived").alias("stage"),
        F.lit(at).cast("timestamp").alias("changed_at"), F.lit(None).cast("string").alias("notes"),
    )
    return promoted.unionByName(archived)


def apply_stage_events(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Registry state after a stage-event log.

    The latest event of a version gives its stage and notes; its promotion and
    archiving times are those of the latest event of each kind.
    """
    at = lambda stage: F.max(F.when(F.col("stage") == stage, F.col("changed_at")))
    latest = events.groupBy("model_name", "version").agg(
        F.max_by(F.struct("stage", "notes"), F.struct("changed_at", "change_id")).alias("e"),
        at("production").alias("last_promoted"), at("archived").alias("last_archived"),
    )
    joined = versions.join(latest, ["model_name", "version"], "left")
    new_stage = F.coalesce(F.col("e.stage"), F.col("stage"))
    return joined.select(
        *[c for c in versions.columns if c not in ("stage", "promoted_at", "archived_at", "notes")],
        new_stage.alias("stage"),
        F.coalesce("last_promoted", "promoted_at").alias("promoted_at"),
        F.coalesce("last_archived", "archived_at").alias("archived_at"),
        F.coalesce(F.col("e.notes"), F.col("notes")).alias("notes"),
    )


def registry_integrity(
    model_versions: DataFrame, evaluations: DataFrame, training_runs: DataFrame,
    feature_version: str = C.FEATURE_VERSION,
) -> DataFrame:
    runs = training_runs.select("run_id").distinct()
    versions = model_versions.select("model_name", "version").distinct()
    parts = [
        model_versions.join(runs, "run_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("version_without_run").alias("check"), "v"),
        evaluations.join(versions, ["model_name", "version"], "left_anti").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("evaluation_without_version").alias("check"), "v"),
        model_versions.where(F.col("stage") == "production").groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        .select(F.lit("extra_production").alias("check"), "v"),
        model_versions.agg(F.count_if(~F.coalesce(F.col("feature_version") == feature_version, F.lit(False))).alias("v"))
        .select(F.lit("stale_feature_version").alias("check"), "v"),
        model_versions.agg(F.count_if(~F.coalesce(
            (F.col("decision_threshold") > 0) & (F.col("decision_threshold") < 1), F.lit(False))).alias("v"))
        .select(F.lit("bad_threshold").alias("check"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("v").cast("bigint").alias("violations"))
