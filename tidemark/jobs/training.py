"""Training jobs: preprocessing statistics, classifiers, calibration, registration."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.jobs.common import assigned, part, workspace
from tidemark.jobs.registered import Registry
from tidemark.plans import economics, evaluation, leakage, model, split
from tidemark.sources.storage import write_parquet
from tidemark.sources.workspace import Workspace

OUTPUT = ["reference_date", "account_id", "split", "label"]


def finite_metrics(metrics: dict) -> dict:
    """Metrics with NaN and infinities replaced by null, safe to store as JSON."""
    import math

    return {
        k: (None if isinstance(v, float) and (math.isnan(v) or math.isinf(v)) else v)
        for k, v in metrics.items()
    }


class TrainingRefused(RuntimeError):
    """Training was refused by a version check, a split check or the leakage gate."""


def preprocessing(ws: Workspace) -> model.Preprocessing:
    return ws.reuse("preprocessing", lambda: model.fit_preprocessing(part(ws, "train")))


def _record_training(ws: Workspace, folder: str) -> None:
    """Train rows and dataset fingerprint saved beside a fitted model."""
    digest = split.order_free_fingerprint(split.labelled(ws.store())).first()["fingerprint"]
    rows = part(ws, "train").count()
    record = ws.spark.createDataFrame([(int(rows), digest)], "train_rows bigint, dataset_fingerprint string")
    write_parquet(record, f"{folder}/training_record")


def _plain(ws: Workspace, algorithm: str):
    def build():
        fitted = model.fit(part(ws, "train"), algorithm)
        folder = ws.path("models", algorithm)
        fitted.write().overwrite().save(f"{folder}/plain")
        _record_training(ws, folder)
        return fitted

    return ws.reuse(f"plain:{algorithm}", build)


def calibrated(ws: Workspace, algorithm: str) -> model.CalibratedModel:
    return ws.reuse(f"calibrated:{algorithm}", lambda: model.fit_calibrated(part(ws, "train"), algorithm))


def _holdout(ws: Workspace) -> DataFrame:
    return assigned(ws).where(F.col("split").isin("validation", "test"))


def training_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical value of each contract feature on the train split (stored with the model)."""
    ws = workspace(spark, source_dir)
    df = spark.createDataFrame(
        model.baseline_rows(preprocessing(ws)), "feature string, baseline_number double, baseline_text string"
    )
    write_parquet(df, ws.path("models", "baseline"))
    return df


def one_hot_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text feature levels on the train split; levels under 25 rows are pooled."""
    ws = workspace(spark, source_dir)
    return spark.createDataFrame(
        model.one_hot_level_rows(preprocessing(ws)), "feature string, level string, rows bigint, kept boolean"
    )


def missing_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric features with a missing-value indicator and their fill value."""
    ws = workspace(spark, source_dir)
    return spark.createDataFrame(
        model.missing_indicator_rows(preprocessing(ws)),
        "feature string, null_rows bigint, indicator boolean, fill_value double",
    )


def _plain_scores(spark: SparkSession, source_dir: str, algorithm: str) -> DataFrame:
    ws = workspace(spark, source_dir)
    fitted = _plain(ws, algorithm)
    rows = _holdout(ws)
    return model.positive_probability(fitted, rows, "probability").select(*OUTPUT, "probability")


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted L2 logistic regression fitted on train; validation and test scores."""
    return _plain_scores(spark, source_dir, "logistic")


def train_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted trees with early stopping fitted on train; validation and test scores."""
    return _plain_scores(spark, source_dir, "boosting")


def calibrated_scores(spark: SparkSession, source_dir: str, algorithm: str = "logistic") -> DataFrame:
    """Cross-fitted isotonic calibrated probabilities of validation and test rows."""
    ws = workspace(spark, source_dir)
    return calibrated(ws, algorithm).probability(_holdout(ws)).select(*OUTPUT, "probability")


def validation_threshold_on_split(spark: SparkSession, source_dir: str, algorithm: str = "logistic") -> DataFrame:
    """Expected-value threshold chosen on the calibrated validation scores."""
    val = calibrated_scores(spark, source_dir, algorithm).where(F.col("split") == "validation")
    return economics.choose_threshold(val, []).select(
        "threshold", "expected_value", "flagged", "true_positives", "false_positives", "n_rows"
    )


def _refusals(ws: Workspace) -> list[str]:
    reasons = []
    wrong = ws.store().where(F.col("feature_version") != C.FEATURE_VERSION).limit(1).count()
    if wrong:
        reasons.append(f"store rows with a feature version other than {C.FEATURE_VERSION}")
    failed = [r["check"] for r in split.split_checks(assigned(ws)).collect() if not r["passed"]]
    if failed:
        reasons.append("split checks failed: " + ", ".join(failed))
    blocking = leakage.blocking_features(leakage.leakage_gate(part(ws, "train")))
    if blocking:
        reasons.append("leakage gate blocks: " + ", ".join(blocking))
    return reasons


def train_and_register(
    spark: SparkSession,
    source_dir: str,
    algorithm: str = "logistic",
    model_name: str = C.MODEL_NAME,
    registry_dir: str | None = None,
) -> DataFrame:
    """Checks, leakage gate, calibrated fit, threshold, evaluation and registration.

    Appends a RUNNING and a final run record, the new candidate version, its
    model and its evaluation rows to the registry folder (a new one by default).
    Raises :class:`TrainingRefused` when a check blocks training.
    """
    ws = workspace(spark, source_dir)
    reasons = _refusals(ws)
    if reasons:
        raise TrainingRefused("; ".join(reasons))
    reg = Registry(ws, registry_dir or ws.run_folder("registry"))
    run_id = str(uuid.uuid4())
    started = _now()
    fingerprint = split.order_free_fingerprint(split.labelled(ws.store())).first()["fingerprint"]
    train_rows = part(ws, "train").count()
    stats = {r["part"]: r for r in split.split_stats(assigned(ws)).collect()}

    def record(status: str, metrics: dict, finished: dt.datetime | None) -> None:
        row = (
            run_id, model_name, algorithm, C.FEATURE_VERSION, fingerprint,
            json.dumps({"algorithm": algorithm}), json.dumps(finite_metrics(metrics)), int(train_rows),
            stats["train"]["first_date"], stats["train"]["last_date"],
            stats["test"]["first_date"], stats["test"]["last_date"], status, started, finished, _now(),
        )
        reg.append("training_runs", spark.createDataFrame([row], ws.raw("training_runs").schema))

    record("RUNNING", {}, None)
    try:
        version, threshold, metrics = _fit_and_register(reg, algorithm, model_name, run_id)
    except Exception:
        record("FAILED", {}, _now())
        raise
    record("SUCCESS", metrics, _now())
    return spark.createDataFrame(
        [(model_name, version, algorithm, "candidate", int(train_rows), fingerprint, threshold)],
        "model_name string, version int, algorithm string, stage string, train_rows bigint, "
        "dataset_fingerprint string, decision_threshold double",
    ).withColumn("decision_threshold", F.col("decision_threshold").cast("decimal(6,5)"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fit_and_register(reg: Registry, algorithm: str, model_name: str, run_id: str) -> tuple[int, float, dict]:
    """Fit, evaluate and save a model; append its version and evaluations."""
    ws = reg.ws
    fitted = calibrated(ws, algorithm)
    scores = fitted.probability(_holdout(ws))
    choice = economics.choose_threshold(scores.where(F.col("split") == "validation"), []).first()
    # A stored threshold has five decimals and lies strictly between 0 and 1.
    threshold = min(max(round(float(choice["threshold"]), 5), 0.00001), 0.99999)
    evals = evaluation.evaluate(scores, ["split"]).collect()
    metrics = {f"{r['split']}_{r['metric']}": r["value"] for r in evals if r["segment"] == "overall"}
    metrics["threshold"] = threshold
    metrics["validation_expected_value_per_1000"] = choice["per_1000"]

    def save(version: int) -> None:
        reg.save_model(model_name, version, fitted, preprocessing(ws))
        rows = [
            (model_name, version, r["split"], r["segment"], r["metric"], float(r["value"]), int(r["n_rows"]), int(r["n_positives"]), _now())
            for r in evals
        ]
        reg.append("evaluations", ws.spark.createDataFrame(rows, ws.raw("evaluations").schema))

    version = reg.register(model_name, {
        "run_id": run_id, "decision_threshold": Decimal(f"{threshold:.5f}"), "feature_version": C.FEATURE_VERSION,
        "metrics": json.dumps(finite_metrics(metrics)),
    }, save)
    return version, threshold, metrics
