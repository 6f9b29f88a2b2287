"""Jobs over logged scores and their matured outcomes.

Jobs with a ``log_path`` also read what scoring jobs appended there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.jobs.common import last_usage, outcome_rows, predictions, scored_outcomes as _scored, workspace
from tidemark.operators.ranking import exact_quantiles
from tidemark.plans import economics, evaluation, fairness, outcomes, registry
from tidemark.plans.outcomes import outcome_name
from tidemark.sources.storage import path_exists, read_parquet, write_parquet

MODEL = ["model_name"]


def scored_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest logged prediction per key joined with its known outcome."""
    return _scored(workspace(spark, source_dir))


def evaluate_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking and calibration metrics per model, overall and per segment."""
    return evaluation.evaluate(_scored(workspace(spark, source_dir)), MODEL)


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted probability against observed churn by score decile."""
    return evaluation.calibration_table(_scored(workspace(spark, source_dir)), MODEL)


def expected_value_at_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected value of calling accounts scored at or above 0.05 .. 0.50."""
    out = economics.ev_at_thresholds(_scored(workspace(spark, source_dir)), MODEL, economics.REPORT_THRESHOLDS)
    return out.drop("point")


def group_fairness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibration and missed churners per segment, country and industry of each model."""
    ws = workspace(spark, source_dir)
    groups = ws.clean("accounts").select("account_id", "country", "industry")
    return fairness.group_fairness(_scored(ws).join(groups, "account_id", "left"), ["segment", "country", "industry"])


class NoScores(ValueError):
    """The scored set is empty."""


def choose_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected-value maximising threshold per model; fails on an empty scored set."""
    scored = _scored(workspace(spark, source_dir))
    if scored.limit(1).count() == 0:
        raise NoScores("no labelled scores to choose a threshold from")
    return economics.choose_threshold(scored, MODEL)


def threshold_scenarios(
    spark: SparkSession,
    source_dir: str,
    account_value: float = C.ACCOUNT_VALUE_EUR,
    costs: tuple[float, ...] = (250.0, 350.0, 600.0),
    success_rates: tuple[float, ...] = (0.20, 0.30, 0.40),
) -> DataFrame:
    """Best threshold and its worth for every pair of intervention cost and success rate."""
    scored = _scored(workspace(spark, source_dir))
    return economics.threshold_scenarios(scored, MODEL, account_value, costs, success_rates)


def ev_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected value of calling nobody and of calling everyone."""
    return economics.ev_baselines(_scored(workspace(spark, source_dir)), MODEL)


def ev_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value per thousand accounts at 120 thresholds from 0.01 to 0.6."""
    return economics.ev_curve(_scored(workspace(spark, source_dir)), MODEL)


def lift_by_reference_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-100 lift and recall per model and reference date."""
    return outcomes.lift_by_reference_date(_scored(workspace(spark, source_dir)))


def confusion_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Caught, false alarm, missed and quiet counts per deployed version."""
    return outcomes.confusion_outcomes(_scored(workspace(spark, source_dir)))


def segment_precision_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall of the stored decision per segment."""
    return outcomes.segment_precision_recall(_scored(workspace(spark, source_dir)))


def mrr_outcome_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of scored accounts by outcome: 30 bins up to the 98th percentile."""
    ws = workspace(spark, source_dir)
    rows = _scored(ws).join(
        ws.clean("accounts").select("account_id", F.col("mrr_eur").cast("double").alias("m")),
        "account_id",
    ).where(F.col("m").isNotNull())
    cap = exact_quantiles(rows, MODEL, "m", [0.98]).select("model_name", F.col("m").alias("cap"))
    lo = rows.join(cap, "model_name").groupBy("model_name").agg(
        F.min(F.least("m", "cap")).alias("lo"), F.first("cap").alias("cap")
    )
    x = F.least(F.col("m"), F.col("cap"))
    width = (F.col("cap") - F.col("lo")) / 30.0
    bin_ = F.when(F.col("cap") == F.col("lo"), 1).otherwise(
        F.least(F.floor((x - F.col("lo")) / width) + 1, F.lit(30))
    ).cast("int")
    binned = rows.join(lo, "model_name").select(
        "model_name", outcome_name().alias("outcome"), bin_.alias("bin"), "m"
    )
    counts = binned.groupBy("model_name", "outcome", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    medians = exact_quantiles(binned, ["model_name", "outcome", "bin"], "m", [0.5], midpoint_mean=True).select(
        "model_name", "outcome", "bin", F.col("m").alias("median_mrr")
    )
    return counts.join(medians, ["model_name", "outcome", "bin"])


def prediction_dedupe_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One prediction per model, account and date: the latest scoring."""
    return outcomes.prediction_dedupe_latest(workspace(spark, source_dir).raw("prediction_log"))


def outcome_maturation(
    spark: SparkSession, source_dir: str, outcome_path: str | None = None, log: DataFrame | None = None
) -> DataFrame:
    """Insert outcomes of scored pairs whose horizon has passed and that are not stored yet.

    Returns the inserted rows. Without ``outcome_path`` a new outcome table is
    used, and without ``log`` the given prediction log.
    """
    ws = workspace(spark, source_dir)
    path = outcome_path or f"{ws.run_folder('outcomes')}/outcome"
    candidates = outcome_rows(ws) if log is None else outcomes.outcomes(log, ws.clean("accounts"), last_usage(ws))
    stored = read_parquet(spark, path, like=candidates) if path_exists(spark, path) else None
    fresh = outcomes.new_outcomes(candidates, stored)
    staging = f"{ws.run_folder('outcomes-staging')}/batch"
    write_parquet(fresh, staging)
    batch = read_parquet(spark, staging, like=candidates)
    write_parquet(batch, path, mode="append")
    return batch


def live_performance(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """Quality of each deployed version on predictions with a known outcome."""
    ws = workspace(spark, source_dir)
    return outcomes.live_performance(predictions(ws, log_path), outcome_rows(ws, log_path))


def pending_labels(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """Predictions still waiting for their outcome per version and date."""
    ws = workspace(spark, source_dir)
    return outcomes.pending_labels(predictions(ws, log_path), outcome_rows(ws, log_path))


def prediction_drift(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """Mean probability of the two latest batches per version."""
    return outcomes.prediction_drift(predictions(workspace(spark, source_dir), log_path))


def score_summary(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """Scored, flagged and flagged value per scoring batch."""
    return outcomes.score_summary(predictions(workspace(spark, source_dir), log_path))


def top_risk_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 riskiest accounts of each scoring batch."""
    ws = workspace(spark, source_dir)
    return outcomes.top_risk_accounts(ws.raw("prediction_log"), ws.clean("accounts"))


def latency_p95(spark: SparkSession, source_dir: str, log_path: str | None = None) -> DataFrame:
    """95th percentile of logged latency per model version."""
    return registry.latency_p95(predictions(workspace(spark, source_dir), log_path))

