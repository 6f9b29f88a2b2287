"""Logged predictions, their matured outcomes and live monitoring of deployed models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators.ranking import average_precision, roc_auc
from tidemark.operators.topk import top_k

PRED_KEY = ["model_name", "account_id", "reference_date"]
OUTCOME_KEY = ["account_id", "reference_date"]


def churned_within(ref: Column, churn: Column, horizon_days: int = C.HORIZON_DAYS) -> Column:
    return F.coalesce(churn.isNotNull() & (churn > ref) & (churn <= F.date_add(ref, horizon_days)), F.lit(False))


def latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """One row per (model, account, date): latest scored_at, then greatest id.

    ``duplicates`` counts the other log rows of the key.
    """
    cols = [c for c in prediction_log.columns if c not in PRED_KEY]
    return prediction_log.groupBy(*PRED_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("scored_at", "prediction_id")).alias("p"),
        (F.count(F.lit(1)) - 1).alias("duplicates"),
    ).select(*PRED_KEY, "p.*", "duplicates")


def prediction_dedupe_latest(prediction_log: DataFrame) -> DataFrame:
    latest = latest_predictions(prediction_log)
    return latest.select(
        *PRED_KEY, "prediction_id", "version", "probability", "decision",
        F.col("duplicates").cast("bigint"),
    )


def scored_outcomes(
    prediction_log: DataFrame, accounts: DataFrame, last_usage: dt.date,
    horizon_days: int = C.HORIZON_DAYS,
) -> DataFrame:
    """Latest prediction per key whose horizon has passed, with its label and segment."""
    latest = latest_predictions(prediction_log).where(
        F.date_add(F.col("reference_date"), horizon_days) <= F.lit(last_usage)
    )
    acc = accounts.select(
        "account_id", F.lower(F.trim(F.col("segment"))).alias("segment"), "churn_date"
    )
    joined = latest.join(acc, "account_id", "left")
    return joined.select(
        "model_name", "version", "account_id", "reference_date", "segment", "probability", "decision",
        churned_within(F.col("reference_date"), F.col("churn_date"), horizon_days).alias("label"),
    )


def outcomes(
    prediction_log: DataFrame, accounts: DataFrame, last_usage: dt.date,
    horizon_days: int = C.HORIZON_DAYS,
) -> DataFrame:
    """Outcome of every scored (account, date) whose horizon has passed."""
    pairs = prediction_log.select(*OUTCOME_KEY).distinct().where(
        F.date_add(F.col("reference_date"), horizon_days) <= F.lit(last_usage)
    )
    joined = pairs.join(accounts.select("account_id", "churn_date"), "account_id", "left")
    return joined.select(
        *OUTCOME_KEY,
        churned_within(F.col("reference_date"), F.col("churn_date"), horizon_days).alias("churned"),
        F.date_add(F.col("reference_date"), horizon_days).alias("observed_at"),
    )


def new_outcomes(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Outcomes not stored yet (insert-if-absent on account and date)."""
    if stored is None:
        return candidates
    return candidates.join(stored.select(*OUTCOME_KEY).distinct(), OUTCOME_KEY, "left_anti")


def live_performance(
    prediction_log: DataFrame, outcome_rows: DataFrame, keys: tuple[str, ...] = ("model_name", "version")
) -> DataFrame:
    """Per version, or other keys: quality on matured predictions (re-scores counted each time)."""
    keys = list(keys)
    joined = prediction_log.join(outcome_rows.select(*OUTCOME_KEY, "churned"), OUTCOME_KEY, "left")
    matched = joined.where(F.col("churned").isNotNull())
    y, p, d = F.col("churned"), F.col("probability"), F.col("decision")
    counts = joined.groupBy(*keys).agg(
        F.count("churned").alias("matched"),
        F.count_if(y).alias("positives"),
        F.count_if(F.col("churned").isNull()).alias("pending"),
        F.count_if(d & y).alias("tp"),
        F.count_if(d & ~y).alias("fp"),
        F.avg(F.when(y.isNotNull(), F.pow(p - y.cast("double"), 2))).alias("_brier"),
    ).where(F.col("matched") > 0)
    ranking = (
        roc_auc(matched, keys, "probability", "churned").select(*keys, "auc")
        .join(average_precision(matched, keys, "probability", "churned"), keys)
    )
    two_classes = (F.col("positives") > 0) & (F.col("positives") < F.col("matched"))
    flagged = F.col("tp") + F.col("fp")
    return counts.join(ranking, keys, "left").select(
        *keys,
        F.col("matched").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.when(two_classes, F.col("ap")).alias("pr_auc"),
        F.when(two_classes, F.col("auc")).alias("roc_auc"),
        F.when(two_classes, F.col("_brier")).alias("brier"),
        F.when(flagged > 0, F.col("tp") / flagged).otherwise(0.0).alias("precision"),
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).otherwise(0.0).alias("recall"),
        (F.col("tp") * C.true_positive_value() - F.col("fp") * C.INTERVENTION_COST_EUR).alias(
            "realised_value_eur"
        ),
        F.col("pending").cast("bigint"),
    )


def pending_labels(prediction_log: DataFrame, outcome_rows: DataFrame, horizon_days: int = C.HORIZON_DAYS) -> DataFrame:
    waiting = prediction_log.join(outcome_rows.select(*OUTCOME_KEY), OUTCOME_KEY, "left_anti")
    return waiting.groupBy("model_name", "version", "reference_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("pending")
    ).select(
        "model_name", "version", "reference_date", "pending",
        F.date_add(F.col("reference_date"), horizon_days).alias("matures_on"),
    ).where(F.col("pending") > 0)


def prediction_drift(prediction_log: DataFrame) -> DataFrame:
    """Mean probability of the latest batch against the one before, per version."""
    batches = prediction_log.groupBy("model_name", "version", "reference_date").agg(
        F.avg("probability").alias("mean"),
        F.avg(F.col("decision").cast("double")).alias("flag_rate"),
        F.count(F.lit(1)).alias("rows"),
    )
    # One row per (version, date): bounded by the calendar.
    w = Window.partitionBy("model_name", "version").orderBy(F.col("reference_date").desc())
    whole = Window.partitionBy("model_name", "version")
    ranked = batches.select(
        "*",
        F.row_number().over(w).alias("pos"),
        F.sum("rows").over(whole).alias("predictions"),
        F.lead("reference_date").over(w).alias("earlier_date"),
        F.lead("mean").over(w).alias("earlier_mean_raw"),
    ).where(F.col("pos") == 1)
    has_earlier = F.col("earlier_date").isNotNull()
    return ranked.select(
        "model_name", "version", "reference_date",
        F.round("mean", 5).alias("recent_mean"),
        F.round("flag_rate", 5).alias("recent_flag_rate"),
        F.col("rows").cast("bigint").alias("batch_size"),
        F.col("predictions").cast("bigint"),
        F.col("earlier_date").alias("compared_with"),
        F.round("earlier_mean_raw", 5).alias("earlier_mean"),
        F.when(has_earlier & (F.col("earlier_mean_raw") != 0),
               F.round(F.col("mean") / F.col("earlier_mean_raw"), 4)).alias("ratio"),
        F.when(has_earlier, "compared").otherwise("one_batch").alias("status"),
    )


def score_summary(prediction_log: DataFrame) -> DataFrame:
    flagged = F.col("decision")
    return prediction_log.groupBy("model_name", "version", "reference_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.count_if(flagged).cast("bigint").alias("flagged"),
        F.coalesce(F.sum(F.when(flagged, F.col("expected_value_eur"))), F.lit(0).cast("decimal(22,2)"))
        .cast("decimal(22,2)").alias("flagged_value_eur"),
        F.avg("probability").alias("mean_probability"),
    )


def top_risk_accounts(prediction_log: DataFrame, accounts: DataFrame, k: int = 50) -> DataFrame:
    latest = latest_predictions(prediction_log)
    ranked = top_k(
        latest, ["model_name", "reference_date"],
        [F.col("probability").desc(), F.col("account_id")], k, spread=["account_id"],
    )
    acc = accounts.select("account_id", F.lower(F.trim(F.col("segment"))).alias("segment"), "mrr_eur")
    return ranked.join(acc, "account_id", "left").select(
        "model_name", "reference_date", F.col("rank").cast("int"), "account_id", "probability",
        "segment", "mrr_eur",
    )


def outcome_name() -> Column:
    """caught / false_alarm / missed / quiet from the stored decision and the label."""
    return (
        F.when(F.col("decision") & F.col("label"), "caught")
        .when(F.col("decision") & ~F.col("label"), "false_alarm")
        .when(~F.col("decision") & F.col("label"), "missed")
        .otherwise("quiet")
    )


def confusion_outcomes(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("model_name", "version", outcome_name().alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy("model_name", "version"))
    return counts.select(
        "model_name", "version", "outcome", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share")
    )


def segment_precision_recall(scored: DataFrame) -> DataFrame:
    d, y = F.col("decision"), F.col("label")
    agg = scored.groupBy("model_name", "segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d).alias("flagged"),
        F.count_if(y).alias("positives"),
        F.count_if(d & y).alias("caught"),
    )
    return agg.select(
        "model_name", "segment",
        *[F.col(c).cast("bigint") for c in ("rows", "flagged", "positives", "caught")],
        F.try_divide(F.col("caught").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("caught").cast("double"), F.col("positives")).alias("recall"),
    )


def lift_by_reference_date(scored: DataFrame, k: int = 100) -> DataFrame:
    keys = ["model_name", "reference_date"]
    totals = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label")).alias("n_positives")
    )
    top = top_k(scored, keys, [F.col("probability").desc(), F.col("account_id")], k, spread=["account_id"])
    hits = top.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("label")).alias("hits")
    )
    j = totals.join(hits, keys)
    has_pos = F.col("n_positives") > 0
    return j.select(
        *keys, F.col("n_rows").cast("bigint"), F.col("n_positives").cast("bigint"),
        F.when(has_pos, (F.col("hits") / F.col("k")) / (F.col("n_positives") / F.col("n_rows")))
        .otherwise(0.0).alias("lift_at_100"),
        F.when(has_pos, F.col("hits") / F.col("n_positives")).otherwise(0.0).alias("recall_at_100"),
    )
