"""Conditions under which someone must look at the production model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def monitoring_alerts(report: DataFrame, drifted: DataFrame, live: DataFrame, batches: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Five rows, most worrying first: ``priority, condition, value, firing``.

    ``report`` has the drift status of features. The others concern one model
    version: ``drifted`` its prediction drift, ``live`` its measured quality and
    ``batches`` its ``scored`` and ``flagged`` predictions by reference date. Ratios
    fire outside ``low`` to ``high``. What can't be computed is null, not false.
    """
    flagged, scored = F.col("flagged"), F.col("scored")
    # One row per date, so that the latest batch is found without a sort.
    latest = F.max_by(F.struct("flagged", "scored"), "reference_date")
    measures = [
        report.agg(
            F.when(F.count(F.lit(1)) > 0, F.count_if(F.col("status") == "ALERT").cast("double")).alias("alerts"),
            F.count_if(F.col("status") != "OK").cast("double").alias("drifting"),
        ),
        drifted.agg(F.max("ratio").alias("ratio")),
        live.agg(F.max(F.col("pr_auc") - F.col("positives") / F.col("matched")).alias("gain"), F.max("realised_value_eur").cast("double").alias("worth")),
        batches.agg(latest.alias("last"), F.sum(flagged).alias("flagged"), F.sum(scored).alias("scored")).select(
            F.try_divide(
                F.try_divide("last.flagged", "last.scored"), F.try_divide(flagged - F.col("last.flagged"), scored - F.col("last.scored"))
            ).alias("shift")
        ),
    ]
    # Every part is a single row; gathered by name, they need no join.
    names = ["alerts", "drifting", "ratio", "gain", "worth", "shift"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures).agg(*[F.max(n).alias(n) for n in names])
    outside = lambda name: (F.col(name) < low) | (F.col(name) > high)
    conditions: list[tuple[str, str, Column]] = [
        ("feature_drift", "alerts", F.col("alerts") > 0),
        ("unexplained_score_drift", "ratio", outside("ratio") & (F.when(F.col("ratio").isNotNull(), F.col("drifting")) == 0)),
        ("ranking_lost", "gain", F.col("gain") < 0),
        ("flag_rate_shift", "shift", outside("shift")),
        ("negative_value", "worth", F.col("worth") < 0),
    ]
    listed = [
        F.struct(F.lit(i).alias("priority"), F.lit(name).alias("condition"), F.col(value).alias("value"), firing.alias("firing"))
        for i, (name, value, firing) in enumerate(conditions, 1)
    ]
    return rows.select(F.inline(F.array(*listed)))
