"""Whether a model serves customer groups alike: calibration and missed churners per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_POSITIVES = 20


def group_fairness(scored: DataFrame, attributes: list[str], least: int = MIN_POSITIVES) -> DataFrame:
    """One row per model, attribute and value of the attribute; null is a value of its own.

    ``recall_difference`` compares a group with all other rows of its model.
    Groups with fewer than ``least`` churners are marked as not evaluable.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes])
    groups = scored.select("model_name", "probability", "label", "decision", F.inline(pairs)).groupBy(
        "model_name", "attribute", "group_value"
    ).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("label").alias("positives"),
        F.count_if(F.col("label") & F.col("decision")).alias("caught"), F.avg("probability").alias("mean_predicted"),
    )
    # One row per group: small beside the scores.
    model = Window.partitionBy("model_name", "attribute")
    others = F.sum("positives").over(model) - F.col("positives")
    caught_others = F.sum("caught").over(model) - F.col("caught")
    recall, observed = F.try_divide("caught", "positives"), F.col("positives") / F.col("rows")
    return groups.select(
        "model_name", "attribute", "group_value", "rows", "positives", "mean_predicted",
        observed.alias("observed"), (observed - F.col("mean_predicted")).alias("calibration_gap"),
        recall.alias("recall"), (recall - F.try_divide(caught_others, others)).alias("recall_difference"),
        (F.col("positives") >= least).alias("evaluable"),
    )
