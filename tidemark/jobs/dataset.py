"""Jobs building the training dataset: split, checks, fingerprint, leakage screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.common import assigned, part, split_bounds, workspace
from tidemark.plans import leakage, split


def split_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation and test start dates chosen from the labelled reference dates."""
    return split.bounds_frame(spark, split_bounds(workspace(spark, source_dir)))


def split_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled store row's split (null inside the embargo gaps)."""
    return assigned(workspace(spark, source_dir)).select("reference_date", "account_id", "split", "label")


def split_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, positives, base rate and date range per split and for the embargo."""
    return split.split_stats(assigned(workspace(spark, source_dir)))


def split_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guards a split must pass before training."""
    return split.split_checks(assigned(workspace(spark, source_dir)))


def order_free_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributed content digest of the labelled keys and labels (no sort, no driver pass)."""
    ws = workspace(spark, source_dir)
    return split.order_free_fingerprint(split.labelled(ws.store()))


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced class weights of the train split."""
    return split.class_weights(part(workspace(spark, source_dir), "train"))


def leakage_value_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features whose values alone separate churners on the train split."""
    return leakage.value_screen(part(workspace(spark, source_dir), "train"))


def leakage_missingness_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features whose presence alone predicts churn on the train split."""
    return leakage.missingness_screen(part(workspace(spark, source_dir), "train"))


def leakage_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both screens worst first; LEAK rows block training."""
    return leakage.leakage_gate(part(workspace(spark, source_dir), "train"))
