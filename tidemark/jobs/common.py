"""Shared inputs of the jobs, derived once per workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.plans import outcomes, split
from tidemark.sources.commits import read_entries
from tidemark.sources.workspace import Workspace


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    return Workspace.of(spark, source_dir)


def last_usage(ws: Workspace) -> dt.date:
    return ws.calendar().last_usage


def split_bounds(ws: Workspace) -> split.SplitBounds:
    return ws.reuse("split_bounds", lambda: split.choose_bounds(split.labelled_dates(ws.store())))


def assigned(ws: Workspace) -> DataFrame:
    """Labelled store rows with ``split`` (null = embargoed) and ``label``."""
    return split.assign(ws.store(), split_bounds(ws)).withColumn("label", F.col(C.LABEL_COLUMN))


def part(ws: Workspace, name: str) -> DataFrame:
    return assigned(ws).where(F.col("split") == name)


def scored_outcomes(ws: Workspace) -> DataFrame:
    return ws.materialised(
        "scored_outcomes",
        lambda: outcomes.scored_outcomes(ws.raw("prediction_log"), ws.clean("accounts"), last_usage(ws)),
    )


def predictions(ws: Workspace, log_path: str | None = None) -> DataFrame:
    """The given prediction log, and what scoring jobs appended at ``log_path``."""
    given = ws.raw("prediction_log")
    return given.unionByName(read_entries(ws.spark, log_path, given)) if log_path else given


def outcome_rows(ws: Workspace, log_path: str | None = None) -> DataFrame:
    """Matured outcomes of every scored (account, date)."""
    return outcomes.outcomes(predictions(ws, log_path), ws.clean("accounts"), last_usage(ws))
