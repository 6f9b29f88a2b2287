"""Economics, screens, stability and registry values worked out by hand (rows made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.build import account, daily_usage, write_source
from tidemark.jobs import store
from tidemark.plans import  registry, split

SCORED = "model_name string, account_id string, reference_date date, segment string, probability double, label boolean"


def scored(spark, rows):
    """Rows of (probability, churned) for one model."""
    return spark.createDataFrame([("m", f"AC{i}", None, "smb", p, y) for i, (p, y) in enumerate(rows)], SCORED)


def test_archived_version_keeps_its_promotion_time(spark):
    at = lambda day: dt.datetime(2024, 5, day)
    versions = spark.createDataFrame([("m", 1, "candidate", None, None, "first")], "model_name string, version int, stage string, promoted_at timestamp, archived_at timestamp, notes string")
    events = spark.createDataFrame([(1, "m", 1, "production", at(2), None), (2, "m", 1, "archived", at(9), None)], "change_id bigint, model_name string, version int, stage string, changed_at timestamp, notes string")
    row = registry.apply_stage_events(versions, events).first()
    assert (row["stage"], row["promoted_at"], row["archived_at"], row["notes"]) == ("archived", at(2), at(9), "first")


def test_new_usage_is_seen_in_a_running_session(spark):
    start = dt.date(2024, 1, 1)
    folder = write_source(spark, {"accounts": [account("AC1", start)], "usage_daily": daily_usage("AC1", start, 10)})
    assert store.data_bounds(spark, folder).first()[1] == dt.date(2024, 1, 10)
    more = spark.createDataFrame(daily_usage("AC1", dt.date(2024, 2, 1), 1), spark.read.parquet(f"{folder}/usage_daily.parquet").schema)
    more.write.mode("append").parquet(f"{folder}/usage_daily.parquet")
    assert store.data_bounds(spark, folder).first()[1] == dt.date(2024, 2, 1)
