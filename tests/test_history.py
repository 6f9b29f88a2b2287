"""Registry and drift histories, and constraint counts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir
from tidemark.jobs import history as jobs
from tidemark.plans import history


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 6, day)


def test_late_entries_take_their_place(spark):
    rows = [(1, "m", 1, "candidate", at(1)), (2, "m", 1, "archived", at(5)), (3, "m", 1, "production", at(3)), (4, "m", 2, "production", at(5)), (5, "m", 1, "production", at(5))]
    frame = spark.createDataFrame(rows, "change_id long, model_name string, version int, stage string, changed_at timestamp")
    found = {r.change_id: tuple(r)[5:] for r in history.stage_history(frame).collect()}
    assert found == {
        1: (None, None, None, False), 3: ("candidate", at(3), None, False), 2: ("production", at(3), at(5), False),
        5: ("archived", at(5), at(5), True), 4: (None, at(5), None, True),
    }


def test_repeated_drift_rows_count_once(spark):
    days = (dt.date(2024, 1, 1),) * 4
    rows = [(1, at(1), "m", 1, "seats", 0.1, "OK", *days), (2, at(2), "m", 1, "seats", 0.2, "WARN", *days), (3, at(2), "m", 1, "seats", 0.3, "ALERT", *days), (4, at(4), "m", 1, "seats", 0.4, "ALERT", *days)]
    frame = spark.createDataFrame(rows, "check_id long, checked_at timestamp, model_name string, version int, feature string, psi double, status string, baseline_start date, baseline_end date, current_start date, current_end date")
    found = sorted((r.checked_at, r.psi, r.status, r.previous_psi) for r in history.drift_history(frame).collect())
    assert found == [(at(1), 0.1, "OK", None), (at(2), 0.3, "ALERT", 0.1), (at(4), 0.4, "ALERT", 0.3)]


def test_violations(spark):
    rows = [(1, 0.5, None), (1, float("nan"), 1.0), (2, 1.5, 1.0), (None, None, 1.0), (None, 0.0, 1.0)]
    frame = spark.createDataFrame(rows, "prediction_id long, probability double, latency_ms double")
    found = {(r.column_name, r.rule): r.violations for r in history.table_violations("prediction_log", frame).collect()}
    assert found == {("prediction_id", "required"): 2, ("probability", "required"): 1, ("probability", "range"): 2, ("prediction_id", "unique"): 1}


def test_report_covers_every_table(spark):
    rows = jobs.constraint_report(spark, data_dir("odd")).collect()
    assert {r.table_name for r in rows} == set(history.CHECKED_TABLES)
    assert jobs.stage_history(spark, data_dir("odd")).where("latest").count() > 0
    assert jobs.drift_history(spark, data_dir("odd")).count() > 0
