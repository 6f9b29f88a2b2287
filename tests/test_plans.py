"""Physical-plan properties of the feature store that matter at scale."""

from __future__ import annotations

import datetime as dt

from tests.build import usage, write_source
from tests.conftest import data_dir
from tidemark.operators.calendar import make_calendar
from tidemark.plans import features as feat
from tidemark.plans.usage_steps import counted_account_days, usage_steps
from tidemark.sources import storage
from tidemark.sources.clean import distinct_rows
from tidemark.sources.tables import SCHEMAS, table_path
from tidemark.sources.workspace import Workspace


def test_store_plan_has_no_product_joins_and_prunes_columns(spark):
    ws = Workspace.of(spark, data_dir("sf0.01"))
    df = feat.build_store(ws.clean_tables(), ws.calendar())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans
    # Only the columns the features need are read (no load times, company names, event details).
    assert not any("loaded_at" in s or "company_name" in s or "detail" in s for s in scans)
    # Clean tables are read from their keep partition only.
    assert all("rule" not in s or "PartitionFilters" in s for s in scans)


def test_usage_rows_are_counted_after_their_shuffle_only(spark):
    """Counting before it as well would keep nearly every row of a file in memory."""
    rows = [("A1", "W1", dt.date(2024, 1, 5), 3), ("A1", "W1", dt.date(2024, 1, 5), 3), ("A1", None, None, 3)]
    usage = spark.createDataFrame(rows, "account_id string, workspace_id string, usage_date date, sessions int")
    distinct = distinct_rows("usage_daily", usage)
    assert sorted(r["copies"] for r in distinct.collect()) == [1, 2]
    assert distinct.columns == [*usage.columns, "copies"]
    plan = distinct._jdf.queryExecution().sparkPlan().toString()
    prepared = distinct._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Aggregate" in plan and prepared.count("Exchange") == 1
    assert "Aggregate" not in prepared[prepared.index("Exchange"):]


def test_larger_usage_is_cleaned_in_more_tasks(spark, monkeypatch):
    """With the session's own number of tasks, those of a large table spill."""
    folder = write_source(spark, {"usage_daily": [usage(f"A{i}", dt.date(2024, 1, 5)) for i in range(500)] * 2})
    rows = spark.read.parquet(table_path(folder, "usage_daily"))
    monkeypatch.setattr(storage, "TASK_BYTES", storage.file_bytes(rows) // 9)
    distinct = distinct_rows("usage_daily", rows)
    assert distinct.rdd.getNumPartitions() == 10 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert distinct.count() == distinct.where("copies = 2").count() == 500


def test_usage_steps_are_summed_in_one_shuffle(spark):
    day = dt.date(2024, 1, 5)
    rows = [usage("A1", day), usage("A1", day, workspace="W2"), usage("A1", day + dt.timedelta(days=1)), usage("A2", day)]
    steps = usage_steps(spark.createDataFrame(rows, SCHEMAS["usage_daily"]), make_calendar(day, day + dt.timedelta(days=200), 120, 14))
    assert sorted((r.account_id, r.all_n, r.all_users) for r in steps.collect()) == [("A1", 2, 9), ("A2", 1, 3)]
    assert steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_account_days_are_counted_in_one_shuffle(spark):
    day = dt.date(2024, 1, 5)
    rows = [("A1", "W1", day, 3, 4, 5, 1, 0), ("A1", "W2", day, 1, 1, None, 2, 1), ("A1", "W2", day, 1, 2, 1, None, 0), ("A2", "W3", None, 1, 1, 1, 1, 0)]
    columns = "active_users int, sessions int, api_calls bigint, features_used int, error_events int"
    usage = spark.createDataFrame(rows, f"account_id string, workspace_id string, usage_date date, {columns}")
    days = counted_account_days(usage)
    assert sorted(tuple(r) for r in days.collect()) == [("A1", day, 5, 7, 6, 2, 1, 2), ("A2", None, 1, 1, 1, 1, 0, 1)]
    plan = days._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1
