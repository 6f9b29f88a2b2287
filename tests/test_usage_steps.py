"""Usage windows put together from step sums, and sums kept between runs."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.build import D, account, daily_usage, ts, usage, write_source
from tidemark.jobs import store
from tidemark.operators.calendar import make_calendar
from tidemark.plans import usage_steps
from tidemark.sources.tables import SCHEMAS

DAY = D(2023, 1, 1).toordinal()


@pytest.mark.parametrize("step", [14, 10, 28, 100])
def test_windows_equal_sums_over_days(spark, step):
    pick = random.Random(step)
    days = sorted(pick.sample(range(400), 150))
    users = {d: pick.choice([0, 0, 3, 8]) for d in days}
    rows = [usage("A", D.fromordinal(DAY + d), users=n, sessions=d) for d, n in users.items()]
    cal = make_calendar(D(2023, 1, 1), D.fromordinal(DAY + days[-1]), 120, step)
    sums = usage_steps.usage_steps(spark.createDataFrame(rows, SCHEMAS["usage_daily"]), cal)
    found = {r.k: (r.u_n28, r.u_sessions28, r.u_zero28, r.u_n90, r.u_users90) for r in usage_steps.usage_window_aggregates(sums, cal).collect()}
    for k in range(cal.count):
        short, long = ([d for d in days if 120 + k * step - w <= d < 120 + k * step] for w in (28, 90))
        expected = (len(short), sum(short) if short else None, sum(users[d] == 0 for d in short), len(long), sum(users[d] for d in long) if long else None)
        assert found.get(k, (0, None, 0, 0, None)) == expected


def test_appended_date_reads_new_usage_only_and_equals_a_rebuild(spark):
    accounts = [account("A", D(2022, 1, 1)), account("B", D(2022, 1, 1))]
    old = daily_usage("A", D(2023, 1, 1), 130) + daily_usage("B", D(2023, 1, 5), 20)
    new = daily_usage("A", D(2023, 5, 11), 20) + [usage("B", D(2023, 4, 20), users=9, workspace="W2", loaded=ts(D(2023, 5, 20)))]
    path = f"{tempfile.mkdtemp(prefix='append-')}/store"
    assert store.append_new_reference_dates(spark, write_source(spark, {"accounts": accounts, "usage_daily": old}), path).count() == 2
    later = write_source(spark, {"accounts": accounts, "usage_daily": old + new})
    assert store.append_new_reference_dates(spark, later, path).count() == 4
    dates = (D(2023, 5, 15), D(2023, 5, 29))
    appended, rebuilt = (df.where(F.col("reference_date").isin(*dates)).drop("computed_at") for df in (spark.read.parquet(path), store.build_feature_store(spark, later)))
    assert appended.select(*rebuilt.columns).exceptAll(rebuilt).count() == 0 and appended.count() == rebuilt.count() == 4
    # Sums of steps without new usage are still those of the first run.
    written = spark.read.parquet(f"{path}-usage/*/sums").select("step", F.col("_metadata.file_modification_time").alias("at")).distinct().collect()
    first, second = min(r.at for r in written), max(r.at for r in written)
    changed = {r.step for r in written if abs(r.at - second) < abs(r.at - first)}
    assert changed and min(changed) == -1 and min(r.step for r in written) == -9


def test_range_of_days_reaches_the_scan(spark):
    source = write_source(spark, {"usage_daily": daily_usage("A", D(2023, 1, 1), 200)})
    table = spark.read.parquet(f"{source}/usage_daily.parquet")
    cal = make_calendar(D(2023, 1, 1), D(2023, 7, 19), 120, 14)
    rows = usage_steps.rows_of_steps(table, [3, 4], cal)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(usage_date,2023-06-12)" in plan and "LessThan(usage_date,2023-07-10)" in plan
    assert rows.count() == 28
