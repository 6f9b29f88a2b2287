"""Usage that lands late: versions of account-days, and the table that a stream keeps."""

from __future__ import annotations

import os
import tempfile

from tests.build import D, account, ts, usage, write_source
from tidemark.jobs import store
from tidemark.plans.restatement import account_day_versions
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import loads


def test_versions_of_an_account_day(spark):
    day = D(2023, 3, 1)
    rows = [
        usage("A", day, sessions=10, features=5, loaded=ts(D(2023, 3, 2), 1)),
        usage("A", day, sessions=7, features=2, workspace="W2", loaded=ts(D(2023, 3, 2), 23, 59)),
        usage("A", day, sessions=1, features=9, workspace="W3", loaded=ts(D(2023, 3, 20))),
    ]
    found = account_day_versions(spark.createDataFrame(rows, SCHEMAS["usage_daily"])).orderBy("known_from").collect()
    assert [(r.known_from, r.known_until, r.sessions, r.features_used) for r in found] == [
        (D(2023, 3, 2), D(2023, 3, 20), 17, 5), (D(2023, 3, 20), None, 18, 9),
    ]


def test_versions_take_one_shuffle(spark):
    versions = account_day_versions(spark.createDataFrame([usage("A", D(2023, 3, 1))], SCHEMAS["usage_daily"]))
    active = versions.where("active_users > 0").groupBy("account_id", "month", "usage_date").count()
    assert active._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_rows_landed_on_the_reference_date_were_known(spark):
    """The only reference date is 2023-05-01, 120 days after the first usage."""
    r = D(2023, 5, 1)
    steady = [usage("A", D(2023, 1, 1)), usage("A", D(2023, 5, 2))]

    def restated(*late: tuple) -> dict:
        source = write_source(spark, {"accounts": [account("A", D(2022, 1, 1)), account("B", D(2022, 1, 1))], "usage_daily": steady + list(late)})
        return {x.feature: (x.accounts, x.restated, x.appeared) for x in store.late_usage_restatement(spark, source).collect()}

    in_time = restated(usage("A", D(2023, 4, 30), loaded=ts(r, 23, 59)))
    assert set(in_time.values()) == {(2, 0, 0)} and len(in_time) == 9
    too_late = restated(usage("A", D(2023, 4, 30), loaded=ts(D(2023, 5, 2))))
    assert too_late["sessions_28d"] == (2, 1, 1)
    assert too_late["days_since_last_use"] == (2, 1, 0) and too_late["zero_usage_days_28d"] == (2, 1, 0)


def test_batch_writes_only_the_days_it_touches(spark):
    source = write_source(spark, {"accounts": [account("A", D(2022, 1, 1))]})
    folder, state = os.path.join(source, "usage_daily.parquet"), tempfile.mkdtemp(prefix="stream-state-")
    first = [usage("A", D(2023, 1, d)) for d in (1, 2, 3)]
    second = [usage("A", D(2023, 1, 2), workspace="W2"), first[0], usage("A", D(2023, 1, 4))]
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMAS["usage_daily"]).coalesce(1).write.mode("append").parquet(folder)
        table = loads.usage_stream_rollup(spark, source, f"{state}/t", f"{state}/c")
    assert {r.usage_date.day: (r.sessions, r.workspaces) for r in table.collect()} == {1: (10, 1), 2: (20, 2), 3: (10, 1), 4: (10, 1)}
    changed = spark.read.parquet(f"{state}/t/deltas/epoch=1").collect()
    assert {r.usage_date.day for r in changed} <= {1, 2, 4} and 3 not in {r.usage_date.day for r in changed}
