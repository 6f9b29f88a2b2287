"""Incremental behaviour: streaming restarts, store appends, label maturation, promotion."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.build import D, account, daily_usage, ts, usage, write_source
from tests.conftest import data_dir
from tidemark.jobs import registry, store
from tidemark.plans import features as feat
from tidemark.plans.usage_steps import usage_account_day
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import deltas, loads


def test_usage_stream_restart_counts_once(spark):
    """Rows arriving in two files, processed by two runs sharing one checkpoint."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    folder = os.path.join(src, "usage_daily.parquet")
    accounts = write_source(spark, {"accounts": [account("A1", D(2022, 1, 1)), account("A2", D(2022, 1, 1))]})
    first = daily_usage("A1", D(2023, 1, 1), 10) + [usage("A2", D(2023, 1, 1), workspace="W2")]
    second = daily_usage("A1", D(2023, 1, 11), 5) + [
        usage("A2", D(2023, 1, 1), workspace="W3"),
        usage("A2", D(2023, 1, 2), loaded=ts(D(2023, 3, 10))),  # 67 days late: ignored
        usage("A2", D(2023, 1, 3), sessions=-1),  # negative: ignored
        usage("ZZ", D(2023, 1, 3)),  # unknown account: ignored
    ]
    spark.createDataFrame(first, SCHEMAS["usage_daily"]).coalesce(1).write.parquet(f"{folder}/part=1")
    for name in ("accounts",):
        os.symlink(os.path.join(accounts, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    state = tempfile.mkdtemp(prefix="stream-state-")
    loads.usage_stream_rollup(spark, src, f"{state}/t", f"{state}/c")
    spark.createDataFrame(second, SCHEMAS["usage_daily"]).coalesce(1).write.parquet(f"{folder}/part=2")
    # The first file is offered again (replayed) and must not be counted twice.
    out = loads.usage_stream_rollup(spark, src, f"{state}/t", f"{state}/c")
    rows = {(r["account_id"], r["usage_date"]): r for r in out.collect()}
    assert len(rows) == 16
    assert rows[("A1", D(2023, 1, 1))]["sessions"] == 10
    assert rows[("A2", D(2023, 1, 1))]["workspaces"] == 2
    assert ("A2", D(2023, 1, 2)) not in rows and ("A2", D(2023, 1, 3)) not in rows


def test_stream_state_grows_in_number_of_partitions(spark, monkeypatch):
    """A large table gets more state partitions, not larger ones, and a restart keeps their number."""
    source = write_source(spark, {"accounts": [account("A1", D(2022, 1, 1))], "usage_daily": daily_usage("A1", D(2023, 1, 1), 30)})
    state = tempfile.mkdtemp(prefix="stream-state-")
    for size in (500, 50):
        monkeypatch.setattr(deltas, "STATE_PARTITION_BYTES", size)
        assert loads.usage_stream_rollup(spark, source, f"{state}/t", f"{state}/c").count() == 30
        partitions = len([name for name in os.listdir(f"{state}/c/state/0") if name.isdigit()])
        assert partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        if size == 500:
            first = partitions
    assert partitions == first


def test_stream_rollup_equals_batch_rollup_without_late_rows(spark):
    source = data_dir("sf0.001")
    from tidemark.jobs import streams
    from tidemark.sources.workspace import Workspace

    streamed = streams.usage_stream_rollup(spark, source)
    usage = Workspace.of(spark, source).clean("usage_daily")
    late = F.unix_micros("loaded_at") - F.unix_date("usage_date").cast("long") * 86_400_000_000 > 60 * 86_400_000_000
    batch = usage_account_day(usage.where(~late))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_label_maturation_rewrites_only_matured(spark):
    source = data_dir("sf0.001")
    from tidemark.sources.workspace import Workspace

    ws = Workspace.of(spark, source)
    cal = ws.calendar()
    earlier = feat.make_calendar(cal.first_usage, cal.last_usage - dt.timedelta(days=70), 120, 14)
    clean = ws.clean_tables()
    older = feat.build_store(clean, cal)  # features as today ...
    old_labels = feat.eligible_spine(clean["accounts"], cal).select(
        "reference_date", "account_id", *feat.label_columns(earlier)
    )
    stale = older.drop("churned_in_horizon", "label_known_at").join(old_labels, ["reference_date", "account_id"])
    folder = tempfile.mkdtemp(prefix="mature-")
    stale.select(*older.columns).write.partitionBy("reference_date").parquet(f"{folder}/store")
    out = store.label_maturation(spark, source, store_path=f"{folder}/store")
    matured = out.count()
    assert matured > 0
    after = spark.read.parquet(f"{folder}/store")
    fresh = feat.build_store(clean, cal).select("reference_date", "account_id", "churned_in_horizon")
    diff = after.select("reference_date", "account_id", "churned_in_horizon").exceptAll(fresh)
    assert diff.count() == 0
    assert store.label_maturation(spark, source, store_path=f"{folder}/store").count() == 0


@pytest.mark.parametrize("name", ["ticket_stream_latest", "prediction_stream_batch_stats"])
def test_streams_match_batch(spark, name):
    from tidemark.jobs import streams
    from tidemark.sources.workspace import Workspace

    source = data_dir("sf0.001")
    ws = Workspace.of(spark, source)
    got = getattr(streams, name)(spark, source)
    if name == "ticket_stream_latest":
        expected = loads.latest_tickets(ws.raw("support_tickets").withColumn("priority", F.lower(F.trim("priority"))))
    else:
        expected = loads.prediction_stats(loads.prediction_delta(ws.raw("prediction_log")))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_cli_promote_exits_with_refusal_status(spark):
    from tidemark import cli

    folder = tempfile.mkdtemp(prefix="cli-")
    args = ["promote", "--source", data_dir("sf0.01"), "--version", "4", "--registry", folder]
    assert cli.main(args) == cli.REFUSED
    assert cli.main(args + ["--force"]) == 0


def test_compaction_keeps_the_table(spark):
    """Compacting after every batch gives the same result as folding all deltas."""
    src = tempfile.mkdtemp(prefix="compact-src-")
    folder = os.path.join(src, "support_tickets.parquet")
    rows = [
        ("T1", "A1", ts(D(2023, 1, 1)), None, "P1", "bug", None, ts(D(2023, 1, 1))),
        ("T2", "A1", ts(D(2023, 1, 2)), None, "p2", "bug", None, ts(D(2023, 1, 2))),
    ]
    later = [
        ("T1", "A1", ts(D(2023, 1, 1)), ts(D(2023, 1, 5)), "p1", "bug", 5, ts(D(2023, 1, 5))),
        ("T2", "A1", ts(D(2023, 1, 2)), None, "p2", "bug", None, ts(D(2023, 1, 1))),  # older version, late
    ]
    state = tempfile.mkdtemp(prefix="compact-state-")
    spark.createDataFrame(rows, SCHEMAS["support_tickets"]).coalesce(1).write.parquet(f"{folder}/part=1")
    loads.ticket_stream_latest(spark, src, f"{state}/t", f"{state}/c", compact_after=1)
    spark.createDataFrame(later, SCHEMAS["support_tickets"]).coalesce(1).write.parquet(f"{folder}/part=2")
    out = {r["ticket_id"]: r for r in loads.ticket_stream_latest(spark, src, f"{state}/t", f"{state}/c", compact_after=1).collect()}
    assert os.path.isdir(f"{state}/t/bases")
    assert out["T1"]["satisfaction"] == 5 and out["T1"]["priority"] == "p1"
    assert out["T2"]["updated_at"] == ts(D(2023, 1, 2))


def test_month_partitioned_load_round_trip_and_reload(spark):
    from tidemark.sources.load import read_months, write_by_month

    rows = daily_usage("A1", D(2023, 1, 25), 20) + [usage("A2", D(2023, 1, 31), users=None)]
    df = spark.createDataFrame(rows, SCHEMAS["usage_daily"])
    path = f"{tempfile.mkdtemp(prefix='load-')}/usage"
    write_by_month(df, "usage_date", path)
    back = read_months(spark, path, df)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # Reloading February alone replaces February and leaves January as it was.
    feb = df.where(F.col("usage_date") >= D(2023, 2, 1)).withColumn("sessions", F.lit(99))
    write_by_month(feb, "usage_date", path)
    jan = read_months(spark, path, df, last=D(2023, 1, 31))
    assert jan.exceptAll(df.where(F.col("usage_date") < D(2023, 2, 1))).count() == 0
    assert read_months(spark, path, df, first=D(2023, 2, 1)).where(F.col("sessions") != 99).count() == 0
