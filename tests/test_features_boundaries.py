"""Point-in-time features on built rows at the window boundaries, against the reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.build import D, account, daily_usage, ts, usage, write_source
from tidemark.jobs import store
from tidemark.plans.sql import reference_sql

FIRST = D(2023, 1, 1)
R0 = FIRST + dt.timedelta(days=120)  # first reference date: 2023-05-01
R1 = R0 + dt.timedelta(days=14)


@pytest.fixture(scope="module")
def source(spark):
    accounts = [
        account("A1", D(2022, 12, 1)),
        account("A2", D(2022, 1, 31), churn=R1, term=24),  # churns exactly on a reference date
        account("A3", R0, term=1),  # signs up on a reference date: not eligible there
        account("A4", D(2020, 2, 29), churn=R0 + dt.timedelta(days=60), seats=0),
        account("A5", D(2022, 6, 1), churn=D(2022, 5, 1)),  # churn before signup: never eligible
        account("A6", D(2022, 3, 1), churn=R1 + dt.timedelta(days=61), segment=" SMB "),
    ]
    rows = daily_usage("A1", FIRST, 220)
    rows += [usage("A2", R0 - dt.timedelta(days=28)), usage("A2", R0), usage("A2", R0 - dt.timedelta(days=90))]
    rows += [usage("A2", R0 - dt.timedelta(days=29), users=0), usage("A2", R0 - dt.timedelta(days=1), sessions=0)]
    rows += [usage("A4", R0 - dt.timedelta(days=1), users=0)]  # only an inactive day
    rows += [usage("A1", D(2023, 3, 1), workspace="W2", api=None, features=None)]
    rows += [usage("A1", D(2023, 3, 1), workspace="W2", api=None, features=None)]  # exact copy
    rows += [usage("A6", D(2023, 7, 1), sessions=-1)]  # quarantined
    rows += [usage("ZZ", D(2023, 7, 1))]  # unknown account
    rows += [usage("A1", D(2023, 12, 31))]  # sets the last usage day
    tickets = [
        ("T1", "A1", ts(R0 - dt.timedelta(days=90)), ts(R0), "p1", "bug", 4, ts(R0, 1)),  # closed at midnight of r
        ("T2", "A1", ts(R0, 0, 0), None, "P2 ", "bug", None, ts(R0)),  # opened at r: counts from R1
        ("T3", "A1", ts(D(2022, 1, 5)), None, "p3", "bug", None, ts(D(2022, 1, 5))),  # open for years
        ("T4", "A1", ts(R0 - dt.timedelta(days=10)), ts(R0 - dt.timedelta(days=5)), "p2", "bug", 5, ts(R0 - dt.timedelta(days=5))),
        ("T4", "A1", ts(R0 - dt.timedelta(days=10)), None, "p2", "bug", None, ts(R0 - dt.timedelta(days=10))),  # older version
        ("T5", "A1", ts(R0 - dt.timedelta(days=3)), ts(R0 - dt.timedelta(days=4)), "p1", "bug", None, ts(R0)),  # closed before open
        ("T6", "A1", ts(R0 - dt.timedelta(days=180)), ts(R0 - dt.timedelta(days=170)), "p3", "bug", 2, ts(R0)),
    ]
    invoices = [
        ("I1", "A1", R0 - dt.timedelta(days=60), R0 - dt.timedelta(days=30), R0, Decimal("10.00"), "paid"),  # paid on r
        ("I2", "A1", R0 - dt.timedelta(days=180), R0 - dt.timedelta(days=150), R0 - dt.timedelta(days=100), Decimal("10.00"), "Paid "),
        ("I3", "A1", R0 - dt.timedelta(days=20), R0 - dt.timedelta(days=5), None, Decimal("10.00"), "failed"),
        ("I3", "A1", R0 - dt.timedelta(days=20), R0 - dt.timedelta(days=5), None, Decimal("10.00"), "failed"),
        ("I4", "A1", R0 - dt.timedelta(days=181), R0 - dt.timedelta(days=150), None, Decimal("10.00"), "open"),
        ("I5", "A1", R0 - dt.timedelta(days=10), R0, None, Decimal("10.00"), "bogus"),
    ]
    nps = [
        ("N1", "A1", R0 - dt.timedelta(days=30), 7),
        ("N2", "A1", R0 - dt.timedelta(days=30), 3),  # same day, greater id wins
        ("N3", "A1", R0, 10),  # on r: not used at r
        ("N4", "A1", R0 - dt.timedelta(days=5), 11),  # out of range: quarantined
    ]
    events = [
        ("E1", "A1", R0 - dt.timedelta(days=180), "plan_downgrade", None),
        ("E2", "A1", R0 - dt.timedelta(days=181), "plan_upgrade", "{}"),
        ("E3", "A1", R0, " QBR_Held", None),
        ("E4", "A1", R0 - dt.timedelta(days=1), "champion_left", "{broken"),
        ("E5", "A1", R0 - dt.timedelta(days=1), "trial_extended", None),
    ]
    return write_source(spark, {
        "accounts": accounts, "usage_daily": rows, "support_tickets": tickets, "invoices": invoices,
        "nps_responses": nps, "account_events": events,
    })


STORE_JOBS = sorted(n for n in reference_sql() if hasattr(store, n) and n not in ("table_row_counts",))


def _row(df, account_id, day):
    rows = df.where((df.account_id == account_id) & (df.reference_date == day)).collect()
    assert len(rows) == 1
    return rows[0]


def test_eligibility_and_labels(spark, source):
    spine = {(r["reference_date"], r["account_id"]) for r in store.eligible_spine(spark, source).collect()}
    assert (R1, "A2") in spine  # churn on r is still eligible
    assert (R0, "A3") not in spine and (R1, "A3") in spine  # signup on r is not
    assert not any(a == "A5" for _, a in spine)
    labels = store.churn_labels(spark, source)
    assert _row(labels, "A2", R1)["churned_in_horizon"] is False  # churn on r: false
    assert _row(labels, "A4", R0)["churned_in_horizon"] is True  # churn on r + 60: true
    assert _row(labels, "A6", R1)["churned_in_horizon"] is False  # churn on r + 61: false


def test_known_values(spark, source):
    open_t = store.open_tickets_asof(spark, source)
    assert _row(open_t, "A1", R0)["open_tickets"] == 2  # T1 closed at midnight of r, T3 open for years
    assert _row(open_t, "A1", R1)["open_tickets"] == 2  # T2 opened at r counts from the next date
    nps = store.nps_asof(spark, source)
    assert _row(nps, "A1", R0)["last_nps_score"] == 3
    assert _row(nps, "A1", R0)["days_since_nps"] == 30
    billing = store.billing_window_features(spark, source)
    b = _row(billing, "A1", R0)
    assert b["late_payments_180d"] == 3 and b["failed_payments_90d"] == 1 and b["max_days_overdue_180d"] == 50
    ev = _row(store.event_flags(spark, source), "A1", R0)
    assert ev["had_downgrade_180d"] and not ev["had_upgrade_180d"] and ev["champion_left_180d"] and not ev["qbr_held_180d"]
    last = _row(store.last_use_days(spark, source), "A4", R0)
    assert last["days_since_last_use"] == 400
    profile = _row(store.profile_features(spark, source), "A6", R0)
    assert profile["segment"] == "smb"


def test_future_rows_change_nothing(spark, source, tmp_path):
    """Facts dated after every reference date leave all features unchanged."""
    from tidemark.sources.tables import read_table

    before = store.build_feature_store(spark, source).drop("computed_at")
    tables = {}
    for name in ("accounts", "usage_daily", "support_tickets", "invoices", "nps_responses", "account_events"):
        tables[name] = [tuple(r) for r in read_table(spark, source, name).collect()]
    future = D(2026, 6, 1)
    tables["usage_daily"] += [usage("A1", future, users=99), usage("A2", future, users=99)]
    tables["support_tickets"] += [("TF", "A1", ts(future), None, "p1", "bug", None, ts(future))]
    moved = write_source(spark, tables)
    after = store.build_feature_store(spark, moved).drop("computed_at")
    common = before.select("reference_date").distinct()
    a = before.drop("churned_in_horizon", "label_known_at")
    b = after.join(common, "reference_date", "left_semi").drop("churned_in_horizon", "label_known_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
