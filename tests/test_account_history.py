"""Past account states, drift between chosen periods and alarms, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from tidemark.plans.account_state import account_state
from tidemark.plans.alerts import monitoring_alerts

R = dt.date(2024, 6, 1)


def day(offset: int) -> dt.date:
    return R + dt.timedelta(days=offset)


def state(spark, events, invoices=(), signup=-400):
    spine = spark.createDataFrame([("a", 0, R, day(signup), 7, "today")], "account_id string, k int, reference_date date, signup_date date, seats int, plan string")
    events = spark.createDataFrame([("a", day(d), i, kind, text) for d, i, kind, text in events], "account_id string, occurred_at date, event_id string, event_type string, detail string")
    invoices = spark.createDataFrame([("a", day(d), i, n) for d, i, n in invoices], "account_id string, issued_at date, invoice_id string, amount_eur double")
    return account_state(spine, events, invoices.withColumn("amount_eur", invoices.amount_eur.cast("decimal(12,2)"))).first()


def seats(before, after) -> str:
    return f'{{"seats_before": {before}, "seats_after": {after}}}'


def test_state_comes_from_the_nearest_change(spark):
    changes = [(-91, "1", "seat_increase", seats(1, 2)), (-90, "2", "seat_increase", seats(2, 3)), (-5, "4", "seat_decrease", seats(9, 4)), (-5, "3", "seat_increase", seats(3, 9)), (0, "5", "seat_increase", seats(4, 8))]
    row = state(spark, changes)
    assert (row.seats, row.seats_change_90d, row.plan) == (4, 2, "today")
    # Only later changes are known: the state is what they started from.
    row = state(spark, [(0, "1", "plan_upgrade", '{"from_plan": "old", "to_plan": "new"}'), (3, "2", "seat_increase", seats(5, 6))])
    assert (row.plan, row.seats, row.seats_change_90d) == ("old", 5, 0)
    assert state(spark, changes, signup=-90).seats_change_90d is None


@pytest.mark.parametrize("text", [None, "", "{broken", "{}", seats('"3"', 4), seats(3, "null"), seats(3, 4.5), "[]"])
def test_changes_without_both_values_are_ignored(spark, text):
    assert state(spark, [(-5, "1", "seat_increase", text)]).seats == 7


def test_billed_amount_skips_credits_and_the_day_itself(spark):
    row = state(spark, [], [(-100, "1", 80.0), (-30, "2", 50.0), (-30, "3", 100.0), (-2, "4", -20.0), (0, "5", 500.0)])
    assert (float(row.billed_eur), row.billed_change_90d_pct) == (100.0, pytest.approx(25.0))
    assert state(spark, []).billed_eur is None


def alarms(spark, statuses, ratio, live, batches):
    frames = [
        spark.createDataFrame([(s,) for s in statuses], "status string"), spark.createDataFrame([(ratio,)], "ratio double"),
        spark.createDataFrame(live, "matched long, positives long, pr_auc double, realised_value_eur double"),
        spark.createDataFrame([(day(d), n, f) for d, n, f in batches], "reference_date date, scored long, flagged long"),
    ]
    return [r.firing for r in monitoring_alerts(*frames).orderBy("priority").collect()]


def test_alarms_fire_or_stay_unknown(spark):
    assert alarms(spark, ["OK"], 2.1, [(10, 5, 0.4, -1.0)], [(0, 10, 9), (-14, 10, 4), (-28, 10, 4)]) == [False, True, True, True, True]
    assert alarms(spark, ["ALERT"], 2.1, [(10, 5, 0.6, 1.0)], [(0, 10, 8), (-14, 10, 4)]) == [True, False, False, False, False]
    assert alarms(spark, [], None, [], [(0, 10, 9)]) == [None] * 5
    assert alarms(spark, ["OK"], 0.5, [(10, 0, None, -1.0)], [(0, 10, 9), (-14, 10, 0)]) == [False, False, None, None, True]
