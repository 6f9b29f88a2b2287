"""Plan, seats and billed amount of accounts as they were on past days.

The accounts table has today's values only. Change events hold the value before
and after each change, so the state on a day is what the last earlier change led
to, or what the first later one started from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEAT_CHANGES = ("seat_increase", "seat_decrease")
PLAN_CHANGES = ("plan_upgrade", "plan_downgrade")
CHANGE_DAYS = 90


def _field(name: str, json_type: str, as_type: str) -> Column:
    """A field of the event's detail, null unless it has the given JSON type."""
    detail = F.try_parse_json("detail")
    kind = F.schema_of_variant(F.try_variant_get(detail, f"$.{name}", "variant"))
    return F.when(kind == json_type, F.try_variant_get(detail, f"$.{name}", as_type))


def _changes(events: DataFrame, kinds: tuple[str, ...], before: Column, after: Column, name: str) -> DataFrame:
    """One row per account and day: the value before its first change and after its last."""
    known = events.where(F.col("event_type").isin(*kinds)).select(
        "account_id", F.col("occurred_at").alias("day"), "event_id", before.alias("before"), after.alias("after")
    ).where("before is not null and after is not null")
    order = F.struct("event_id")
    return known.groupBy("account_id", "day").agg(F.min_by("before", order).alias(f"{name}_before"), F.max_by("after", order).alias(f"{name}_after"))


def account_state(spine: DataFrame, events: DataFrame, invoices: DataFrame, days: int = CHANGE_DAYS) -> DataFrame:
    """State of every spine row on its date, and its change over the ``days`` before.

    Facts are first reduced to one row per account and day, so an account's
    timeline is never longer than its history in days. Events without both
    values are ignored. What happens on a date itself is not seen on it.
    """
    seats = _changes(events, SEAT_CHANGES, _field("seats_before", "BIGINT", "int"), _field("seats_after", "BIGINT", "int"), "seats")
    plans = _changes(events, PLAN_CHANGES, _field("from_plan", "STRING", "string"), _field("to_plan", "STRING", "string"), "plan")
    billed = invoices.where("amount_eur > 0").groupBy("account_id", F.col("issued_at").alias("day")).agg(
        F.max_by("amount_eur", F.struct("invoice_id")).alias("billed")
    )
    asked = spine.select(
        "account_id", "k", "reference_date", "signup_date", "seats", "plan", F.explode(F.array(F.lit(0), F.lit(days))).alias("back")
    ).withColumn("day", F.date_sub("reference_date", F.col("back")))
    timeline = asked
    for facts in (seats, plans, billed):
        timeline = timeline.unionByName(facts, allowMissingColumns=True)
    # A day's question comes before its facts.
    fact = F.col("k").isNull()
    upto = Window.partitionBy("account_id").orderBy("day", fact).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The same rows backwards, as a frame up to the end would be computed anew for each row.
    since = Window.partitionBy("account_id").orderBy(F.desc("day"), fact.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = lambda name: F.last(name, ignorenulls=True).over(upto)
    later = lambda name: F.last(name, ignorenulls=True).over(since)
    states = timeline.select(
        "account_id", "k", "reference_date", "signup_date", "back",
        F.struct(
            F.coalesce(earlier("plan_after"), later("plan_before"), "plan").alias("plan"),
            F.coalesce(earlier("seats_after"), later("seats_before"), "seats").alias("seats"),
            earlier("billed").alias("billed"),
        ).alias("state"),
    ).where("k is not null")
    both = states.groupBy("account_id", "k", "reference_date", "signup_date").agg(
        F.max(F.when(F.col("back") == 0, F.col("state"))).alias("now"), F.max(F.when(F.col("back") == days, F.col("state"))).alias("past")
    )
    customer = F.col("signup_date") < F.date_sub("reference_date", days)
    change = F.col("now.billed").cast("double") - F.col("past.billed").cast("double")
    return both.select(
        "reference_date", "account_id", "now.plan", "now.seats",
        F.when(customer, F.col("now.seats").cast("bigint") - F.col("past.seats")).alias("seats_change_90d"),
        F.col("now.billed").alias("billed_eur"), (100 * change / F.col("past.billed").cast("double")).alias("billed_change_90d_pct"),
    )
