"""Point-in-time features: calendar, eligible spine, labels and the store.

Every feature at reference date ``r`` reads only facts dated strictly before
``r``. Window features use the calendar fan-out (one hash aggregate per fact
table for all dates); as-of features (last activity, latest survey, open
tickets) use one ordered window per account over a timeline whose facts are
pre-aggregated to at most one row per account and day, so the size of a
window partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions.columns import as_decimal, rounded_ratio, whole_months_between
from tidemark.operators.calendar import MICROS_PER_DAY, Calendar, make_calendar
from tidemark.plans.usage_steps import usage_steps, usage_window_aggregates
from tidemark.session import cut_lineage

KEY = ["account_id", "k"]

# Store column order.
STORE_COLUMNS = (
    "reference_date", "account_id",
    "segment", "industry", "country", "plan", "contract_term_months", "has_csm", "tenure_days",
    "days_to_renewal",
    "mrr_eur", "seats", "mrr_change_90d_pct", "seats_change_90d", "had_downgrade_180d",
    "had_upgrade_180d",
    "active_users_28d_avg", "seat_utilisation_28d", "sessions_28d", "api_calls_28d",
    "features_used_28d", "usage_trend_28d_vs_90d", "days_since_last_use", "zero_usage_days_28d",
    "error_rate_28d",
    "tickets_90d", "tickets_p1_90d", "open_tickets", "avg_resolution_hours_90d",
    "avg_satisfaction_180d",
    "late_payments_180d", "failed_payments_90d", "max_days_overdue_180d",
    "last_nps_score", "days_since_nps", "champion_left_180d", "qbr_held_180d",
    "churned_in_horizon", "label_known_at", "feature_version", "computed_at",
)


# ---------------------------------------------------------------------------
# Bounds and calendar
# ---------------------------------------------------------------------------
def data_bounds(clean_usage: DataFrame) -> DataFrame:
    """One row: first and last usage day."""
    return clean_usage.agg(
        F.min("usage_date").alias("first_usage_date"), F.max("usage_date").alias("last_usage_date")
    )


def collect_bounds(clean_usage: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last usage day on the driver (one row); fails on empty usage."""
    row = data_bounds(clean_usage).first()
    if row is None or row["first_usage_date"] is None:
        raise ValueError("usage table is empty: no data bounds, no calendar")
    return row["first_usage_date"], row["last_usage_date"]


def calendar_from_usage(
    clean_usage: DataFrame,
    offset_days: int = C.CALENDAR_OFFSET_DAYS,
    step_days: int = C.CALENDAR_STEP_DAYS,
) -> Calendar:
    first, last = collect_bounds(clean_usage)
    return make_calendar(first, last, offset_days, step_days)


# ---------------------------------------------------------------------------
# Spine, labels, profile
# ---------------------------------------------------------------------------
def eligible_spine(accounts: DataFrame, cal: Calendar) -> DataFrame:
    """(account, k) for every date the account is a customer, with its attributes.

    Built by exploding each account's contiguous range of eligible indices,
    so no account x date product is ever formed.
    """
    k = F.explode(cal.eligible_indices(F.col("signup_date"), F.col("churn_date"))).alias("k")
    return accounts.select("*", k).withColumn("reference_date", cal.reference_date(F.col("k")))


def label_columns(cal: Calendar, horizon_days: int = C.HORIZON_DAYS) -> list[Column]:
    """``churned_in_horizon`` and ``label_known_at`` on spine rows."""
    r, churn = F.col("reference_date"), F.col("churn_date")
    known_at = F.date_add(r, horizon_days)
    is_known = known_at <= F.lit(cal.last_usage)
    churned = churn.isNotNull() & (churn > r) & (churn <= known_at)
    return [
        F.when(is_known, churned).alias("churned_in_horizon"),
        F.when(is_known, known_at).alias("label_known_at"),
    ]


def profile_columns() -> list[Column]:
    """Attributes as stored today, tenure and days to the next renewal."""
    r, signup, term = F.col("reference_date"), F.col("signup_date"), F.col("contract_term_months")
    months = whole_months_between(r, signup)
    # Whole terms elapsed; try_divide keeps a zero or missing term from failing
    # the row (such rows get no renewal date anyway).
    renewal = F.add_months(signup, ((F.floor(F.try_divide(months, term)) + 1) * term).cast("int"))
    return [
        F.lower(F.trim(F.col("segment"))).alias("segment"),
        F.col("industry"),
        F.col("country"),
        F.col("plan"),
        term.alias("contract_term_months"),
        F.col("has_csm"),
        F.datediff(r, signup).alias("tenure_days"),
        F.when(term > 1, F.datediff(renewal, r)).alias("days_to_renewal"),
        F.col("mrr_eur"),
        F.col("seats"),
        F.lit(None).cast("decimal(8,4)").alias("mrr_change_90d_pct"),
        F.lit(None).cast("int").alias("seats_change_90d"),
    ]


# ---------------------------------------------------------------------------
# Usage
# ---------------------------------------------------------------------------
def usage_feature_columns(prefix: str = "u_") -> list[Column]:
    """Finalise usage aggregates (joined onto spine rows carrying ``seats``)."""

    def total(name: str) -> Column:
        return F.col(prefix + name)

    n28, n90 = total("n28"), total("n90")
    has28 = F.coalesce(n28, F.lit(0)) > 0
    avg28 = F.when(has28, rounded_ratio(as_decimal(total("users28"), 20), as_decimal(n28, 10), 10, 3))
    avg90 = rounded_ratio(as_decimal(total("users90"), 20), as_decimal(n90, 10), 10, 3)
    seats = F.col("seats")
    return [
        avg28.alias("active_users_28d_avg"),
        F.when(seats > 0, rounded_ratio(avg28, as_decimal(seats, 10), 8, 4)).alias(
            "seat_utilisation_28d"
        ),
        F.when(has28, total("sessions28")).cast("bigint").alias("sessions_28d"),
        F.when(has28, total("api28")).cast("bigint").alias("api_calls_28d"),
        F.when(
            has28, rounded_ratio(as_decimal(total("features28"), 20), as_decimal(n28, 10), 10, 3)
        ).alias("features_used_28d"),
        rounded_ratio(avg28, avg90, 8, 4).alias("usage_trend_28d_vs_90d"),
        F.when(has28, total("zero28")).otherwise(F.lit(C.USAGE_SHORT_DAYS)).cast("int").alias(
            "zero_usage_days_28d"
        ),
        rounded_ratio(
            as_decimal(total("errors28"), 20), as_decimal(total("sessions28"), 20), 8, 5
        ).alias("error_rate_28d"),
    ]


# ---------------------------------------------------------------------------
# Tickets
# ---------------------------------------------------------------------------
def ticket_window_aggregates(tickets: DataFrame, cal: Calendar) -> DataFrame:
    """Per (account, k): ticket counts and resolution/satisfaction sums."""
    fanned = tickets.select(
        "account_id", "opened_at", "closed_at", "priority", "satisfaction",
        F.explode(cal.instant_windows(F.col("opened_at"), C.TICKET_LONG_DAYS)).alias("k"),
    )
    r_us = cal.reference_micros(F.col("k"))
    short = F.unix_micros(F.col("opened_at")) >= r_us - F.lit(C.TICKET_SHORT_DAYS * MICROS_PER_DAY)
    closed_before = F.col("closed_at").isNotNull() & (F.unix_micros(F.col("closed_at")) < r_us)
    resolved = short & closed_before
    rated = closed_before & F.col("satisfaction").isNotNull()
    duration = F.unix_micros(F.col("closed_at")) - F.unix_micros(F.col("opened_at"))
    return fanned.groupBy(*KEY).agg(
        F.count_if(short).alias("t_n90"),
        F.count_if(short & (F.col("priority") == "p1")).alias("t_p1_90"),
        F.count_if(resolved).alias("t_resolved"),
        F.sum(F.when(resolved, duration)).alias("t_resolution_us"),
        F.count_if(rated).alias("t_rated"),
        F.sum(F.when(rated, F.col("satisfaction").cast("long"))).alias("t_satisfaction"),
    )


def ticket_feature_columns() -> list[Column]:
    return [
        F.coalesce(F.col("t_n90"), F.lit(0)).cast("int").alias("tickets_90d"),
        F.coalesce(F.col("t_p1_90"), F.lit(0)).cast("int").alias("tickets_p1_90d"),
        rounded_ratio(
            as_decimal(F.col("t_resolution_us"), 20),
            as_decimal(F.col("t_resolved") * F.lit(3_600_000_000), 20),
            10,
            2,
        ).alias("avg_resolution_hours_90d"),
        rounded_ratio(
            as_decimal(F.col("t_satisfaction"), 20), as_decimal(F.col("t_rated"), 10), 4, 2
        ).alias("avg_satisfaction_180d"),
    ]


# ---------------------------------------------------------------------------
# Billing
# ---------------------------------------------------------------------------
def billing_window_aggregates(invoices: DataFrame, cal: Calendar) -> DataFrame:
    fanned = invoices.select(
        "account_id", "issued_at", "due_at", "paid_at", "status",
        F.explode(cal.day_windows(F.col("issued_at"), C.BILLING_LONG_DAYS)).alias("k"),
    )
    r = cal.reference_date(F.col("k"))
    paid, due = F.col("paid_at"), F.col("due_at")
    unpaid = paid.isNull() | (paid >= r)
    overdue_unpaid = unpaid & (due < r)
    paid_late = (paid < r) & (paid > due)
    short = F.col("issued_at") >= F.date_sub(r, C.BILLING_SHORT_DAYS)
    overdue_days = (
        F.when(overdue_unpaid, F.datediff(r, due))
        .when(paid_late, F.datediff(paid, due))
        .otherwise(F.lit(0))
    )
    return fanned.groupBy(*KEY).agg(
        F.count_if(F.coalesce(paid_late | overdue_unpaid, F.lit(False))).alias("b_late"),
        F.count_if(short & (F.col("status") == "failed")).alias("b_failed"),
        F.max(overdue_days).alias("b_overdue"),
    )


def billing_feature_columns() -> list[Column]:
    return [
        F.coalesce(F.col("b_late"), F.lit(0)).cast("int").alias("late_payments_180d"),
        F.coalesce(F.col("b_failed"), F.lit(0)).cast("int").alias("failed_payments_90d"),
        F.coalesce(F.col("b_overdue"), F.lit(0)).cast("int").alias("max_days_overdue_180d"),
    ]


# ---------------------------------------------------------------------------
# Account events
# ---------------------------------------------------------------------------
EVENT_FLAGS = {
    "had_downgrade_180d": "plan_downgrade",
    "had_upgrade_180d": "plan_upgrade",
    "champion_left_180d": "champion_left",
    "qbr_held_180d": "qbr_held",
}


def event_window_aggregates(events: DataFrame, cal: Calendar) -> DataFrame:
    fanned = events.where(F.col("event_type").isin(*EVENT_FLAGS.values())).select(
        "account_id", "event_type",
        F.explode(cal.day_windows(F.col("occurred_at"), C.EVENT_DAYS)).alias("k"),
    )
    return fanned.groupBy(*KEY).agg(
        *[F.bool_or(F.col("event_type") == t).alias(f"e_{name}") for name, t in EVENT_FLAGS.items()]
    )


def event_feature_columns() -> list[Column]:
    return [
        F.coalesce(F.col(f"e_{name}"), F.lit(False)).alias(name) for name in EVENT_FLAGS
    ]


# ---------------------------------------------------------------------------
# As-of features: one ordered window per account
# ---------------------------------------------------------------------------
_PHASE_DELTA, _PHASE_SPINE, _PHASE_FACT = 0, 1, 2


def open_ticket_deltas(tickets: DataFrame, cal: Calendar) -> DataFrame:
    """+1 at the first date a ticket is open, -1 at the first date it is closed.

    A ticket is open at ``r_k`` when ``opened_at < r_k`` and it is not closed
    before ``r_k``; a ticket closed exactly at ``r_k`` still counts. Deltas
    are summed per (account, k) so long-open tickets are never exploded.
    """
    k_open = F.greatest(cal.first_index_after_instant(F.col("opened_at")), F.lit(0)).cast("int")
    # greatest() skips nulls, so a ticket still open keeps a null closing index.
    k_close = F.when(
        F.col("closed_at").isNotNull(),
        F.greatest(cal.first_index_after_instant(F.col("closed_at")), F.lit(0)),
    ).cast("int")
    live = tickets.select("account_id", k_open.alias("k_open"), k_close.alias("k_close")).where(
        F.col("k_close").isNull() | (F.col("k_close") > F.col("k_open"))
    )
    deltas = live.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.col("k_open").alias("k"), F.lit(1).alias("delta")),
                F.struct(F.col("k_close").alias("k"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).select("account_id", "d.k", "d.delta")
    return (
        deltas.where(F.col("k").isNotNull() & (F.col("k") < F.lit(cal.count)))
        .groupBy(*KEY)
        .agg(F.sum("delta").alias("delta"))
    )


def asof_aggregates(
    spine_keys: DataFrame,
    cal: Calendar,
    usage: DataFrame | None = None,
    nps: DataFrame | None = None,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Per spine (account, k): last active day, latest survey and open tickets.

    ``usage`` holds step sums: what happened in a step is seen from the next
    reference date on.

    Spine rows sort after same-day deltas (a ticket opened before midnight is
    open at midnight) and before same-day facts (activity or a survey on
    ``r`` itself is not seen at ``r``).
    """
    parts = [
        spine_keys.select(
            "account_id", "k", cal.reference_date(F.col("k")).alias("day"),
            F.lit(_PHASE_SPINE).alias("phase"),
        )
    ]
    if usage is not None:
        parts.append(
            usage.where(F.col("last_active").isNotNull()).select(
                "account_id", cal.reference_date(F.col("step")).alias("day"), F.lit(_PHASE_FACT).alias("phase"),
                F.col("last_active").alias("active_day"),
            )
        )
    if nps is not None:
        per_day = nps.groupBy("account_id", F.col("responded_at").alias("day")).agg(
            F.max_by(F.col("score"), F.col("response_id")).alias("score")
        )
        parts.append(
            per_day.select(
                "account_id", "day", F.lit(_PHASE_FACT).alias("phase"),
                F.struct(F.col("day"), F.col("score").cast("int").alias("score")).alias("survey"),
            )
        )
    if tickets is not None:
        parts.append(
            open_ticket_deltas(tickets, cal).select(
                "account_id", cal.reference_date(F.col("k")).alias("day"),
                F.lit(_PHASE_DELTA).alias("phase"), "delta",
            )
        )
    timeline = parts[0]
    for part in parts[1:]:
        timeline = timeline.unionByName(part, allowMissingColumns=True)

    upto = Window.partitionBy("account_id").orderBy("day", "phase").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = [F.col("account_id"), F.col("k")]
    if usage is not None:
        out.append(F.max("active_day").over(upto).alias("a_last_active"))
    if nps is not None:
        out.append(F.max("survey").over(upto).alias("a_survey"))
    if tickets is not None:
        out.append(F.sum("delta").over(upto).alias("a_open"))
    return timeline.select(*out, "phase").where(F.col("phase") == _PHASE_SPINE).drop("phase")


def last_use_columns() -> list[Column]:
    last = F.col("a_last_active")
    days = F.least(F.datediff(F.col("reference_date"), last), F.lit(C.LAST_USE_MAX_DAYS))
    return [F.coalesce(days, F.lit(C.LAST_USE_MAX_DAYS)).cast("int").alias("days_since_last_use")]


def nps_columns() -> list[Column]:
    return [
        F.col("a_survey.score").cast("int").alias("last_nps_score"),
        F.datediff(F.col("reference_date"), F.col("a_survey.day")).alias("days_since_nps"),
    ]


def open_ticket_columns() -> list[Column]:
    return [F.coalesce(F.col("a_open"), F.lit(0)).cast("int").alias("open_tickets")]


# ---------------------------------------------------------------------------
# The store
# ---------------------------------------------------------------------------
def build_store(
    clean: dict[str, DataFrame],
    cal: Calendar,
    computed_at: Column | None = None,
    spine: DataFrame | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """The full point-in-time feature store, one row per eligible (date, account).

    ``clean`` holds the six clean tables; ``spine`` optionally restricts the
    keys built (its rows must come from :func:`eligible_spine`), and ``usage``
    gives step sums that exist already.
    """
    spine = spine if spine is not None else eligible_spine(clean["accounts"], cal)
    if usage is None:
        usage = cut_lineage(usage_steps(clean["usage_daily"], cal))
    tickets = clean["support_tickets"]
    joined = (
        spine.join(usage_window_aggregates(usage, cal), KEY, "left")
        .join(ticket_window_aggregates(tickets, cal), KEY, "left")
        .join(billing_window_aggregates(clean["invoices"], cal), KEY, "left")
        .join(event_window_aggregates(clean["account_events"], cal), KEY, "left")
        .join(
            asof_aggregates(
                spine.select(*KEY), cal, usage=usage, nps=clean["nps_responses"],
                tickets=tickets,
            ),
            KEY,
            "left",
        )
    )
    columns = (
        [F.col("reference_date"), F.col("account_id")]
        + profile_columns()
        + event_feature_columns()
        + usage_feature_columns()
        + last_use_columns()
        + ticket_feature_columns()
        + open_ticket_columns()
        + billing_feature_columns()
        + nps_columns()
        + label_columns(cal)
        + [
            F.lit(C.FEATURE_VERSION).alias("feature_version"),
            (computed_at if computed_at is not None else F.current_timestamp()).alias("computed_at"),
        ]
    )
    return joined.select(*columns).select(*STORE_COLUMNS)
