"""Jobs of the point-in-time feature store: cleaning, calendar, features, store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import features as feat
from tidemark.plans import account_state, restatement, store_ops, usage_steps
from tidemark.sources import quality
from tidemark.sources.storage import read_parquet, write_parquet
from tidemark.sources.tables import RAW_TABLES
from tidemark.sources.workspace import Workspace

KEY = ["account_id", "k"]


def _ws(spark: SparkSession, source_dir: str) -> Workspace:
    return Workspace.of(spark, source_dir)


def _spine(ws: Workspace) -> DataFrame:
    return feat.eligible_spine(ws.clean("accounts"), ws.calendar())


def clean_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined tables; report rows removed per (table, rule)."""
    return _ws(spark, source_dir).removal_counts()


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared source constraints, counted on the raw tables."""
    ws = _ws(spark, source_dir)
    names = ("accounts", "usage_daily", "support_tickets", "invoices", "nps_responses",
             "account_events", "model_versions")
    return quality.source_quality_report({n: ws.raw(n) for n in names})


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count of every raw table."""
    ws = _ws(spark, source_dir)
    return quality.table_row_counts({n: ws.raw(n) for n in RAW_TABLES})


def data_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last clean usage day; fails when there is no usage."""
    ws = _ws(spark, source_dir)
    first, last = feat.collect_bounds(ws.clean("usage_daily"))
    return spark.createDataFrame(
        [(first, last)], "first_usage_date date, last_usage_date date"
    )


def reference_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference dates: first usage + 120 days, every 14 days to the last usage day."""
    return _ws(spark, source_dir).calendar().dates(spark)


def eligible_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """(reference_date, account_id) of accounts that are customers on each date."""
    return _spine(_ws(spark, source_dir)).select("reference_date", "account_id")


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed-horizon churn label per spine row, null until the horizon has passed."""
    ws = _ws(spark, source_dir)
    return _spine(ws).select("reference_date", "account_id", *feat.label_columns(ws.calendar()))


def account_state_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan, seats and billed amount per spine row as they were then, with their changes in 90 days."""
    ws = _ws(spark, source_dir)
    return account_state.account_state(_spine(ws), ws.clean("account_events"), ws.clean("invoices"))


def usage_account_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workspace usage rolled up to one row per account and day."""
    return usage_steps.counted_account_days(_ws(spark, source_dir).clean("usage_daily"))


def usage_window_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """28- and 90-day usage features per eligible account and reference date."""
    ws = _ws(spark, source_dir)
    cal = ws.calendar()
    agg = usage_steps.usage_window_aggregates(usage_steps.usage_steps(ws.clean("usage_daily"), cal), cal)
    return _spine(ws).join(agg, KEY, "left").select(
        "reference_date", "account_id", *feat.usage_feature_columns()
    )


def last_use_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since the last active day, at most 400, per spine row."""
    ws = _ws(spark, source_dir)
    cal = ws.calendar()
    spine = _spine(ws)
    asof = feat.asof_aggregates(spine.select(*KEY), cal, usage=usage_steps.usage_steps(ws.clean("usage_daily"), cal))
    return spine.join(asof, KEY, "left").select(
        "reference_date", "account_id", *feat.last_use_columns()
    )


def late_usage_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many usage features of each past reference date differ from what was knowable then."""
    ws = _ws(spark, source_dir)
    return restatement.late_usage_restatement(_spine(ws), ws.clean("usage_daily"), ws.calendar())


def ticket_window_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket volume, urgency, resolution time and satisfaction per spine row."""
    ws = _ws(spark, source_dir)
    agg = feat.ticket_window_aggregates(ws.clean("support_tickets"), ws.calendar())
    return _spine(ws).join(agg, KEY, "left").select(
        "reference_date", "account_id", *feat.ticket_feature_columns()
    )


def open_tickets_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets open at the start of each reference date, over all history."""
    ws = _ws(spark, source_dir)
    spine = _spine(ws)
    asof = feat.asof_aggregates(spine.select(*KEY), ws.calendar(), tickets=ws.clean("support_tickets"))
    return spine.join(asof, KEY, "left").select(
        "reference_date", "account_id", *feat.open_ticket_columns()
    )


def billing_window_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late payments, failed payments and worst overdue days per spine row."""
    ws = _ws(spark, source_dir)
    agg = feat.billing_window_aggregates(ws.clean("invoices"), ws.calendar())
    return _spine(ws).join(agg, KEY, "left").select(
        "reference_date", "account_id", *feat.billing_feature_columns()
    )


def event_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downgrade, upgrade, champion departure and business review in 180 days."""
    ws = _ws(spark, source_dir)
    agg = feat.event_window_aggregates(ws.clean("account_events"), ws.calendar())
    return _spine(ws).join(agg, KEY, "left").select(
        "reference_date", "account_id", *feat.event_feature_columns()
    )


def nps_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest survey score strictly before each reference date and its age."""
    ws = _ws(spark, source_dir)
    spine = _spine(ws)
    asof = feat.asof_aggregates(spine.select(*KEY), ws.calendar(), nps=ws.clean("nps_responses"))
    return spine.join(asof, KEY, "left").select("reference_date", "account_id", *feat.nps_columns())


def profile_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account attributes, tenure and days to renewal per spine row."""
    ws = _ws(spark, source_dir)
    return _spine(ws).select("reference_date", "account_id", *feat.profile_columns())


def build_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full store rebuild, written partitioned by reference date."""
    return _ws(spark, source_dir).store()


def build_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates, rows, labelled rows, positives and base rate of the store."""
    labels = churn_labels(spark, source_dir)
    label = F.col("churned_in_horizon")
    agg = labels.agg(
        F.count_distinct("reference_date").alias("reference_dates"),
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("positives"),
    )
    return agg.select(
        "reference_dates", "rows", "labelled", "positives",
        F.coalesce(
            F.try_divide(F.col("positives") * F.lit(100.0), F.col("labelled")), F.lit(0.0)
        ).alias("base_rate_pct"),
    )


def feature_store_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key uniqueness, label consistency and value ranges of the built store."""
    return store_ops.feature_store_checks(_ws(spark, source_dir).store())


def append_new_reference_dates(
    spark: SparkSession, source_dir: str, store_path: str | None = None
) -> DataFrame:
    """Append store rows for keys not yet stored; returns the appended keys.

    Usage sums are kept beside the store, so the next run reads new usage only.
    Without ``store_path`` the run starts from a new empty store.
    """
    ws = _ws(spark, source_dir)
    run = ws.run_folder("append")
    store_path = (store_path or f"{run}/store").rstrip("/")
    return store_ops.append_new_reference_dates(
        spark, ws.clean_tables(), ws.calendar(), store_path, f"{run}/staging", f"{store_path}-usage"
    )


def label_maturation(
    spark: SparkSession, source_dir: str, store_path: str | None = None
) -> DataFrame:
    """Fill labels of stored rows whose horizon has now passed.

    Rewrites only the partitions holding matured rows. Without ``store_path``
    it matures the workspace's own store.
    """
    ws = _ws(spark, source_dir)
    if store_path is None:
        ws.store()
        store_path = ws.path("store")
    store = spark.read.parquet(store_path)
    run = ws.run_folder("maturation")
    matured = store_ops.matured_labels(store, ws.clean("accounts"), ws.calendar())
    write_parquet(matured, f"{run}/matured")
    result = read_parquet(spark, f"{run}/matured", like=matured)
    if result.limit(1).count() > 0:
        store_ops.apply_label_maturation(spark, store_path, f"{run}/rewrite", result)
    return result


STABILITY_CUT = dt.date(2024, 6, 1)


def rebuild_stability(spark: SparkSession, source_dir: str, cut: dt.date = STABILITY_CUT) -> DataFrame:
    """Features at dates before ``cut`` must not change when later facts are removed."""
    ws = _ws(spark, source_dir)
    truncated = store_ops.truncate_facts(ws.clean_tables(), cut)
    cal_b = feat.calendar_from_usage(truncated["usage_daily"])
    b = feat.build_store(truncated, cal_b)
    return store_ops.stability_report(ws.store(), b)
