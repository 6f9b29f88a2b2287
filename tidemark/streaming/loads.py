"""Streaming loads: usage roll-up, latest ticket state, prediction batch statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.calendar import MICROS_PER_DAY
from tidemark.sources.clean import USAGE_COUNTS
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming.deltas import compact, read_deltas, read_stream, run_to_deltas, state_session

MAX_LATENESS_DAYS = 60


# -- usage ------------------------------------------------------------------
USAGE_SUMS = ("active_users", "sessions", "api_calls", "error_events")
USAGE_DAYS = (
    "account_id string, usage_date date, active_users bigint, sessions bigint, api_calls bigint, "
    "features_used int, error_events bigint, workspaces int, rows int"
)


def usage_rows(stream: DataFrame, accounts: DataFrame, max_lateness_days: int = MAX_LATENESS_DAYS) -> DataFrame:
    """Usable usage rows of a stream: on time, non-negative, known account.

    Lateness is a property of each row (load time against usage day), so
    rows are judged as they arrive, in any order.
    """
    late = F.unix_micros("loaded_at") - F.unix_date("usage_date").cast("long") * MICROS_PER_DAY > F.lit(
        max_lateness_days * MICROS_PER_DAY
    )
    negative = F.lit(False)
    for c in USAGE_COUNTS:
        negative = negative | (F.coalesce(F.col(c), F.lit(0)) < 0)
    return stream.where(~late & ~negative).join(accounts.select("account_id"), "account_id", "left_semi")


def usage_days(rows: DataFrame) -> DataFrame:
    """Totals of every account-day, from the distinct rows that Spark keeps as its state.

    ``rows`` counts them. It only grows, so of two versions of an account-day
    the one with more rows is the newer one.
    """
    row = F.struct("workspace_id", "loaded_at", "features_used", *USAGE_SUMS)
    kept = rows.groupBy("account_id", "usage_date").agg(F.collect_set(row).alias("kept"))

    def total(name: str) -> Column:
        return F.aggregate("kept", F.lit(0).cast("bigint"), lambda sum_, r: sum_ + F.coalesce(r[name], F.lit(0))).alias(name)

    features = F.coalesce(F.array_max(F.col("kept.features_used")), F.lit(0)).cast("int").alias("features_used")
    return kept.select(
        "account_id", "usage_date", *[total(c) for c in USAGE_SUMS[:3]], features, total("error_events"),
        F.size(F.array_distinct("kept.workspace_id")).alias("workspaces"), F.size("kept").alias("rows"),
    )


def newest_days(days: DataFrame) -> DataFrame:
    """The newest version of every account-day."""
    values = [c for c in days.columns if c not in ("account_id", "usage_date")]
    newest = days.groupBy("account_id", "usage_date").agg(F.max_by(F.struct(*values), F.col("rows")).alias("d"))
    return newest.select("account_id", "usage_date", "d.*")


def usage_stream_rollup(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, compact_after: int = 20
) -> DataFrame:
    """Account-day totals kept up to date by a stream of workspace rows.

    A batch writes new totals only for the account-days it has rows for. Spark
    keeps the rows of each account-day in its state store, so copies count once
    whenever they arrive, and a restart goes on from the last finished batch.
    """
    session = state_session(spark, source_dir, "usage_daily")
    accounts = read_table(session, source_dir, "accounts")
    stream = usage_rows(read_stream(session, source_dir, "usage_daily"), accounts)
    run_to_deltas(usage_days(stream), table_dir, checkpoint_dir, lambda batch: batch, output_mode="update")
    compact(spark, table_dir, USAGE_DAYS, newest_days, compact_after)
    return newest_days(read_deltas(spark, table_dir, USAGE_DAYS)).drop("rows")


# -- tickets ----------------------------------------------------------------
TICKET_COLUMNS = [f.name for f in SCHEMAS["support_tickets"].fields]


def latest_tickets(rows: DataFrame) -> DataFrame:
    """Latest version per ticket (rows sharing ticket and update time are identical)."""
    others = [c for c in TICKET_COLUMNS if c != "ticket_id"]
    return rows.groupBy("ticket_id").agg(
        F.max_by(F.struct(*others), F.col("updated_at")).alias("t")
    ).select("ticket_id", *[F.col(f"t.{c}").alias(c) for c in others])


def ticket_delta(batch: DataFrame) -> DataFrame:
    return latest_tickets(batch.withColumn("priority", F.lower(F.trim(F.col("priority")))))


def ticket_stream_latest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, compact_after: int = 20
) -> DataFrame:
    run_to_deltas(read_stream(spark, source_dir, "support_tickets"), table_dir, checkpoint_dir, ticket_delta)
    compact(spark, table_dir, SCHEMAS["support_tickets"], latest_tickets, compact_after)
    return latest_tickets(read_deltas(spark, table_dir, SCHEMAS["support_tickets"]))


# -- predictions --------------------------------------------------------------
PREDICTION_DELTA = (
    "model_name string, version int, reference_date date, n bigint, sum_probability double, "
    "flagged bigint, first_scored_at timestamp, last_scored_at timestamp"
)
BATCH = ["model_name", "version", "reference_date"]


def prediction_delta(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("probability").alias("sum_probability"),
        F.count_if(F.col("decision")).alias("flagged"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )


def prediction_stats(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy(*BATCH).agg(
        F.sum("n").alias("n"), F.sum("sum_probability").alias("s"), F.sum("flagged").alias("f"),
        F.min("first_scored_at").alias("first_scored_at"), F.max("last_scored_at").alias("last_scored_at"),
    )
    return agg.select(
        *BATCH, F.col("n").cast("bigint"), (F.col("s") / F.col("n")).alias("mean_probability"),
        (F.col("f") / F.col("n")).alias("flag_rate"), "first_scored_at", "last_scored_at",
    )


def prediction_partials(deltas: DataFrame) -> DataFrame:
    """Partial statistics folded to one row per batch key (same schema)."""
    return deltas.groupBy(*BATCH).agg(
        F.sum("n").alias("n"), F.sum("sum_probability").alias("sum_probability"),
        F.sum("flagged").alias("flagged"), F.min("first_scored_at").alias("first_scored_at"),
        F.max("last_scored_at").alias("last_scored_at"),
    )


def prediction_stream_batch_stats(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, compact_after: int = 20
) -> DataFrame:
    run_to_deltas(read_stream(spark, source_dir, "prediction_log"), table_dir, checkpoint_dir, prediction_delta)
    compact(spark, table_dir, PREDICTION_DELTA, prediction_partials, compact_after)
    return prediction_stats(read_deltas(spark, table_dir, PREDICTION_DELTA))

