"""Usage summed per account and calendar step, from which every usage window is put together.

A window of ``W`` days before a reference date covers whole steps of the
calendar and perhaps the last days of one more. So each step keeps sums over all
its days and over those last days, and a window adds up a handful of step rows
instead of ``W`` daily ones. The sums can be stored: a new reference date then
needs the daily rows of its newest steps only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators.calendar import Calendar
from tidemark.sources.storage import deal, path_exists, read_parquet, write_parquet

WINDOWS = {"short": C.USAGE_SHORT_DAYS, "long": C.USAGE_LONG_DAYS}
MARK = "loaded_upto timestamp"


def usage_account_day(clean_usage: DataFrame, *by: str) -> DataFrame:
    """Workspace rows rolled up to one row per account and day; ``by`` names columns that follow from the day."""
    return clean_usage.groupBy("account_id", *by, "usage_date").agg(
        F.sum("active_users").cast("bigint").alias("active_users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum(F.coalesce(F.col("api_calls"), F.lit(0))).cast("bigint").alias("api_calls"),
        F.max(F.coalesce(F.col("features_used"), F.lit(0))).cast("int").alias("features_used"),
        F.sum("error_events").cast("bigint").alias("error_events"),
        F.count_distinct("workspace_id").cast("int").alias("workspaces"),
    )


def counted_account_days(clean_usage: DataFrame) -> DataFrame:
    """Account-days with their number of workspaces, from one shuffle.

    Counting distinct workspaces otherwise deals the rows twice, by workspace
    and then by day, and few of them merge in between.
    """
    return usage_account_day(deal(clean_usage.drop("loaded_at"), "account_id", "usage_date"))


def step_of(day: Column, cal: Calendar) -> Column:
    """The step that ends at reference date ``step + 1``; negative before the first date."""
    return F.floor(cal.day_offset(day) / F.lit(cal.step)).cast("int")


def usage_steps(clean_usage: DataFrame, cal: Calendar) -> DataFrame:
    """Per (account, step): sums of its days, of the last days that a window may cut off, and the last active day.

    Rows are dealt by account and step once, which serves the sums per day as well.
    """
    daily = {
        "n": F.lit(1), "users": F.col("active_users"), "sessions": F.col("sessions"), "api": F.col("api_calls"),
        "features": F.col("features_used"), "errors": F.col("error_events"), "zero": (F.col("active_users") == 0).cast("int"),
    }
    step = step_of(F.col("usage_date"), cal)
    to_next_date = (step + 1) * cal.step - cal.day_offset(F.col("usage_date"))
    sums = [F.sum(value).alias(f"all_{name}") for name, value in daily.items()]
    for window, days in WINDOWS.items():
        if days % cal.step:
            sums += [F.sum(F.when(to_next_date <= days % cal.step, value)).alias(f"{window}_{name}") for name, value in daily.items()]
    last_active = F.max(F.when(F.col("active_users") > 0, F.col("usage_date"))).alias("last_active")
    dealt = deal(clean_usage.drop("loaded_at").withColumn("step", step), "account_id", "step")
    return usage_account_day(dealt, "step").groupBy("account_id", "step").agg(*sums, last_active)


def usage_window_aggregates(steps: DataFrame, cal: Calendar) -> DataFrame:
    """Per (account, k): sums and counts over the 28- and 90-day windows."""
    reach = -(-C.USAGE_LONG_DAYS // cal.step)
    first, last = F.greatest(F.col("step") + 1, F.lit(0)), F.least(F.col("step") + reach, F.lit(cal.count - 1))
    fanned = steps.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("k"))
    age = F.col("k") - F.col("step")

    def total(name: str, window: str) -> Column:
        whole, rest = divmod(WINDOWS[window], cal.step)
        value = F.when(age <= whole, F.col(f"all_{name}"))
        return F.sum(value.when(age == whole + 1, F.col(f"{window}_{name}")) if rest else value)

    short = {"users28": "users", "sessions28": "sessions", "api28": "api", "features28": "features", "errors28": "errors"}
    return fanned.groupBy("account_id", "k").agg(
        F.coalesce(total("n", "short"), F.lit(0)).alias("u_n28"),
        *[total(name, "short").alias(f"u_{column}") for column, name in short.items()],
        F.coalesce(total("zero", "short"), F.lit(0)).alias("u_zero28"),
        F.coalesce(total("n", "long"), F.lit(0)).alias("u_n90"),
        total("users", "long").alias("u_users90"),
    )


def rows_of_steps(clean_usage: DataFrame, steps: list[int], cal: Calendar) -> DataFrame:
    """Usage rows of the given steps; the range of days reaches the scan of the table."""
    first, end = (cal.reference_date(F.lit(k)) for k in (min(steps), max(steps) + 1))
    day = F.col("usage_date")
    return clean_usage.where((day >= first) & (day < end)).where(step_of(day, cal).isin(steps))


def stored_usage_steps(spark: SparkSession, clean_usage: DataFrame, cal: Calendar, path: str) -> DataFrame:
    """The step sums kept at ``path``, brought up to date.

    Only steps that got rows since the last refresh, by load time, are summed
    again. The time is noted after the sums are written, so a stopped refresh is
    repeated. Another first reference date starts a new set of sums.
    """
    folder = f"{path.rstrip('/')}/{cal.start}-{cal.step}"
    marks, sums = f"{folder}/marks", f"{folder}/sums"
    seen = spark.read.schema(MARK).parquet(marks).agg(F.max("loaded_upto")).first()[0] if path_exists(spark, marks) else None
    new = clean_usage if seen is None else clean_usage.where(F.col("loaded_at") >= F.lit(seen))
    newest = new.agg(F.max("loaded_at").alias("loaded_upto"), F.collect_set(step_of(F.col("usage_date"), cal)).alias("steps")).first()
    like = usage_steps(clean_usage, cal)
    if newest.steps:
        fresh = usage_steps(rows_of_steps(clean_usage, newest.steps, cal), cal)
        writer = fresh.repartition("step", F.pmod(F.hash("account_id"), F.lit(8))).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("step").parquet(sums)
        write_parquet(spark.createDataFrame([(newest.loaded_upto,)], MARK), marks, mode="append")
    return read_parquet(spark, sums, like=like)
