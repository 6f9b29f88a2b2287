"""What was known of the usage on past dates, against what is known today.

Usage rows can land weeks after their day. An account-day therefore has
versions: each holds the totals of the rows landed so far and is valid from the
day it was completed to the day the next rows landed. A version is the one known
at a reference date if the date lies in that interval, and the last version is
today's. So both values of a feature come from the same rows in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.operators.calendar import Calendar
from tidemark.plans.features import KEY, usage_feature_columns
from tidemark.sources.storage import deal

ACCOUNT_DAY = ("account_id", "month", "usage_date")

USAGE_FEATURES = (
    "active_users_28d_avg", "seat_utilisation_28d", "sessions_28d", "api_calls_28d", "features_used_28d",
    "usage_trend_28d_vs_90d", "zero_usage_days_28d", "error_rate_28d", "days_since_last_use",
)


def account_day_versions(clean_usage: DataFrame) -> DataFrame:
    """Account-day totals as they stood from ``known_from`` until the day before ``known_until``.

    Both are days of loading; ``known_until`` is null for the totals of today.
    Rows that landed on the same day make one version. Rows are dealt by account
    and month once, which serves the sums, the order of the versions and later
    groups per day, and leaves few rows per account to send on to its windows.
    """
    counts = ("active_users", "sessions", "api_calls", "error_events")
    rows = clean_usage.select(
        "account_id", F.trunc("usage_date", "month").alias("month"), "usage_date",
        F.to_date("loaded_at").alias("known_from"), *counts, "features_used",
    )
    landed = deal(rows, "account_id", "month").groupBy(*ACCOUNT_DAY, "known_from").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in counts],
        F.max(F.coalesce(F.col("features_used"), F.lit(0))).alias("features_used"),
    )
    order = Window.partitionBy(*ACCOUNT_DAY).orderBy("known_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(
        *ACCOUNT_DAY, "known_from", F.lead("known_from").over(order).alias("known_until"),
        *[F.sum(c).over(so_far).alias(c) for c in counts],
        F.max("features_used").over(so_far).alias("features_used"),
    )


def usage_sums(cal: Calendar, seen: Column, prefix: str) -> list[Column]:
    """Window sums and counts of the fanned account-days that were ``seen``."""
    short = seen & (F.col("usage_date") >= F.date_sub(cal.reference_date(F.col("k")), C.USAGE_SHORT_DAYS))

    def short_sum(c: str) -> Column:
        return F.sum(F.when(short, F.col(c)))

    sums = {
        "n28": F.count_if(short),
        "users28": short_sum("active_users"),
        "sessions28": short_sum("sessions"),
        "api28": short_sum("api_calls"),
        "features28": short_sum("features_used"),
        "errors28": short_sum("error_events"),
        "zero28": F.count_if(short & (F.col("active_users") == 0)),
        "n90": F.count_if(seen),
        "users90": F.sum(F.when(seen, F.col("active_users"))),
    }
    return [column.alias(prefix + name) for name, column in sums.items()]


def usage_known_and_final(versions: DataFrame, cal: Calendar) -> DataFrame:
    """Per (account, k): usage sums of the versions known at the date (``known_``) and of today's (``final_``)."""
    r = cal.reference_date(F.col("k"))
    known = (F.col("known_from") <= r) & (F.col("known_until").isNull() | (F.col("known_until") > r))
    final = F.col("known_until").isNull()
    fanned = versions.select("*", F.explode(cal.day_windows(F.col("usage_date"), C.USAGE_LONG_DAYS)).alias("k")).where(known | final)
    return fanned.groupBy(*KEY).agg(*usage_sums(cal, known, "known_"), *usage_sums(cal, final, "final_"))


def last_use_known_and_final(spine_keys: DataFrame, versions: DataFrame, cal: Calendar) -> DataFrame:
    """Per (account, k): the last active day before the date, as known then and as known today.

    Activity never goes away with later rows, so an active day is known from its
    first active version on. Days are folded per account and day of appearance.
    """
    active = versions.where("active_users > 0").groupBy(*ACCOUNT_DAY).agg(F.min("known_from").alias("known_from"))
    # At a reference date, days before it count, and so do loads on the date itself.
    seen_after = F.greatest(F.col("usage_date"), F.date_sub("known_from", 1))
    parts = [
        spine_keys.select("account_id", "k", cal.reference_date(F.col("k")).alias("day"), F.lit(0).alias("fact")),
        active.select("account_id", F.col("usage_date").alias("day"), F.lit(1).alias("fact"), F.col("usage_date").alias("final_day")),
        active.groupBy("account_id", seen_after.alias("day")).agg(F.max("usage_date").alias("known_day")).withColumn("fact", F.lit(1)),
    ]
    timeline = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    upto = Window.partitionBy("account_id").orderBy("day", "fact").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timeline.select(
        "account_id", "k", "fact", F.max("known_day").over(upto).alias("known_day"), F.max("final_day").over(upto).alias("final_day")
    ).where("fact = 0").drop("fact")


def late_usage_restatement(spine: DataFrame, clean_usage: DataFrame, cal: Calendar) -> DataFrame:
    """Per reference date and usage feature: spine rows, those whose value has changed since, and those that had none."""
    versions = account_day_versions(clean_usage)

    def values(side: str) -> Column:
        days = F.least(F.datediff("reference_date", f"{side}_day"), F.lit(C.LAST_USE_MAX_DAYS))
        last_use = F.coalesce(days, F.lit(C.LAST_USE_MAX_DAYS)).alias("days_since_last_use")
        return F.struct(*usage_feature_columns(f"{side}_"), last_use).alias(side)

    both = (
        spine.join(usage_known_and_final(versions, cal), KEY, "left")
        .join(last_use_known_and_final(spine.select(*KEY), versions, cal), KEY, "left")
        .select("reference_date", values("known"), values("final"))
    )

    def counts(feature: str) -> Column:
        known, final = F.col(f"known.{feature}"), F.col(f"final.{feature}")
        changed = ~known.eqNullSafe(final)
        return F.struct(
            F.lit(feature).alias("feature"), F.count(F.lit(1)).alias("accounts"),
            F.count_if(changed).alias("restated"), F.count_if(changed & known.isNull()).alias("appeared"),
        )

    return both.groupBy("reference_date").agg(F.array(*map(counts, USAGE_FEATURES)).alias("rows")).select("reference_date", F.inline("rows"))
