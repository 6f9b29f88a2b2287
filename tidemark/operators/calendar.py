"""Reference-date calendar and the multi-date fan-out.

A calendar is ``r_k = start + k * step`` for ``k = 0 .. count-1``. Instead of
one statement per reference date (a range join of every fact against every
date), each fact row computes, by integer arithmetic, the contiguous range of
calendar indices whose look-back window ``[r_k - W, r_k)`` contains it, and is
exploded into about ``W / step`` copies keyed by ``k``. A hash aggregate on
``(account_id, k)`` then yields every window aggregate for every date in one
shuffle, with partial aggregation before the exchange.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Calendar:
    """The reference dates and the data bounds they were derived from."""

    first_usage: dt.date
    last_usage: dt.date
    start: dt.date | None  # first reference date (None when the calendar is empty)
    step: int
    count: int

    @property
    def start_days(self) -> int:
        return ((self.start or self.first_usage) - EPOCH).days

    @property
    def last_date(self) -> dt.date:
        """The latest reference date."""
        return (self.start or self.first_usage) + dt.timedelta(days=self.step * (self.count - 1))

    def reference_date(self, k: Column) -> Column:
        """Date of calendar index ``k``."""
        return F.date_add(F.lit(self.start or self.first_usage), (k * F.lit(self.step)).cast("int"))

    def reference_micros(self, k: Column) -> Column:
        """Midnight UTC of ``r_k`` as microseconds since the epoch (long)."""
        return (F.lit(self.start_days) + k * F.lit(self.step)).cast("long") * F.lit(MICROS_PER_DAY)

    def dates(self, spark: SparkSession) -> DataFrame:
        """One row per reference date: ``reference_date``, ``date_index``."""
        k = F.col("id").cast("int")
        return spark.range(self.count).select(
            self.reference_date(k).alias("reference_date"), k.alias("date_index")
        )

    # -- index arithmetic -------------------------------------------------
    def _clamp(self, k0: Column, k1: Column) -> Column:
        k0 = F.greatest(k0, F.lit(0)).cast("int")
        k1 = F.least(k1, F.lit(self.count - 1)).cast("int")
        return F.when(k0 <= k1, F.sequence(k0, k1)).otherwise(F.array().cast("array<int>"))

    def day_offset(self, day: Column) -> Column:
        """Days from the first reference date (may be negative)."""
        return F.datediff(day, F.lit(self.start or self.first_usage))

    def first_index_after_day(self, day: Column) -> Column:
        """Smallest k with ``r_k > day``."""
        return F.floor(self.day_offset(day) / F.lit(self.step)) + 1

    def last_index_on_or_before_day(self, day: Column) -> Column:
        """Largest k with ``r_k <= day``."""
        return F.floor(self.day_offset(day) / F.lit(self.step))

    def micros_offset(self, ts: Column) -> Column:
        """Microseconds from midnight UTC of the first reference date."""
        return F.unix_micros(ts) - F.lit(self.start_days * MICROS_PER_DAY)

    def first_index_after_instant(self, ts: Column) -> Column:
        """Smallest k with midnight of ``r_k`` strictly after ``ts``."""
        return F.floor(self.micros_offset(ts) / F.lit(self.step * MICROS_PER_DAY)) + 1

    def day_windows(self, day: Column, window_days: int) -> Column:
        """Indices k with ``r_k - W <= day < r_k``."""
        x = self.day_offset(day)
        return self._clamp(
            F.floor(x / F.lit(self.step)) + 1, F.floor((x + F.lit(window_days)) / F.lit(self.step))
        )

    def instant_windows(self, ts: Column, window_days: int) -> Column:
        """Indices k with ``midnight(r_k) - W days <= ts < midnight(r_k)``."""
        x = self.micros_offset(ts)
        step = F.lit(self.step * MICROS_PER_DAY)
        return self._clamp(
            F.floor(x / step) + 1, F.floor((x + F.lit(window_days * MICROS_PER_DAY)) / step)
        )

    def eligible_indices(self, signup: Column, churn: Column) -> Column:
        """Indices k with ``signup < r_k`` and (no churn or ``churn >= r_k``)."""
        k0 = self.first_index_after_day(signup)
        k1 = F.when(churn.isNull(), F.lit(self.count - 1)).otherwise(
            self.last_index_on_or_before_day(churn)
        )
        return self._clamp(k0, k1)


def make_calendar(first_usage: dt.date, last_usage: dt.date, offset_days: int, step_days: int) -> Calendar:
    start = first_usage + dt.timedelta(days=offset_days)
    if start > last_usage:
        return Calendar(first_usage, last_usage, None, step_days, 0)
    count = (last_usage - start).days // step_days + 1
    return Calendar(first_usage, last_usage, start, step_days, count)
