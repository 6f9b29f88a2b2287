"""Column helpers: exact decimal ratios, calendar months, closeness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_decimal(col: Column, precision: int, scale: int = 0) -> Column:
    return col.cast(T.DecimalType(precision, scale))


def rounded_ratio(num: Column, den: Column, precision: int, scale: int) -> Column:
    """``num / den`` computed in decimal and rounded half up to ``scale``.

    Null when the denominator is 0 or null, or when the rounded value does
    not fit ``decimal(precision, scale)``. Callers pass decimal operands with
    few integer digits so the division keeps enough scale to round once.
    """
    return F.try_divide(num, den).try_cast(T.DecimalType(precision, scale))


def whole_months_between(later: Column, earlier: Column) -> Column:
    """Whole calendar months elapsed from ``earlier`` to ``later``.

    Counts month boundaries, less one when the day of month has not been
    reached yet (Jan 31 to Feb 29 is 0 months).
    """
    return (
        (F.year(later) - F.year(earlier)) * 12
        + (F.month(later) - F.month(earlier))
        - F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)
    )


def differs(a: Column, b: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """True when two values differ: nulls equal nulls, numbers compared with tolerance."""
    a_d, b_d = a.cast("double"), b.cast("double")
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    return (
        F.when(both_null, F.lit(False))
        .when(one_null, F.lit(True))
        .otherwise(F.abs(a_d - b_d) > F.lit(atol) + F.lit(rtol) * F.abs(b_d))
    )
