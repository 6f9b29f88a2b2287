"""Frame reshaping helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def features_long(
    df: DataFrame, features: Sequence[str], ids: Sequence[str], value: str = "value"
) -> DataFrame:
    """Unpivot feature columns to (ids..., feature, value) with values as double.

    Booleans become 0/1 and decimals doubles, so every feature is screened,
    binned or summarised in one grouped pass instead of a loop per column.
    """
    wide = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
    return wide.unpivot(list(ids), list(features), "feature", value)


def text_long(df: DataFrame, features: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Unpivot text feature columns to (ids..., feature, value string)."""
    wide = df.select(*ids, *[F.col(f).cast("string").alias(f) for f in features])
    return wide.unpivot(list(ids), list(features), "feature", "value")
