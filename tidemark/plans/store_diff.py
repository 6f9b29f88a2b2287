"""Differences between two builds of the feature store.

Each build is digested by reference date and account range. Only ranges whose
digests differ are read again and compared row by row, so two builds that hardly
differ are compared at the price of one scan each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import contract as C

KEY = ["reference_date", "account_id"]
PART = ["reference_date", "account_range"]
ACCOUNT_RANGES = 1024
FEATURES = sorted(C.FEATURE_NAMES)


def account_range() -> Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_RANGES)).cast("int").alias("account_range")


def digests(store: DataFrame) -> DataFrame:
    """Per reference date and account range: the number of rows and two order-free digests of their features."""
    # Hashes pass over nulls, so their places are hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in FEATURES])
    row = F.xxhash64("account_id", nulls, *FEATURES)
    return store.select("reference_date", account_range(), row.alias("row")).groupBy(*PART).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("row").alias("mixed"), F.sum(F.col("row").cast("decimal(20,0)")).alias("total")
    )


def differing_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Dates and account ranges in which two builds' digests differ or one has no rows."""
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("n", "mixed", "total")]
    joined = old.alias("old").join(new.alias("new"), PART, "full")
    return joined.where(~(same[0] & same[1] & same[2])).select(*PART)


def store_diff(old: DataFrame, new: DataFrame, old_digests: DataFrame | None = None, new_digests: DataFrame | None = None) -> DataFrame:
    """Rows added, removed or changed from ``old`` to ``new``, with the names of the features that differ.

    Values are compared exactly; a null equals only a null. Digests stored with
    a build spare a scan of it.
    """
    parts = differing_parts(old_digests or digests(old), new_digests or digests(new))

    def rows(store: DataFrame, name: str) -> DataFrame:
        suspects = store.select(*KEY, account_range(), F.struct(*FEATURES).alias(name)).join(parts, PART, "left_semi")
        return suspects.drop("account_range")

    both = rows(old, "old").join(rows(new, "new"), KEY, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in FEATURES]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        both.select(*KEY, change.alias("change"), F.when(change == "changed", differing).alias("features"))
        .where("change != 'changed' or size(features) > 0")
    )
