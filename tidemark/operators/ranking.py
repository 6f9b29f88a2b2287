"""Distributed prefix sums over ordered values, and what is built on them.

Ranking metrics (ROC AUC, average precision), threshold sweeps and exact
quantiles all need, for each distinct value of a group, the totals of some
weights over all strictly smaller values. A single window ordered over a
whole group would put the group in one task; here the distinct values are
cut into buckets by approximate quantile edges, bucket totals give the
offsets (a window over at most ``buckets`` rows per group), and the running
sums are computed within each (group, bucket) partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

DEFAULT_BUCKETS = 512


@dataclass
class Cumulative:
    """Per distinct value: weights, sums over smaller values and group totals."""

    values: DataFrame  # keys, value, _bucket, <w>, below_<w>, total_<w>
    buckets: DataFrame  # keys, _bucket, offset_<w>, size_<w>
    keys: list[str]
    value: str
    weights: list[str]


def cumulative(
    df: DataFrame,
    keys: list[str],
    value: str,
    weights: dict[str, Column],
    buckets: int = DEFAULT_BUCKETS,
) -> Cumulative:
    """Sum ``weights`` per (keys, value) and over all smaller values of the group."""
    names = list(weights)
    counted = df.groupBy(*keys, value).agg(*[F.sum(c).alias(n) for n, c in weights.items()])
    counted = cut_lineage(counted)
    probs = [i / buckets for i in range(1, buckets)]
    edges = counted.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), probs, 10 * buckets).alias("_edges")
    )
    bucketed = cut_lineage(
        counted.join(edges, keys, "inner").select(
            *keys, value, *names,
            F.size(F.filter(F.col("_edges"), lambda e: e < F.col(value))).alias("_bucket"),
        )
    )
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(n).alias(f"size_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys, "_bucket",
        *[F.col(f"size_{n}") for n in names],
        *[F.coalesce(F.sum(f"size_{n}").over(before), F.lit(0)).alias(f"offset_{n}") for n in names],
        *[F.sum(f"size_{n}").over(whole).alias(f"total_{n}") for n in names],
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    values = bucketed.join(offsets, [*keys, "_bucket"], "inner").select(
        *keys, value, "_bucket", *names,
        *[
            (F.col(f"offset_{n}") + F.coalesce(F.sum(n).over(within), F.lit(0))).alias(f"below_{n}")
            for n in names
        ],
        *[F.col(f"total_{n}") for n in names],
    )
    return Cumulative(values, offsets, keys, value, names)


def _grouped(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """A whole-table computation is a single group keyed by a constant."""
    if keys:
        return df, keys
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _ungrouped(df: DataFrame, keys: list[str]) -> DataFrame:
    return df if keys else df.drop("_all")


def roc_auc(df: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    """ROC AUC per group with ties counted half: keys, auc, positives, negatives."""
    df, inner = _grouped(df, keys)
    return _ungrouped(_roc_auc(df, inner, score, label), keys)


def _roc_auc(df: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    y = F.col(label).cast("int")
    cum = cumulative(df, keys, score, {"pos": y, "neg": 1 - y})
    v = cum.values
    return v.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))).alias("_u"),
        F.first("total_pos").alias("positives"),
        F.first("total_neg").alias("negatives"),
    ).select(
        *keys,
        F.try_divide(F.col("_u"), F.col("positives") * F.col("negatives")).alias("auc"),
        "positives",
        "negatives",
    )


def average_precision(df: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    """Average precision per group: sum over distinct scores (descending) of
    recall increment times precision at that score. keys, ap."""
    df, inner = _grouped(df, keys)
    return _ungrouped(_average_precision(df, inner, score, label), keys)


def _average_precision(df: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    y = F.col(label).cast("int")
    cum = cumulative(df, keys, score, {"pos": y, "n": F.lit(1)})
    v = cum.values
    tp_at_or_above = F.col("total_pos") - F.col("below_pos")
    n_at_or_above = F.col("total_n") - F.col("below_n")
    return v.groupBy(*keys).agg(
        # Null for a group without positives (no division by zero under ANSI).
        F.sum(F.try_divide(F.col("pos") * tp_at_or_above, F.col("total_pos") * n_at_or_above)).alias("ap")
    )


def _lerp(a: Column, b: Column, t: Column, midpoint_mean: bool = False) -> Column:
    """Linear interpolation, exact at both ends (as numpy's quantile does).

    With ``midpoint_mean`` a point halfway between two values is their mean,
    the usual definition of a median of an even count.
    """
    diff = b - a
    out = F.when(t >= 0.5, b - diff * (1 - t)).otherwise(a + diff * t)
    if midpoint_mean:
        out = F.when(t == 0.5, (a + b) / 2).otherwise(out)
    return out


def exact_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: list[float], buckets: int = DEFAULT_BUCKETS,
    midpoint_mean: bool = False,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns keys, ``q``, ``value`` (double) and ``n`` (non-null count) for
    every group with at least one non-null value. Only the buckets holding
    the requested order statistics are read row by row.
    """
    df, inner = _grouped(df, keys)
    return _ungrouped(_exact_quantiles(df, inner, value, probs, buckets, midpoint_mean), keys)


def _exact_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: list[float], buckets: int, midpoint_mean: bool
) -> DataFrame:
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias(value))
    cum = cumulative(data, keys, value, {"n": F.lit(1)}, buckets)
    totals = cum.buckets.select(*keys, "total_n").distinct()
    q = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    targets = totals.select(*keys, "total_n", q).select(
        *keys, "q", "total_n",
        (F.col("q") * (F.col("total_n") - 1)).alias("_h"),
    ).select(
        *keys, "q", "total_n", "_h",
        F.floor("_h").cast("long").alias("_lo"),
    ).select(
        *keys, "q", "total_n", "_h", "_lo",
        F.least(F.col("_lo") + 1, F.col("total_n") - 1).alias("_hi"),
    )
    positions = targets.select(
        *keys, "q", F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_pos")
    ).distinct()
    located = positions.join(cum.buckets.select(*keys, "_bucket", "offset_n", "size_n"), keys).where(
        (F.col("_pos") >= F.col("offset_n")) & (F.col("_pos") < F.col("offset_n") + F.col("size_n"))
    ).select(*keys, "q", "_pos", "_bucket")
    found = located.join(cum.values.select(*keys, "_bucket", value, "n", "below_n"), [*keys, "_bucket"]).where(
        (F.col("_pos") >= F.col("below_n")) & (F.col("_pos") < F.col("below_n") + F.col("n"))
    ).select(*keys, "q", "_pos", F.col(value).alias("_v"))
    lo = found.select(*keys, "q", F.col("_pos").alias("_lo"), F.col("_v").alias("_a"))
    hi = found.select(*keys, "q", F.col("_pos").alias("_hi"), F.col("_v").alias("_b"))
    out = targets.join(lo, [*keys, "q", "_lo"]).join(hi, [*keys, "q", "_hi"])
    return out.select(
        *keys, "q",
        _lerp(F.col("_a"), F.col("_b"), F.col("_h") - F.col("_lo"), midpoint_mean).alias(value),
        F.col("total_n").cast("bigint").alias("n"),
    )


def median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, keys, value, [0.5], midpoint_mean=True).drop("q")
