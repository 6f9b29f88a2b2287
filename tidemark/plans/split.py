"""Temporal split with an embargo, its statistics, guards and fingerprint."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import contract as C

PARTS = ("train", "validation", "test")


@dataclass(frozen=True)
class SplitBounds:
    n_dates: int
    validation_start: dt.date
    test_start: dt.date
    embargo_days: int


def labelled(store: DataFrame) -> DataFrame:
    return store.where(F.col(C.LABEL_COLUMN).isNotNull())


def labelled_dates(store: DataFrame) -> list[dt.date]:
    """Distinct labelled reference dates (bounded by the calendar), ascending."""
    rows = labelled(store).select("reference_date").distinct().collect()
    return sorted(r["reference_date"] for r in rows)


def choose_bounds(
    dates: list[dt.date],
    test_fraction: float = C.TEST_FRACTION,
    validation_fraction: float = C.VALIDATION_FRACTION,
    embargo_days: int = C.HORIZON_DAYS,
) -> SplitBounds:
    """Validation and test starts by fixed fractions of the labelled dates."""
    n = len(dates)
    if n < 5:
        raise ValueError(f"need at least 5 labelled reference dates for a split, have {n}")
    test_index = max(1, math.floor(n * (1 - test_fraction)))
    validation_index = max(1, math.floor(n * (1 - test_fraction - validation_fraction)))
    return SplitBounds(n, dates[validation_index], dates[test_index], embargo_days)


def split_column(bounds: SplitBounds) -> Column:
    """train / validation / test, or null inside an embargo gap."""
    r = F.col("reference_date")
    v, t = F.lit(bounds.validation_start), F.lit(bounds.test_start)
    return (
        F.when(r < F.date_sub(v, bounds.embargo_days), "train")
        .when((r >= v) & (r < F.date_sub(t, bounds.embargo_days)), "validation")
        .when(r >= t, "test")
    )


def assign(store: DataFrame, bounds: SplitBounds) -> DataFrame:
    """Labelled store rows with their ``split`` (all store columns kept)."""
    return labelled(store).withColumn("split", split_column(bounds))


def bounds_frame(spark: SparkSession, b: SplitBounds) -> DataFrame:
    return spark.createDataFrame(
        [(b.n_dates, b.validation_start, b.test_start, b.embargo_days)],
        "n_dates int, validation_start date, test_start date, embargo_days int",
    )


def split_stats(assigned: DataFrame) -> DataFrame:
    """Rows, positives, base rate and date range per part (embargoed included)."""
    part = F.coalesce(F.col("split"), F.lit("embargoed"))
    agg = assigned.groupBy(part.alias("part")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label")).alias("positives"),
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
    )
    spark = assigned.sparkSession
    parts = spark.createDataFrame([(p,) for p in (*PARTS, "embargoed")], "part string")
    full = parts.join(agg, "part", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    return full.select(
        "part",
        rows.alias("rows"),
        positives.alias("positives"),
        F.when(rows > 0, positives * 100.0 / rows).otherwise(0.0).alias("base_rate_pct"),
        "first_date",
        "last_date",
    )


def split_checks(assigned: DataFrame, embargo_days: int = C.HORIZON_DAYS) -> DataFrame:
    """Guards before training, one row per check with ``passed``."""
    stats = (
        assigned.where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label")).alias("pos"),
            F.count_if(~F.col("label")).alias("neg"),
            F.min("reference_date").alias("first"),
            F.max("reference_date").alias("last"),
        )
        .collect()
    )
    by = {r["split"]: r for r in stats}
    overlap = (
        assigned.where(F.col("split").isNotNull())
        .groupBy("reference_date", "account_id")
        .agg(F.count_distinct("split").alias("parts"))
        .where(F.col("parts") > 1)
        .limit(1)
        .count()
    )

    def nonempty(p: str) -> bool:
        return p in by and by[p]["rows"] > 0

    def two_classes(p: str) -> bool:
        return nonempty(p) and by[p]["pos"] > 0 and by[p]["neg"] > 0

    def gap(a: str, b: str) -> bool:
        return nonempty(a) and nonempty(b) and (by[b]["first"] - by[a]["last"]).days >= embargo_days

    ordered = all(nonempty(p) for p in PARTS) and (
        by["train"]["last"] < by["validation"]["first"] and by["validation"]["last"] < by["test"]["first"]
    )
    checks = [
        *[(f"{p}_nonempty", nonempty(p)) for p in PARTS],
        *[(f"{p}_two_classes", two_classes(p)) for p in PARTS],
        ("ordered", bool(ordered)),
        ("gap_train_validation", gap("train", "validation")),
        ("gap_validation_test", gap("validation", "test")),
        ("disjoint_keys", overlap == 0 and all(nonempty(p) for p in PARTS)),
    ]
    return assigned.sparkSession.createDataFrame(checks, "check string, passed boolean")


def fingerprint_texts(labelled_rows: DataFrame) -> DataFrame:
    """``YYYY-MM-DD|account|True`` per labelled row."""
    return labelled_rows.select(
        F.concat(
            F.date_format("reference_date", "yyyy-MM-dd"), F.lit("|"), F.col("account_id"), F.lit("|"),
            F.when(F.col(C.LABEL_COLUMN), "True").otherwise("False"),
        ).alias("t")
    )


def order_free_fingerprint(labelled_rows: DataFrame) -> DataFrame:
    """A fully distributed content digest that ignores row order.

    Combines per-row 64-bit hashes by XOR and by exact sum, so it needs no
    sort and no sequential pass; any changed key or label changes it with
    overwhelming probability.
    """
    t = fingerprint_texts(labelled_rows).select(F.xxhash64("t").alias("h"))
    agg = t.agg(
        F.bit_xor("h").alias("x"),
        F.sum(F.col("h").cast("decimal(38,0)")).alias("s"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        F.sha2(F.concat_ws("|", F.col("x").cast("string"), F.col("s").cast("string"),
                           F.col("rows").cast("string")), 256).alias("fingerprint"),
        F.col("rows").cast("bigint"),
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 n_c) per label value present in the train rows."""
    counts = train.groupBy(F.col("label")).agg(F.count(F.lit(1)).alias("rows"))
    # At most two rows: a window over the whole (tiny) frame gives n.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "label", F.col("rows").cast("bigint"), (total / (2.0 * F.col("rows"))).alias("weight")
    )
