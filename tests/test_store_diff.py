"""Planted differences between two builds of the store are found, and nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.jobs import store
from tidemark.plans import store_diff


def test_planted_differences(spark):
    build = store.build_feature_store(spark, data_dir("sf0.001"))
    assert store_diff.store_diff(build, build).isEmpty()
    a, b, c = build.where("seats is not null").orderBy("account_id", "reference_date").limit(3).collect()
    here = lambda row: (F.col("account_id") == row.account_id) & (F.col("reference_date") == row.reference_date)
    other = build.where(~here(b)).withColumns({
        "seats": F.when(here(a), None).otherwise(F.col("seats")),
        "open_tickets": F.col("open_tickets") + here(a).cast("int"),
        "computed_at": F.current_timestamp(),
    })
    other = other.unionByName(build.where(here(c)).withColumn("account_id", F.lit("new")))
    forth = {tuple(r[:3]): r.features for r in store_diff.store_diff(build, other).collect()}
    assert forth == {
        (a.reference_date, a.account_id, "changed"): ["open_tickets", "seats"],
        (b.reference_date, b.account_id, "removed"): None, (c.reference_date, "new", "added"): None,
    }
    back = {(r.account_id, r.change) for r in store_diff.store_diff(other, build).collect()}
    assert back == {(a.account_id, "changed"), (b.account_id, "added"), ("new", "removed")}
    # Only the ranges of the three rows are compared row by row.
    assert store_diff.differing_parts(store_diff.digests(build), store_diff.digests(other)).count() <= 3


def test_value_that_moves_to_another_feature_changes_the_digest(spark):
    row = store.build_feature_store(spark, data_dir("sf0.001")).limit(1)
    moved = [row.withColumns({a: F.lit(None).cast("int"), b: F.lit(7)}) for a, b in (("tenure_days", "seats"), ("seats", "tenure_days"))]
    assert store_diff.differing_parts(*map(store_diff.digests, moved)).count() == 1
