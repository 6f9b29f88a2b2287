"""Model jobs: test ranking quality, calibration, fitted constants, explanations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.jobs import training
from tidemark.operators.ranking import roc_auc
from tidemark.plans import model
from tidemark.plans.model import stopping_round


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_logistic_ranks_test_rows(spark, source):
    scores = training.train_logistic(spark, source).where(F.col("split") == "test")
    auc = roc_auc(scores, [], "probability", "label").first()["auc"]
    assert auc > 0.7
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_boosting_waits_before_it_stops(spark, source):
    falling = [1.0 / (i + 1) for i in range(40)]
    assert stopping_round(falling, patience=3) is None
    assert stopping_round([0.9, 0.95, 0.7, 0.8, 0.8, 0.7, 0.6], patience=3) == 3
    assert stopping_round([0.9, 0.95, 0.92, 0.7, 0.8], patience=3) is None
    scores = training.train_boosted(spark, source).where(F.col("split") == "test")
    assert roc_auc(scores, [], "probability", "label").first()["auc"] > 0.7


def test_boosting_grows_while_it_looks_for_its_rounds(spark, monkeypatch):
    """One fit on the rows without hold-out, one on all rows, which ends at the best round."""
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense(i % 10, i % 7), float(i % 10 > 4 or i % 7 == 0), 1.0, i % 6 == 0) for i in range(600)]
    vectors = spark.createDataFrame(rows, ["features", "_y", "_w", "_holdout"])
    fitted = []
    monkeypatch.setattr(model, "MAX_ROUNDS", 6)
    monkeypatch.setattr(model, "boosted_trees", lambda rounds, make=model.boosted_trees: fitted.append(rounds) or make(rounds))
    monkeypatch.setattr(model, "stopping_round", lambda losses: 4)
    [kept] = model.fit_boosted(vectors, model.FEW_ROWS, [vectors])
    assert fitted == [6, 6] and kept.getNumTrees == 4
    shorter = model.boosted_trees(4).fit(vectors)
    scores = [[r[0][1] for r in m.transform(vectors).select("probability").collect()] for m in (kept, shorter)]
    assert scores[0] == scores[1]


def test_passes_over_few_rows_start_few_tasks():
    assert [model.pass_tasks(n, 12) for n in (10, 80_000, 5_000_000, 50_000_000)] == [1, 3, 12, 100]


def test_folds_are_dealt_once_for_all_fits(spark, monkeypatch):
    """Fits pass over their rows many times, so these are read as written, not ranked again."""
    rows = [("2024-01-01", f"A{i:02}", i % 4 == 0) for i in range(24)]
    train = spark.createDataFrame(rows, "reference_date string, account_id string, label boolean")
    seen = []

    def stop(parts, *others):
        seen.extend(parts)
        raise InterruptedError

    monkeypatch.setattr(model, "fit_parts", stop)
    with pytest.raises(InterruptedError):
        model.fit_calibrated(train, "logistic")
    assert [p.count() for p in seen] == [16, 16, 16]
    assert all("Exchange" not in p._jdf.queryExecution().executedPlan().toString() for p in seen)


def test_calibration_keeps_brier(spark, source):
    def brier(df):
        return df.agg(F.avg(F.pow(F.col("probability") - F.col("label").cast("double"), 2))).first()[0]

    plain = training.train_logistic(spark, source).where(F.col("split") == "test")
    calibrated = training.calibrated_scores(spark, source).where(F.col("split") == "test")
    assert brier(calibrated) <= brier(plain) + 0.02


def test_stratified_fold_sizes_match_round_robin_allocation(spark):
    import datetime as dt

    import numpy as np

    from tidemark.plans.model import fold_sizes, stratified_folds

    y = np.array([1] * 10 + [0] * 23)
    order = np.sort(y)
    expected = [[int((order[i::3] == k).sum()) for i in range(3)] for k in (0, 1)]
    assert fold_sizes([23, 10]) == expected
    rows = [(f"A{i:03d}", dt.date(2024, 1, 1 + i % 20), bool(v)) for i, v in enumerate(y)]
    df = spark.createDataFrame(rows, "account_id string, reference_date date, label boolean")
    got = stratified_folds(df).groupBy("label", "_fold").count().collect()
    counts = {(r["label"], r["_fold"]): r["count"] for r in got}
    assert [counts[(False, f)] for f in range(3)] == expected[0]
    assert [counts[(True, f)] for f in range(3)] == expected[1]
