"""Ranking, quantile and top-k operators against brute force on built rows."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators.ranking import average_precision, exact_quantiles, median, roc_auc


def brute_auc(s, y):
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def brute_ap(s, y):
    order = np.unique(s)[::-1]
    P = y.sum()
    ap, prev = 0.0, 0.0
    for t in order:
        flagged = s >= t
        tp = (flagged & (y == 1)).sum()
        recall = tp / P
        ap += (recall - prev) * tp / flagged.sum()
        prev = recall
    return ap


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in ("a", "b"):
        s = np.round(rng.random(400), 2)  # many ties
        y = (rng.random(400) < s * 0.6).astype(int)
        rows += [(g, float(a), int(b)) for a, b in zip(s, y)]
    return spark.createDataFrame(rows, "g string, score double, label int")


def test_auc_and_ap_match_brute_force(spark, scored):
    pdf = scored.toPandas()
    auc = {r["g"]: r["auc"] for r in roc_auc(scored, ["g"], "score", "label").collect()}
    ap = {r["g"]: r["ap"] for r in average_precision(scored, ["g"], "score", "label").collect()}
    for g, part in pdf.groupby("g"):
        s, y = part["score"].to_numpy(), part["label"].to_numpy()
        assert auc[g] == pytest.approx(brute_auc(s, y), abs=1e-12)
        assert ap[g] == pytest.approx(brute_ap(s, y), abs=1e-12)


def test_small_buckets_give_same_answer(spark, scored, monkeypatch):
    from tidemark.operators import ranking

    wide = roc_auc(scored, ["g"], "score", "label").orderBy("g").collect()
    original = ranking.DEFAULT_BUCKETS
    try:
        ranking.DEFAULT_BUCKETS = 3
        narrow = roc_auc(scored, ["g"], "score", "label").orderBy("g").collect()
    finally:
        ranking.DEFAULT_BUCKETS = original
    assert [r["auc"] for r in wide] == pytest.approx([r["auc"] for r in narrow], abs=1e-12)


def test_perfect_ranking(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0), (0.8, 1), (0.9, 1)], "score double, label int")
    assert roc_auc(df, [], "score", "label").first()["auc"] == 1.0
    assert average_precision(df, [], "score", "label").first()["ap"] == 1.0


def test_exact_quantiles_match_numpy(spark, scored):
    probs = [0.0, 0.1, 0.25, 0.5, 0.95, 1.0]
    got = exact_quantiles(scored, ["g"], "score", probs, buckets=4).collect()
    pdf = scored.toPandas()
    for r in got:
        values = pdf[pdf.g == r["g"]]["score"].to_numpy()
        assert r["score"] == pytest.approx(np.quantile(values, r["q"]), abs=1e-12)
        assert r["n"] == len(values)


def test_median_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1, 0.2678), (1, 0.2679), (1, None), (2, 5.0)], "g int, x double")
    got = {r["g"]: r["x"] for r in median(df, ["g"], "x").collect()}
    assert got[1] == pytest.approx((0.2678 + 0.2679) / 2, abs=1e-15) and got[2] == 5.0
