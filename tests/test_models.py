"""Trained models against brute-force checks on the smallest data folder."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from pricelens.operators.boosted_trees import TreeBooster
from pricelens.plans import encoding_jobs, model_jobs
from pricelens.plans.inputs import seasonal_rows


def test_status_logit_reaches_the_regularised_optimum(spark):
    rows = seasonal_rows(spark, data_dir("sf0.001"))
    coefs = model_jobs.train_status_logit(spark, data_dir("sf0.001")).collect()
    design = encoding_jobs.build_design_matrix(spark, data_dir("sf0.001")).collect()
    x = np.array([r.FEATURES for r in design])
    y = np.array([r.LABEL for r in design])
    names = sorted({r.FEATURE for r in coefs} - {"(intercept)"},
                   key=[r.FEATURE for r in coefs if r.CLASS == 0].index)
    w = np.array([[next(r.WEIGHT for r in coefs if r.CLASS == c and r.FEATURE == f) for f in names] for c in range(3)])
    b = np.array([next(r.WEIGHT for r in coefs if r.CLASS == c and r.FEATURE == "(intercept)") for c in range(3)])
    assert x.shape[1] == len(names) and rows.count() == len(y)
    s = x @ w.T + b
    p = np.exp(s - s.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    grad_w = 0.5 * (p - onehot).T @ x + w          # C * sum(loss) + 0.5 |W|^2, C = 0.5
    grad_b = 0.5 * (p - onehot).sum(axis=0)
    start = np.abs(0.5 * (np.full((len(y), 3), 1 / 3) - onehot).T @ x).max()
    assert np.abs(grad_w).max() < 1e-4 * start and np.abs(grad_b).max() < 1e-4 * len(y)
    assert abs(b.sum()) < 1e-6


def test_pca_matches_numpy(spark):
    design = encoding_jobs.build_design_matrix(spark, data_dir("sf0.001")).collect()
    pcs = encoding_jobs.pca_projection(spark, data_dir("sf0.001")).collect()
    x = np.array([r.FEATURES for r in design])
    x = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert pcs[0].EVR1 == pytest.approx(vals[order[0]] / vals.sum(), rel=1e-6)
    assert pcs[0].EVR2 == pytest.approx(vals[order[1]] / vals.sum(), rel=1e-6)
    pc = np.array([[r.PC1, r.PC2] for r in pcs])
    assert np.abs(pc.mean(axis=0)).max() < 1e-9
    assert abs(np.corrcoef(pc.T)[0, 1]) < 1e-6
    assert pc[:, 0].var() == pytest.approx(vals[order[0]] * (len(x) - 1) / len(x), rel=1e-6)


def test_close_network_keeps_its_best_round(spark):
    history = model_jobs.train_close_network(spark, data_dir("sf0.001")).orderBy("ROUND").collect()
    assert [r.ROUND for r in history] == list(range(1, len(history) + 1)) and len(history) <= 50
    best = max(range(len(history)), key=lambda i: history[i].VAL_AUC)
    assert len(history) == 50 or len(history) - 1 - best <= 5


def test_status_network_beats_equal_probabilities(spark):
    rows = model_jobs.train_status_network(spark, data_dir("sf0.01")).collect()
    probs = np.array([(r.P_LOST, r.P_PENDING, r.P_WON) for r in rows])
    label = np.array([r.STATUS_CLASS for r in rows])
    assert len(rows) >= 5000 and np.abs(probs.sum(axis=1) - 1).max() < 1e-6
    assert all(r.PREDICTION == np.argmax(p) for r, p in zip(rows, probs))
    weights = len(label) / (3 * np.bincount(label))
    assert np.average(-np.log(probs[np.arange(len(label)), label]), weights=weights[label]) < np.log(3)


def test_price_uplift_sums_the_order_book(spark):
    from pricelens.plans import pricing_jobs

    book = pricing_jobs.price_order_book(spark, data_dir("sf0.001"))
    per = pricing_jobs.price_uplift_by_customer(spark, data_dir("sf0.001")).collect()
    assert sum(r.DEALS for r in per) == book.count()
    totals = book.agg(F.sum("CURRENT_EXPECTED_REVENUE").alias("c"), F.sum("BEST_EXPECTED_REVENUE").alias("b")).first()
    assert sum(r.CURRENT_EXPECTED_REVENUE for r in per) == pytest.approx(totals.c, rel=1e-9)
    assert sum(r.BEST_EXPECTED_REVENUE for r in per) == pytest.approx(totals.b, rel=1e-9)
    assert all(r.UPLIFT >= -1e-9 for r in per)
    assert sorted(r.RANK for r in per) == list(range(1, len(per) + 1))


def test_boosting_stores_a_byte_for_each_feature_of_a_row(spark):
    rows = spark.range(500, numPartitions=2).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("x"), F.lit(1.0).alias("y"))
    sizes = TreeBooster._in_bins(rows, [[99.0, 199.0], [0.5]]).selectExpr("sum(length(x))", "sum(length(y))").first()
    assert tuple(sizes) == (1000, 500)


def test_logistic_loss_adds_up_all_parts(spark):
    from pricelens.operators.logistic import summed_loss

    # made-up rows, one with a gap
    rows = spark.createDataFrame([([1.0, 2.0], 0), ([0.5, -1.0], 2), ([float("nan"), 1.0], 1)], "x array<double>, y int")
    loss, gradient, curvature = summed_loss(rows.repartition(3), np.zeros((3, 3)))
    assert loss == pytest.approx(2 * np.log(3)) and np.allclose(curvature, curvature.T)
    assert gradient == pytest.approx([1 / 3 * 1.5 - 1, 1 / 3 - 2, -1 / 3, 0.5, 1 / 3, 2 / 3, 0, 4 / 3, -1 / 3])


def test_logistic_optimum_takes_few_passes(spark, monkeypatch):
    from pricelens.operators import logistic

    passes = []
    count = logistic.summed_loss
    monkeypatch.setattr(logistic, "summed_loss", lambda *a: passes.append(1) or count(*a))
    model_jobs.train_status_logit(spark, data_dir("sf0.001"))
    assert 2 <= len(passes) <= 12
