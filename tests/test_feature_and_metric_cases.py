"""Feature, evaluation and pricing cases on small rows built here."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pricelens.operators.features import model_ready_v1, model_ready_v2
from pricelens.operators.sampling import class_weights
from pricelens.operators.scoring import LinearScorer
from pricelens.sources.tables import MODEL_SCORES

CLEANED = ("ORDERNUMBER bigint, QUANTITYORDERED double, PRICEEACH double, ORDERLINENUMBER int, SALES double, "
           "ORDERDATE timestamp_ntz, STATUS string, QTR_ID int, MONTH_ID int, YEAR_ID int, PRODUCTLINE string, "
           "MSRP double, LOADED_AT timestamp")

# (msrp, price, qty, status) -> discount, flag, clipped, closed, class, size, bucket, kept in v1, kept in v2
FEATURE_CASES = [
    (100, 80, 10, "Shipped", 20.0, 0, 20.0, 1, 2, 800.0, "Large", True, True),
    (100, 125, 4, "resolved", -25.0, 1, -10.0, 1, 2, 500.0, "Large", True, True),
    (100, 50, 2, "On-Hold", 50.0, 0, 50.0, 0, 1, 100.0, "Small", True, True),
    (100, 25, 8, "Cancelled", 75.0, 1, 50.0, 0, 0, 200.0, "Medium", True, True),
    (100, 100, 3, "In Process", 0.0, 0, 0.0, 0, None, 300.0, "Medium", True, True),
    (100, 75, 8, None, 25.0, 0, 25.0, 0, None, 600.0, "Large", True, True),
    (0, 10, 5, "Disputed", -math.inf, 1, -10.0, 0, 0, 50.0, "Small", True, False),
    (100, 0, 1, "Shipped", 100.0, 1, 50.0, 1, 2, 0.0, "Small", True, False),
    (0, 0, 1, "Shipped", None, 0, None, 1, 2, None, None, False, False),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(i, float(q), float(p), 1, None, datetime.datetime(2022, 12, 1), s, 4, 12, 2022, "Trains", float(m),
             datetime.datetime(2023, 1, 1))
            for i, (m, p, q, s, *_rest) in enumerate(FEATURE_CASES)]
    return spark.createDataFrame(rows, CLEANED)


def test_model_ready_features(cleaned):
    v1 = {r.ORDERNUMBER: r for r in model_ready_v1(cleaned).collect()}
    v2 = {r.ORDERNUMBER: r for r in model_ready_v2(cleaned).collect()}
    for i, (_, _, _, _, disc, flag, clip, closed, cls, size, bucket, in_v1, in_v2) in enumerate(FEATURE_CASES):
        assert (i in v1) == in_v1 and (i in v2) == in_v2, i
        if in_v1:
            r = v1[i]
            assert (r.DISCOUNT_PERCENTAGE, r.DISCOUNT_OUTLIER_FLAG, r.DISCOUNT_PCT_CLIPPED, r.IS_CLOSED) == \
                (disc, flag, clip, closed), i
            assert (r.DEAL_SIZE, r.DEAL_SIZE_BUCKETS) == (size, bucket), i
        if in_v2:
            r = v2[i]
            assert r.STATUS_CLASS == cls and r.DEAL_SIZE_BUCKETS == bucket, i
            assert r.LOG_DEAL_SIZE == pytest.approx(math.log(1 + size)) and r.IS_Q4 == 1 and r.IS_YEAR_END == 1


# Three-class predictions: label, P_LOST, P_PENDING, P_WON.
STATUS_CASES = [(0, 0.7, 0.2, 0.1), (0, 0.2, 0.3, 0.5), (1, 0.1, 0.6, 0.3), (2, 0.1, 0.1, 0.8),
                (2, 0.4, 0.2, 0.4), (2, 0.2, 0.2, 0.6)]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("status_net", "test", i, 1, lab, 10.0, 1000.0, None, a, b, c)
            for i, (lab, a, b, c) in enumerate(STATUS_CASES)]
    return spark.createDataFrame(rows, MODEL_SCORES)


def test_class_weights(scores):
    w = {r.LABEL: r.WEIGHT for r in class_weights(scores, "LABEL").collect()}
    assert w == {0: pytest.approx(1.0), 1: pytest.approx(2.0), 2: pytest.approx(2 / 3)}


def _scorer(discount_weight: float) -> LinearScorer:
    return LinearScorer(classes=(0, 1), intercepts={0: 0.0, 1: -1.0},
                        numeric={0: {}, 1: {"DISCOUNT_PCT_CLIPPED": discount_weight, "QUANTITYORDERED": 0.01}},
                        indicators={0: {}, 1: {"PRODUCTLINE": {"Trains": 0.3}}})
