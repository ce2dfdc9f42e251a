"""Evaluation jobs over the stored predictions of the four deal-outcome models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation as E
from .inputs import table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "model_scores")


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy_by_split(_scores(spark, data_dir))


def roc_auc_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_loss(_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calibration_curve(_scores(spark, data_dir))


def probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.probability_summary(_scores(spark, data_dir))


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.predicted_class_counts(_scores(spark, data_dir))


def probability_by_discount_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.probability_by_discount_bin(_scores(spark, data_dir))


def expected_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.expected_profit(_scores(spark, data_dir))


def expected_profit_by_discount_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.expected_profit_by_discount_bin(_scores(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_ARGMAX = ("CASE WHEN P_LOST >= P_PENDING AND P_LOST >= P_WON THEN 0 "
           "WHEN P_PENDING >= P_WON THEN 1 ELSE 2 END")

STATUS_ROWS_SQL = f"""SELECT *, {_ARGMAX} AS PREDICTION FROM model_scores
WHERE MODEL IN ('status_net', 'status_logit') AND P_LOST IS NOT NULL AND P_PENDING IS NOT NULL
  AND P_WON IS NOT NULL"""
CLOSE_ROWS_SQL = """SELECT *, CASE WHEN P_CLOSED > 0.5 THEN 1 ELSE 0 END AS PREDICTION FROM model_scores
WHERE MODEL IN ('close_gbt', 'close_net') AND P_CLOSED IS NOT NULL"""

_LABELLED = f"""
WITH st AS ({STATUS_ROWS_SQL} AND LABEL IN (0, 1, 2)),
cl AS ({CLOSE_ROWS_SQL} AND LABEL IN (0, 1))
"""

ACCURACY_BY_SPLIT_SQL = _LABELLED + """
SELECT MODEL, SPLIT, count(*) AS ROWS, avg(CASE WHEN PREDICTION = LABEL THEN 1.0 ELSE 0.0 END) AS ACCURACY
FROM (SELECT MODEL, SPLIT, LABEL, PREDICTION FROM st UNION ALL SELECT MODEL, SPLIT, LABEL, PREDICTION FROM cl)
GROUP BY MODEL, SPLIT
"""

ROC_AUC_CLOSE_SQL = _LABELLED + """,
t AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i::DOUBLE / 199 END AS thr
      FROM range(200) r(i)),
tot AS (SELECT MODEL, SPLIT, sum(LABEL) AS POSITIVES, sum(1 - LABEL) AS NEGATIVES FROM cl GROUP BY MODEL, SPLIT),
rates AS (
  SELECT c.MODEL, c.SPLIT, t.i,
         sum(CASE WHEN c.LABEL = 1 AND c.P_CLOSED > t.thr THEN 1 ELSE 0 END) / any_value(tot.POSITIVES) AS TPR,
         sum(CASE WHEN c.LABEL = 0 AND c.P_CLOSED > t.thr THEN 1 ELSE 0 END) / any_value(tot.NEGATIVES) AS FPR
  FROM cl c CROSS JOIN t JOIN tot USING (MODEL, SPLIT) GROUP BY c.MODEL, c.SPLIT, t.i),
area AS (
  SELECT MODEL, SPLIT, sum(a) AS AUC FROM (
    SELECT MODEL, SPLIT, (FPR - lead(FPR) OVER w) * (TPR + lead(TPR) OVER w) / 2 AS a FROM rates
    WINDOW w AS (PARTITION BY MODEL, SPLIT ORDER BY i)) GROUP BY MODEL, SPLIT)
SELECT MODEL, SPLIT, CAST(POSITIVES AS BIGINT) AS POSITIVES, CAST(NEGATIVES AS BIGINT) AS NEGATIVES,
       CASE WHEN POSITIVES > 0 AND NEGATIVES > 0 THEN AUC END AS AUC
FROM tot JOIN area USING (MODEL, SPLIT)
"""

CONFUSION_MATRIX_SQL = _LABELLED + """
SELECT g.MODEL, g.SPLIT, CAST(l.l AS INTEGER) AS LABEL, CAST(p.p AS INTEGER) AS PREDICTION,
       count(st.LABEL) AS COUNT
FROM (SELECT DISTINCT MODEL, SPLIT FROM st) g CROSS JOIN range(3) l(l) CROSS JOIN range(3) p(p)
LEFT JOIN st ON st.MODEL = g.MODEL AND st.SPLIT = g.SPLIT AND st.LABEL = l.l AND st.PREDICTION = p.p
GROUP BY g.MODEL, g.SPLIT, l.l, p.p
"""

CLASSIFICATION_REPORT_SQL = _LABELLED + """,
per AS (
  SELECT g.MODEL, g.SPLIT, k.k,
         count(*) FILTER (WHERE st.LABEL = k.k AND st.PREDICTION = k.k) AS tp,
         count(*) FILTER (WHERE st.PREDICTION = k.k) AS pr,
         count(*) FILTER (WHERE st.LABEL = k.k) AS su
  FROM (SELECT DISTINCT MODEL, SPLIT FROM st) g CROSS JOIN range(3) k(k)
  LEFT JOIN st ON st.MODEL = g.MODEL AND st.SPLIT = g.SPLIT
  GROUP BY g.MODEL, g.SPLIT, k.k),
m AS (
  SELECT MODEL, SPLIT, k, su,
         CASE WHEN pr = 0 THEN 0.0 ELSE tp / pr END AS P, CASE WHEN su = 0 THEN 0.0 ELSE tp / su END AS R
  FROM per),
f AS (SELECT *, CASE WHEN P + R = 0 THEN 0.0 ELSE 2 * P * R / (P + R) END AS F1 FROM m)
SELECT MODEL, SPLIT, CAST(k AS VARCHAR) AS ROW, P AS PRECISION, R AS RECALL, F1, su AS SUPPORT FROM f
UNION ALL
SELECT MODEL, SPLIT, 'macro avg', avg(P), avg(R), avg(F1), sum(su) FROM f GROUP BY MODEL, SPLIT
UNION ALL
SELECT MODEL, SPLIT, 'weighted avg',
       CASE WHEN sum(su) = 0 THEN 0.0 ELSE sum(P * su) / sum(su) END,
       CASE WHEN sum(su) = 0 THEN 0.0 ELSE sum(R * su) / sum(su) END,
       CASE WHEN sum(su) = 0 THEN 0.0 ELSE sum(F1 * su) / sum(su) END, sum(su)
FROM f GROUP BY MODEL, SPLIT
"""

LOG_LOSS_SQL = _LABELLED + """
SELECT MODEL, SPLIT, count(*) AS ROWS, avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS LOG_LOSS FROM (
  SELECT MODEL, SPLIT, CASE LABEL WHEN 0 THEN P_LOST WHEN 1 THEN P_PENDING ELSE P_WON END AS p FROM st
  UNION ALL
  SELECT MODEL, SPLIT, CASE WHEN LABEL = 1 THEN P_CLOSED ELSE 1 - P_CLOSED END FROM cl)
GROUP BY MODEL, SPLIT
"""

_CAL_BIN = "list_sum([CASE WHEN p > j::DOUBLE / 10 THEN 1 ELSE 0 END FOR j IN range(1, 10)])"

CALIBRATION_CURVE_SQL = _LABELLED + f"""
SELECT MODEL, SPLIT, CAST(CLASS AS INTEGER) AS CLASS, CAST({_CAL_BIN} AS INTEGER) AS BIN, count(*) AS COUNT,
       avg(p) AS MEAN_PREDICTED, avg(y) AS OBSERVED_RATE FROM (
  SELECT MODEL, SPLIT, 0 AS CLASS, P_LOST AS p, CASE WHEN LABEL = 0 THEN 1.0 ELSE 0.0 END AS y FROM st
  UNION ALL SELECT MODEL, SPLIT, 1, P_PENDING, CASE WHEN LABEL = 1 THEN 1.0 ELSE 0.0 END FROM st
  UNION ALL SELECT MODEL, SPLIT, 2, P_WON, CASE WHEN LABEL = 2 THEN 1.0 ELSE 0.0 END FROM st
  UNION ALL SELECT MODEL, SPLIT, 1, P_CLOSED, LABEL::DOUBLE FROM cl)
GROUP BY MODEL, SPLIT, CLASS, {_CAL_BIN}
"""

PROBABILITY_SUMMARY_SQL = f"""
WITH st AS ({STATUS_ROWS_SQL}),
g AS (SELECT MODEL, SPLIT, count(*) AS ROWS, avg(greatest(P_LOST, P_PENDING, P_WON)) AS MEAN_TOP,
             max(abs(P_LOST + P_PENDING + P_WON - 1)) AS MAX_SUM_DEVIATION FROM st GROUP BY MODEL, SPLIT)
SELECT MODEL, SPLIT, CLASS, ROWS, MIN_P, MAX_P, MEAN_P, MEAN_TOP, MAX_SUM_DEVIATION FROM (
  SELECT MODEL, SPLIT, 0 AS CLASS, min(P_LOST) AS MIN_P, max(P_LOST) AS MAX_P, avg(P_LOST) AS MEAN_P
  FROM st GROUP BY MODEL, SPLIT
  UNION ALL SELECT MODEL, SPLIT, 1, min(P_PENDING), max(P_PENDING), avg(P_PENDING) FROM st GROUP BY MODEL, SPLIT
  UNION ALL SELECT MODEL, SPLIT, 2, min(P_WON), max(P_WON), avg(P_WON) FROM st GROUP BY MODEL, SPLIT)
JOIN g USING (MODEL, SPLIT)
"""

PREDICTED_CLASS_COUNTS_SQL = f"""
WITH r AS (SELECT MODEL, SPLIT, PREDICTION FROM ({STATUS_ROWS_SQL})
           UNION ALL SELECT MODEL, SPLIT, PREDICTION FROM ({CLOSE_ROWS_SQL}))
SELECT MODEL, SPLIT, CAST(PREDICTION AS INTEGER) AS PREDICTION, count(*) AS COUNT,
       count(*) / sum(count(*)) OVER (PARTITION BY MODEL, SPLIT) AS SHARE
FROM r GROUP BY MODEL, SPLIT, PREDICTION
"""


def _discount_bins_sql(rows: str, aggregates: str) -> str:
    return f"""
WITH r AS ({rows}),
rng AS (SELECT MODEL, min(DISCOUNT_PCT_CLIPPED) AS mn, max(DISCOUNT_PCT_CLIPPED) AS mx FROM r GROUP BY MODEL),
e AS (SELECT MODEL, mn = mx AS same,
             CASE WHEN mn = mx THEN (CASE WHEN mn = 0 THEN -0.001 ELSE mn - 0.001 * abs(mn) END) ELSE mn END AS lo,
             CASE WHEN mn = mx THEN (CASE WHEN mx = 0 THEN 0.001 ELSE mx + 0.001 * abs(mx) END) ELSE mx END AS hi
      FROM rng),
edges AS (SELECT MODEL, i,
                 CASE WHEN i = 0 THEN (CASE WHEN same THEN lo ELSE lo - 0.001 * (hi - lo) END)
                      WHEN i = 20 THEN hi ELSE lo + i * (hi - lo) / 20 END AS edge
          FROM e CROSS JOIN range(21) t(i)),
bins AS (SELECT a.MODEL, CAST(a.i AS INTEGER) AS BIN, a.edge AS BIN_LO, b.edge AS BIN_HI
         FROM edges a JOIN edges b ON a.MODEL = b.MODEL AND b.i = a.i + 1),
rb AS (SELECT r.*, (SELECT count(*) FROM edges x WHERE x.MODEL = r.MODEL AND x.i BETWEEN 1 AND 19
                     AND r.DISCOUNT_PCT_CLIPPED > x.edge) AS BIN FROM r)
SELECT bins.MODEL, bins.BIN, bins.BIN_LO, bins.BIN_HI, count(rb.MODEL) AS ROWS, {aggregates}
FROM bins LEFT JOIN rb ON rb.MODEL = bins.MODEL AND rb.BIN = bins.BIN
GROUP BY bins.MODEL, bins.BIN, bins.BIN_LO, bins.BIN_HI
"""


PROBABILITY_BY_DISCOUNT_BIN_SQL = _discount_bins_sql(
    f"{STATUS_ROWS_SQL} AND SPLIT = 'test'",
    "avg(rb.P_LOST) AS MEAN_P_LOST, avg(rb.P_PENDING) AS MEAN_P_PENDING, avg(rb.P_WON) AS MEAN_P_WON")

_PROFIT = "P_WON * DEAL_SIZE + P_PENDING * 0.4 * DEAL_SIZE"

EXPECTED_PROFIT_SQL = f"""
SELECT MODEL, SPLIT, ORDERNUMBER, ORDERLINENUMBER, DEAL_SIZE, {_PROFIT} AS EXPECTED_PROFIT,
       CASE WHEN DEAL_SIZE <> 0 THEN ({_PROFIT}) / DEAL_SIZE * 100 END AS MARGIN_PCT
FROM model_scores
WHERE MODEL IN ('status_net', 'status_logit') AND P_PENDING IS NOT NULL AND P_WON IS NOT NULL
  AND DEAL_SIZE IS NOT NULL
"""

EXPECTED_PROFIT_BY_DISCOUNT_BIN_SQL = _discount_bins_sql(
    f"""SELECT *, {_PROFIT} AS EXPECTED_PROFIT,
               CASE WHEN DEAL_SIZE <> 0 THEN ({_PROFIT}) / DEAL_SIZE * 100 END AS MARGIN_PCT
        FROM ({STATUS_ROWS_SQL} AND SPLIT = 'test' AND DEAL_SIZE IS NOT NULL)""",
    "avg(rb.EXPECTED_PROFIT) AS MEAN_EXPECTED_PROFIT, avg(rb.MARGIN_PCT) AS MEAN_MARGIN_PCT")
