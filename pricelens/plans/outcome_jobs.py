"""What became of deals: scores held against later outcomes, and what pending deals turned out to be worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_closed, status_class
from ..operators.evaluation import CLOSE_MODELS, LOG_LOSS_EPS, PENDING_VALUE, STATUS_MODELS
from ..operators.scoring import STATUS_NAMES, argmax_class
from ..operators.upsert import KEY, latest_versions
from ..session import fresh_path, job_path
from ..sources.bucketed_tables import write_bucketed
from ..sources.parquet_sink import write_table
from .evaluation_jobs import CLOSE_ROWS_SQL, STATUS_ROWS_SQL
from .inputs import CLEANED_ORDER_LINES_SQL, cleaned_lines, table

#: Rows in a bucket of the score history, about.
BUCKET_ROWS = 2_000_000


def attach_outcomes(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Every score with the OUTCOME, SIZE, YEAR_ID and QTR_ID that its order line has in ``lines``.

    OUTCOME is the closed label for two-class models and the status class for three-class
    ones. Scores of unknown lines or models have nulls.
    """
    outcome = F.when(F.col("MODEL").isin(*CLOSE_MODELS), F.col("_closed")) \
        .when(F.col("MODEL").isin(*STATUS_MODELS), F.col("_class"))
    current = lines.select(*KEY, is_closed("STATUS").alias("_closed"), status_class("STATUS").alias("_class"),
                           (F.col("PRICEEACH") * F.col("QUANTITYORDERED")).alias("SIZE"), "YEAR_ID", "QTR_ID")
    return scores.join(current, list(KEY), "left").withColumn("OUTCOME", outcome).drop("_closed", "_class")


def outcome_summary(scored: DataFrame) -> DataFrame:
    """Promised against realised value per MODEL, SPLIT and quarter, from scores with attached outcomes."""
    close = F.col("MODEL").isin(*CLOSE_MODELS)
    prediction = F.when(close, (F.col("P_CLOSED") > 0.5).cast("int")) \
        .otherwise(argmax_class([F.col(n) for n in STATUS_NAMES], (0, 1, 2)))
    true = F.when(close, F.when(F.col("OUTCOME") == 1, F.col("P_CLOSED")).otherwise(1.0 - F.col("P_CLOSED"))) \
        .otherwise(F.get(F.array(*STATUS_NAMES), "OUTCOME"))
    promised = F.when(close, F.col("P_CLOSED")).otherwise(F.col("P_WON") + PENDING_VALUE * F.col("P_PENDING"))
    realised = F.when(close, F.col("OUTCOME").cast("double")) \
        .otherwise(F.get(F.array(*map(F.lit, (0.0, PENDING_VALUE, 1.0))), "OUTCOME"))
    # a missing probability leaves no prediction
    rows = scored.withColumn("_prediction", prediction) \
        .where(F.col("OUTCOME").isNotNull() & F.col("SIZE").isNotNull() & F.col("_prediction").isNotNull())
    return rows.groupBy("MODEL", "SPLIT", "YEAR_ID", "QTR_ID").agg(
        F.count("*").alias("ROWS"), F.avg((F.col("_prediction") == F.col("OUTCOME")).cast("double")).alias("ACCURACY"),
        F.avg(-F.ln(F.least(F.greatest(true, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS)))).alias("LOG_LOSS"),
        F.sum(F.col("SIZE") * promised).alias("EXPECTED_VALUE"), F.sum(F.col("SIZE") * realised).alias("REALISED_VALUE"))


def review_scores_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model promised, against what came true by today, quarter by quarter.

    The score history and the current order lines are stored in the same buckets of the
    order line. Every score is written with its outcome and deal size.
    """
    scores = table(spark, data_dir, "model_scores")
    buckets = max(8, -(-scores.count() // BUCKET_ROWS))
    place = fresh_path(spark, "score_review")
    stored = write_bucketed(scores, f"{place}/scores", KEY, buckets)
    lines = latest_versions(cleaned_lines(spark, data_dir)
                            .select(*KEY, "LOADED_AT", "STATUS", "PRICEEACH", "QUANTITYORDERED", "YEAR_ID", "QTR_ID"))
    current = write_bucketed(lines, f"{place}/lines", KEY, buckets)
    path = job_path(spark, "scores_with_outcomes", data_dir)
    write_table(attach_outcomes(stored, current), path)
    return outcome_summary(spark.read.parquet(path))


def pending_factor(versions: DataFrame) -> DataFrame:
    """What share of pending value was later won, per PRODUCTLINE, from all versions of the order lines.

    A line counts by its newest pending version, and as won, lost or still open by its
    newest version of all. One aggregation finds both.
    """
    rows = versions.withColumn("_class", status_class("STATUS"))
    pending = F.struct("PRODUCTLINE", (F.col("PRICEEACH") * F.col("QUANTITYORDERED")).alias("value"))
    lines = rows.groupBy(*KEY).agg(
        F.max_by(F.when(F.col("_class") == 1, pending), F.when(F.col("_class") == 1, F.col("LOADED_AT"))).alias("pending"),
        F.max_by(F.struct("_class"), "LOADED_AT").alias("newest")).where("pending is not null")
    won, lost = (F.coalesce(F.col("newest._class") == c, F.lit(False)) for c in (2, 0))

    def value(chosen: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("pending.value"))), F.lit(0.0))

    return lines.groupBy(F.col("pending.PRODUCTLINE").alias("PRODUCTLINE")).agg(
        F.count("*").alias("PENDING_LINES"), F.count_if(won).alias("WON_LINES"), F.count_if(lost).alias("LOST_LINES"),
        F.count_if(~won & ~lost).alias("OPEN_LINES"), value(won).alias("WON_VALUE"), value(lost).alias("LOST_VALUE")) \
        .withColumn("PENDING_FACTOR", F.try_divide(F.col("WON_VALUE"), F.col("WON_VALUE") + F.col("LOST_VALUE")))


def measure_pending_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pending deal value that was later won, per product line."""
    return pending_factor(cleaned_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_STATUS_CLASS_SQL = """CASE replace(lower(STATUS), '-', ' ')
    WHEN 'shipped' THEN 2 WHEN 'resolved' THEN 2 WHEN 'on hold' THEN 1
    WHEN 'in progress' THEN 1 WHEN 'cancelled' THEN 0 WHEN 'disputed' THEN 0 END"""

REVIEW_SCORES_ON_OUTCOMES_SQL = f"""
WITH lines AS (
  SELECT ORDERNUMBER, ORDERLINENUMBER, YEAR_ID, QTR_ID, PRICEEACH * QUANTITYORDERED AS size, {_STATUS_CLASS_SQL} AS cls,
         CASE WHEN lower(STATUS) IN ('shipped', 'resolved') THEN 1 ELSE 0 END AS closed
  FROM ({CLEANED_ORDER_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY LOADED_AT DESC) = 1),
scored AS (
  SELECT s.MODEL, s.SPLIT, l.YEAR_ID, l.QTR_ID, s.PREDICTION, l.closed AS outcome, l.size,
         CASE WHEN l.closed = 1 THEN s.P_CLOSED ELSE 1 - s.P_CLOSED END AS p, s.P_CLOSED AS promised,
         l.closed::DOUBLE AS realised
  FROM ({CLOSE_ROWS_SQL}) s JOIN lines l USING (ORDERNUMBER, ORDERLINENUMBER)
  UNION ALL
  SELECT s.MODEL, s.SPLIT, l.YEAR_ID, l.QTR_ID, s.PREDICTION, l.cls, l.size,
         CASE l.cls WHEN 0 THEN s.P_LOST WHEN 1 THEN s.P_PENDING ELSE s.P_WON END, s.P_WON + 0.4 * s.P_PENDING,
         CASE l.cls WHEN 2 THEN 1.0 WHEN 1 THEN 0.4 ELSE 0.0 END
  FROM ({STATUS_ROWS_SQL}) s JOIN lines l USING (ORDERNUMBER, ORDERLINENUMBER))
SELECT MODEL, SPLIT, YEAR_ID, QTR_ID, count(*) AS ROWS, avg(CASE WHEN PREDICTION = outcome THEN 1.0 ELSE 0.0 END) AS ACCURACY,
       avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS LOG_LOSS, sum(size * promised) AS EXPECTED_VALUE,
       sum(size * realised) AS REALISED_VALUE
FROM scored WHERE outcome IS NOT NULL AND size IS NOT NULL
GROUP BY ALL
"""

MEASURE_PENDING_FACTOR_SQL = f"""
WITH versions AS (SELECT *, {_STATUS_CLASS_SQL} AS cls FROM ({CLEANED_ORDER_LINES_SQL})),
pending AS (
  SELECT ORDERNUMBER, ORDERLINENUMBER, PRODUCTLINE, PRICEEACH * QUANTITYORDERED AS value FROM versions WHERE cls = 1
  QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY LOADED_AT DESC) = 1),
newest AS (
  SELECT ORDERNUMBER, ORDERLINENUMBER, cls FROM versions
  QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY LOADED_AT DESC) = 1)
SELECT *, CASE WHEN WON_VALUE + LOST_VALUE <> 0 THEN WON_VALUE / (WON_VALUE + LOST_VALUE) END AS PENDING_FACTOR FROM (
  SELECT PRODUCTLINE, count(*) AS PENDING_LINES, count(*) FILTER (cls = 2) AS WON_LINES,
         count(*) FILTER (cls = 0) AS LOST_LINES, count(*) FILTER (cls = 1 OR cls IS NULL) AS OPEN_LINES,
         coalesce(sum(value) FILTER (cls = 2), 0) AS WON_VALUE, coalesce(sum(value) FILTER (cls = 0), 0) AS LOST_VALUE
  FROM pending JOIN newest USING (ORDERNUMBER, ORDERLINENUMBER) GROUP BY PRODUCTLINE)
"""
