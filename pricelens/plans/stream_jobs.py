"""Incremental jobs: upserting loads into the current table, and the streaming jobs.

Each job keeps its table and checkpoint under the output folder, in a place of
its own for each input folder, so running a job again resumes from its
checkpoint: rows already processed are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import CLEANED_COLUMNS
from ..operators.upsert import VersionLog
from ..session import job_path
from ..streaming import order_stream as S
from .inputs import CLEANED_ORDER_LINES_SQL, cleaned_lines, table, with_stage


def _place(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one incremental job for one input folder."""
    return job_path(spark, f"incremental_{job}", data_dir)


def _reference(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (table(spark, data_dir, "gazetteer"), table(spark, data_dir, "dial_rules"),
            table(spark, data_dir, "area_codes"))


def upsert_current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned order lines as one load into the current table and return it."""
    log = VersionLog(spark, _place(spark, "current_order_lines", data_dir))
    log.merge(cleaned_lines(spark, data_dir))
    return log.current(CLEANED_COLUMNS)


def stream_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order lines as a stream into the cleaned table; returns the table so far."""
    base = _place(spark, "stream_cleaned_order_lines", data_dir)
    stream = S.order_line_stream(spark, data_dir)
    S.run_clean_stream(S.clean_stream(stream, *_reference(spark, data_dir)), f"{base}/table", f"{base}/checkpoint")
    return S.written_rows(spark, f"{base}/table").select(*CLEANED_COLUMNS)


def stream_upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streamed, cleaned order lines into the current table; returns it."""
    base = _place(spark, "stream_current_order_lines", data_dir)
    stream = S.order_line_stream(spark, data_dir)
    cleaned = S.clean_stream(stream, *_reference(spark, data_dir))
    S.run_upsert_stream(cleaned, f"{base}/log", f"{base}/checkpoint")
    return VersionLog(spark, f"{base}/log").current(CLEANED_COLUMNS)


def stream_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bookings per product line from the streamed order lines, late rows set aside."""
    base = _place(spark, "stream_daily_bookings", data_dir)
    stream = S.order_line_stream(spark, data_dir)
    cleaned = S.clean_stream(stream, *_reference(spark, data_dir))
    S.run_daily_bookings(cleaned, f"{base}/out", f"{base}/checkpoint")
    return S.daily_bookings(spark, f"{base}/out")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

STREAM_CLEAN_ORDER_LINES_SQL = CLEANED_ORDER_LINES_SQL

UPSERT_CURRENT_ORDER_LINES_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY LOADED_AT DESC) AS _rn
  FROM cleaned) WHERE _rn = 1
""")

STREAM_UPSERT_ORDER_LINES_SQL = UPSERT_CURRENT_ORDER_LINES_SQL

STREAM_DAILY_BOOKINGS_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT CAST(ORDERDATE AS DATE) AS DAY, PRODUCTLINE, count(*) AS LINES, sum(QUANTITYORDERED) AS QUANTITY,
       sum(SALES) AS SALES,
       CAST(sum(CASE WHEN lower(STATUS) IN ('shipped', 'resolved') THEN 1 ELSE 0 END) AS BIGINT) AS CLOSED
FROM cleaned
WHERE ORDERDATE IS NOT NULL
  AND NOT (epoch_us(LOADED_AT) - epoch_us(timezone('UTC', ORDERDATE)) > 35 * 86400000000)
GROUP BY CAST(ORDERDATE AS DATE), PRODUCTLINE
""")


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines the daily-bookings stream set aside because they landed over 35 days after the order."""
    base = _place(spark, "stream_daily_bookings", data_dir)
    stream = S.order_line_stream(spark, data_dir)
    S.run_daily_bookings(S.clean_stream(stream, *_reference(spark, data_dir)), f"{base}/out", f"{base}/checkpoint")
    return S.late_rows(spark, f"{base}/out").select(*CLEANED_COLUMNS)


def final_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bookings of the days no on-time order line can still change."""
    base = _place(spark, "stream_daily_bookings", data_dir)
    stream = S.order_line_stream(spark, data_dir)
    S.run_daily_bookings(S.clean_stream(stream, *_reference(spark, data_dir)), f"{base}/out", f"{base}/checkpoint")
    return S.final_daily_bookings(spark, f"{base}/out")


LATE_ORDER_LINES_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT * FROM cleaned
WHERE ORDERDATE IS NOT NULL AND epoch_us(LOADED_AT) - epoch_us(timezone('UTC', ORDERDATE)) > 35 * 86400000000
""")

FINAL_DAILY_BOOKINGS_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT CAST(ORDERDATE AS DATE) AS DAY, PRODUCTLINE, count(*) AS LINES, sum(QUANTITYORDERED) AS QUANTITY,
       sum(SALES) AS SALES,
       CAST(sum(CASE WHEN lower(STATUS) IN ('shipped', 'resolved') THEN 1 ELSE 0 END) AS BIGINT) AS CLOSED
FROM cleaned
WHERE ORDERDATE IS NOT NULL
  AND NOT (epoch_us(LOADED_AT) - epoch_us(timezone('UTC', ORDERDATE)) > 35 * 86400000000)
GROUP BY CAST(ORDERDATE AS DATE), PRODUCTLINE
HAVING CAST(ORDERDATE AS DATE) + INTERVAL 36 DAY <= (SELECT CAST(max(LOADED_AT) AS DATE) FROM cleaned)
""")


def late_load_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's order lines that first landed over 35 days after the order.

    A line counts by its earliest load, so sending it again makes no line late.
    """
    first = cleaned_lines(spark, data_dir).groupBy("ORDERNUMBER", "ORDERLINENUMBER").agg(
        F.min_by(F.struct("CUSTOMERNAME", "ORDERDATE", "LOADED_AT"), "LOADED_AT").alias("first")).select("first.*")
    lines = first.where("ORDERDATE IS NOT NULL").groupBy("CUSTOMERNAME").agg(
        F.count(F.lit(1)).alias("LINES"), F.count_if(S.loads_late()).alias("LATE_LINES"))
    return lines.withColumn("LATE_RATE", F.col("LATE_LINES") / F.col("LINES"))


LATE_LOAD_RATE_BY_CUSTOMER_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT CUSTOMERNAME, count(*) AS LINES, count(*) FILTER (late) AS LATE_LINES,
       count(*) FILTER (late) / count(*) AS LATE_RATE
FROM (SELECT *, epoch_us(LOADED_AT) - epoch_us(timezone('UTC', ORDERDATE)) > 35 * 86400000000 AS late
      FROM cleaned QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY LOADED_AT) = 1)
WHERE ORDERDATE IS NOT NULL
GROUP BY CUSTOMERNAME
""")
