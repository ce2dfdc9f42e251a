"""Feature-table and profiling jobs over the cleaned lines and the deal rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import load_profiles as L
from ..operators import profiling as P
from ..operators.features import model_ready_v1, model_ready_v2
from ..operators.profiling import NUMERIC_DEAL_FEATURES, TEXT_COLUMNS
from ..operators.request_checks import validate_requests
from ..session import cut_lineage, job_path
from ..sources.parquet_sink import write_table
from .inputs import (CLEANED_ORDER_LINES_SQL, DEAL_ROWS_SQL, SEASONAL_ROWS_SQL, V1_ROWS_SQL, cleaned_lines,
                     deal_rows, seasonal_rows, table, v1_rows, with_stage)

log = logging.getLogger(__name__)

V1_TABLE = "model_ready_v1"
V2_TABLE = "model_ready_v2"


def _numeric_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric features of the deal rows, stored, as the profiles read them more than once."""
    return cut_lineage(deal_rows(spark, data_dir).select(*NUMERIC_DEAL_FEATURES))


def build_model_ready_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready v1 table and log its headline figures and bucket counts."""
    path = job_path(spark, V1_TABLE, data_dir)
    write_table(model_ready_v1(cleaned_lines(spark, data_dir)), path)
    table = spark.read.parquet(path)
    kpis = table.agg(F.count(F.lit(1)).alias("rows"), F.avg("IS_CLOSED").alias("closed_rate"),
                     F.sum("DISCOUNT_OUTLIER_FLAG").alias("outliers")).first()
    buckets = {r["DEAL_SIZE_BUCKETS"]: r["count"] for r in table.groupBy("DEAL_SIZE_BUCKETS").count().collect()}
    log.info("model-ready v1: %s rows, closed rate %s, %s outliers, buckets %s",
             kpis["rows"], kpis["closed_rate"], kpis["outliers"], buckets)
    return table


def build_model_ready_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready v2 deal rows and log rows, closed rate, outliers and price-ratio range."""
    path = job_path(spark, V2_TABLE, data_dir)
    write_table(model_ready_v2(cleaned_lines(spark, data_dir)), path)
    table = spark.read.parquet(path)
    k = P.dataset_kpis(table).first()
    log.info("model-ready v2: %s rows, closed rate %s, %s outliers, price ratio %s to %s",
             k["ROWS"], k["CLOSED_RATE"], k["OUTLIERS"], k["MIN_PRICE_RATIO"], k["MAX_PRICE_RATIO"])
    return table


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal feature rows of the three-class status model."""
    return seasonal_rows(spark, data_dir)


def dataset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_kpis(deal_rows(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(_numeric_deals(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with quartiles from percentile_approx (rank error at most 1e-4 * n)."""
    return P.describe_numeric(_numeric_deals(spark, data_dir), approximate=True)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_categorical(cleaned_lines(spark, data_dir))


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(cleaned_lines(spark, data_dir), "STATUS")


def quantile_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quantile_range(_numeric_deals(spark, data_dir))


def approx_quantile_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quantile_range(_numeric_deals(spark, data_dir), approximate=True)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_stats(_numeric_deals(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_stats(_numeric_deals(spark, data_dir), approximate=True)


def typical_deal_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.typical_deal(cut_lineage(v1_rows(spark, data_dir)))


def approx_typical_deal_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.typical_deal(cut_lineage(v1_rows(spark, data_dir)), approximate=True)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histograms(_numeric_deals(spark, data_dir))


def approx_deal_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_deal_size_buckets(deal_rows(spark, data_dir))


def closed_rate_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.closed_rate_by_discount_band(deal_rows(spark, data_dir))


def merge_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric deal feature per load month and over all loads.

    The loads' summaries are stored; the overall profile is read from them alone.
    """
    path = job_path(spark, "load_profiles", data_dir)
    rows = deal_rows(spark, data_dir).withColumn(L.LOAD, L.load_month())
    L.store_loads(L.summarize_loads(rows, NUMERIC_DEAL_FEATURES), path)
    return L.profile(spark.read.parquet(path))


def validate_deal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every pricing request; those that can't be priced go to a quarantine table."""
    deals = cut_lineage(deal_rows(spark, data_dir))
    place = job_path(spark, "validated_requests", data_dir)
    write_table(validate_requests(table(spark, data_dir, "deal_requests"), deals, P.quantile_range(deals)), f"{place}/all")
    checked = spark.read.parquet(f"{place}/all")
    write_table(checked.where("VERDICT = 'incomplete'"), f"{place}/quarantine")
    return checked.select("REQUEST_ID", "VERDICT", "PROBLEMS")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

BUILD_MODEL_READY_V1_SQL = V1_ROWS_SQL
BUILD_MODEL_READY_V2_SQL = DEAL_ROWS_SQL
SEASONAL_FEATURES_SQL = SEASONAL_ROWS_SQL

DATASET_KPIS_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, """
SELECT count(*) AS ROWS, avg(IS_CLOSED) AS CLOSED_RATE, CAST(sum(DISCOUNT_OUTLIER_FLAG) AS BIGINT) AS OUTLIERS,
       min(PRICE_TO_MSRP_RATIO) AS MIN_PRICE_RATIO, max(PRICE_TO_MSRP_RATIO) AS MAX_PRICE_RATIO,
       CAST(min(MONTH_ID) AS INTEGER) AS MIN_MONTH, CAST(max(MONTH_ID) AS INTEGER) AS MAX_MONTH
FROM deal_rows
""")


def _per_column(template: str, columns=NUMERIC_DEAL_FEATURES) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


DESCRIBE_NUMERIC_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, _per_column("""
SELECT '{c}' AS "COLUMN", count({c}) AS COUNT, avg({c}) AS MEAN, stddev_samp({c}) AS STD, min({c}) AS MIN,
       quantile_cont({c}, 0.25) AS Q25, quantile_cont({c}, 0.5) AS Q50, quantile_cont({c}, 0.75) AS Q75,
       max({c}) AS MAX
FROM deal_rows"""))

QUANTILE_RANGE_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, _per_column("""
SELECT '{c}' AS "COLUMN", quantile_cont({c}, 0.01) AS LO, quantile_cont({c}, 0.99) AS HI FROM deal_rows"""))

BOX_STATS_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, _per_column("""
SELECT "COLUMN", Q1, MEDIAN, Q3, IQR, WHISKER_LO, WHISKER_HI,
       (SELECT count(*) FROM deal_rows WHERE {c} < WHISKER_LO OR {c} > WHISKER_HI) AS OUTLIERS
FROM (
  SELECT "COLUMN", Q1, MEDIAN, Q3, IQR,
         (SELECT min({c}) FROM deal_rows WHERE {c} >= Q1 - 1.5 * IQR) AS WHISKER_LO,
         (SELECT max({c}) FROM deal_rows WHERE {c} <= Q3 + 1.5 * IQR) AS WHISKER_HI
  FROM (SELECT '{c}' AS "COLUMN", quantile_cont({c}, 0.25) AS Q1, quantile_cont({c}, 0.5) AS MEDIAN,
               quantile_cont({c}, 0.75) AS Q3, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS IQR
        FROM deal_rows))"""))

FEATURE_HISTOGRAMS_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, _per_column("""
SELECT '{c}' AS "COLUMN", CAST(b.BIN AS INTEGER) AS BIN, r.lo + b.BIN * r.w AS BIN_LO,
       r.lo + (b.BIN + 1) * r.w AS BIN_HI, count(v.x) AS COUNT, count(v.x) / (r.n * r.w) AS DENSITY
FROM (SELECT lo, hi, (hi - lo) / 30 AS w, n FROM (
        SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
               CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi,
               count({c}) AS n FROM deal_rows)) r
CROSS JOIN range(30) b(BIN)
LEFT JOIN (SELECT {c} AS x FROM deal_rows WHERE {c} IS NOT NULL) v
  ON list_sum([CASE WHEN v.x >= r.lo + i * r.w THEN 1 ELSE 0 END FOR i IN range(1, 30)]) = b.BIN
GROUP BY b.BIN, r.lo, r.w, r.n"""))

DESCRIBE_CATEGORICAL_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, _per_column("""
SELECT '{c}' AS "COLUMN", count({c}) AS COUNT, count(DISTINCT {c}) AS UNIQUE,
       (SELECT {c} FROM cleaned WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS TOP,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM cleaned WHERE {c} IS NOT NULL GROUP BY {c})), 0)
         AS FREQ
FROM cleaned""", TEXT_COLUMNS))

STATUS_VALUE_COUNTS_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT STATUS, count(*) AS LINES, count(*) / sum(count(*)) OVER () AS SHARE,
       CAST(row_number() OVER (ORDER BY count(*) DESC, STATUS ASC NULLS LAST) AS INTEGER) AS RANK
FROM cleaned GROUP BY STATUS
""")

TYPICAL_DEAL_BY_PRODUCT_LINE_SQL = with_stage("v1", V1_ROWS_SQL, """
SELECT PRODUCTLINE, CAST(trunc(quantile_cont(QUANTITYORDERED, 0.5)) AS INTEGER) AS QUANTITYORDERED,
       quantile_cont(MSRP, 0.5) AS MSRP, quantile_cont(PRICEEACH, 0.5) AS PRICEEACH,
       (SELECT MONTH_ID FROM v1 x WHERE x.PRODUCTLINE = v.PRODUCTLINE GROUP BY MONTH_ID
        ORDER BY count(*) DESC, MONTH_ID LIMIT 1) AS MONTH_ID,
       (SELECT YEAR_ID FROM v1 x WHERE x.PRODUCTLINE = v.PRODUCTLINE GROUP BY YEAR_ID
        ORDER BY count(*) DESC, YEAR_ID LIMIT 1) AS YEAR_ID,
       count(*) AS LINES
FROM v1 v GROUP BY PRODUCTLINE
""")

CLOSED_RATE_BY_DISCOUNT_BAND_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, """
SELECT PRODUCTLINE, 5 * floor(DISCOUNT_PCT_CLIPPED / 5) AS BAND_LO, count(*) AS DEALS,
       CAST(sum(IS_CLOSED) AS BIGINT) AS CLOSED, sum(IS_CLOSED) / count(*) AS CLOSED_RATE,
       avg(DEAL_SIZE) AS MEAN_DEAL_SIZE
FROM deal_rows GROUP BY PRODUCTLINE, 5 * floor(DISCOUNT_PCT_CLIPPED / 5)
""")

VALIDATE_DEAL_REQUESTS_SQL = f"""
WITH deal_rows AS ({DEAL_ROWS_SQL}),
bounds AS ({" UNION ALL ".join(f"""
  SELECT '{c}' AS c, quantile_cont({c}, 0.01) - 1e-6 AS lo, quantile_cont({c}, 0.99) + 1e-6 AS hi FROM deal_rows"""
                               for c in ("QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED"))}),
r AS (SELECT DISTINCT ON (REQUEST_ID) * FROM deal_requests),
p AS (
  SELECT REQUEST_ID,
    concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END"
                              for c in ("QUANTITYORDERED", "MSRP", "PRICEEACH", "MONTH_ID", "YEAR_ID"))}) AS gaps,
    concat_ws(',',
      CASE WHEN PRODUCTLINE IS NULL OR PRODUCTLINE NOT IN (SELECT PRODUCTLINE FROM deal_rows) THEN 'PRODUCTLINE' END,
      {", ".join(f"CASE WHEN {c} < (SELECT lo FROM bounds WHERE c = '{c}') OR {c} > (SELECT hi FROM bounds WHERE c = '{c}')"
                 f" THEN '{c}' END" for c in ("QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED"))},
      CASE WHEN MONTH_ID NOT IN (SELECT MONTH_ID FROM deal_rows) THEN 'MONTH_ID' END,
      CASE WHEN YEAR_ID < (SELECT min(YEAR_ID) FROM deal_rows) THEN 'YEAR_ID' END) AS oddities
  FROM r)
SELECT REQUEST_ID, CASE WHEN gaps <> '' THEN 'incomplete' WHEN oddities <> '' THEN 'unusual' ELSE 'ok' END AS VERDICT,
       CASE WHEN gaps <> '' THEN gaps ELSE oddities END AS PROBLEMS
FROM p
"""
