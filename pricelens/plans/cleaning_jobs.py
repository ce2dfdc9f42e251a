"""Cleaning jobs: the cleaned sales table and the lookups and reports around it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning as C
from ..operators.features import discount_close_labels as _labels
from ..operators.profiling import null_profile as _null_profile
from ..session import job_path
from ..sources.parquet_sink import write_table
from ..sources.tables import ORDER_LINES
from .inputs import (CLEANED_ORDER_LINES_SQL, PHONE_CTES, PLACE_COORDINATES_CTE, TIDY_LINES_CTE,
                     cleaned_lines, table, with_stage)

log = logging.getLogger(__name__)

CLEANED_TABLE = "cleaned_order_lines"


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order lines, write the cleaned table (replacing an earlier one) and its null profile.

    Returns the written table.
    """
    path = job_path(spark, CLEANED_TABLE, data_dir)
    write_table(cleaned_lines(spark, data_dir), path)
    cleaned = spark.read.parquet(path)
    profile_path = job_path(spark, f"{CLEANED_TABLE}_null_profile", data_dir)
    write_table(_null_profile(cleaned), profile_path)
    worst = spark.read.parquet(profile_path).orderBy("RANK").limit(5).collect()
    log.info("cleaned order lines: most missing columns %s",
             [(r["COLUMN"], round(r["NULL_FRACTION"] or 0.0, 4)) for r in worst])
    return cleaned


CLEAN_ORDER_LINES_SQL = CLEANED_ORDER_LINES_SQL


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """E.164 form of every distinct (phone, country, city) of the order lines."""
    return C.normalize_phones(table(spark, data_dir, "order_lines"), table(spark, data_dir, "dial_rules"),
                              table(spark, data_dir, "area_codes"))


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line (repeats kept) with the gazetteer coordinates of its place."""
    lines = C.tidy_places(table(spark, data_dir, "order_lines"))
    return C.attach_coordinates(lines, table(spark, data_dir, "gazetteer")).select(
        "ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places of the order lines with their lookup text and line counts."""
    return C.distinct_locations(table(spark, data_dir, "order_lines"))


def report_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coordinate column, the distinct places of cleaned lines without a coordinate."""
    return C.missing_coordinates(cleaned_lines(spark, data_dir))


def discount_close_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded discount percentage and closed label of every cleaned line."""
    return _labels(cleaned_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw order lines, worst first."""
    return _null_profile(table(spark, data_dir, "order_lines"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

NORMALIZE_PHONES_SQL = f"""
WITH {TIDY_LINES_CTE},
{PHONE_CTES}
SELECT DISTINCT _raw_phone AS PHONE, COUNTRY, CITY, PHONE AS PHONE_E164 FROM _h
"""

ATTACH_COORDINATES_SQL = f"""
WITH {TIDY_LINES_CTE},
{PLACE_COORDINATES_CTE}
SELECT t.ORDERNUMBER, t.ORDERLINENUMBER, t.LOADED_AT, t.CITY, t.STATE, t.COUNTRY, g.LATITUDE, g.LONGITUDE
FROM _t t LEFT JOIN _gz g
  ON g.CITY = t.CITY AND g.COUNTRY = t.COUNTRY AND g.STATE IS NOT DISTINCT FROM t.STATE
"""

DISTINCT_LOCATIONS_SQL = f"""
WITH {TIDY_LINES_CTE}
SELECT CITY, STATE, COUNTRY,
       concat_ws(', ', CITY, CASE WHEN STATE <> '' THEN STATE END, COUNTRY) AS SEARCH_KEY,
       count(*) AS LINES
FROM _t GROUP BY CITY, STATE, COUNTRY
"""

REPORT_MISSING_COORDINATES_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT DISTINCT 'LATITUDE' AS "COLUMN", CITY, COUNTRY FROM cleaned WHERE LATITUDE IS NULL
UNION
SELECT DISTINCT 'LONGITUDE' AS "COLUMN", CITY, COUNTRY FROM cleaned WHERE LONGITUDE IS NULL
""")

DISCOUNT_CLOSE_LABELS_SQL = with_stage("cleaned", CLEANED_ORDER_LINES_SQL, """
SELECT ORDERNUMBER, ORDERLINENUMBER, LOADED_AT,
       CASE WHEN MSRP IS NULL OR PRICEEACH IS NULL OR MSRP = 0 THEN 0.0
            ELSE coalesce(round_even(((MSRP - PRICEEACH) / MSRP) * 100 * 100, 0) / 100, 0.0) END
         AS DISCOUNT_PERCENTAGE,
       CASE WHEN lower(STATUS) IN ('shipped', 'resolved') THEN 1 ELSE 0 END AS IS_CLOSED
FROM cleaned
""")


def _null_count_sql(name: str, dtype: str) -> str:
    test = f"{name} IS NULL OR isnan({name})" if dtype == "double" else f"{name} IS NULL"
    return (f"SELECT '{name}' AS \"COLUMN\", '{dtype}' AS TYPE, count(*) AS ROWS, "
            f"CAST(sum(CASE WHEN {test} THEN 1 ELSE 0 END) AS BIGINT) AS NULLS FROM order_lines")


NULL_PROFILE_SQL = ("SELECT \"COLUMN\", TYPE, ROWS, NULLS, NULLS / ROWS AS NULL_FRACTION, "
                    "CAST(row_number() OVER (ORDER BY NULLS / ROWS DESC, \"COLUMN\") AS INTEGER) AS RANK FROM (\n"
                    + "\nUNION ALL\n".join(_null_count_sql(f.name, f.dataType.simpleString())
                                           for f in ORDER_LINES.fields) + ")")
