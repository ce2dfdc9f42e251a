"""Shared input stages of the jobs, built from a folder of input tables.

Every job reads the raw tables of ``data_dir`` and derives what it needs:
cleaned order lines, the model-ready tables, the seasonal rows. Each stage is
a lazy plan; only the jobs that return the deal-size bucket compute its exact
edges first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import CITY_CORRECTIONS, WHITE_SPACE
from ..operators.cleaning import clean_order_lines
from ..operators.features import model_ready_v1, model_ready_v2, seasonal_features
from ..sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines (lazy)."""
    return clean_order_lines(table(spark, data_dir, "order_lines"), table(spark, data_dir, "gazetteer"),
                             table(spark, data_dir, "dial_rules"), table(spark, data_dir, "area_codes"))


def v1_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the model-ready v1 table, without the size bucket (lazy)."""
    return model_ready_v1(cleaned_lines(spark, data_dir), buckets=False)


def deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the model-ready v2 table (the deal rows), without the size bucket (lazy)."""
    return model_ready_v2(cleaned_lines(spark, data_dir), buckets=False)


def seasonal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal rows with a known status and the seasonal features."""
    return seasonal_features(deal_rows(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the shared stages, over views named like the input
# tables. The job tests compare each job with SQL built from these.
# ---------------------------------------------------------------------------

def _strip_sql(col: str) -> str:
    return f"trim({col}, '{WHITE_SPACE}')"


def _city_sql(col: str) -> str:
    cases = " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in CITY_CORRECTIONS.items())
    return f"CASE {col} {cases} ELSE {col} END"


def _nan_sql(col: str) -> str:
    return f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"


# Order lines with stripped text and corrected cities (and the raw phone kept).
TIDY_LINES_CTE = f"""_t AS (
  SELECT ORDERNUMBER, QUANTITYORDERED, PRICEEACH, ORDERLINENUMBER, SALES, ORDERDATE,
         {_strip_sql('STATUS')} AS STATUS, QTR_ID, MONTH_ID, YEAR_ID,
         {_strip_sql('PRODUCTLINE')} AS PRODUCTLINE, MSRP, {_strip_sql('PRODUCTCODE')} AS PRODUCTCODE,
         CUSTOMERNAME, PHONE AS _raw_phone, {_strip_sql('PHONE')} AS _ps,
         {_city_sql(_strip_sql('CITY'))} AS CITY,
         {_strip_sql('STATE')} AS STATE, {_strip_sql('COUNTRY')} AS COUNTRY, TERRITORY, LOADED_AT
  FROM order_lines)"""

# E.164 phone of every tidy line (_h.PHONE): rules and area codes joined, the
# longest '+' calling code by a correlated lookup.
PHONE_CTES = """_p AS (
  SELECT *, CASE WHEN _ps IS NULL OR _ps = '' OR lower(_ps) = 'nan' THEN NULL
                 ELSE regexp_replace(_ps, '[^0-9]', '', 'g') END AS _digits,
         CASE WHEN _ps IS NULL OR _ps = '' OR lower(_ps) = 'nan' THEN false
              ELSE starts_with(_ps, '+') END AS _plus
  FROM _t),
_r AS (
  SELECT _p.*, r.CALLING_CODE AS _code, r.TRUNK_RULE AS _rule, a.AREA_CODE AS _area,
         (SELECT max_by(c.CALLING_CODE, length(c.CALLING_CODE)) FROM dial_rules c
           WHERE length(c.CALLING_CODE) > 0 AND starts_with(_p._digits, c.CALLING_CODE)) AS _pcode
  FROM _p
  LEFT JOIN dial_rules r ON r.COUNTRY = _p.COUNTRY
  LEFT JOIN (SELECT DISTINCT COUNTRY, CITY, AREA_CODE FROM area_codes) a
         ON a.COUNTRY = _p.COUNTRY AND a.CITY = _p.CITY),
_d AS (
  SELECT *, CASE WHEN (_rule = 'drop_zero' AND starts_with(_digits, '0'))
                   OR (_rule = 'france_10digit' AND starts_with(_digits, '0') AND length(_digits) = 10)
                 THEN substr(_digits, 2) ELSE _digits END AS _dom0
  FROM _r),
_e AS (
  SELECT *, CASE WHEN length(_dom0) <= 8 AND _area IS NOT NULL AND _area <> ''
                      AND NOT starts_with(_dom0, _area) THEN _area || _dom0 ELSE _dom0 END AS _dom,
            substr(_digits, length(_pcode) + 1) AS _pnat
  FROM _d),
_f AS (
  SELECT *, CASE WHEN _digits IS NULL OR _digits = '' THEN NULL
                 WHEN _plus THEN CASE WHEN _pcode IS NULL OR _pnat = '' THEN NULL ELSE _pcode END
                 ELSE _code END AS _fcode,
            CASE WHEN _plus THEN _pnat ELSE _dom END AS _fnat0
  FROM _e),
_g AS (
  SELECT *, CASE WHEN _fcode = '1' AND length(_fnat0) = 11 AND starts_with(_fnat0, '1')
                 THEN substr(_fnat0, 2) ELSE _fnat0 END AS _fnat
  FROM _f),
_h AS (
  SELECT *, CASE WHEN _fcode IS NOT NULL AND _fcode <> '' AND length(_fnat) >= 8
                      AND (_fcode <> '1' OR length(_fnat) = 10)
                 THEN '+' || _fcode || _fnat ELSE '' END AS PHONE
  FROM _g)"""

# One gazetteer row per place: the smallest latitude, then longitude.
PLACE_COORDINATES_CTE = """_gz AS (
  SELECT CITY, STATE, COUNTRY, LATITUDE, LONGITUDE FROM (
    SELECT *, row_number() OVER (PARTITION BY CITY, STATE, COUNTRY ORDER BY LATITUDE, LONGITUDE) AS _rn
    FROM gazetteer) WHERE _rn = 1)"""

# The cleaned sales table: tidy text, phones, coordinates, dates, numbers,
# territory, then distinct rows.
CLEANED_ORDER_LINES_SQL = f"""
WITH {TIDY_LINES_CTE},
{PHONE_CTES},
{PLACE_COORDINATES_CTE}
SELECT DISTINCT h.ORDERNUMBER, {_nan_sql('h.QUANTITYORDERED')} AS QUANTITYORDERED,
       {_nan_sql('h.PRICEEACH')} AS PRICEEACH, h.ORDERLINENUMBER, {_nan_sql('h.SALES')} AS SALES,
       CASE WHEN regexp_full_match(h.ORDERDATE, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
            THEN try_strptime(h.ORDERDATE, '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(h.ORDERDATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(h.ORDERDATE, '%Y-%m-%d') END AS ORDERDATE,
       h.STATUS, h.QTR_ID, h.MONTH_ID, h.YEAR_ID, h.PRODUCTLINE, {_nan_sql('h.MSRP')} AS MSRP,
       h.PRODUCTCODE, h.CUSTOMERNAME, h.PHONE, h.CITY, h.STATE, h.COUNTRY,
       CASE WHEN h.TERRITORY IS NULL AND h.COUNTRY IN ('USA', 'Canada') THEN 'NA' ELSE h.TERRITORY END
         AS TERRITORY,
       g.LATITUDE, g.LONGITUDE, h.LOADED_AT
FROM _h h LEFT JOIN _gz g
  ON g.CITY = h.CITY AND g.COUNTRY = h.COUNTRY AND g.STATE IS NOT DISTINCT FROM h.STATE
"""

# Discount features and the rows the models need; v1 keeps a null quarter.
_KEPT_ROWS_SQL = """
SELECT *, PRICEEACH * QUANTITYORDERED AS DEAL_SIZE FROM (
  SELECT *, CASE WHEN DISCOUNT_PERCENTAGE < -10 OR DISCOUNT_PERCENTAGE > 50 THEN 1 ELSE 0 END
              AS DISCOUNT_OUTLIER_FLAG,
            CASE WHEN DISCOUNT_PERCENTAGE IS NOT NULL
                 THEN least(greatest(DISCOUNT_PERCENTAGE, -10.0), 50.0) END AS DISCOUNT_PCT_CLIPPED
  FROM (
    SELECT *, CASE WHEN MSRP = 0 THEN (CASE WHEN MSRP - PRICEEACH > 0 THEN 'Infinity'::DOUBLE
                                            WHEN MSRP - PRICEEACH < 0 THEN '-Infinity'::DOUBLE END)
                   ELSE ((MSRP - PRICEEACH) / MSRP) * 100 END AS DISCOUNT_PERCENTAGE,
              CASE WHEN lower(STATUS) IN ('shipped', 'resolved') THEN 1 ELSE 0 END AS IS_CLOSED
    FROM cleaned))
WHERE PRODUCTLINE IS NOT NULL AND QUANTITYORDERED IS NOT NULL AND MSRP IS NOT NULL
  AND PRICEEACH IS NOT NULL AND DISCOUNT_PCT_CLIPPED IS NOT NULL AND MONTH_ID IS NOT NULL
  AND YEAR_ID IS NOT NULL {extra}
"""

_BUCKET_SQL = """CASE WHEN DEAL_SIZE <= (SELECT quantile_cont(DEAL_SIZE, 0.33) FROM kept) THEN 'Small'
     WHEN DEAL_SIZE <= (SELECT quantile_cont(DEAL_SIZE, 0.66) FROM kept) THEN 'Medium'
     ELSE 'Large' END"""

V1_ROWS_SQL = f"""
WITH cleaned AS ({CLEANED_ORDER_LINES_SQL}),
kept AS ({_KEPT_ROWS_SQL.format(extra='')})
SELECT ORDERNUMBER, ORDERLINENUMBER, LOADED_AT, ORDERDATE, YEAR_ID, MONTH_ID, QTR_ID, PRODUCTLINE,
       QUANTITYORDERED, MSRP, PRICEEACH, DISCOUNT_PERCENTAGE, DISCOUNT_PCT_CLIPPED,
       DISCOUNT_OUTLIER_FLAG, STATUS, IS_CLOSED, DEAL_SIZE, {_BUCKET_SQL} AS DEAL_SIZE_BUCKETS
FROM kept
"""

DEAL_ROWS_SQL = f"""
WITH cleaned AS ({CLEANED_ORDER_LINES_SQL}),
kept AS ({_KEPT_ROWS_SQL.format(extra='AND QTR_ID IS NOT NULL')})
SELECT ORDERNUMBER, ORDERLINENUMBER, LOADED_AT, ORDERDATE, YEAR_ID, MONTH_ID, QTR_ID, PRODUCTLINE,
       QUANTITYORDERED, MSRP, PRICEEACH, DISCOUNT_PERCENTAGE, DISCOUNT_PCT_CLIPPED,
       DISCOUNT_OUTLIER_FLAG, STATUS, IS_CLOSED, DEAL_SIZE,
       CASE WHEN 1 + DEAL_SIZE > 0 THEN ln(1 + DEAL_SIZE) END AS LOG_DEAL_SIZE,
       CASE WHEN MSRP <> 0 THEN PRICEEACH / MSRP END AS PRICE_TO_MSRP_RATIO,
       CASE WHEN QTR_ID = 4 THEN 1 ELSE 0 END AS IS_Q4,
       CASE WHEN MONTH_ID = 12 THEN 1 ELSE 0 END AS IS_YEAR_END,
       {_BUCKET_SQL} AS DEAL_SIZE_BUCKETS,
       CASE replace(lower(STATUS), '-', ' ')
            WHEN 'shipped' THEN 2 WHEN 'resolved' THEN 2 WHEN 'on hold' THEN 1
            WHEN 'in progress' THEN 1 WHEN 'cancelled' THEN 0 WHEN 'disputed' THEN 0 END AS STATUS_CLASS
FROM kept WHERE MSRP > 0 AND PRICEEACH > 0
"""

SEASONAL_ROWS_SQL = f"""
WITH deal_rows AS ({DEAL_ROWS_SQL})
SELECT ORDERNUMBER, ORDERLINENUMBER, LOADED_AT, PRODUCTLINE, QUANTITYORDERED, MSRP, PRICEEACH,
       DISCOUNT_PCT_CLIPPED, LOG_DEAL_SIZE, PRICE_TO_MSRP_RATIO,
       sin(2 * pi() * MONTH_ID / 12) AS MONTH_SIN, cos(2 * pi() * MONTH_ID / 12) AS MONTH_COS,
       CAST(YEAR_ID AS VARCHAR) AS YEAR_CAT, CAST(QTR_ID AS VARCHAR) AS QTR_CAT, STATUS_CLASS
FROM deal_rows WHERE STATUS_CLASS IS NOT NULL
"""


def with_stage(name: str, sql: str, body: str) -> str:
    """``WITH name AS (sql) body`` - a query over one of the shared stages."""
    return f"WITH {name} AS ({sql})\n{body}"
