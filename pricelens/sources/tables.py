"""Declared schemas of the input tables and a reader that never infers types.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with
the declared schema keeps phone and postal codes as text and lets the Parquet
scan prune columns and push filters down.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("ORDERNUMBER", T.LongType()),
    T.StructField("QUANTITYORDERED", T.IntegerType()),
    T.StructField("PRICEEACH", T.DoubleType()),
    T.StructField("ORDERLINENUMBER", T.IntegerType()),
    T.StructField("SALES", T.DoubleType()),
    T.StructField("ORDERDATE", T.StringType()),
    T.StructField("STATUS", T.StringType()),
    T.StructField("QTR_ID", T.IntegerType()),
    T.StructField("MONTH_ID", T.IntegerType()),
    T.StructField("YEAR_ID", T.IntegerType()),
    T.StructField("PRODUCTLINE", T.StringType()),
    T.StructField("MSRP", T.DoubleType()),
    T.StructField("PRODUCTCODE", T.StringType()),
    T.StructField("CUSTOMERNAME", T.StringType()),
    T.StructField("PHONE", T.StringType()),
    T.StructField("ADDRESSLINE1", T.StringType()),
    T.StructField("ADDRESSLINE2", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("POSTALCODE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("TERRITORY", T.StringType()),
    T.StructField("CONTACTLASTNAME", T.StringType()),
    T.StructField("CONTACTFIRSTNAME", T.StringType()),
    T.StructField("DEALSIZE", T.StringType()),
    T.StructField("LOADED_AT", T.TimestampType()),
])

DEAL_REQUESTS = T.StructType([
    T.StructField("REQUEST_ID", T.LongType()),
    T.StructField("REQUESTED_AT", T.TimestampType()),
    T.StructField("PRODUCTLINE", T.StringType()),
    T.StructField("QUANTITYORDERED", T.DoubleType()),
    T.StructField("MSRP", T.DoubleType()),
    T.StructField("PRICEEACH", T.DoubleType()),
    T.StructField("MONTH_ID", T.DoubleType()),
    T.StructField("YEAR_ID", T.DoubleType()),
    T.StructField("DISCOUNT_PCT_CLIPPED", T.DoubleType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("MODEL", T.StringType()),
    T.StructField("SPLIT", T.StringType()),
    T.StructField("ORDERNUMBER", T.LongType()),
    T.StructField("ORDERLINENUMBER", T.IntegerType()),
    T.StructField("LABEL", T.IntegerType()),
    T.StructField("DISCOUNT_PCT_CLIPPED", T.DoubleType()),
    T.StructField("DEAL_SIZE", T.DoubleType()),
    T.StructField("P_CLOSED", T.DoubleType()),
    T.StructField("P_LOST", T.DoubleType()),
    T.StructField("P_PENDING", T.DoubleType()),
    T.StructField("P_WON", T.DoubleType()),
])

GAZETTEER = T.StructType([
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
])

DIAL_RULES = T.StructType([
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("CALLING_CODE", T.StringType()),
    T.StructField("TRUNK_RULE", T.StringType()),
])

AREA_CODES = T.StructType([
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("AREA_CODE", T.StringType()),
])

SCORE_WEIGHTS = T.StructType([
    T.StructField("MODEL", T.StringType()),
    T.StructField("CLASS", T.IntegerType()),
    T.StructField("FEATURE", T.StringType()),
    T.StructField("WEIGHT", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "deal_requests": DEAL_REQUESTS,
    "model_scores": MODEL_SCORES,
    "gazetteer": GAZETTEER,
    "dial_rules": DIAL_RULES,
    "area_codes": AREA_CODES,
    "score_weights": SCORE_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
