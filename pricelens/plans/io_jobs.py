"""Import and export jobs: the raw sales CSV in, the model-ready CSV out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import V2_COLUMNS, model_ready_v2
from ..session import job_path
from ..sources.csv_files import LATIN_1, UTF_8, read_mixed_csv, read_typed_csv, write_csv
from ..sources.parquet_sink import write_table
from ..sources.tables import ORDER_LINES
from .inputs import DEAL_ROWS_SQL, cleaned_lines

MODEL_READY_CSV = "model_ready_v2_csv"


def ingest_sales_csv(spark: SparkSession, csv_path: str, out_path: str, encoding: str = LATIN_1) -> DataFrame:
    """Load a headered sales CSV export into typed order lines, write them as Parquet and return them."""
    write_table(read_typed_csv(spark, csv_path, ORDER_LINES, encoding), out_path)
    return spark.read.parquet(out_path)


def ingest_mixed_exports(spark: SparkSession, folder: str, out_path: str, encoding: str = LATIN_1) -> DataFrame:
    """Load a folder of sales CSV exports with differing headers into one typed order-line table.

    A file that lacks a column, or has one twice, is rejected by name before anything is written.
    """
    write_table(read_mixed_csv(spark, folder, ORDER_LINES, encoding), out_path)
    return spark.read.parquet(out_path)


def export_model_ready_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready v2 table as a headered UTF-8 CSV folder and return it read back."""
    rows = model_ready_v2(cleaned_lines(spark, data_dir))
    path = job_path(spark, MODEL_READY_CSV, data_dir)
    write_csv(rows.select(*V2_COLUMNS), path, UTF_8)
    return read_typed_csv(spark, path, rows.select(*V2_COLUMNS).schema, UTF_8, keep_empty=True)


EXPORT_MODEL_READY_CSV_SQL = DEAL_ROWS_SQL
