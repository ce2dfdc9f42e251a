"""Headered CSV sources and sinks.

The raw sales export arrives as headered CSV, usually Latin-1; the model-ready
table leaves as a headered UTF-8 CSV folder for downstream tools. Text is read
with a declared all-text schema and typed explicitly, so no type is ever
inferred, phone and postal codes stay text, and the null rules are the same on
every cluster.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_INSTANT,
    "timestampNTZFormat": ISO_LOCAL,
}


def write_csv(df: DataFrame, path: str, encoding: str = UTF_8) -> None:
    """Headered CSV folder at ``path`` (replacing an earlier one): doubled-quote escaping,
    nulls as empty fields, text written exactly (no white space trimmed), timestamps as
    ISO-8601, doubles in Java's round-trip decimal form (infinity as ``Infinity``)."""
    (df.write.mode("overwrite").options(**_CSV_OPTIONS).option("encoding", encoding)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


# Stands for a quoted empty field while a file is read; an unquoted one is null.
_EMPTY = "\x00"


def _spans_lines(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether a quoted field holds a line break: the line where it starts has an odd number of quotes."""
    quotes = F.octet_length("value") - F.octet_length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str | list[str], columns: list[str], encoding: str = UTF_8,
                  check_header: bool = True) -> DataFrame:
    """Read a headered CSV with every column as text (declared, never inferred).

    A quoted empty field is an empty text and an unquoted one is null. Without
    ``check_header``, ``columns`` count by position whatever the header says.
    Large files are divided among tasks, unless a field holds a line break.
    """
    whole_files = encoding not in (LATIN_1, UTF_8) or _spans_lines(spark, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).options(**_CSV_OPTIONS).option("encoding", encoding)
            .option("multiLine", str(whole_files).lower()).option("nullValue", "").option("emptyValue", _EMPTY).option("enforceSchema", str(not check_header).lower())
            .csv(path)).select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in columns])


def _typed(col: str, dtype: T.DataType, keep_empty: bool = False) -> F.Column:
    text = F.col(f"`{col}`")
    if isinstance(dtype, T.StringType):
        return text if keep_empty else F.when(text != "", text)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
        # text that is no number, such as the tokens for "missing", gives null
        value = text.try_cast(dtype)
        return F.nanvl(value, F.lit(None).cast(dtype)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else value
    if isinstance(dtype, T.TimestampType):
        return F.when(text != "", F.to_timestamp(text, ISO_INSTANT))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text != "", F.to_timestamp_ntz(text, F.lit(ISO_LOCAL)))
    return F.when(text != "", text.cast(dtype))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = UTF_8,
                   keep_empty: bool = False) -> DataFrame:
    """A headered CSV read as text and typed by ``schema``.

    Empty fields and empty strings become null; in numeric columns 'NaN', 'nan'
    and 'NA' become null too. Text columns keep every other value exactly,
    including 'NA', 'nan', accents and surrounding white space. With ``keep_empty``,
    quoted empty text stays as it is, so what ``write_csv`` wrote comes back exactly.
    """
    text = read_csv_text(spark, path, schema.fieldNames(), encoding)
    return text.select(*[_typed(f.name, f.dataType, keep_empty).alias(f.name) for f in schema.fields])


def header_of(line: str, file: str, wanted: list[str]) -> tuple[str, ...]:
    """The columns of a file in upper case and without white space around them, in their order.

    Raises ValueError, with the name of the file, if two are equal or one of ``wanted`` is missing.
    """
    names = tuple(name.strip().upper() for name in next(csv.reader([line.lstrip("\ufeff")])))
    repeated = sorted({n for n in names if names.count(n) > 1})
    missing = [n for n in wanted if n not in names]
    if repeated or missing:
        raise ValueError(f"{file}: repeated columns {repeated}, missing columns {missing}")
    return names


def read_mixed_csv(spark: SparkSession, folder: str, schema: T.StructType, encoding: str = UTF_8) -> DataFrame:
    """All CSV files below ``folder``, whose headers may differ in case, white space and order.

    Columns are matched by name; further ones are left out. Values are typed as in
    ``read_typed_csv``. Files with the same order of columns are read together.
    """
    # the first line of each file; other parts of a file are not looked at
    lines = spark.read.option("recursiveFileLookup", "true").text(folder) \
        .select("value", "_metadata.file_path", "_metadata.file_block_start",
                F.monotonically_increasing_id().alias("place")).where("file_block_start = 0") \
        .groupBy("file_path").agg(F.min_by("value", "place").alias("line")).collect()
    orders: dict[tuple[str, ...], list[str]] = {}
    for file, line in sorted((unquote(r.file_path), r.line) for r in lines):
        orders.setdefault(header_of(line, file, [n.upper() for n in schema.fieldNames()]), []).append(file)
    out = spark.createDataFrame([], schema)
    for names, files in orders.items():
        text = read_csv_text(spark, files, list(names), encoding, check_header=False)
        out = out.unionByName(text.select(*[_typed(f.name.upper(), f.dataType).alias(f.name) for f in schema.fields]))
    return out
