"""Column-level table operations used around the cleaning and feature jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text a number column may hold: optional sign, digits with an optional decimal
# point, an optional exponent. Anything else (including Spark-accepted forms
# such as '1d') is not a number.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def drop_columns(df: DataFrame, columns: Sequence[str], if_present: bool = False) -> DataFrame:
    """Drop columns; a missing one is an error unless ``if_present``."""
    missing = [c for c in columns if c not in df.columns]
    if missing and not if_present:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*[c for c in columns if c in df.columns])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and upper-case the headers; two headers that become equal are an error."""
    names = [c.strip().upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text or numbers to double; text that is not a plain decimal number, and NaN, become null."""
    out = {}
    for c in columns:
        text = F.trim(F.col(c).cast("string"))
        value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
        out[c] = F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)
    return df.withColumns(out)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts (under ANSI mode a value that does not fit fails the job)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def fill_territory(df: DataFrame, countries: Sequence[str] = ("USA", "Canada"), value: str = "NA") -> DataFrame:
    """A null TERRITORY becomes ``value`` on rows of the given countries; other rows keep theirs."""
    fill = F.col("TERRITORY").isNull() & F.col("COUNTRY").isin(*countries)
    return df.withColumn("TERRITORY", F.when(fill, F.lit(value)).otherwise(F.col("TERRITORY")))


def attach_by_key(df: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Many-to-one lookup of ``columns`` from ``source`` by ``key`` (one source row per key)."""
    return df.join(source.select(*key, *columns).dropDuplicates(list(key)), list(key), "left")


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ("ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT")) -> DataFrame:
    """The first ``n`` rows in key order (a distributed top-n)."""
    return df.orderBy(*order).limit(n)
