"""Profiles and summaries of order lines and deal rows.

Wide tables are unpivoted into ``(COLUMN, VALUE)`` pairs so one aggregation
(with map-side partial aggregation) serves every column; exact quantiles come
from the distributed rank operator in ``quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import approx_quantiles, exact_quantiles_wide, unpivot_values

# Numeric deal features that the summaries describe, in report order.
NUMERIC_DEAL_FEATURES = ("QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED", "DEAL_SIZE",
                         "LOG_DEAL_SIZE", "PRICE_TO_MSRP_RATIO")
# Text columns of the cleaned order lines that the categorical summary covers.
TEXT_COLUMNS = ("STATUS", "PRODUCTLINE", "PRODUCTCODE", "CUSTOMERNAME", "CITY", "STATE", "COUNTRY",
                "TERRITORY")
QUARTILES = (0.25, 0.5, 0.75)
SCENARIO_BOUNDS = (0.01, 0.99)
WHISKER_IQR = 1.5
HISTOGRAM_BINS = 30


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls (NaN counts as null in float columns), fraction, rank."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f.name))
    counted = df.agg(*aggs)
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("COLUMN"), F.lit(f.dataType.simpleString()).alias("TYPE"),
                 F.col(f.name).alias("NULLS")) for f in fields])).alias("_e")
    longer = counted.select(F.col("_rows").alias("ROWS"), entries).select("_e.COLUMN", "_e.TYPE", "ROWS",
                                                                          "_e.NULLS")
    longer = longer.withColumn("NULL_FRACTION", F.try_divide(F.col("NULLS").cast("double"), F.col("ROWS")))
    # One row per column of the input: the window covers a table of that size.
    rank = F.row_number().over(Window.orderBy(F.desc("NULL_FRACTION"), F.asc("COLUMN")))
    return longer.withColumn("RANK", rank.cast("int"))


def _pivot_quantiles(q: DataFrame, names: dict[float, str], by: Sequence[str] = ("COLUMN",)) -> DataFrame:
    cols = [F.max(F.when(F.col("P") == p, F.col("Q"))).alias(name) for p, name in names.items()]
    return q.groupBy(*by).agg(*cols)


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_DEAL_FEATURES,
                     approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """COUNT, MEAN, STD (sample), MIN, quartiles and MAX per numeric column."""
    longer = unpivot_values(df, columns).where(F.col("VALUE").isNotNull())
    moments = longer.groupBy("COLUMN").agg(
        F.count("VALUE").alias("COUNT"), F.avg("VALUE").alias("MEAN"), F.stddev_samp("VALUE").alias("STD"),
        F.min("VALUE").alias("MIN"), F.max("VALUE").alias("MAX"))
    q = (approx_quantiles(df, columns, QUARTILES, accuracy) if approximate
         else exact_quantiles_wide(df, columns, QUARTILES))
    quart = _pivot_quantiles(q, {0.25: "Q25", 0.5: "Q50", 0.75: "Q75"})
    return moments.join(quart, "COLUMN", "left").select(
        "COLUMN", "COUNT", "MEAN", "STD", "MIN", "Q25", "Q50", "Q75", "MAX")


def box_stats(df: DataFrame, columns: Sequence[str] = NUMERIC_DEAL_FEATURES,
              approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Quartiles, IQR, whiskers within 1.5 IQR and the number of values beyond them."""
    q = (approx_quantiles(df, columns, QUARTILES, accuracy) if approximate
         else exact_quantiles_wide(df, columns, QUARTILES))
    quart = _pivot_quantiles(q, {0.25: "Q1", 0.5: "MEDIAN", 0.75: "Q3"}).withColumn(
        "IQR", F.col("Q3") - F.col("Q1"))
    longer = unpivot_values(df, columns).where(F.col("VALUE").isNotNull())
    # One row per column: a table whose size is fixed by the column list.
    fenced = longer.join(F.broadcast(quart), "COLUMN")
    lo_fence = F.col("Q1") - WHISKER_IQR * F.col("IQR")
    hi_fence = F.col("Q3") + WHISKER_IQR * F.col("IQR")
    whiskers = fenced.groupBy("COLUMN").agg(
        F.min(F.when(F.col("VALUE") >= lo_fence, F.col("VALUE"))).alias("WHISKER_LO"),
        F.max(F.when(F.col("VALUE") <= hi_fence, F.col("VALUE"))).alias("WHISKER_HI"))
    outside = fenced.join(F.broadcast(whiskers), "COLUMN").groupBy("COLUMN").agg(
        F.sum(F.when((F.col("VALUE") < F.col("WHISKER_LO")) | (F.col("VALUE") > F.col("WHISKER_HI")), 1)
              .otherwise(0)).cast("bigint").alias("OUTLIERS"))
    return (quart.join(whiskers, "COLUMN").join(outside, "COLUMN")
            .select("COLUMN", "Q1", "MEDIAN", "Q3", "IQR", "WHISKER_LO", "WHISKER_HI", "OUTLIERS"))


def quantile_range(df: DataFrame, columns: Sequence[str] = NUMERIC_DEAL_FEATURES,
                   probs: Sequence[float] = SCENARIO_BOUNDS, approximate: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """LO and HI quantiles per column, the bounds of scenario and surface grids."""
    q = (approx_quantiles(df, columns, probs, accuracy) if approximate
         else exact_quantiles_wide(df, columns, probs))
    return _pivot_quantiles(q, {float(probs[0]): "LO", float(probs[1]): "HI"}).select("COLUMN", "LO", "HI")


def histograms(df: DataFrame, columns: Sequence[str] = NUMERIC_DEAL_FEATURES,
               bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins between min and max, closed on the left, the last closed on both sides.

    A value's bin is the number of inner edges ``lo + i * width`` at or below
    it, so bins agree exactly with the reported ``BIN_LO``; empty bins stay.
    """
    longer = unpivot_values(df, columns).where(F.col("VALUE").isNotNull())
    rng = longer.groupBy("COLUMN").agg(F.min("VALUE").alias("_min"), F.max("VALUE").alias("_max"),
                                       F.count("VALUE").alias("_n"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select("COLUMN", "_n",
                     F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                     F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # the edges ascend: every ``stride``-th one gives the stretch of a value, then only those within it are compared
    stride = math.isqrt(bins - 1) + 1

    def reached(edge: F.Column) -> F.Column:
        return F.col("VALUE") >= F.col("_lo") + edge * F.col("_w")

    stretch = sum((F.when(reached(F.lit(i)), stride).otherwise(0) for i in range(stride, bins, stride)), F.lit(0))
    binned = longer.join(F.broadcast(rng), "COLUMN").withColumn("_first", stretch)
    within = [F.when((F.col("_first") + i < bins) & reached(F.col("_first") + i), 1).otherwise(0) for i in range(1, stride)]
    binned = binned.withColumn("BIN", sum(within, F.col("_first")))
    counts = binned.groupBy("COLUMN", "BIN").agg(F.count(F.lit(1)).alias("COUNT"))
    grid = rng.select("COLUMN", "_n", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("BIN"))
    out = grid.join(counts, ["COLUMN", "BIN"], "left").withColumn("COUNT", F.coalesce("COUNT", F.lit(0)).cast("bigint"))
    return out.select(
        "COLUMN", F.col("BIN").cast("int").alias("BIN"),
        (F.col("_lo") + F.col("BIN") * F.col("_w")).alias("BIN_LO"),
        (F.col("_lo") + (F.col("BIN") + 1) * F.col("_w")).alias("BIN_HI"),
        "COUNT", (F.col("COUNT") / (F.col("_n") * F.col("_w"))).alias("DENSITY"))


def pooled_histogram(df: DataFrame, columns: Sequence[str], bins: int = 60) -> DataFrame:
    """One histogram of all values of the given columns pooled together (same bin rules as ``histograms``)."""
    longer = unpivot_values(df, columns).select(F.lit("(pooled)").alias("_pool"), F.col("VALUE").alias("_pooled"))
    return histograms(longer, ["_pooled"], bins).drop("COLUMN")


def rank_by_count(counts: DataFrame, count: str, value: str, name: str = "RANK") -> DataFrame:
    """Rank rows by ``count`` descending, ties by ``value`` ascending with null last, from 1.

    Uses the distributed two-level rank, so a table with very many distinct
    values is never sorted in one task.
    """
    from .sampling import dense_index

    keyed = counts.withColumns({"_neg": -F.col(count), "_isnull": F.col(value).isNull()})
    ranked = dense_index(keyed, ["_neg", "_isnull", value], name="_pos")
    return ranked.withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_neg", "_isnull", "_pos")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value including null, share of all rows, rank by count then value (null last)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("LINES"))
    total = counts.agg(F.sum("LINES")).first()[0]
    shared = counts.withColumn("SHARE", F.col("LINES") / F.lit(total))
    return rank_by_count(shared, "LINES", column).select(column, "LINES", "SHARE", "RANK")


def describe_categorical(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """COUNT, UNIQUE, TOP (most frequent, ties to the smallest) and FREQ per text column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMN"), F.col(c).alias("VALUE"))
                                for c in columns])).alias("_p")
    longer = df.select(pairs).select("_p.COLUMN", "_p.VALUE").where(F.col("VALUE").isNotNull())
    freq = longer.groupBy("COLUMN", "VALUE").agg(F.count(F.lit(1)).alias("_c"))
    order = F.struct((-F.col("_c")).alias("neg"), F.col("VALUE"))
    summary = freq.groupBy("COLUMN").agg(
        F.sum("_c").cast("bigint").alias("COUNT"), F.count(F.lit(1)).cast("bigint").alias("UNIQUE"),
        F.min_by("VALUE", order).alias("TOP"), F.max("_c").cast("bigint").alias("FREQ"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "COLUMN string")
    return (names.join(summary, "COLUMN", "left")
            .select("COLUMN", F.coalesce("COUNT", F.lit(0)).cast("bigint").alias("COUNT"),
                    F.coalesce("UNIQUE", F.lit(0)).cast("bigint").alias("UNIQUE"), "TOP",
                    F.coalesce("FREQ", F.lit(0)).cast("bigint").alias("FREQ")))


def dataset_kpis(deal_rows: DataFrame) -> DataFrame:
    """Rows, closed rate, outlier count, price-ratio and month ranges in one pass."""
    return deal_rows.agg(
        F.count(F.lit(1)).alias("ROWS"), F.avg("IS_CLOSED").alias("CLOSED_RATE"),
        F.sum("DISCOUNT_OUTLIER_FLAG").cast("bigint").alias("OUTLIERS"),
        F.min("PRICE_TO_MSRP_RATIO").alias("MIN_PRICE_RATIO"),
        F.max("PRICE_TO_MSRP_RATIO").alias("MAX_PRICE_RATIO"),
        F.min("MONTH_ID").cast("int").alias("MIN_MONTH"), F.max("MONTH_ID").cast("int").alias("MAX_MONTH"))


def typical_deal(rows: DataFrame, by: str = "PRODUCTLINE", approximate: bool = False,
                 accuracy: int = 10_000) -> DataFrame:
    """One representative deal per group: medians of quantity and prices, modal month and year.

    The quantity median is truncated toward zero to an integer; mode ties go
    to the smallest value.
    """
    numeric = ("QUANTITYORDERED", "MSRP", "PRICEEACH")
    if approximate:
        longer = unpivot_values(rows, numeric, [by]).where(F.col("VALUE").isNotNull())
        med = longer.groupBy(by, "COLUMN").agg(F.percentile_approx("VALUE", 0.5, accuracy).alias("Q"))
    else:
        med = exact_quantiles_wide(rows, numeric, (0.5,), by=[by])
    medians = med.groupBy(by).agg(*[F.max(F.when(F.col("COLUMN") == c, F.col("Q"))).alias(c) for c in numeric])
    modes = rows.groupBy(by).agg(
        F.mode("MONTH_ID", deterministic=True).cast("int").alias("MONTH_ID"),
        F.mode("YEAR_ID", deterministic=True).cast("int").alias("YEAR_ID"),
        F.count(F.lit(1)).alias("LINES"))
    return (modes.join(medians, modes[by].eqNullSafe(medians[by]), "left").drop(medians[by])
            .select(by, F.col("QUANTITYORDERED").cast("int").alias("QUANTITYORDERED"), "MSRP", "PRICEEACH",
                    "MONTH_ID", "YEAR_ID", "LINES"))


def closed_rate_by_discount_band(deal_rows: DataFrame, width: float = 5.0) -> DataFrame:
    """Deals, closed deals, closed rate and mean size per product line and discount band."""
    band = (F.lit(width) * F.floor(F.col("DISCOUNT_PCT_CLIPPED") / width)).cast("double")
    return (deal_rows.withColumn("BAND_LO", band).groupBy("PRODUCTLINE", "BAND_LO")
            .agg(F.count(F.lit(1)).alias("DEALS"), F.sum("IS_CLOSED").cast("bigint").alias("CLOSED"),
                 F.avg("DEAL_SIZE").alias("MEAN_DEAL_SIZE"))
            .select("PRODUCTLINE", "BAND_LO", "DEALS", "CLOSED",
                    (F.col("CLOSED") / F.col("DEALS")).alias("CLOSED_RATE"), "MEAN_DEAL_SIZE"))


def approx_deal_size_buckets(deal_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deal-size buckets from approximate 33rd and 66th percentiles (two scalars reach the driver)."""
    q = approx_quantiles(deal_rows, ["DEAL_SIZE"], (0.33, 0.66), accuracy).collect()
    edges = {r["P"]: r["Q"] for r in q}
    q33, q66 = edges.get(0.33), edges.get(0.66)
    s = F.col("DEAL_SIZE")
    bucket = (F.when(s <= F.lit(q33), "Small").when(s <= F.lit(q66), "Medium").otherwise("Large"))
    return deal_rows.select("ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT", "DEAL_SIZE",
                            F.lit(q33).cast("double").alias("Q33"), F.lit(q66).cast("double").alias("Q66"),
                            bucket.alias("DEAL_SIZE_BUCKETS"))


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``COLUMN, Q`` exact medians (helper for typical-value grids)."""
    return exact_quantiles_wide(rows, columns, (0.5,)).select("COLUMN", "Q")

