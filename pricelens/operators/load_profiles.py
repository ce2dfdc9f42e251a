"""Profiles of numeric columns that grow with the loads.

Each load leaves one small row per column: moments and a quantile sketch (KLL). The
profile of all loads comes from these rows alone, so no load is read twice. A load
that is delivered again replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import unpivot_values

#: Size of a sketch. The rank of a quantile is off by about 0.4% of the count at most.
SKETCH_SIZE = 800
QUANTILES = {"Q01": 0.01, "Q25": 0.25, "Q50": 0.5, "Q75": 0.75, "Q99": 0.99}
LOAD = "LOAD_MONTH"


def load_month(loaded_at: str = "LOADED_AT") -> F.Column:
    """First day of the month in which a row landed; the session's time zone must be UTC."""
    return F.trunc(F.to_date(loaded_at), "month")


def summarize_loads(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One mergeable summary per load and column of ``rows``, which carry ``LOAD_MONTH``."""
    longer = unpivot_values(rows, columns, by=[LOAD]).where(F.col("VALUE").isNotNull())
    return longer.groupBy(LOAD, "COLUMN").agg(
        F.count("*").alias("COUNT"), F.avg("VALUE").alias("MEAN"),
        (F.var_pop("VALUE") * F.count("*")).alias("SQUARES"), F.min("VALUE").alias("MIN"), F.max("VALUE").alias("MAX"),
        F.kll_sketch_agg_double("VALUE", SKETCH_SIZE).alias("SKETCH"))


def store_loads(summaries: DataFrame, path: str) -> None:
    """Add the summaries of some loads at ``path``, in place of earlier ones of the same loads."""
    summaries.repartition(LOAD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(LOAD).parquet(path)


def profile(summaries: DataFrame) -> DataFrame:
    """The profile of each load, and with a null ``LOAD_MONTH`` that of all loads together."""
    total = F.sum("COUNT")
    # one row per column
    means = summaries.groupBy("COLUMN").agg((F.sum(F.col("COUNT") * F.col("MEAN")) / total).alias("_mean"))
    apart = F.col("COUNT") * (F.col("MEAN") - F.col("_mean")) ** 2
    overall = summaries.join(F.broadcast(means), "COLUMN").groupBy("COLUMN").agg(
        F.lit(None).cast("date").alias(LOAD), total.alias("COUNT"), F.first("_mean").alias("MEAN"),
        F.sum(F.col("SQUARES") + apart).alias("SQUARES"), F.min("MIN").alias("MIN"), F.max("MAX").alias("MAX"),
        F.kll_merge_agg_double("SKETCH", SKETCH_SIZE).alias("SKETCH"))
    both = summaries.unionByName(overall)
    deviation = F.when(F.col("COUNT") > 1, F.sqrt(F.col("SQUARES") / (F.col("COUNT") - 1)))
    return both.select(LOAD, "COLUMN", "COUNT", "MEAN", deviation.alias("STD"), "MIN", *[
        F.kll_sketch_get_quantile_double("SKETCH", F.lit(q)).alias(name) for name, q in QUANTILES.items()], "MAX")
