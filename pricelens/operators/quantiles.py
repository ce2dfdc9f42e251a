"""Exact and approximate quantiles that scale with the data.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a large or skewed group ends up in one task. The exact
quantiles here are computed by rank instead:

1. count rows per distinct value (map-side combined);
2. range-partition those counts by (group, value), so a hot group is spread
   over many partitions;
3. sum each partition's counts (a small table) and turn them into running
   offsets per group;
4. add a running count inside each partition, giving every distinct value the
   span of global ranks it occupies;
5. pick the values at the two ranks around ``p * (n - 1)`` through a join with
   the small table of target ranks, and interpolate linearly.

Nothing is collected to the driver and no task holds more than one range
partition. ``approx_quantiles`` wraps ``percentile_approx`` for inputs where a
bounded rank error is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _null_safe_keys(left: str, right: str, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    partitions: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position ``p * (n - 1)``) per group.

    Returns ``by..., P, Q, N``: one row per group with at least one non-null
    value and per requested probability. Null values are ignored.

    ``by`` must be a low-cardinality grouping (a product line, a column name):
    the per-partition offsets (partitions x groups rows) and the target ranks
    (2 x probabilities x groups rows) are broadcast, which that bound keeps small.
    """
    by = list(by)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    freq = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # stored once: another range partitioning of the same rows may have other boundaries
    ranked = cut_lineage(freq.repartitionByRange(parts, *by, "_v").withColumn("_pid", F.spark_partition_id()))

    totals = ranked.groupBy("_pid", *by).agg(F.sum("_c").alias("_pc"))
    w_off = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *by, F.coalesce(F.sum("_pc").over(w_off), F.lit(0)).alias("_off"))
    sizes = totals.groupBy(*by).agg(F.sum("_pc").alias("N"))

    w_local = (Window.partitionBy("_pid", *by).orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranked.withColumn("_run", F.sum("_c").over(w_local))
    off = F.broadcast(offsets).alias("o")
    spans = (local.alias("l").join(off, _null_safe_keys("l", "o", ["_pid", *by]))
             .select(*[F.col(f"l.{k}").alias(k) for k in by], F.col("l._v").alias("_v"),
                     (F.col("o._off") + F.col("l._run") - F.col("l._c")).alias("_start"),
                     (F.col("o._off") + F.col("l._run")).alias("_end")))

    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("P")
    targets = sizes.select(*by, "N", prob_rows).withColumn("_pos", F.col("P") * (F.col("N") - 1))
    targets = targets.withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos"),
                                   "_frac": F.col("_pos") - F.floor("_pos")})
    wanted = targets.select(*by, "P", "N", "_frac",
                            F.explode(F.array(F.struct(F.lit("lo").alias("role"), F.col("_lo").alias("rank")),
                                              F.struct(F.lit("hi").alias("role"), F.col("_hi").alias("rank"))))
                            .alias("_t")).select(*by, "P", "N", "_frac", "_t.role", "_t.rank")
    t = F.broadcast(wanted).alias("t")
    s = spans.alias("s")
    cond = _null_safe_keys("s", "t", by) if by else None
    rank_cond = (F.col("s._start") <= F.col("t.rank")) & (F.col("t.rank") < F.col("s._end"))
    cond = rank_cond if cond is None else cond & rank_cond
    hits = s.join(t, cond).select(*[F.col(f"t.{k}").alias(k) for k in by], "t.P", "t.N", "t._frac",
                                  "t.role", F.col("s._v").alias("_v"))
    picked = hits.groupBy(*by, "P", "N", "_frac").agg(
        F.max(F.when(F.col("role") == "lo", F.col("_v"))).alias("_qlo"),
        F.max(F.when(F.col("role") == "hi", F.col("_v"))).alias("_qhi"))
    q = F.col("_qlo") + (F.col("_qhi") - F.col("_qlo")) * F.col("_frac")
    return picked.select(*by, "P", q.alias("Q"), "N")


def exact_quantiles_wide(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                         by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several columns at once: ``by..., COLUMN, P, Q, N``.

    The columns are unpivoted into (COLUMN, value) pairs first, so all of them
    share one frequency table and one range shuffle.
    """
    longer = unpivot_values(df, columns, by)
    return exact_quantiles(longer, "VALUE", probs, by=[*by, "COLUMN"])


def unpivot_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Long form ``by..., COLUMN, VALUE`` (double) of the given numeric columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMN"), F.col(c).cast("double").alias("VALUE"))
                                for c in columns])).alias("_p")
    return df.select(*by, pairs).select(*by, "_p.COLUMN", "_p.VALUE")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``COLUMN, P, Q`` from ``percentile_approx``: rank error at most n / accuracy."""
    longer = unpivot_values(df, columns).where(F.col("VALUE").isNotNull() & ~F.isnan("VALUE"))
    arr = F.percentile_approx("VALUE", [float(p) for p in probs], accuracy)
    agg = longer.groupBy("COLUMN").agg(arr.alias("_qs"))
    return agg.select("COLUMN", F.posexplode("_qs").alias("_i", "Q")).select(
        "COLUMN", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("P"), "Q")
