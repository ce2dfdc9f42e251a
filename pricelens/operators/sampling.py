"""Exact-size sampling, splitting and batching that do not depend on partitioning.

Randomness comes from hashing the seed with each row's key
(``functions.randomness``), so the same seed and rows give the same result on
any cluster layout. Positions in a random order come from ``dense_index``, a
two-level rank: rows are dealt into parts by (group, order), each part counts
its rows, the small table of counts becomes running offsets, and a row's
position is its offset plus its rank inside the part. A large group is spread
over many parts instead of one task. The part of a row is fixed before the
counts are taken: it follows from the row's draw, or is stored with the row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.randomness import uniform
from ..session import cut_lineage

# Slices of the draws in which a split counts rows.
SPLIT_SLICES = 10_000
DEAL_KEY = ("ORDERNUMBER", "ORDERLINENUMBER", "LOADED_AT")


def key_text(cols: Sequence[str] = DEAL_KEY) -> Column:
    """A row key as text; timestamps are written as epoch microseconds."""
    parts = []
    for c in cols:
        col = F.col(c)
        parts.append(F.coalesce(F.unix_micros(col).cast("string") if c == "LOADED_AT"
                                else col.cast("string"), F.lit("")))
    return F.concat_ws("|", *parts)


def dense_index(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "_idx",
                partitions: int | None = None, draw: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within its ``by`` group.

    ``order`` must be a total order (break ties with a key). ``by`` must be a
    low-cardinality grouping: the offsets table has partitions x groups rows and
    is broadcast. With ``draw``, the first order column is a uniform draw from
    (0, 1), which says which part a row belongs to; other rows are
    range-partitioned and stored, since Spark may choose other boundaries when it
    partitions them again.
    """
    by, order = list(by), list(order)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if draw:
        ranked = df.withColumn("_pid", F.floor(F.col(order[0]) * parts).cast("int"))
    else:
        ranked = cut_lineage(df.repartitionByRange(parts, *by, *order).withColumn("_pid", F.spark_partition_id()))
    counts = ranked.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_pc"))
    w_off = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *[F.col(b).alias(f"_o_{b}") for b in by],
                            F.coalesce(F.sum("_pc").over(w_off), F.lit(0)).alias("_off"))
    cond = F.col("_pid") == F.col("_o_pid")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_o_{b}"))
    offsets = offsets.withColumnRenamed("_pid", "_o_pid")
    local = F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order)) - 1
    out = ranked.withColumn("_local", local).join(F.broadcast(offsets), cond)
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop(
        "_pid", "_o_pid", "_local", "_off", *[f"_o_{b}" for b in by])


def with_uniform(df: DataFrame, seed: int, key_cols: Sequence[str] = DEAL_KEY, name: str = "_u",
                 salt: str = "") -> DataFrame:
    return df.withColumn(name, uniform(f"{seed}{salt}", key_text(key_cols)))


def test_quota(counts: dict, test_size: float) -> dict:
    """Test rows per label: ``ceil(test_size * n)`` shared by largest remainder (ties to the smaller label)."""
    n = sum(counts.values())
    total = math.ceil(test_size * n)
    exact = {k: total * v / n for k, v in counts.items()} if n else {}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42,
                     key_cols: Sequence[str] = DEAL_KEY) -> DataFrame:
    """Add ``SPLIT`` ('train' or 'test') with exact per-label test counts.

    The label counts (one row per label) reach the driver to fix the quotas;
    the rows with the smallest hash draws of each label go to test. Rows are counted
    in narrow slices of draws, so only those in the slice where a quota ends are sorted.
    """
    rows = cut_lineage(with_uniform(df, seed, key_cols))
    slice_of = F.floor(F.col("_u") * SPLIT_SLICES).cast("int")
    slices = rows.groupBy(label, slice_of.alias("slice")).agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict = {}
    for r in slices:
        counts[r[label]] = counts.get(r[label], 0) + r["n"]
    # per label, the slice in which its quota is reached and the test rows still wanted there
    edges = {}
    for lab, left in test_quota(counts, test_size).items():
        for r in sorted((r for r in slices if r[label] == lab), key=lambda r: r["slice"]):
            edges[lab] = (r["slice"], left)
            if left <= r["n"]:
                break
            left -= r["n"]

    def per_label(i: int) -> Column:
        return F.coalesce(*[F.when(F.col(label).eqNullSafe(F.lit(lab)), F.lit(edge[i])) for lab, edge in edges.items()],
                          F.lit(0))

    sliced = rows.withColumns({"_slice": slice_of, "_edge": per_label(0)})
    clear = sliced.where("_slice != _edge").withColumn("SPLIT", F.when(F.col("_slice") < F.col("_edge"), "test")
                                                       .otherwise("train"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_u", *key_cols))
    edge = sliced.where("_slice = _edge").withColumn("SPLIT", F.when(rank <= per_label(1), "test").otherwise("train"))
    return clear.unionByName(edge).drop("_u", "_slice", "_edge")


def sample_rows(df: DataFrame, n: int, seed: int = 42, key_cols: Sequence[str] = DEAL_KEY) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniformly: the n smallest hash draws (a distributed top-n)."""
    return with_uniform(df, seed, key_cols).orderBy("_u", *key_cols).limit(n).drop("_u")


def bootstrap_rows(df: DataFrame, n: int, seed: int = 42, key_cols: Sequence[str] = DEAL_KEY) -> DataFrame:
    """``n`` draws with replacement (``DRAW`` 0 to n-1), each a uniform pick of one row.

    Rows get a dense position in a seeded order; draw ``i`` picks position
    ``floor(u(seed, i) * rows)``, and the draws are joined to the rows by position.
    """
    indexed = dense_index(with_uniform(df, seed, key_cols, salt=":order"), ["_u", *key_cols], name="_pos",
                          draw=True).drop("_u")
    total = df.count()
    spark = df.sparkSession
    draws = spark.range(n).select(F.col("id").cast("int").alias("DRAW")).withColumn(
        "_pos", F.floor(uniform(f"{seed}:draw", F.col("DRAW")) * F.lit(total)).cast("long"))
    return draws.join(indexed, "_pos").drop("_pos")


def assign_batches(df: DataFrame, size: int = 64, seed: int = 42, key_cols: Sequence[str] = DEAL_KEY) -> DataFrame:
    """``BATCH_ID = floor(position / size)`` in a seeded random order; the last batch is short."""
    ranked = dense_index(with_uniform(df, seed, key_cols), ["_u", *key_cols], name="_pos", draw=True)
    return ranked.withColumn("BATCH_ID", F.floor(F.col("_pos") / size).cast("bigint")).drop("_u", "_pos")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (k * count)`` per class present."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("COUNT"))
    # One row per class: the window covers that small table.
    everything = Window.partitionBy()
    n = F.sum("COUNT").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(label, "COUNT", (n / (k * F.col("COUNT"))).alias("WEIGHT"))
