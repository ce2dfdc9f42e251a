"""Quantiles, sampling and batching against brute force, and independence from partitioning."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import sampling as S
from pricelens.operators.profiling import histograms
from pricelens.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = (0.0, 0.01, 0.25, 0.33, 0.5, 0.66, 0.99, 1.0)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(3)
    # One group holds most rows (a hot key); values repeat a lot.
    groups = rng.choice(["hot", "b", "c", None], size=5000, p=[0.7, 0.2, 0.09, 0.01])
    values = np.round(rng.lognormal(3, 1, size=5000), 1)
    values[::97] = np.nan
    rows = [(g, None if np.isnan(v) else float(v)) for g, v in zip(groups, values)]
    return spark.createDataFrame(rows, "G string, V double"), rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_quantiles_match_numpy(skewed, partitions):
    df, rows = skewed
    got = {(r.G, r.P): r.Q for r in exact_quantiles(df, "V", PROBS, by=["G"], partitions=partitions).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in PROBS:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12), (g, p)


def test_approximate_quantiles_within_rank_tolerance(skewed):
    df, rows = skewed
    vals = np.sort(np.array([v for _, v in rows if v is not None]))
    n = len(vals)
    for r in approx_quantiles(df, ["V"], (0.01, 0.25, 0.5, 0.99)).collect():
        lo, hi = np.searchsorted(vals, r.Q, "left"), np.searchsorted(vals, r.Q, "right")
        target = r.P * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module")
def deals(spark):
    rng = np.random.default_rng(5)
    t0 = datetime.datetime(2024, 1, 1)
    rows = [(int(i // 3), int(i % 3) + 1, t0 + datetime.timedelta(seconds=int(i)), int(rng.random() < 0.6))
            for i in range(2003)]
    return spark.createDataFrame(rows, "ORDERNUMBER bigint, ORDERLINENUMBER int, LOADED_AT timestamp, IS_CLOSED int")


def test_stratified_split_sizes_and_layout_independence(deals):
    a = S.stratified_split(deals, "IS_CLOSED", 0.2, 42)
    b = S.stratified_split(deals.repartition(7), "IS_CLOSED", 0.2, 42)
    counts = {r.IS_CLOSED: r["count"] for r in deals.groupBy("IS_CLOSED").count().collect()}
    quota = S.test_quota(counts, 0.2)
    assert sum(quota.values()) == int(np.ceil(0.2 * 2003))
    tests = {r.IS_CLOSED: r["count"] for r in a.where("SPLIT = 'test'").groupBy("IS_CLOSED").count().collect()}
    assert tests == quota
    key = list(S.DEAL_KEY)
    assert a.count() == 2003 and a.select(*key).distinct().count() == 2003
    assert a.select(*key, "SPLIT").exceptAll(b.select(*key, "SPLIT")).count() == 0


def test_sample_bootstrap_and_batches(deals):
    key = list(S.DEAL_KEY)
    sample = S.sample_rows(deals, 500, 42)
    assert sample.count() == 500 and sample.select(*key).distinct().count() == 500
    assert S.sample_rows(deals.repartition(5), 500, 42).exceptAll(sample).count() == 0
    assert S.sample_rows(deals, 5000, 42).count() == 2003
    draws = S.bootstrap_rows(deals, 200, 42)
    assert sorted(r.DRAW for r in draws.collect()) == list(range(200))
    assert draws.join(deals, key, "left_anti").count() == 0
    batches = S.assign_batches(deals, 64, 42)
    sizes = sorted((r.BATCH_ID, r["count"]) for r in batches.groupBy("BATCH_ID").count().collect())
    assert [b for b, _ in sizes] == list(range(32))
    assert all(c == 64 for _, c in sizes[:-1]) and sizes[-1][1] == 2003 - 31 * 64


def test_dense_index_is_a_permutation(deals):
    idx = S.dense_index(deals, ["LOADED_AT"], by=["IS_CLOSED"], partitions=5)
    for lab, n in ((r.IS_CLOSED, r["count"]) for r in deals.groupBy("IS_CLOSED").count().collect()):
        got = sorted(r._idx for r in idx.where(F.col("IS_CLOSED") == lab).select("_idx").collect())
        assert got == list(range(n))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_hold_on_many_rows_with_more_columns(spark, reuse):
    """Spark samples large inputs to range-partition them; positions must not depend on that."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(120_000).select(
            F.col("id").alias("ORDERNUMBER"), F.lit(1).alias("ORDERLINENUMBER"),
            F.timestamp_seconds(F.col("id")).alias("LOADED_AT"), (F.col("id") % 3).alias("L"),
            F.sha2(F.col("id").cast("string"), 256).alias("MORE"))
        ranked = S.dense_index(rows, ["MORE"], name="_pos")
        assert ranked.agg(F.count_distinct("_pos"), F.max("_pos")).first()[:] == (120_000, 119_999)
        split = S.stratified_split(rows, "L", 0.2, 42).where("SPLIT = 'test'").groupBy("L").count()
        assert {r["count"] for r in split.collect()} == {8_000}
        sizes = S.assign_batches(rows, 64, 42).groupBy("BATCH_ID").count().groupBy("count").count().collect()
        assert {tuple(r) for r in sizes} == {(64, 1875)}
        assert S.bootstrap_rows(rows, 200, 42).select("DRAW").distinct().count() == 200
        value = exact_quantiles(rows.withColumn("V", F.col("ORDERNUMBER") * 1.0), "V", [0.33]).first().Q
        assert value == pytest.approx(0.33 * 119_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_split_computes_its_rows_once(spark):
    """The rows of a split may come from a long plan, so it runs once; the counts per label stay exact."""
    from pricelens.operators.sampling import stratified_split

    seen = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    rows = spark.range(3000).selectExpr("id", "int(id % 3) AS label")
    split = stratified_split(rows.mapInArrow(counted, rows.schema), "label", 0.2, 7, ["id"])
    got = {(r.label, r.SPLIT): r["count"] for r in split.groupBy("label", "SPLIT").count().collect()}
    assert got == {(k, part): n for k in (0, 1, 2) for part, n in (("test", 200), ("train", 800))}
    assert seen.value == 3000


def test_histogram_of_many_bins_counts_the_edges_at_or_below_each_value(spark):
    # made-up values; every fourth lies on an edge of a bin
    values = [i * 0.25 for i in range(12_001)] + [3000.0, 17.3]
    bins = 3000
    got = {r.BIN: r.COUNT for r in histograms(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], bins).collect()}
    edges = np.array([i * (3000.0 / bins) for i in range(1, bins)])
    assert [got[i] for i in range(bins)] == np.bincount(np.searchsorted(edges, values, side="right"), minlength=bins).tolist()
