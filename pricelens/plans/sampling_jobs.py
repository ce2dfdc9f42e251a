"""Sampling, splitting and batching jobs over the deal rows (seed 42 throughout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sampling as S
from ..session import cut_lineage
from .inputs import DEAL_ROWS_SQL, deal_rows, with_stage

KEY = list(S.DEAL_KEY)
SEED = 42
SAMPLE_COLUMNS = [*KEY, "PRODUCTLINE", "DISCOUNT_PCT_CLIPPED", "DEAL_SIZE", "STATUS_CLASS"]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the deal rows with exact per-label test counts (test share 0.2)."""
    rows = cut_lineage(deal_rows(spark, data_dir).select(*KEY, "IS_CLOSED"))
    return S.stratified_split(rows, "IS_CLOSED", 0.2, SEED).select(*KEY, "IS_CLOSED", "SPLIT")


def sample_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform sample of exactly min(5000, rows) deal rows without replacement."""
    return S.sample_rows(deal_rows(spark, data_dir).select(*SAMPLE_COLUMNS), 5000, SEED)


def bootstrap_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 draws with replacement from the deal rows, each keeping its source key."""
    rows = cut_lineage(deal_rows(spark, data_dir).select(*SAMPLE_COLUMNS))
    return S.bootstrap_rows(rows, 200, SEED).select("DRAW", *SAMPLE_COLUMNS)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled mini-batches of 64 deal rows with a short last batch."""
    return S.assign_batches(deal_rows(spark, data_dir).select(*KEY), 64, SEED).select(*KEY, "BATCH_ID")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the three status classes."""
    return S.class_weights(deal_rows(spark, data_dir), "STATUS_CLASS")


CLASS_WEIGHTS_SQL = with_stage("deal_rows", DEAL_ROWS_SQL, """
SELECT STATUS_CLASS, count(*) AS COUNT, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS WEIGHT
FROM deal_rows WHERE STATUS_CLASS IS NOT NULL GROUP BY STATUS_CLASS
""")
