"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
BUCKET_ROWS = 20_000


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A hash of the ``order`` columns deals the rows into buckets; each is numbered
    on its own, after the rows of the buckets before it. So no group has to fit
    into one task. The numbers depend on the rows alone, not on partitioning.
    """
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_bucket").count() \
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return dealt.withColumn("_row", inside).join(offsets, [group, "_bucket"]) \
        .select(*[f"`{c}`" for c in rows.columns], (F.col("_offset") + F.col("_row") - 1).alias(name))
