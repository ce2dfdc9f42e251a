"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def even_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, or all it has, chosen by a hash of the row.

    Equal rows are all taken or all left out, whatever the partitioning.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, size / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(draw < share).limit(2 * size * max(1, len(counts)))
