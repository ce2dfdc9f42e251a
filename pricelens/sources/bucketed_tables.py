"""Tables stored in buckets of a key, so that they join without being shuffled again."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_bucketed(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> DataFrame:
    """Write ``df`` at a new ``path``, one sorted file per bucket, and return the written table.

    Two tables join without a shuffle if their keys have the same types and their
    numbers of buckets are equal.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
