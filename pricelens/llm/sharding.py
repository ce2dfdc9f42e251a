"""Shards of nearly equal bytes that keep equal texts together, by Karmarkar-Karp differencing.

A group of equal texts can't be divided. Differencing starts with every group as
a partition of its own, alone in one shard, and keeps joining the two partitions
with the widest spread, the fullest shard of one with the emptiest of the other.
Tasks do so for buckets of groups; what each bucket comes to is again a partition
with a spread, and these are joined in the same way.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.ranks import number_rows
from pricelens.session import cut_lineage

#: Groups that one task divides, about.
BUCKET_GROUPS = 20_000


def difference(partitions: list[list[int]]) -> np.ndarray:
    """Join partitions of equally many parts: where each part of each partition goes.

    Returns an array like the input with the number of the shard. Ties keep the
    order of the input.
    """
    if not partitions:
        return np.zeros((0, 0), np.int32)
    shards = len(partitions[0])
    heap = []
    for i, sizes in enumerate(partitions):
        parts = sorted(((size, (i, part)) for part, size in enumerate(sizes)), key=lambda x: x[0])
        heap.append((parts[0][0] - parts[-1][0], i, parts))
    heapify(heap)
    while len(heap) > 1:
        (_, i, a), (_, _, b) = heappop(heap), heappop(heap)
        parts = sorted(((x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b))), key=lambda x: x[0])
        heappush(heap, (parts[0][0] - parts[-1][0], i, parts))
    out = np.zeros((len(partitions), shards), np.int32)
    for shard, (_, members) in enumerate(heap[0][2]):
        stack = [members]
        while stack:
            left, right = stack.pop()
            if isinstance(left, tuple):
                stack += [left, right]
            else:
                out[left, right] = shard
    return out


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Divide documents into ``shards`` whose sizes are as near equal as whole groups allow.

    A document's size is its UTF-8 bytes plus 1; null counts as empty. Equal texts
    share a shard. Returns a row per document: its id, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its place in the shard from 0 without gaps. Repeated
    rows get a slot each.
    """
    body = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    rows = docs.select(docs[f"`{id_column}`"], (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("_a"),
                       F.xxhash64(F.lit("second"), body).alias("_b"))
    groups = cut_lineage(rows.groupBy("_a", "_b").agg(F.sum("size").alias("total")))
    buckets = max(1, -(-groups.count() // BUCKET_GROUPS))

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by([("total", "descending"), ("_a", "ascending"), ("_b", "ascending")])
        totals = table["total"].to_pylist()
        part = difference([[total, *[0] * (shards - 1)] for total in totals])[:, 0]
        return table.append_column("part", pa.array(part, pa.int32()))

    divided = cut_lineage(groups.withColumn("bucket", F.pmod("_a", F.lit(buckets))).groupBy("bucket").applyInArrow(
        divide, "_a long, _b long, total long, bucket long, part int"))
    sums = np.zeros((buckets, shards), np.int64)
    for r in divided.groupBy("bucket", "part").agg(F.sum("total").alias("total")).toLocalIterator():
        sums[r.bucket, r.part] = r.total
    goes = difference(sums.tolist())
    where = docs.sparkSession.createDataFrame(pa.table({
        "bucket": np.repeat(np.arange(buckets), shards), "part": np.tile(np.arange(shards, dtype=np.int32), buckets),
        "shard": goes.ravel()}))
    placed = divided.join(where, ["bucket", "part"]).select("_a", "_b", "shard")
    return number_rows(rows.join(placed, ["_a", "_b"]).drop("_a", "_b"), "shard", [id_column, "text_crc32"], "slot")
