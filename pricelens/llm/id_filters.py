"""A Bloom filter of row keys, as a small table that is sent to where the rows are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a block: the size of Spark's bitmaps.
BLOCK_BITS = 32768
#: Most blocks of a filter (64 MB). Beyond some 40 million keys it lets more rows through, never fewer.
MOST_BLOCKS = 16384
KEY_BITS = 12


def with_possible_match(rows: DataFrame, key: list[Column], keys: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: false only if the columns ``key`` of a row equal no row of ``keys``."""
    blocks = min(MOST_BLOCKS, max(1, -(-keys.count() * KEY_BITS // BLOCK_BITS)))

    def place(columns: list[Column]) -> list[Column]:
        return [F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("_block"),
                F.pmod(F.xxhash64(*columns, F.lit(1)), F.lit(BLOCK_BITS)).alias("_bit")]

    bitmaps = keys.select(*place([F.col(c) for c in keys.columns])).distinct() \
        .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    block, bit = place(key)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_block", block).join(F.broadcast(bitmaps), "_block", "left") \
        .withColumn(name, found).drop("_block", "_bitmap")
