"""Exact copies of texts, found by two passes over a Bloom filter.

The first pass maps every text's digest to two bits and sets those that more than
one row maps to. The second looks all rows up: only rows whose bits are both set may
be copies and are shuffled; the others pass straight through. The filter takes 12
bits a row. Its blocks are handled a bounded slice at a time, so the part that is
broadcast doesn't grow with the corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import cut_lineage, fresh_path

#: Bits of the filter for each row. With two bits set per row, about 3% of unique rows are shuffled too.
ROW_BITS = 12
#: Bits in a block of the filter: the size of Spark's bitmaps.
BLOCK_BITS = 32768
#: Blocks that are broadcast together (64 MB).
SLICE_BLOCKS = 16384
#: A group with more than this share of the rows is hot; there can be at most 1000 such groups.
HOT_SHARE = 0.001


def without_case(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _bit_is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (bit % 8).cast("int")) == 1


def _split(rows: DataFrame, slices: int, path: str) -> DataFrame:
    """Write the rows with a column that says whether each may be a copy, and read them back."""
    for part in range(slices):
        own = rows.where(F.col("slice") == part)
        shared = own.select("block", F.explode("bits").alias("bit")).groupBy("block", "bit").count().where("count > 1")
        bloom = shared.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        seen = [F.coalesce(_bit_is_set(F.col("bitmap"), F.col("bits")[i]), F.lit(False)) for i in range(2)]
        own.join(F.broadcast(bloom), "block", "left").select("row", "id", "number", "digest", (seen[0] & seen[1]).alias("shared")) \
            .write.mode("append").partitionBy("shared").parquet(path)
    return rows.sparkSession.read.schema("row {}, id {}, number long, digest binary, shared boolean".format(
        rows.schema["row"].dataType.simpleString(), rows.schema["id"].dataType.simpleString())).parquet(path)


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Find texts that are equal but for the case of A to Z, and which row of each group stays.

    Adds ``keep_id`` (the id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text) to the columns in ``keep`` (all, if not
    given), in place of columns with these names. The row with the largest id stays; if
    several rows of a group have that id, one of them does. A null text counts as
    empty. A null id is below all others. An empty table gives an empty result.

    The rows are written to the shared folder twice: with their digests, and divided
    by the filter. Copies are counted before they are joined, and groups that hold more
    than a thousandth of all rows are joined where their rows are, so no task gets a
    whole hot group.
    """
    spark = docs.sparkSession
    new = ["keep_id", "group_size", "kept", "text_sha256"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    total = docs.count()
    blocks = max(1, -(-total * ROW_BITS // BLOCK_BITS))
    slices = -(-blocks // SLICE_BLOCKS)

    digest = F.unhex(F.sha2(without_case(F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))), 256))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), docs[f"`{id_column}`"].alias("id"),
                       F.monotonically_increasing_id().alias("number"), digest.alias("digest"))
    block = F.pmod(F.xxhash64("digest"), F.lit(blocks))
    bits = F.array(*[F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(BLOCK_BITS)) for i in (1, 2)])
    hashed = fresh_path(spark, "exact_copies", "hashed")
    rows.select("*", block.alias("block"), bits.alias("bits"), F.floor(block / SLICE_BLOCKS).cast("int").alias("slice")) \
        .write.partitionBy("slice").parquet(hashed)
    schema = rows.select("*", F.lit(0).cast("long").alias("block"), F.array(F.lit(0).cast("long")).alias("bits"),
                         F.lit(0).alias("slice")).schema
    marked = _split(spark.read.schema(schema).parquet(hashed), slices, fresh_path(spark, "exact_copies", "marked"))

    alone, shared = marked.where("not shared"), marked.where("shared")
    groups = cut_lineage(shared.groupBy("digest").agg(F.count(F.lit(1)).alias("size"),
                                                      F.max(F.struct("id", "number")).alias("best")))
    hot = F.broadcast(groups.where(F.col("size") > HOT_SHARE * total))
    parts = [
        alone.withColumns({"size": F.lit(1).cast("long"), "best": F.struct("id", "number")}),
        shared.join(hot, "digest"),
        shared.join(hot, "digest", "left_anti").join(groups.where(F.col("size") <= HOT_SHARE * total), "digest"),
    ]
    columns = ["row.*", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
               (F.col("number") == F.col("best.number")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")]
    return parts[0].select(*columns).unionByName(parts[1].select(*columns)).unionByName(parts[2].select(*columns))
