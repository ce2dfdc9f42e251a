"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every text becomes its five-word shingles, weighted by how often they occur. For
each shingle, a Poisson process whose rate is its weight throws arrivals at the
slots of a signature, and each slot keeps its earliest one; two texts agree in a
slot with the probability Jaccard similarity of their weights. A process ends as
soon as it can no longer be first anywhere. Bands of slots then group texts that
may be alike, and the shingles of the texts decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.memory import releasing
from pricelens.llm.words import find_words, lower_case, mix, sequence_hashes, shingles, text_slices
from pricelens.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts further apart are not alike; a little more than needed, for rounding.
FAR = 1 - SIMILARITY + 1e-9
#: A pair at the least similarity shares one of the bands with probability 0.9999.
BANDS, BAND_SLOTS = 24, 5
#: Texts of a band that are compared with all others there in one round.
ROUND_CENTRES = 256
#: Places at which the shingles of a text are counted, even or odd. Longer texts only rule out less.
PARITY_BITS = 1024


def _distinct(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row as (key, row, count); a key holds row and hash."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    return keys[at], (keys[at] >> np.uint64(42)).astype(np.int64), np.diff(np.append(at, len(keys)))


def signatures(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures of weighted elements: ``rows`` times ``slots`` element hashes.

    ``row`` is ascending. Rows without elements get zeros. Arrivals are drawn up to
    a time by which most signatures are full; rows with an empty slot are drawn
    again up to a later time, so every slot holds its true first arrival.
    """
    out = np.zeros((rows, slots), np.uint32)
    total = np.bincount(row, weight, rows)
    rate = weight / total[row]
    horizon = slots * (np.log(slots) + 3)
    todo = np.arange(len(row))
    while len(todo):
        # the earliest arrival of each slot: its time above, its element below
        first = np.full(rows * slots, np.iinfo(np.uint64).max, np.uint64)
        live, at, draw = todo, np.zeros(len(todo)), 0
        while len(live):
            draw += 1
            seed = mix(hashes[live] + np.uint64(draw * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            at = at - np.log(((seed >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52) / rate[live]
            early = at < horizon
            live, at, seed = live[early], at[early], mix(seed[early])
            slot = ((seed >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
            packed = ((at * (2.0 ** 31 / horizon)).astype(np.uint64) << np.uint64(32)) | (
                hashes[live] & np.uint64(0xFFFFFFFF))
            np.minimum.at(first, row[live] * slots + slot, packed)
        first = first.reshape(rows, slots)
        full = (first != np.iinfo(np.uint64).max).all(1)
        out[full] = first[full].astype(np.uint32)
        todo = todo[~full[row[todo]]]
        horizon *= 2
    return out


def _text_keys(data: np.ndarray, bounds: np.ndarray, words) -> np.ndarray:
    """One number per text: equal for equal words, or for equal bytes where there are no words."""
    keys = sequence_hashes(words.hashes, words.first)
    for i in np.flatnonzero(np.diff(words.first) == 0):
        keys[i] = int.from_bytes(hashlib.blake2b(data[bounds[i]:bounds[i + 1]].tobytes(), digest_size=8).digest())
    return keys.view(np.int64)


@releasing
def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id and text in, id, text key and band keys out."""
    for batch in batches:
        for lo, hi, data, bounds in text_slices(batch.column(1)):
            words = find_words(lower_case(data), bounds)
            keys, row, count = _distinct(*shingles(words, SHINGLE_WORDS))
            element = mix(keys & np.uint64((1 << 42) - 1))
            signature = signatures(element, row, 1 + np.log(count), hi - lo, BANDS * BAND_SLOTS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (hi - lo, BANDS)).copy()
            for i in range(BAND_SLOTS):
                band = mix(band * np.uint64(0x2545F4914F6CDD1D) + signature[:, i::BAND_SLOTS])
            some = np.bincount(row, minlength=hi - lo) > 0
            lengths = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo), pa.array(_text_keys(data, bounds, words)),
                pa.ListArray.from_arrays(pa.array(lengths), pa.array(band[some].ravel().view(np.int64)))],
                ["id", "text_key", "bands"])


def shingle_similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Jaccard similarity of the word shingles of two equally long text columns."""
    out = []
    both = pa.concat_arrays([a.cast(pa.large_string()), b.cast(pa.large_string())])
    for lo in range(0, len(a), 256):
        hi = min(lo + 256, len(a))
        sets = []
        for half in (0, len(a)):
            found = []
            for first, _, data, bounds in text_slices(both.slice(half + lo, hi - lo)):
                hashes, row = shingles(find_words(lower_case(data), bounds), SHINGLE_WORDS)
                found.append(_distinct(hashes, row + first)[0])
            sets.append(np.concatenate(found))
        count = [np.bincount((s >> np.uint64(42)).astype(np.int64), minlength=hi - lo) for s in sets]
        shared = np.bincount((np.intersect1d(*sets, assume_unique=True) >> np.uint64(42)).astype(np.int64),
                             minlength=hi - lo)
        out.append(shared / np.maximum(count[0] + count[1] - shared, 1))
    return np.concatenate(out) if out else np.zeros(0)


@releasing
def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, a_text, b_text) in, the pairs and their distance out."""
    for batch in batches:
        distance = pa.array(1 - shingle_similarity(batch.column(2), batch.column(3)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], distance], ["a", "b", "distance"])


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The distance of each pair (a, b) of text keys."""
    side = {c: texts.select(F.col("text_key").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab"}
    return cut_lineage(pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "a_text", "b_text")
                       .mapInArrow(_distances, "a long, b long, distance double"))


def parities(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row, whether an even or odd number of its distinct shingles falls on each of ``PARITY_BITS`` places.

    Shingles that two texts share cancel out, so their parities differ in at most as
    many places as there are shingles that only one of them has.
    """
    place = mix(keys & np.uint64((1 << 42) - 1)) % np.uint64(PARITY_BITS)
    out = np.zeros(rows * PARITY_BITS // 64, np.uint64)
    np.bitwise_xor.at(out, row * (PARITY_BITS // 64) + (place >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (place & np.uint64(63)))
    return out


@releasing
def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text key and text in; text key, number of distinct shingles and their parities out."""
    for batch in batches:
        for lo, hi, data, bounds in text_slices(batch.column(1)):
            keys, row, _ = _distinct(*shingles(find_words(lower_case(data), bounds), SHINGLE_WORDS))
            first = np.arange(hi - lo + 1, dtype=np.int32) * (PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo), pa.array(np.bincount(row, minlength=hi - lo)),
                pa.ListArray.from_arrays(pa.array(first), pa.array(parities(keys, row, hi - lo).view(np.int64)))],
                ["text_key", "shingles", "parities"])


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of bands that hold several groups, with their group and its size in the band."""
    placed = members.join(groups, F.col("text_key") == F.col("node"), "left") \
        .select(*members.columns, F.coalesce("component", "text_key").alias("group"))
    sizes = placed.groupBy("band", "group").agg(F.count("*").alias("size"))
    several = sizes.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    return placed.join(sizes.join(several, "band"), ["band", "group"])


def _may_be_alike() -> Column:
    """Whether a member and a centre can reach the least similarity, by what is known of each alone.

    Both bounds are exact: distances to the band's first centre obey the triangle
    inequality, and parities never differ in more places than the texts in shingles.
    """
    apart = sum((F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("centre.parities")[i]))
                 for i in range(PARITY_BITS // 64)), F.lit(0))
    most = FAR / (2 - FAR) * (F.col("shingles") + F.col("centre.shingles"))
    return (F.abs(F.col("distance") - F.col("centre.distance")) <= FAR) & (apart <= most)


def _link_rest(members: DataFrame, sources: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Groups after comparing what the first centres left apart.

    In each round some texts of every band, those of its smallest groups first, are
    compared with all others there that are not in their group, and leave the band. It
    ends when no band holds two groups, so every two texts of a band are compared or
    joined through others.
    """
    placed = cut_lineage(_grouped(members, groups))
    sketches = cut_lineage(placed.select("text_key").distinct().join(sources, "text_key").select("text_key", "text")
                           .mapInArrow(_sketched, "text_key long, shingles long, parities array<long>"))
    while not placed.isEmpty():
        order = Window.partitionBy("band").orderBy("size", "group", "text_key")
        first = placed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ROUND_CENTRES)
        centres = cut_lineage(first.join(sketches, "text_key").select(
            "band", F.struct("group", "text_key", "distance", "shingles", "parities").alias("centre")))
        pairs = placed.join(sketches, "text_key").join(centres, "band") \
            .where((F.col("group") != F.col("centre.group")) & _may_be_alike()).select(
                F.greatest("text_key", "centre.text_key").alias("a"), F.least("text_key", "centre.text_key").alias("b")).distinct()
        found = _compare(pairs, sources).where(F.col("distance") <= FAR).select("a", "b")
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = connected_components(links)
        members = placed.join(centres.select("band", "centre.text_key"), ["band", "text_key"], "left_anti") \
            .select("band", "text_key", "distance")
        placed = cut_lineage(_grouped(members, groups))
    return groups


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose word shingles are alike, directly or through others.

    Returns one row per row of ``docs``: its id, ``class_id`` (the least id of its
    class) and ``text_key`` (equal for texts of the same words, ignoring case and
    punctuation). A document like no other is a class of its own. Texts of fewer
    than five words are one shingle; texts without words are alike only if equal,
    null counting as empty. Rows with a null id join classes only by equal words;
    ``class_id`` is null if a class has no other. Repeated rows fall into one class.

    Copies are collapsed first, so a large group of them costs one row. Within a
    band, each text is compared with the band's centre, the text that shares most
    bands with others: mostly what the others are copies of. The texts that are still
    apart meet further centres, round by round, until every two texts of a band are
    compared or in one group. A short sketch of each text rules out most of these pairs
    exactly, so that few texts are fetched and compared. So all texts that share a band
    and are alike end in one class.
    """
    rows = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text}`"].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    signed = cut_lineage(rows.mapInArrow(_signed, f"id {id_type}, text_key long, bands array<long>"))
    texts = signed.where("id is not null").groupBy("text_key") \
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    members = cut_lineage(banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    central = members.groupBy("text_key").agg(F.sum("n").alias("near"))
    centres = members.join(central, "text_key").groupBy("band") \
        .agg(F.max(F.struct("near", "text_key"))["text_key"].alias("centre"))
    members = cut_lineage(members.join(centres, "band").where("text_key != centre")
                          .select("band", "text_key", "centre"))
    pairs = members.select(F.col("text_key").alias("a"), F.col("centre").alias("b")).distinct()

    wanted = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b")).distinct()
    sources = cut_lineage(texts.select("text_key", "id").join(wanted, "text_key").join(rows, "id")
                          .select("text_key", "text"))
    compared = _compare(pairs, sources)
    links = compared.where(F.col("distance") <= FAR).select("a", "b")
    placed = members.join(compared.select(F.col("a").alias("text_key"), F.col("b").alias("centre"), "distance"),
                          ["text_key", "centre"]).select("band", "text_key", "distance")
    groups = _link_rest(placed, sources, links, connected_components(links))
    classed = signed.select("id", "text_key").join(groups, signed["text_key"] == groups["node"], "left") \
        .select("id", "text_key", F.coalesce("component", "text_key").alias("component"))
    lowest = classed.groupBy("component").agg(F.min("id").alias("class_id"))
    return classed.join(lowest, "component").select(F.col("id").alias(id_column), "class_id", "text_key")


def keep_one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that have a near-duplicate with a smaller id in their class.

    Rows without an id stay, as nothing tells them apart; rows that repeat an id
    are one document and stay or go together.
    """
    classes = near_duplicate_classes(docs, id_column, text)
    return docs.join(classes.where(F.col(id_column) != F.col("class_id")).select(id_column), id_column, "left_anti") \
        .select(*[F.col(f"`{c}`") for c in docs.columns])
