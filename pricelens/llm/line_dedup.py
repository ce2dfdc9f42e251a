"""Removal of repeated runs of lines across documents, by winnowing.

A line ends at a line break, at the end of a sentence, and before some words that
only they and the word before them determine. So a passage is found again when it
stands in the middle of another paragraph or sentence. Every three lines in a
row are hashed together, and the least hash of every window of such groups is a
fingerprint; a phrase that many documents share is too short for one. Texts that repeat a run at least as long as a window share a
fingerprint, whatever surrounds the run. Each fingerprint leads to the first
document that has it; there the match grows line by line in both directions, and
the later run goes if it is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from pricelens.llm.id_filters import with_possible_match
from pricelens.llm.memory import releasing
from pricelens.llm.text_columns import free_name
from pricelens.llm.words import find_words, lower_case, mix, rows_of, sequence_hashes, text_slices
from pricelens.session import cut_lineage

#: A line goes on over a pair of words unless it is one in so many.
CUT_WORDS = 16
#: Shorter repeated runs stay: headings, greetings and common phrases.
RUN_WORDS = 25
#: Lines hashed together, and neighbouring groups of them of which one becomes a fingerprint.
GROUP_LINES, WINDOW = 3, 2
#: A line of so many words is a fingerprint itself. With the window, this finds every repeated run over 50 words.
LONG_LINE_WORDS = 17

_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_BLANK = np.isin(np.arange(256), [ord(c) for c in " \t\r\n"])


class Lines(NamedTuple):
    """Lines with words: hash, number of words, first byte; ``first`` tells where each text's lines begin."""

    hashes: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def find_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Cut texts into lines. What has no word belongs to the line before it, or after it at the start."""
    words = find_words(lower_case(data), bounds)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:][data == ord("\n")] = True
    begins[2:] |= _STOP[data[:-1]] & _BLANK[data[1:]]
    begins[bounds] = True
    if len(words.hashes):
        turn = mix(words.hashes[:-1] + words.hashes[1:] * np.uint64(3)) % np.uint64(CUT_WORDS) == 0
        begins[words.starts[1:][turn]] = True
    line = np.cumsum(begins)[words.starts] if len(words.starts) else words.starts
    at = np.flatnonzero(np.diff(line, prepend=-1))
    first = np.searchsorted(at, words.first)
    starts = words.starts[at]
    starts[first[:-1][np.diff(first) > 0]] = bounds[:-1][np.diff(first) > 0]
    edges = np.append(at, len(line))
    return Lines(sequence_hashes(words.hashes, edges), np.diff(edges), starts, first)


def _groups(lines: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` lines in a row."""
    total = lines[:max(0, len(lines) - size + 1)]
    for i in range(1, size):
        total = mix(total) + lines[i:i + len(total)]
    return mix(total)


def fingerprints(lines: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints of texts, and the text of each; ``first`` tells where each text's lines begin."""
    text = rows_of(first)
    none = np.iinfo(np.uint64).max
    group = np.full(len(text) + WINDOW, none, np.uint64)
    more = GROUP_LINES - 1
    if len(text) > more:
        group[:len(text) - more] = np.where(text[more:] == text[:-more], _groups(lines, GROUP_LINES), none)
    window = np.stack([group[i:i + len(text)] for i in range(WINDOW)])
    for i in range(1, WINDOW):
        window[i][np.append(text, np.full(i, -1))[i:] != text] = none
    # a window ends with its text; a text with fewer groups has one window
    last = np.maximum(first[1:] - more - WINDOW, first[:-1])
    start = np.flatnonzero((np.arange(len(text)) <= last[text]) & (group[:len(text)] != none))
    picked = np.unique(start + window[:, start].argmin(0))
    long = np.flatnonzero(sizes >= LONG_LINE_WORDS)
    return np.concatenate([group[picked], lines[long]]), np.concatenate([text[picked], text[long]])


def repeated_runs(lines: np.ndarray, sizes: np.ndarray, earlier: np.ndarray,
                  same: bool = False) -> list[tuple[int, int]]:
    """Runs of ``lines`` that are also found in ``earlier``, as (first, end), with enough words.

    With ``same``, both are one text, and a run repeats what stands before it.
    """
    runs, done = [], 0
    for own, other, wanted in ((_groups(lines, 2), _groups(earlier, 2), slice(None)),
                               (lines, earlier, np.flatnonzero(sizes >= LONG_LINE_WORDS))):
        places = np.arange(len(own))[wanted]
        if not len(places) or not len(other):
            continue
        known, where = np.unique(other, return_index=True)
        at = np.minimum(np.searchsorted(known, own[places]), len(known) - 1)
        hit = (known[at] == own[places]) & (~np.bool_(same) | (where[at] < places))
        done = 0
        for i, j in zip(places[hit].tolist(), where[at[hit]].tolist()):
            if i < done:
                continue
            first, end, shift = i, i, i - j
            while first > 0 and first > shift and lines[first - 1] == earlier[first - 1 - shift]:
                first -= 1
            while end < len(lines) and end - shift < len(earlier) and lines[end] == earlier[end - shift]:
                end += 1
            done = end
            if sizes[first:end].sum() >= RUN_WORDS:
                runs.append((first, end))
    return runs


RUNS = "array<struct<first:int,`end`:int>>"
_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def _runs(found: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"first": a, "end": b} for a, b in runs] for runs in found], _RUNS)


@releasing
def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, text and its hash in; id, hash, lines, their words, and runs that repeat within the text out."""
    for batch in batches:
        for lo, hi, data, bounds in text_slices(batch.column(1)):
            lines = find_lines(data, bounds)
            # only a text with a repeated group or long line can repeat a run
            prints, text = fingerprints(lines.hashes, lines.sizes, lines.first)
            order = np.lexsort((prints, text))
            again = (np.diff(prints[order]) == 0) & (np.diff(text[order]) == 0)
            own: list[list[tuple[int, int]]] = [[] for _ in range(hi - lo)]
            for i in np.unique(text[order][1:][again]).tolist():
                part = slice(lines.first[i], lines.first[i + 1])
                own[i] = repeated_runs(lines.hashes[part], lines.sizes[part], lines.hashes[part], same=True)
            first = pa.array(lines.first.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo),
                pa.ListArray.from_arrays(first, pa.array(lines.hashes.view(np.int64))),
                pa.ListArray.from_arrays(first, pa.array(lines.sizes.clip(max=32767).astype(np.int16))),
                _runs(own)], ["id", "hash", "lines", "sizes", "own"])


@releasing
def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, lines and their words in; id and each different fingerprint out."""
    for batch in batches:
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(1)))])
        prints, text = fingerprints(batch.column(1).flatten().to_numpy().view(np.uint64),
                                    batch.column(2).flatten().to_numpy(), first)
        order = np.lexsort((prints, text))
        new = np.append(True, (np.diff(prints[order]) != 0) | (np.diff(text[order]) != 0))[:len(order)]
        order = order[new]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text[order])),
                                          pa.array(prints[order].view(np.int64))], ["id", "print"])


@releasing
def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, hash, lines, their words and the lines of an earlier text in; id, hash and repeated runs out."""
    for batch in batches:
        lines, sizes, earlier = (batch.column(i) for i in range(2, 5))
        found = [repeated_runs(lines[row].values.to_numpy().view(np.uint64), sizes[row].values.to_numpy(),
                               earlier[row].values.to_numpy().view(np.uint64)) for row in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _runs(found)], ["id", "hash", "runs"])


@releasing
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove runs of lines; the last two columns are the text and its runs."""
    for batch in batches:
        n = batch.num_columns
        text, runs = batch.column(n - 2), batch.column(n - 1)
        some = np.flatnonzero(np.asarray(runs.is_valid()))
        texts, removed = {}, np.zeros(batch.num_rows, np.int32)
        for lo, hi, data, bounds in text_slices(text.take(pa.array(some))):
            lines = find_lines(data, bounds)
            for i in range(hi - lo):
                row, part = int(some[lo + i]), slice(lines.first[i], lines.first[i + 1])
                gone = np.zeros(lines.first[i + 1] - lines.first[i], bool)
                for run in runs[row].as_py():
                    gone[run["first"]:run["end"]] = True
                kept = np.repeat(~gone, np.diff(np.append(lines.starts[part], bounds[i + 1])))
                texts[row] = data[bounds[i]:bounds[i + 1]][kept].tobytes().decode()
                removed[row] = lines.sizes[part][gone].sum()
        if texts:
            new = pa.array([texts.get(i) for i in range(batch.num_rows)], text.type)
            text = pc.if_else(runs.is_valid(), new, text)
        yield pa.RecordBatch.from_arrays([*batch.columns[:n - 2], text, pa.array(removed)],
                                         [*batch.schema.names[:n - 1], "removed_words"])


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete runs of lines that an earlier document, or the same one earlier on, has too.

    Every run of more than 50 words in whole lines, and most from ``RUN_WORDS`` on,
    stays only where it comes first in the order of ids (and of places in a text).
    Lines are equal if their words are, ignoring case and punctuation.

    Returns all rows and columns of ``docs`` with the text without those runs and
    ``removed_words``; a text that has nothing of its own becomes empty. Null and
    empty texts stay as they are. A row without an id is only compared with
    itself. Rows that repeat an id count as one document and keep what they share.
    """
    others = [c for c in docs.columns if c not in (text, "removed_words")]
    rows = docs.select(*[docs[f"`{c}`"] for c in others], docs[f"`{text}`"].cast("string").alias(text))
    texts = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"),
                        F.xxhash64(f"`{text}`").alias("hash"))
    kind = texts.schema["id"].dataType.simpleString()
    lines = cut_lineage(texts.mapInArrow(
        _lines, f"id {kind}, hash long, lines array<long>, sizes array<short>, own {RUNS}"))

    named = lines.where("id is not null")
    prints = named.select("id", "lines", "sizes").mapInArrow(_prints, f"id {kind}, print long")
    earliest = prints.groupBy("print").agg(F.min("id").alias("source"), F.max("id").alias("_last")) \
        .where("source < _last").select("print", "source")
    pairs = prints.join(earliest, "print").where("source < id").select("id", "source").distinct()
    stored = named.select("id", "hash", "lines", "sizes")
    shared = pairs.join(stored, "id") \
        .join(stored.select(F.col("id").alias("source"), F.col("lines").alias("earlier")), "source") \
        .select("id", "hash", "lines", "sizes", "earlier") \
        .mapInArrow(_grown, f"id {kind}, hash long, runs {RUNS}")
    names = [free_name(docs, name) for name in ("_id", "_hash", "_runs")]
    runs = shared.unionByName(lines.select("id", "hash", F.col("own").alias("runs"))).where("size(runs) > 0") \
        .groupBy(F.col("id").alias(names[0]), F.col("hash").alias(names[1])) \
        .agg(F.flatten(F.collect_list("runs")).alias(names[2]))
    runs = cut_lineage(runs)
    # most texts have no run; they stay where they are
    own_hash, touched = F.xxhash64(f"`{text}`"), free_name(docs, "_touched")
    marked = with_possible_match(rows, [own_hash], runs.select(names[1]), touched)
    columns = [*[f"`{c}`" for c in others], f"`{text}`", names[2]]
    joined = marked.where(touched).join(runs, F.col(f"`{id_column}`").eqNullSafe(F.col(names[0])) & (
        own_hash == F.col(names[1])), "left").select(*columns) \
        .unionByName(marked.where(~F.col(touched)).withColumn(names[2], F.lit(None).cast(RUNS)).select(*columns))
    return joined.mapInArrow(_cut, rows.schema.add("removed_words", IntegerType())).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "removed_words"], "removed_words")
