"""Benchmark passages in training documents, found by latent semantic retrieval.

Benchmark items are cut into short overlapping passages, weighted by TF-IDF with
document counts of the whole corpus. A randomised singular value decomposition,
summed up from partial products of Spark tasks, gives latent spaces of the
passages. Each takes no more passages than it has dimensions, so none loses its
place however large the benchmark is. Passages of documents are folded into the
spaces, those near a benchmark passage become candidates, and the longest common
subsequence of words, with a check for the item's answer, decides.

The benchmark goes to the tasks in blocks of bounded size, the documents stay in
place: nothing is joined or shuffled but counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.memory import releasing
from pricelens.llm.text_columns import add_text_column, free_name
from pricelens.llm.words import Words, find_words, lower_case, rows_of, shingles, text_slices

#: Words of a passage; the next one begins half-way.
PASSAGE_WORDS = 12
#: Dimensions of a latent space, and benchmark passages in it, at most.
RANK = 512
#: Least cosine between a document's and a benchmark's passage for a closer look.
NEAR = 0.5
#: Share of an item's words, in order, that a text must have: surely copied, or copied if the answer is there too.
COPIED, REWORDED = 0.8, 0.6
#: Shorter items have too few words to be reworded; they are found word for word.
ITEM_WORDS = 8
#: Items looked for in one pass over the documents.
BLOCK_ITEMS = 2000
_SLOT_BITS = 20

LEAK = "array<struct<item_id:{}, share:double>>"


class Space(NamedTuple):
    """Latent space of some benchmark passages: ``places`` has the row in ``axes`` of each word, or -1."""

    places: np.ndarray
    axes: np.ndarray
    passages: np.ndarray
    owner: np.ndarray


class Index(NamedTuple):
    """A block of the benchmark, ready for search."""

    rows: list[int]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray
    rare: float
    spaces: list[Space]


def _all_words(column: pa.Array) -> list[np.ndarray]:
    out = []
    for lo, hi, data, bounds in text_slices(column):
        words = find_words(lower_case(data), bounds)
        out += [words.hashes[words.first[i]:words.first[i + 1]] for i in range(hi - lo)]
    return out


def _starts(count: np.ndarray, step: int = PASSAGE_WORDS // 2) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of texts with ``count`` words begin, and the text of each."""
    n = np.where(count > 0, np.maximum(-(-(count - PASSAGE_WORDS) // step), 0) + 1, 0)
    first = np.concatenate([[0], np.cumsum(n)])
    text = rows_of(first)
    return (np.arange(first[-1]) - first[text]) * step, text


def _look_up(vocabulary: np.ndarray, hashes: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Places of words in the sorted vocabulary, or -1. ``table`` marks the leading bits that occur."""
    maybe = np.arange(len(hashes)) if table is None else np.flatnonzero(table[hashes >> np.uint64(64 - _SLOT_BITS)])
    out = np.full(len(hashes), -1)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
        out[maybe] = np.where(vocabulary[at] == hashes[maybe], at, -1)
    return out


def _marks(vocabulary: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _SLOT_BITS, bool)
    table[vocabulary >> np.uint64(64 - _SLOT_BITS)] = True
    return table


def _document_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found, rows = _marks(vocabulary), np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, data, bounds in text_slices(batch.column(0)):
                words = find_words(lower_case(data), bounds)
                at = _look_up(vocabulary, words.hashes, table)
                known = np.flatnonzero(at >= 0)
                pairs = np.unique(rows_of(words.first)[known] * len(vocabulary) + at[known])
                found += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], rows))],
                                         ["word", "n"])

    rows = docs.select(docs[f"`{text}`"].cast("string")).mapInArrow(count, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[word[word >= 0]] = n[word >= 0]
    return counts, int(n[word < 0].sum())


def _rows_times(values: np.ndarray, row: np.ndarray, column: np.ndarray, dense: np.ndarray, rows: int) -> np.ndarray:
    """Sparse matrix (entries in order of rows) times a dense one."""
    out = np.zeros((rows, dense.shape[1]), np.float32)
    for part in np.array_split(np.arange(len(row)), len(row) // 50_000 + 1):
        if len(part):
            new = np.flatnonzero(np.diff(row[part], prepend=-1))
            out[row[part][new]] += np.add.reduceat(values[part, None] * dense[column[part]], new)
    return out


def latent_axes(passages: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of TF-IDF passages, by randomised subspace iteration.

    ``passages`` has a column of word places per passage. Each pass multiplies the
    vectors by the matrix and its transpose; tasks return partial sums.
    """
    axes = np.linalg.qr(np.random.default_rng(5).standard_normal((len(weights), rank)))[0].astype(np.float32)
    for _ in range(3):
        @releasing
        def multiply(batches: Iterator[pa.RecordBatch], q: np.ndarray = axes) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(q)
            for batch in batches:
                column = batch.column(0).flatten().to_numpy()
                row = rows_of(np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(0)))]))
                y = _rows_times(weights[column], row, column, q, batch.num_rows)
                order = np.argsort(column, kind="stable")
                total += _rows_times(weights[column[order]], column[order], row[order], y, len(weights))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        parts = passages.mapInArrow(multiply, "total binary").toLocalIterator()
        total = np.sum([np.frombuffer(r.total, np.float32).reshape(axes.shape) for r in parts], axis=0)
        axes = np.linalg.qr(total)[0].astype(np.float32)
    return axes


def build_index(docs: DataFrame, text: str, items: pa.Table) -> Index | None:
    """Prepare a block of items (columns id, text, answer) for search; None if all are too short."""
    words = _all_words(items["text"].combine_chunks())
    answers = _all_words(items["answer"].combine_chunks())
    used = [i for i, w in enumerate(words) if len(w) >= ITEM_WORDS]
    if not used:
        return None
    words, answers = [words[i] for i in used], [answers[i] for i in used]
    vocabulary = np.unique(np.concatenate(words))
    counts, total = _document_counts(docs, text, vocabulary)
    weights = np.log((total + 1) / (counts + 0.5)).clip(0.05).astype(np.float32)
    start, owner = _starts(np.array([len(w) for w in words]))
    places = [np.searchsorted(vocabulary, words[i][s:s + PASSAGE_WORDS]) for s, i in zip(start, owner)]
    spaces = [_space(docs.sparkSession, places[i:i + RANK], owner[i:i + RANK], weights)
              for i in range(0, len(places), RANK)]
    return Index(used, words, answers, vocabulary, weights, float(np.log(total + 1)), spaces)


def _space(spark: SparkSession, passages: list[np.ndarray], owner: np.ndarray, weights: np.ndarray) -> Space:
    """The latent space of passages, given as places of words in the vocabulary."""
    used, column = np.unique(np.concatenate(passages), return_inverse=True)
    first = np.concatenate([[0], np.cumsum([len(p) for p in passages])])
    table = pa.table({"words": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(column))})
    axes = latent_axes(spark.createDataFrame(table).repartition(4), weights[used], min(len(passages), len(used)))
    folded = _rows_times(weights[used][column], rows_of(first), column, axes, len(passages))
    places = np.full(len(weights), -1)
    places[used] = np.arange(len(used))
    return Space(places, axes, folded / (np.linalg.norm(folded, axis=1, keepdims=True) + 1e-9), owner)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for word in b.tolist():
        if hit := open_ & places.get(word, 0):
            open_ = (open_ + hit | open_ - hit) & full
    return len(a) - open_.bit_count()


def _share(index: Index, item: int, text: np.ndarray, start: int) -> float:
    """Share of the item's words that stand around ``start`` in order, or 0 if that is not enough."""
    words = index.items[item]
    around = text[max(0, start - len(words)):start + PASSAGE_WORDS + len(words)]
    there = set(around.tolist())
    if sum(w in there for w in words.tolist()) < REWORDED * len(words):
        return 0.0
    share = common_subsequence(words, around) / len(words)
    if share >= COPIED:
        return share
    answer = index.answers[item] if len(index.answers[item]) else words[-5:]
    return share if share >= REWORDED and common_subsequence(answer, around) == len(answer) else 0.0


def _candidates(index: Index, words: Words, marks: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Document, first word and item of passages that are near each other."""
    place = _look_up(index.vocabulary, words.hashes, marks)
    weight = np.where(place >= 0, index.weights[place], np.float32(index.rare)).astype(np.float64)
    energy = np.concatenate([[0], np.cumsum(weight ** 2)])
    start, text = _starts(np.diff(words.first))
    begin = words.first[text] + start
    end = np.minimum(begin + PASSAGE_WORDS, words.first[text + 1])
    norm = energy[end] - energy[begin]
    for space in index.spaces:
        own = np.where(place >= 0, space.places[place], -1)
        inside = np.concatenate([[0], np.cumsum(weight ** 2 * (own >= 0))])
        # no cosine exceeds the share of the passage that the space's words cover
        likely = np.flatnonzero(inside[end] - inside[begin] >= NEAR ** 2 * norm)
        for part in np.array_split(likely, len(likely) // 4096 + 1):
            if not len(part):
                continue
            size = end[part] - begin[part]
            row = np.repeat(np.arange(len(part)), size)
            at = begin[part][row] + np.arange(len(row)) - (np.cumsum(size) - size)[row]
            row, at = row[own[at] >= 0], at[own[at] >= 0]
            folded = _rows_times(weight[at].astype(np.float32), row, own[at], space.axes, len(part))
            near = folded @ space.passages.T >= NEAR * np.sqrt(norm[part])[:, None]
            for i, passage in zip(*np.nonzero(near)):
                yield int(text[part[i]]), int(start[part[i]]), int(space.owner[passage])


def find_leaks(column: pa.Array, index: Index | None, short: dict) -> list[dict[int, float]]:
    """For each text, the rows of the items that it contains and the share of their words."""
    if index is None:
        out = [{} for _ in column]
        add_short_leaks(column, short, out)
        return out
    marks, out = _marks(index.vocabulary), []
    for lo, hi, data, bounds in text_slices(column):
        words = find_words(lower_case(data), bounds)
        found: list[dict[int, float]] = [{} for _ in range(hi - lo)]
        for text, start, item in _candidates(index, words, marks):
            if found[text].get(item, 0) < 1:
                share = _share(index, item, words.hashes[words.first[text]:words.first[text + 1]], start)
                if share > found[text].get(item, 0):
                    found[text][item] = share
        out += [{index.rows[item]: share for item, share in x.items()} for x in found]
    add_short_leaks(column, short, out)
    return out


def short_items(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Items of fewer than ``ITEM_WORDS`` words, by their number: sorted hashes of their words, and their rows."""
    found: dict[int, list[tuple[int, int]]] = {}
    for lo, _, data, bounds in text_slices(column):
        words = find_words(lower_case(data), bounds)
        length = np.diff(words.first)
        for n in range(1, ITEM_WORDS):
            hashes, row = shingles(words, n)
            found.setdefault(n, []).extend((int(h), int(r) + lo) for h, r in zip(hashes, row) if length[r] == n)
    return {n: (np.array([h for h, _ in sorted(pairs)], np.uint64), np.array([r for _, r in sorted(pairs)]))
            for n, pairs in found.items() if pairs}


def add_short_leaks(column: pa.Array, short: dict[int, tuple[np.ndarray, np.ndarray]], found: list[dict]) -> None:
    """Add to the leaks of each text the short items that it contains word for word."""
    for lo, _, data, bounds in text_slices(column) if short else ():
        words = find_words(lower_case(data), bounds)
        for n, (known, item) in short.items():
            hashes, row = shingles(words, n)
            first, end = (np.searchsorted(known, hashes, side) for side in ("left", "right"))
            for i in np.flatnonzero(end > first):
                found[lo + row[i]].update(dict.fromkeys(item[first[i]:end[i]].tolist(), 1.0))


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         keep: list[str] | None = None, item_id: str = "item_id") -> DataFrame:
    """Add ``leaks``: the benchmark items found in each text, with the share of their words.

    ``benchmark`` has an id, ``text`` and, if known, ``answer``; without it, the last
    five words stand for the answer of a reworded item. Whole texts are searched.
    Items of under ``ITEM_WORDS`` words are found word for word only. Null and empty
    texts have no leaks, nor have items without words. Items with equal text are all
    reported. Returns all
    columns of ``docs``, or those named in ``keep``; a column called ``leaks`` is
    replaced.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(F.col(item_id).alias("id"), F.col("text").cast("string").alias("text"),
                             F.coalesce(answer, F.lit("")).alias("answer"))
    kind = LEAK.format(items.schema["id"].dataType.simpleString())
    blocks = -(-items.count() // BLOCK_ITEMS)
    keep = [c for c in (docs.columns if keep is None else keep) if c != "leaks"]
    out, found = docs, []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        ids, index = own["id"].combine_chunks(), build_index(docs, text, own)
        short = short_items(own["text"].combine_chunks())
        if index or short:
            found.append(free_name(docs, f"_leaks{block}"))
            last = [*dict.fromkeys([*keep, text, *found[:-1]])]
            out = add_text_column(out, text, found[-1], kind, lambda ids=ids, index=index, short=short: lambda column: [
                [{"item_id": ids[i].as_py(), "share": s} for i, s in sorted(x.items())]
                for x in find_leaks(column, index, short)], last)
    leaks = F.concat(*found) if found else F.array().cast(kind)
    return out.select(*[F.col(f"`{c}`") for c in keep], leaks.alias("leaks"))
