"""Stretches of text that repeat themselves, found through string synchronising sets.

A stretch with period p equals itself p words further on. To find all of them
without comparing every word with every other, each scale ``reach`` = 1, 2, 4, ...
picks positions by their surroundings alone: a position is picked if the least hash
of the windows that start up to ``reach`` words after it is that of the first or the
last one. Where text repeats, so do the picks, and two picks with equal context
propose a period between three and six times ``reach``. Windows that are themselves
highly periodic are never picked; the periods that are lost with them follow from
pairs of adjoining stretches of one small period. Every proposal is extended both
ways as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.text_columns import add_text_column
from pricelens.llm.words import mix, text_slices

#: Fewest words of a run, and fewest periods in it.
LEAST_WORDS, LEAST_PERIODS = 12, 2
#: Bytes of text searched at once; a longer text is searched alone.
SEARCH_BYTES = 2 << 20
_NEVER = np.uint64((1 << 64) - 1)
_KIND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class Runs(NamedTuple):
    """Stretches ``start:end`` with their smallest period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(part[chosen] for part in self))


def _join(parts: list[Runs]) -> Runs:
    """All runs once. Of equal stretches the smallest period stays; the others are its multiples."""
    runs = Runs(*map(np.concatenate, zip(*parts)))
    runs = runs.where(np.lexsort((runs.period, runs.end, runs.start)))
    new = np.ones(len(runs.start), bool)
    new[1:] = (np.diff(runs.start) != 0) | (np.diff(runs.end) != 0)
    return runs.where(new)


class _Windows:
    """Hashes of all windows of 1, 2, 4, ... words, up to ``longest``."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.size = len(words)
        self.hashes = [mix(words.astype(np.uint64) + np.uint64(1))]
        while 2 << (len(self.hashes) - 1) <= longest:
            half, last = 1 << (len(self.hashes) - 1), self.hashes[-1]
            after = np.zeros_like(last)
            after[:-half] = last[half:]
            self.hashes.append(mix(last * np.uint64(0x9E3779B97F4A7C15) + after))

    def extend(self, left: np.ndarray, right: np.ndarray) -> Runs:
        """The longest stretches around two places that keep the distance between them as a period."""
        ahead, back = np.zeros_like(left), np.zeros_like(left)
        for level in reversed(range(len(self.hashes))):
            width, hashes = 1 << level, self.hashes[level]
            at = np.minimum(right + ahead, self.size - 1)
            same = (right + ahead + width <= self.size) & (hashes[left + ahead] == hashes[at])
            ahead[same] += width
            at = left - back - width
            same = (at >= 0) & (hashes[np.maximum(at, 0)] == hashes[right - back - width])
            back[same] += width
        period = right - left
        runs = Runs(left - back, right + ahead, period)
        return runs.where(runs.end - runs.start >= 2 * period)


def _equal_neighbours(words: np.ndarray) -> Runs:
    """Stretches of one repeated word."""
    same = np.concatenate([[False], words[1:] == words[:-1], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    return Runs(edges[::2], edges[1::2] + 1, np.ones(len(edges) // 2, np.int64))


def _picks(windows: _Windows, scale: int, known: Runs) -> np.ndarray:
    """Positions of the synchronising set for ``reach`` = 2 ** ``scale``."""
    reach = 1 << scale
    hashes = np.minimum(windows.hashes[scale], _NEVER - np.uint64(1))
    periodic = known.where((3 * known.period <= reach) & (known.end - known.start >= reach))
    if len(periodic.start):
        depth = np.zeros(windows.size + 1, np.int64)
        np.add.at(depth, periodic.start, 1)
        np.add.at(depth, periodic.end - reach + 1, -1)
        hashes[np.cumsum(depth[:-1]) > 0] = _NEVER
    count = windows.size - 2 * reach + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least = hashes
    for level in range(scale):
        least = np.minimum(least[:-(1 << level)], least[1 << level:])
    least = np.minimum(least[:count], hashes[reach:reach + count])
    return np.flatnonzero((least < _NEVER) & ((least == hashes[:count]) | (least == hashes[reach:reach + count])))


def _equal_contexts(windows: _Windows, scale: int, picks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of picks with equal contexts and a distance that belongs to this scale."""
    reach = 1 << scale
    context = windows.hashes[scale + 1][picks]
    order = np.lexsort((picks, context))
    picks, context = picks[order], context[order]
    first, step = np.arange(len(picks)), 1
    while len(first):
        first = first[first + step < len(picks)]
        gap = picks[first + step] - picks[first]
        near = (context[first] == context[first + step]) & (gap <= 6 * reach - 2)
        first, gap = first[near], gap[near]
        far = first[gap >= 3 * reach - 1]
        yield picks[far], picks[far + step]
        step += 1


def _adjoining(windows: _Windows, scale: int, known: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Places at periods of this scale where two long stretches of one small period meet."""
    reach = 1 << scale
    low, high = 3 * reach - 1, 6 * reach - 2
    runs = known.where((3 * known.period <= reach) & (known.end - known.start >= low))
    runs = runs.where(np.lexsort((runs.start, runs.period)))
    meet = np.flatnonzero((runs.period[1:] == runs.period[:-1]) & (runs.start[1:] <= runs.end[:-1])
                          & (runs.start[1:] > runs.start[:-1]))
    end, small, length = runs.end[meet], runs.period[meet], (runs.end - runs.start)[meet]
    # how far back the words after the seam come in step with the stretch before it
    pair = np.repeat(np.arange(len(meet)), small)
    level = np.ceil(np.log2(np.maximum(small, 1))).astype(np.int64)
    back = (1 << level)[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(small) - small, small)
    same = np.zeros(len(pair), bool)
    for k in np.unique(level):
        own = np.flatnonzero(level[pair] == k)
        hashes = windows.hashes[k]
        same[own] = hashes[end[pair[own]]] == hashes[end[pair[own]] - back[own]]
    pair, back = pair[same], back[same]
    least = low + (back - low) % small[pair]
    count = np.maximum(0, (np.minimum(high, length[pair]) - least) // small[pair] + 1)
    each = np.repeat(np.arange(len(pair)), count)
    period = least[each] + small[pair[each]] * (np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count))
    right = end[pair[each]]
    return right - period, right


def find_runs(words: np.ndarray, longest: int) -> Runs:
    """All runs of at least two periods in ``words`` (numbers), where none is longer than ``longest``."""
    windows = _Windows(words, longest)
    runs = _equal_neighbours(words)
    scale = 0
    while 2 * (3 * (1 << scale) - 1) <= longest:
        picks = _picks(windows, scale, runs)
        pairs = [_adjoining(windows, scale, runs), *_equal_contexts(windows, scale, picks)]
        left, right = map(np.concatenate, zip(*pairs))
        if len(left):
            runs = _join([runs, windows.extend(left, right)])
        scale += 1
    return runs


def runs_of_texts(texts: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """The runs of texts given as words: number of the text, and rows of start, length and period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    # texts of similar length are searched together, so that short ones never meet large scales
    classes = np.array([int(size).bit_length() for size in sizes])
    for kind in np.unique(classes[sizes >= LEAST_WORDS]):
        chosen = np.flatnonzero((classes == kind) & (sizes >= LEAST_WORDS))
        words = pa.array([word for text in chosen for word in texts[text]], pa.large_binary())
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        first = np.concatenate([[0], np.cumsum(sizes[chosen] + 1)])
        # a number of its own after each text keeps runs from reaching into the next
        line = np.arange(first[-1]) + len(numbers)
        line[np.arange(len(numbers)) + np.repeat(np.arange(len(chosen)), sizes[chosen])] = numbers
        runs = find_runs(line, int(sizes[chosen].max()))
        length = runs.end - runs.start
        runs = runs.where(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs.period))
        runs = runs.where(np.lexsort((runs.period, runs.start)))
        text = np.searchsorted(first, runs.start, "right") - 1
        rows = np.column_stack([runs.start - first[text], runs.end - runs.start, runs.period])
        for own in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
            if len(own):
                yield int(chosen[text[own[0]]]), rows[own]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by spaces."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def _search() -> Callable[[pa.Array], pa.Array]:
    def search(column: pa.Array) -> pa.Array:
        n_words, collapsed, found, counts = [], [], [np.zeros((0, 3), np.int64)], []
        for _, _, data, bounds in text_slices(column, SEARCH_BYTES):
            whole = data.tobytes()
            texts = [whole[a:b].split() for a, b in zip(bounds[:-1], bounds[1:])]
            runs = dict(runs_of_texts(texts))
            n_words += map(len, texts)
            counts += [len(runs.get(i, ())) for i in range(len(texts))]
            found += [runs[i] for i in sorted(runs)]
            collapsed += [_collapse(words, runs[i]) if i in runs else b" ".join(words) for i, words in enumerate(texts)]
        start, length, period = np.concatenate(found).T
        places = pa.StructArray.from_arrays(list(map(pa.array, (start, length, period))), ["start", "length", "period"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(offsets, places),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])
    return search


def find_periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``repetition``: the periodic runs of each text, and the text without their repeats.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch
    that equals itself ``period`` words further on, with the smallest such period; it
    holds at least 12 words and two periods, and no neighbouring word continues it.
    ``repetition.runs`` lists all runs by start, then period. ``collapsed`` holds the
    words left when every run keeps only its first period, joined by single spaces.
    ``n_words`` counts the words before that.

    Null and blank texts have no words and no runs. The result has the columns in
    ``keep`` (all, if not given); a column named ``repetition`` is replaced. Repeated
    rows are treated alike. Texts never meet, so there is no shuffle, and a task holds
    one slice of texts at a time.
    """
    return add_text_column(docs, text, "repetition", _KIND, _search, keep)
