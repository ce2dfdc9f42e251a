"""Toxicity of whole texts by a subsequence string kernel.

Two strings are alike, to this kernel, by the subsequences of three and four
letters that they share, each letter at most one other apart; every skipped
letter costs half. So an insult keeps most of its likeness when letters are
inserted, and punctuation between letters does not count at all.

A support vector machine learns on Nystroem features, the likeness to a set of
landmark strings. As the kernel sums over subsequences, the machine folds into
one weight per subsequence, and scoring a string takes a few look-ups a letter.

Labels mark whole texts, most of whose sentences are harmless. Training therefore
starts from the strings that toxic texts have and others don't, and then, again
and again, takes as examples the worst string of every labelled text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.linear_svm import fit_linear_svm
from pricelens.llm.memory import release_memory
from pricelens.llm.samples import even_sample
from pricelens.llm.text_columns import add_text_column
from pricelens.llm.words import CHUNK, find_words, lower_case, mix, rows_of, text_slices

#: At most so many labelled texts of either label are learnt from, none longer than this.
SAMPLE_PER_LABEL = 2500
SAMPLE_TEXT_CHARS = 10_000
LANDMARKS = 400
DECAY = 0.5
TABLE_BITS = 22
CACHE_BITS = 20
ROUNDS = 5
#: A share of clean texts called toxic weighs so many times that share of toxic texts missed.
FALSE_ALARM = 5

_GAPS = [g for n in (3, 4, 5) for g in product((1, 2), repeat=n) if sum(g) <= n + 1]
#: Strings scored at once.
BLOCK_STRINGS = 1 << 15
_LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


class Model(NamedTuple):
    """Weights of subsequences (by their place in the table), and how a text's worst string becomes its score."""

    places: np.ndarray
    weights: np.ndarray
    threshold: float
    scale: float


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the given strings between marks for start and end, and the string of each."""
    first = np.concatenate([[0], np.cumsum(ends - starts)])
    owner = rows_of(first)
    letters = data[starts[owner] + np.arange(first[-1]) - first[owner]]
    keep = _LETTER[letters]
    letters, owner = letters[keep], owner[keep]
    count = np.bincount(owner, minlength=len(starts))
    # start mark, letters, end mark, and two blanks that no subsequence can cross
    begin = np.concatenate([[0], np.cumsum(count + 4)])
    out = np.zeros(begin[-1], np.uint8)
    out[begin[:-1]], out[begin[1:] - 3] = 1, 2
    out[begin[owner] + 1 + np.arange(len(letters)) - (np.cumsum(count) - count)[owner]] = letters
    return out, rows_of(begin)


def _subsequences(letters: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: places in the table, their strings, and the weight."""
    padded = np.concatenate([letters, np.zeros(8, np.uint8)]).astype(np.uint64)
    n = len(letters)
    for gaps in _GAPS:
        code, good, at = padded[:n], letters > 0, 0
        for gap in gaps:
            at += gap
            following = padded[at:at + n]
            code = code * np.uint64(256) + following
            good = good & (following > 0)
        where = np.flatnonzero(good)
        place = (mix(code[where] + np.uint64(len(gaps) << 56)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        yield place, owner[where], DECAY ** (sum(gaps) - len(gaps))


def _norms(letters: np.ndarray, owner: np.ndarray, strings: int) -> np.ndarray:
    total = np.full(strings, 1e-9)
    for _, string, weight in _subsequences(letters, owner):
        total += np.bincount(string, minlength=strings) * weight ** 2
    return np.sqrt(total)


def _likeness(letters: np.ndarray, owner: np.ndarray, strings: int, places: np.ndarray,
              landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each string with each landmark; ``landmarks`` has a row for each of ``places``."""
    out = np.zeros((strings, landmarks.shape[1]), np.float32)
    for place, string, weight in _subsequences(letters, owner):
        at = np.minimum(np.searchsorted(places, place), len(places) - 1)
        known = np.flatnonzero(places[at] == place)
        for part in np.array_split(known, len(known) // 20_000 + 1):
            if len(part):
                new = np.flatnonzero(np.diff(string[part], prepend=-1))
                out[string[part][new]] += weight * np.add.reduceat(landmarks[at[part]], new)
    return out / _norms(letters, owner, strings)[:, None]


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Learn from labelled texts; without texts of both labels nothing is toxic."""
    toxic = np.asarray(toxic, bool)
    data = lower_case(np.frombuffer(texts.cast(pa.large_string()).buffers()[2] or b"", np.uint8))
    offsets = np.frombuffer(texts.cast(pa.large_string()).buffers()[1], np.int64)[:len(texts) + 1]
    words = find_words(data, offsets, CHUNK)
    if toxic.all() or not toxic.any() or not len(words.hashes):
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 1.0, 1.0)
    _, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    pairs = np.unique(rows_of(words.first) * len(at) + word)
    text, word = pairs // len(at), pairs % len(at)
    letters, owner = _letters(data, words.starts[at], words.ends[at])
    begin = np.searchsorted(owner, np.arange(len(at) + 1))

    def take(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.concatenate([[0], np.cumsum(begin[strings + 1] - begin[strings])])
        row = rows_of(first)
        return letters[begin[strings][row] + np.arange(first[-1]) - first[row]], row

    count = [np.bincount(word[toxic[text] == label], minlength=len(at)) for label in (False, True)]
    share = [(c + 0.5) / (n + 1) for c, n in zip(count, (len(toxic) - toxic.sum(), toxic.sum()))]
    told = np.log(share[1] / share[0]) * np.sqrt(count[1])
    rng = np.random.default_rng(7)
    used = np.flatnonzero(count[0])
    worst = np.argsort(-told, kind="stable")[:min(LANDMARKS, max(20, int(toxic.sum()) // 4))]
    positive, negative = worst[told[worst] > 0], rng.permutation(used)[:8 * LANDMARKS]
    if not len(positive) or not len(negative):
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 1.0, 1.0)
    often = np.ones(len(at))
    for _ in range(ROUNDS):
        marks = np.concatenate([positive[:LANDMARKS // 2], negative[:LANDMARKS // 2]])
        mark_letters, mark_owner = take(marks)
        parts = [(p, o, np.full(len(p), w)) for p, o, w in _subsequences(mark_letters, mark_owner)]
        place, string, weight = map(np.concatenate, zip(*parts))
        places, place = np.unique(place, return_inverse=True)
        landmarks = np.zeros((len(places), len(marks)), np.float32)
        np.add.at(landmarks, (place, string), weight)
        landmarks /= _norms(mark_letters, mark_owner, len(marks))
        values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
        keep = values > 1e-4 * values[-1]
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        examples = np.concatenate([positive, negative])
        x = _likeness(*take(examples), len(examples), places, landmarks) @ whiten
        y = np.where(np.arange(len(examples)) < len(positive), 1.0, -1.0)
        weight = often[examples] / np.where(y > 0, often[positive].sum(), often[negative].sum())
        w = fit_linear_svm(np.column_stack([x, np.ones(len(x))]), y, weight, penalty=1e-3)
        weights = (landmarks @ (whiten @ w[:-1])).astype(np.float32)
        margin = _margins(letters, owner, len(at), places, weights)
        # the worst string of each text: an example of its label
        order = np.lexsort((margin[word], text))
        last = order[np.flatnonzero(np.diff(text[order], append=-1))]
        top, label = word[last], toxic[text[last]]
        found = [np.bincount(top[label == value], minlength=len(at)) for value in (False, True)]
        positive = np.flatnonzero(found[1] * (~toxic).sum() > 10 * found[0] * toxic.sum())
        if not len(positive):
            break
        positive = positive[np.argsort(-told[positive], kind="stable")]
        clean = np.setdiff1d(np.flatnonzero(found[0]), positive)
        clean = clean[np.argsort(-found[0][clean], kind="stable")][:8 * LANDMARKS]
        negative = np.union1d(clean, np.setdiff1d(rng.permutation(used)[:4 * LANDMARKS], positive))
        often = 1.0 + found[0] + found[1]
    # the threshold that separates the labelled texts best; a clean text lost counts most
    peak = np.full(len(toxic), -9.0)
    peak[text[last]] = margin[word[last]]
    order = np.argsort(peak, kind="stable")
    lost = np.cumsum(toxic[order]) / toxic.sum() + FALSE_ALARM * (1 - np.cumsum(~toxic[order]) / (~toxic).sum())
    best = np.flatnonzero(lost == lost.min())
    cut = best[len(best) // 2]
    low, high = peak[order[cut]], peak[order[min(cut + 1, len(order) - 1)]]
    # nearer to the clean texts, as a changed insult loses part of its likeness
    threshold = low + 0.3 * (high - low)
    return Model(places, weights, float(threshold), float(4 / max(np.median(peak[toxic]) - threshold, 1e-3)))


def _margins(letters: np.ndarray, owner: np.ndarray, strings: int, places: np.ndarray,
             weights: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[places] = weights
    return _scored(letters, owner, strings, table)


def _scored(letters: np.ndarray, owner: np.ndarray, strings: int, table: np.ndarray) -> np.ndarray:
    """The margin of each string, some strings at a time, so that memory doesn't grow with their number."""
    out = [np.zeros(0, np.float32)]
    for first in range(0, strings, BLOCK_STRINGS):
        count = min(BLOCK_STRINGS, strings - first)
        own = slice(*np.searchsorted(owner, [first, first + count]))
        part, string = letters[own], owner[own] - first
        total = np.zeros(count)
        for place, at, weight in _subsequences(part, string):
            total += np.bincount(at, table[place], count) * weight
        out.append((total / _norms(part, string, count)).astype(np.float32))
    return np.concatenate(out)


def text_scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives each whole text a score from 0 to 1; its worst string decides."""
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[model.places] = model.weights
    known = np.zeros(1 << CACHE_BITS, np.uint64)
    margins = np.zeros(1 << CACHE_BITS, np.float32)
    return lambda column: np.concatenate([np.zeros(0), *_slices(column, model, table, known, margins)])


def _slices(column: pa.Array, model: Model, table: np.ndarray, known: np.ndarray,
            margins: np.ndarray) -> Iterator[np.ndarray]:
    """Scores by slices; ``known`` and ``margins`` keep strings met before, each at a place given by its hash."""
    for lo, hi, data, bounds in text_slices(column):
        data = lower_case(data)
        words = find_words(data, bounds, CHUNK)
        slot = (words.hashes >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        margin = margins[slot]
        new = np.flatnonzero(known[slot] != words.hashes)
        if len(new):
            hashes, at, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            found = _scored(*_letters(data, words.starts[at], words.ends[at]), len(at), table)
            margin[new] = found[back]
            known[slot[at]] = 0
            margins[slot[at]], known[slot[at]] = found, hashes
        peak = np.full(hi - lo, -9.0)
        some = np.flatnonzero(np.diff(words.first))
        if len(some):
            peak[some] = np.maximum.reduceat(margin, words.first[some])
        yield 1 / (1 + np.exp(np.clip(model.scale * (model.threshold - peak), -50, 50)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> Model:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0.

    Takes an even sample of at most ``SAMPLE_PER_LABEL`` marks of each label, and
    the texts under these ids that are no longer than ``SAMPLE_TEXT_CHARS``. Null
    labels, ids and texts are not used.
    """
    marks = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    sample = even_sample(marks.where(F.col("label").isin(0, 1)), "label", SAMPLE_PER_LABEL)
    rows = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text}`"].cast("string").alias("text"))
    found = rows.where(F.length("text") <= SAMPLE_TEXT_CHARS).join(F.broadcast(sample), "id") \
        .select("text", "label").toArrow().combine_chunks().sort_by([("text", "ascending"), ("label", "ascending")])
    texts, toxic = pa.concat_arrays([pa.array([], pa.string()), *found["text"].chunks]), found["label"].to_numpy() == 1
    del found
    try:
        return fit(texts, toxic)
    finally:
        release_memory()


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, at 0.5 or more likelier toxic than not.

    Whole texts are scored, of any length. Null and empty texts, and those without
    a letter, score near 0. Equal texts score alike. Returns all columns of
    ``docs``, or those named in ``keep``; a column called ``toxicity`` is replaced.
    """
    return add_text_column(docs, text, "toxicity", "double", lambda: text_scorer(model), keep)
