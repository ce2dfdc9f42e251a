"""Language identification in two steps: first the family, then the language in it.

A text is the frequencies of its byte trigrams, hashed into a few columns. One
set of linear support vector machines tells families apart; within a family,
a machine for each pair of languages looks only at what separates these two.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.linear_svm import fit_linear_svm
from pricelens.llm.samples import even_sample
from pricelens.llm.text_columns import add_text_column, free_name
from pricelens.llm.words import lower_case, mix, rows_of, text_slices

#: Families of languages by code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "la"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "mk", "pl", "cs", "sk", "sl", "hr", "bs"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa"),
    "turkic": ("tr", "az", "kk", "uz"),
}
UNKNOWN = "und"
#: At most so many texts of each language are learnt from, none longer than this.
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_TEXT_CHARS = 10_000
COLUMNS_BITS = 10
_ROWS = 1024


class Machines(NamedTuple):
    """One machine for each pair of classes; a positive margin votes for the first."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray


def trigram_frequencies(column: pa.Array) -> np.ndarray:
    """Square roots of hashed trigram frequencies, with a column of ones; rows have length 1 without it."""
    size, out = 1 << COLUMNS_BITS, []
    for lo in range(0, len(column), _ROWS):
        for first, last, data, bounds in text_slices(column.slice(lo, _ROWS)):
            data = lower_case(data).astype(np.uint64)
            count = np.zeros((last - first, size + 1), np.float32)
            if len(data) > 2:
                code = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
                place = (mix(code) >> np.uint64(64 - COLUMNS_BITS)).astype(np.int64)
                row = rows_of(bounds)
                inside = row[:-2] == row[2:]
                count[:, :size] = np.bincount((row[:-2] * size + place)[inside],
                                              minlength=(last - first) * size).reshape(-1, size)
            count = np.sqrt(count / np.maximum(count.sum(1, keepdims=True), 1))
            count[:, size] = 1
            out.append(count)
    return np.concatenate(out) if out else np.zeros((0, size + 1), np.float32)


def fit_pairs(x: np.ndarray, labels: np.ndarray) -> Machines:
    """A machine for each pair of labels."""
    classes = sorted(set(labels))
    pairs = list(combinations(range(len(classes)), 2))
    weights = np.zeros((x.shape[1], len(pairs)))
    for i, (a, b) in enumerate(pairs):
        own = np.flatnonzero((labels == classes[a]) | (labels == classes[b]))
        y = np.where(labels[own] == classes[a], 1.0, -1.0)
        weight = np.where(y > 0, 1 / (y > 0).sum(), 1 / (y < 0).sum())
        weights[:, i] = fit_linear_svm(x[own].astype(np.float64), y, weight, penalty=1e-4)
    return Machines(classes, pairs, weights)


def vote(x: np.ndarray, machines: Machines) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most pairs, by the sum of their clipped margins, and how sure that is."""
    votes = np.zeros((len(x), len(machines.classes)))
    margins = np.clip(x @ machines.weights, -1, 1)
    for i, (a, b) in enumerate(machines.pairs):
        votes[:, a] += margins[:, i]
        votes[:, b] -= margins[:, i]
    best = votes.argmax(1)
    most = max(1, len(machines.classes) - 1)
    return best, np.clip(0.5 + votes[np.arange(len(x)), best] / most / 2, 0, 1)


def fit(texts: pa.Array, languages: np.ndarray) -> tuple[Machines, list[Machines]]:
    """Machines for the families, and for the languages of each family in that order."""
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    x = trigram_frequencies(texts)
    families = np.array([family_of.get(code, code) for code in languages], object)
    top = fit_pairs(x, families)
    return top, [fit_pairs(x[families == f], languages[families == f]) for f in top.classes]


def language_guesser(model: tuple[Machines, list[Machines]]) -> Callable[[pa.Array], list[dict]]:
    """A function that names the language of each whole text, with a score."""
    top, within = model

    def guess(column: pa.Array) -> list[dict]:
        out = []
        for lo in range(0, len(column), _ROWS):
            x = trigram_frequencies(column.slice(lo, _ROWS))
            family, sure = vote(x, top)
            languages = np.full(len(x), UNKNOWN, object)
            for i, machines in enumerate(within):
                own = np.flatnonzero(family == i)
                best, score = vote(x[own], machines)
                languages[own] = np.array(machines.classes, object)[best]
                sure[own] = np.minimum(sure[own], score) if len(machines.classes) > 1 else sure[own]
            out += [{"language": code, "score": float(s)} for code, s in zip(languages, sure)]
        return out

    return guess


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> tuple[Machines, list[Machines]] | None:
    """Learn from texts with a known language: an even sample of at most
    ``SAMPLE_PER_LANGUAGE`` texts each, none over ``SAMPLE_TEXT_CHARS`` long. None if there is no such text."""
    rows = labelled.select(labelled[f"`{text}`"].cast("string").alias("text"), labelled[f"`{language}`"].alias("lang")) \
        .where((F.length("text") <= SAMPLE_TEXT_CHARS) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    sample = even_sample(rows, "lang", SAMPLE_PER_LANGUAGE).toArrow().combine_chunks() \
        .sort_by([("text", "ascending"), ("lang", "ascending")])
    if not sample.num_rows:
        return None
    return fit(pa.concat_arrays(sample["text"].chunks), np.array(sample["lang"].to_pylist(), object))


def identify_languages(docs: DataFrame, model: tuple[Machines, list[Machines]] | None, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``guess``: the ``language`` of each whole text and a ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0; so are all texts
    without a model. Returns all
    columns of ``docs``, or those named in ``keep``; one called ``guess`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "guess"]
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.select(*[F.col(f"`{c}`") for c in keep], unknown.alias("guess"))
    letters = free_name(docs, "_letters")
    marked = docs.withColumn(letters, F.coalesce(docs[f"`{text}`"].cast("string").rlike(r"\p{L}"), F.lit(False)))
    out = add_text_column(marked, text, "guess", "struct<language:string,score:double>",
                          lambda: language_guesser(model), [*keep, letters])
    return out.select(*[F.col(f"`{c}`") for c in keep],
                      F.when(F.col(letters), F.col("guess")).otherwise(unknown).alias("guess"))
