"""Word hashes of whole text columns, computed on their byte buffers.

Spark hands Arrow batches to Python; here a batch's texts are read as one byte
array, so that every step is a numpy call over millions of characters and no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once. A word longer than this counts as several.
PIECE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(keep) -> np.ndarray:
    return np.array([keep(c) for c in range(256)])


#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD = _table(lambda c: c >= 128 or chr(c).isalnum())
#: Bytes of what white space separates.
CHUNK = _table(lambda c: c >= 128 or not chr(c).isspace() or 28 <= c < 32)
_LOWER = _table(lambda c: c + 32 if 65 <= c <= 90 else c).astype(np.uint8)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0x2545F4914F6CDD1D
_POWERS = np.multiply.accumulate(np.full(PIECE_BYTES + 1, _STEP, np.uint64)) * np.uint64(pow(_STEP, -1, 1 << 64))
_INVERSES = np.multiply.accumulate(np.full(PIECE_BYTES + 1, pow(_STEP, -1, 1 << 64), np.uint64)) * np.uint64(_STEP)


def lower_case(data: np.ndarray) -> np.ndarray:
    """A copy with ASCII and Latin-1 letters in lower case; no character moves."""
    lower = _LOWER[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    lower[capital] |= 0x20
    return lower


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields first row, last row (exclusive), the bytes, and where each text starts
    in them (with the end of the last). Null texts are empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def find_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = WORD) -> Words:
    """Find and hash the words of texts that lie one after another in ``data``. Positions are bytes."""
    parts, at, size = [], 0, len(data)
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    while at < size:
        end = min(at + PIECE_BYTES, size)
        if end < size:
            gap = np.flatnonzero(~letters[data[at:end]] | edge[at + 1:end + 1])
            end = at + int(gap[-1]) + 1 if len(gap) else end
        piece = data[at:end]
        inside = letters[piece]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:] = inside[:-1]
        before &= ~edge[at:end]
        after[:-1] = inside[1:]
        after &= ~edge[at + 1:end + 1]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * _POWERS[:len(piece)], out=total[1:])
        parts.append((mix((total[ends] - total[starts]) * _INVERSES[starts]), starts + at, ends + at))
        at = end
    hashes, starts, ends = map(np.concatenate, zip(*parts)) if parts else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, where ``first[i]:first[i + 1]`` are those of row i."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text of each.

    A text with fewer words gives one shingle of all its words, one without any
    gives none.
    """
    count = np.diff(words.first)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    row = rows_of(first)
    start = words.first[row] + np.arange(first[-1]) - first[row]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(row), np.uint64)
    for i in range(size):
        part = padded[start + i]
        if i:
            part = np.where(count[row] > i, part, np.uint64(0))
        total = total * np.uint64(0x9E3779B97F4A7C15) + part
    return mix(total), row


def sequence_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each run ``hashes[first[i]:first[i + 1]]`` and the order in it."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.uint64(1))
