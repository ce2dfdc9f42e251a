"""Packing of tokenised documents into sequences, as a cutting-stock problem.

Each document is cut into full sequences and a rest, and the rest once more so
that it leaves at most a crumb beside a multiple of ``GRID`` tokens. That makes
few different lengths, and a histogram of them is all that the solver needs: a
linear program over patterns, ways to fill one sequence, whose columns a knapsack
finds when they pay. Its solution, rounded down, with what is left packed
greedily, says how often each pattern occurs; the pieces of each length, ranked,
then take the places of the patterns in turn.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from pricelens.llm.memory import releasing
from pricelens.llm.ranks import number_rows
from pricelens.llm.words import CHUNK, Words, find_words, sequence_hashes, text_slices
from pricelens.session import cut_lineage

SEQUENCE_TOKENS = 4096
GRID = 64
#: Follows the tokens of each document.
END_TOKEN = 2
#: Stop looking for better patterns once their padding is below this share.
GOOD_ENOUGH = 1e-4
_CACHE_BITS, _CACHE_TOKENS = 20, 8 << 20


def whole_chunks(data: np.ndarray, bounds: np.ndarray) -> Words:
    """What white space separates in texts; a chunk hashed in several pieces is one again."""
    chunks = find_words(data, bounds, CHUNK)
    goes_on = np.append(False, chunks.starts[1:] == chunks.ends[:-1])[:len(chunks.starts)]
    goes_on[chunks.first[:-1][np.diff(chunks.first) > 0]] = False
    if not goes_on.any():
        return chunks
    at = np.flatnonzero(~goes_on)
    edges = np.append(at, len(goes_on))
    several = np.diff(edges) > 1
    hashes = np.where(several, sequence_hashes(chunks.hashes, edges), chunks.hashes[at])
    return Words(hashes, chunks.starts[at], chunks.ends[edges[1:] - 1], np.searchsorted(at, chunks.first))


class ChunkTokenizer:
    """Tokenises whole columns; chunks between white space met before are looked up.

    Holds for tokenizers that never join text across white space.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << _CACHE_BITS, np.uint64)
        self.first = np.zeros(1 << _CACHE_BITS, np.int64)
        self.size = np.zeros(1 << _CACHE_BITS, np.int64)
        self.tokens, self.used = np.zeros(1 << 16, np.uint32), 0

    def _add(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))
        if self.used + len(new) > len(self.tokens):
            self.tokens = np.concatenate([self.tokens[:self.used], np.zeros(self.used + 2 * len(new), np.uint32)])
        self.tokens[self.used:self.used + len(new)] = new
        first = self.used + np.cumsum(size) - size
        self.used += len(new)
        return first, size

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where each text's begin."""
        if self.used > _CACHE_TOKENS:
            self._forget()
        chunks = whole_chunks(data, bounds)
        slot = (chunks.hashes >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        first, size = self.first[slot], self.size[slot]
        new = np.flatnonzero(self.known[slot] != chunks.hashes)
        if len(new):
            hashes, at, back = np.unique(chunks.hashes[new], return_index=True, return_inverse=True)
            text, at = data.tobytes(), new[at]
            found = self._add([text[a:b].decode() for a, b in zip(chunks.starts[at].tolist(), chunks.ends[at].tolist())])
            first[new], size[new] = found[0][back], found[1][back]
            self.first[slot[at]], self.size[slot[at]], self.known[slot[at]] = *found, hashes
        end = np.concatenate([[0], np.cumsum(size)])
        tokens = self.tokens[np.repeat(first - end[:-1], size) + np.arange(end[-1])]
        return tokens, end[chunks.first]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ChunkTokenizer:
    """A Python worker keeps its tokenizer, and the chunks it knows, from task to task."""
    return ChunkTokenizer(definition)


def cut_document(tokens: int) -> list[int]:
    """Lengths of the pieces of a document."""
    full, rest = divmod(tokens, SEQUENCE_TOKENS)
    return [SEQUENCE_TOKENS] * full + [n for n in (rest - rest % GRID, rest % GRID) if n]


def tokenised_pieces(docs: DataFrame, id_column: str, text: str, definition: str) -> DataFrame:
    """The pieces of each document: id, start, length, CRC-32 of the token ids, tokens of the document."""
    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for lo, hi, data, bounds in text_slices(batch.column(1)):
                tokens, first = tokenizer.encode(data, bounds)
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for i in range(hi - lo):
                    own = np.append(tokens[first[i]:first[i + 1]], np.uint32(END_TOKEN)).astype("<u4")
                    at = 0
                    for n in cut_document(len(own)):
                        rows.append(lo + i)
                        starts.append(at)
                        lengths.append(n)
                        sums.append(zlib.crc32(own[at:at + n]))
                        totals.append(len(own))
                        at += n
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(x, pa.int64()) for x in (
                        starts, lengths, sums, totals)]], [id_column, "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(docs[f"`{id_column}`"], docs[f"`{text}`"].cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(lengths: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """How many pieces of each length fill a sequence at the highest price, by dynamic programming."""
    value, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fits = np.searchsorted(lengths, room, "right")
        gains = value[room - lengths[:fits]] + prices[:fits]
        if fits and gains[best := int(gains.argmax())] > value[room - 1]:
            value[room], choice[room] = gains[best], best
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return pattern


def plan_patterns(lengths: np.ndarray, counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, so that all pieces are placed.

    ``lengths`` is ascending. Column generation: prices from the patterns in use
    show whether another one would save sequences.
    """
    if not len(lengths):
        return []
    basis = np.diag(size // lengths).astype(float)
    least = (lengths * counts).sum() / size
    for _ in range(20 * len(lengths)):
        times = np.linalg.solve(basis, counts.astype(float))
        if times.sum() <= least * (1 + GOOD_ENOUGH):
            break
        prices = np.linalg.solve(basis.T, np.ones(len(lengths)))
        pattern = best_pattern(lengths, prices, size)
        if prices @ pattern <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        ratio = np.where(change > 1e-9, times.clip(0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = pattern
    left, plan = counts.copy(), []
    for pattern, n in zip(basis.T.round().astype(np.int64), np.floor(np.linalg.solve(basis, counts.astype(float)) + 1e-9)):
        used = pattern > 0
        n = min(int(n), int((left[used] // pattern[used]).min()))
        if n > 0:
            plan.append((pattern, n))
            left -= n * pattern
    while left.any():
        pattern, room = np.zeros_like(left), size
        for i in range(len(lengths) - 1, -1, -1):
            pattern[i] = min(left[i], room // lengths[i])
            room -= pattern[i] * lengths[i]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        plan.append((pattern, n))
        left -= n * pattern
    return plan


def _places(lengths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[str, np.ndarray]:
    """For each length, runs of ranks that one pattern takes: first rank, first sequence, pieces in each, offset."""
    rows, rank, sequence = [], np.zeros(len(lengths), np.int64), 0
    for pattern, times in plan:
        offset = 0
        for i in np.flatnonzero(pattern):
            rows.append((lengths[i], rank[i], sequence, pattern[i], offset))
            rank[i] += pattern[i] * times
            offset += pattern[i] * lengths[i]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``SEQUENCE_TOKENS`` tokens.

    Returns a row per piece: id, ``start`` and ``length`` in the document's tokens,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Each document ends with
    ``END_TOKEN``; a null or empty text consists of it alone. Repeated rows are
    packed once each. Without documents there are no sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = cut_lineage(tokenised_pieces(docs, id_column, text, file.read()))
    histogram = sorted((r[0], r[1]) for r in pieces.groupBy("length").count().collect())
    lengths = np.array([n for n, _ in histogram], np.int64)
    places = _places(lengths, plan_patterns(lengths, np.array([n for _, n in histogram], np.int64)))

    @releasing
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # runs are in order of length, then rank; a rank never reaches the factor
        factor = np.int64(1) << 48
        keys = places["length"] * factor + places["rank"]
        for batch in batches:
            length, rank = batch.column(2).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            run = np.searchsorted(keys, length * factor + rank, "right") - 1
            sequence, slot = np.divmod(rank - places["rank"][run], places["each"][run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(places["sequence"][run] + sequence),
                 pa.array(places["offset"][run] + slot * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = number_rows(pieces, "length", [id_column, "start", "ids_crc32"], "_rank")
    schema = pieces.schema
    for name in ("sequence_id", "offset"):
        schema = schema.add(name, LongType())
    return ranked.mapInArrow(place, schema)
