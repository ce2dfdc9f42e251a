"""Exact search for the vectors with the largest inner products, by vector approximation.

Vectors are rounded to integers, and these to cells of ``CELL`` values. The cells
alone bound every inner product from both sides. A vector is read exactly only
while its upper bound reaches the best results so far, highest bounds first; the
result is the same as that of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import cut_lineage

#: Steps of a component that make one.
SCALE = 256
CELL = 8
#: Queries that go over all vectors together, and vectors that meet them at once.
QUERY_ROWS, VECTOR_ROWS = 2048, 2048
_NONE = np.iinfo(np.int64).min


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Rounded vectors by length, with the rows they come from.

    Leaves out null vectors and those with a null or non-finite component.
    """
    column = column.cast(pa.list_(pa.float64()))
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    values = column.flatten().to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(lengths)])
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = (bad[first[1:]] == bad[first[:-1]]) & (lengths > 0)
    rows = {int(n): np.flatnonzero(good & (lengths == n)) for n in np.unique(lengths[good])}
    return rows, {n: np.floor(SCALE * values[first[own][:, None] + np.arange(n)]) for n, own in rows.items()}


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, as whole numbers."""
    if len(a) and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        return np.array([sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b)], np.int64)
    return np.einsum("ij,ij->i", a, b).astype(np.int64)


class Best:
    """The ``k`` best results of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = np.zeros((0, 3), np.int64)
        self.least = np.full(len(ids), -np.inf)
        self.above = (CELL - 1) * vectors.clip(0).sum(1)
        self.below = (CELL - 1) * vectors.clip(None, 0).sum(1)

    def _add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.found, np.column_stack([query, scores, ids])])
        # an id counts once, however often its row is repeated
        rows = rows[np.lexsort((-rows[:, 1], rows[:, 2], rows[:, 0]))]
        rows = rows[np.append(True, (np.diff(rows[:, [0, 2]], axis=0) != 0).any(1))[:len(rows)]]
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = rows[place < self.k]
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take more vectors into account."""
        about = CELL * (self.vectors @ np.floor(vectors / CELL).T)
        about[self.ids[:, None] == ids] = -np.inf
        # the k-th best lower bound of different ids is certain to be reached
        once = np.unique(ids, return_index=True)[1]
        if len(once) > self.k:
            bounds = about if len(once) == len(ids) else about[:, once]
            sure = np.partition(bounds, len(once) - self.k, axis=1)[:, len(once) - self.k] + self.below
            least = np.maximum(self.least, sure)
        else:
            least = self.least
        # floats of this size are exact unless components are huge; then the slack covers the rounding
        slack = 1e-9 * np.abs(about[np.isfinite(about)]).max(initial=0)
        query, row = np.nonzero((about + self.above[:, None] >= least[:, None] - slack) & np.isfinite(about))
        bound = about[query, row] + self.above[query]
        order = np.argsort(-bound, kind="stable")
        for part in np.array_split(order, len(order) // 50_000 + 1):
            part = part[bound[part] >= self.least[query[part]] - slack]
            self._add(query[part], ids[row[part]], exact_scores(self.vectors[query[part]], vectors[row[part]]))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``. Components count
    as ``floor(256 * x)``. Null vectors and those with null or non-finite
    components take no part, nor do vectors of another length or without an id.
    Equal scores go to the smaller id; repeated rows of one id are one vector, and
    of different vectors under one id the best counts.

    Queries pass over all vectors in blocks of bounded size, one after another; the
    vectors stay where they are, and only each task's best results move.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(df[f"`{id_column}`"].cast("long").alias("id"), df[f"`{vector}`"].alias("vector")) \
            .where("id is not null")

    wanted, every = rows(queries), rows(vectors)
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))

    def search_block(block: int) -> DataFrame:
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = part["id"].to_numpy()
        own, whole = whole_vectors(part["vector"].combine_chunks()) if len(ids) else ({}, {})

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {n: Best(ids[own[n]], whole[n], k) for n in own}
            for batch in batches:
                for lo in range(0, batch.num_rows, VECTOR_ROWS):
                    piece = batch.slice(lo, VECTOR_ROWS)
                    rows, found = whole_vectors(piece.column(1))
                    for n in set(rows) & set(best):
                        best[n].see(piece.column(0).to_numpy()[rows[n]], found[n])
            for b in best.values():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b.ids[b.found[:, 0]]), pa.array(b.found[:, 2]), pa.array(b.found[:, 1])],
                    ["query_id", "id", "score"])

        # written at once, so that no block outlives its search
        return cut_lineage(every.mapInArrow(search, "query_id long, id long, score long"))

    results = reduce(DataFrame.unionByName, map(search_block, range(blocks)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return results.groupBy("query_id", "id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
