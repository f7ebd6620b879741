"""Exact nearest vectors by inner product, in tiles of queries and candidates.

The queries are written once as blocks of bounded size.  Every task reads its
own candidates a chunk at a time, maps one block after the other, and multiplies
them tile by tile.  From each tile it selects the best candidates of a query,
unless none can enter the query's list.  The lists of all tasks are then merged
in a tree.  Candidates are read in place and never shuffled.

Components are scaled and rounded down to whole numbers, so scores are exact and
the same on every machine.  Equal scores go to the smaller id.

Vectors that are null or hold a null or non-finite component take no part, nor
do rows without an id.  Only vectors of the same length are compared; two of
length 0 score 0.  Each row is a candidate of its own, so a repeated row can
stand in a list twice, but never in the list of its own id.  A query id on several
rows searches with its smallest vector.  Scores beyond 64 bits count as the
largest or smallest number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.llm.shared_arrays import map_array, new_folder, save_array
from lexitag.llm.top_lists import LIST_TYPE, list_array, merge_lists

#: Bytes of queries in a block, and of candidates that a task holds at once.
BLOCK_BYTES = 16 << 20
CHUNK_BYTES = 64 << 20

#: Queries and candidates in a tile.
_TALL, _WIDE = 512, 1 << 13

#: Vectors are multiplied apart by length: below the first limit a double holds
#: the score together with a place in the tile, below the second 64 bits hold it.
_LENGTHS = (2.0**19.5, 2.0**31)

_NONE = -(1 << 63)


def _usable(ids: pa.Array, vectors: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number components of the vectors that take part, by length."""
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    sizes = np.where(pc.is_null(ids).to_numpy(zero_copy_only=False), -1, sizes)
    for size in np.unique(sizes[sizes >= 0]).tolist():
        rows = pa.array(np.flatnonzero(sizes == size))
        flat = pc.list_flatten(vectors.take(rows)).cast(pa.float64())
        with np.errstate(over="ignore"):
            values = np.floor(flat.to_numpy(zero_copy_only=False) * scale).reshape(len(rows), size)
        good = np.isfinite(values).all(axis=1)  # a null has become NaN
        yield ids.take(rows).to_numpy()[good], values[good]


def _by_length(ids: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors by which number type holds their products, in the order of their ids."""
    order = np.argsort(ids, kind="stable")
    kinds = np.searchsorted(_LENGTHS, np.sqrt((values[order] ** 2).sum(axis=1)), side="right")
    for kind in np.unique(kinds).tolist():
        yield kind, ids[order[kinds == kind]], values[order[kinds == kind]]


def _whole(values: np.ndarray, kind: int) -> np.ndarray:
    if kind == 2:
        return np.array([[int(x) for x in row] for row in values.tolist()], object).reshape(values.shape)
    return values.astype(np.int64)


def tile_best(
    queries: np.ndarray, own: np.ndarray, values: np.ndarray, ids: np.ndarray, kind: int, size: int, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the queries that gain, with scores and ids of their best candidates.

    ``ids`` ascend; ``own`` are the ids of the queries, and ``least`` the scores
    that a candidate must reach.  Places without a candidate score ``_NONE``.
    """
    wide = len(ids)
    first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
    same = np.flatnonzero(last > first)
    if kind == 0:
        # One product gives the score and, for equal scores, the order of the ids.
        places = np.arange(wide - 1, -1, -1, dtype=np.float64)
        found = np.column_stack([queries, np.ones(len(queries))]) @ np.column_stack([values * _WIDE, places]).T
        for row in same:
            found[row, first[row] : last[row]] = -np.inf
        rows = np.flatnonzero(found.max(axis=1) >= least.astype(np.float64) * _WIDE)
        found = found[rows]
        if wide > size:
            found = np.partition(found, wide - size, axis=1)[:, wide - size :]
        empty = np.isneginf(found)
        scores, places = np.divmod(np.where(empty, 0, found).astype(np.int64), _WIDE)
        return rows, np.where(empty, _NONE, scores), ids[wide - 1 - np.where(empty, 0, places)]
    scores = _whole(queries, kind) @ _whole(values, kind).T
    scores = np.clip(scores, _NONE + 1, -(_NONE + 1)).astype(np.int64)
    for row in same:
        scores[row, first[row] : last[row]] = _NONE
    best = np.argsort(~scores, axis=1, kind="stable")[:, :size]
    return np.arange(len(queries)), np.take_along_axis(scores, best, 1), ids[best]


def best_of_chunk(
    queries: np.ndarray, own: np.ndarray, chunk: list[tuple[int, np.ndarray, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best candidates of each query, best first."""
    scores = np.full((len(own), size), _NONE, np.int64)
    found = np.zeros((len(own), size), np.int64)
    kinds = np.searchsorted(_LENGTHS, np.sqrt((queries**2).sum(axis=1)), side="right")
    for asked in np.unique(kinds).tolist():
        rows = np.flatnonzero(kinds == asked)
        for part in (rows[i : i + _TALL] for i in range(0, len(rows), _TALL)):
            for kind, ids, values in chunk:
                for i in range(0, len(ids), _WIDE):
                    tile = values[i : i + _WIDE], ids[i : i + _WIDE]
                    gain, new, new_ids = tile_best(
                        queries[part], own[part], *tile, max(kind, asked), size, scores[part, -1]
                    )
                    gain = part[gain]
                    both = np.concatenate([scores[gain], new], axis=1), np.concatenate([found[gain], new_ids], axis=1)
                    order = np.lexsort((both[1], ~both[0]), axis=1)[:, :size]
                    scores[gain] = np.take_along_axis(both[0], order, 1)
                    found[gain] = np.take_along_axis(both[1], order, 1)
    return scores, found


def _write_blocks(queries: DataFrame, scale: float) -> list[tuple[str, int]]:
    """Write the queries as arrays; returns the path and vector length of each."""
    folder = new_folder(queries.sparkSession)
    numbers = queries.agg(F.coalesce(F.sum(F.size("vector") + 1), F.lit(0))).first()[0]
    count = 1 + 8 * numbers // BLOCK_BYTES
    once = queries.groupBy("id").agg(F.min("vector").alias("vector"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            for ids, values in _usable(batch.column(0), batch.column(1), scale):
                parts.setdefault(values.shape[1], []).append((ids, values))
        for size, found in parts.items():
            path = f"{folder}/{TaskContext.get().partitionId()}-{size}"
            save_array(f"{path}-ids.npy", np.concatenate([ids for ids, _ in found]))
            save_array(f"{path}-vectors.npy", np.concatenate([values for _, values in found]))
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    dealt = once.repartitionById(count, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return sorted((row["path"], row["size"]) for row in dealt.mapInArrow(write, "path string, size long").collect())


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    size: int = 10,
    scale: float = 1024.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``size`` vectors with the highest inner product for each query.

    ``is_query`` marks the rows of ``vectors`` to search for; ids are whole
    numbers.  Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asked")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    asked = rows.where(F.col("asked") & F.col("id").isNotNull() & finite)
    blocks = _write_blocks(asked.select("id", "vector"), scale)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, scale):
            for path, length in blocks:
                if length in chunk:
                    own = map_array(f"{path}-ids.npy")
                    scores, ids = best_of_chunk(map_array(f"{path}-vectors.npy"), own, chunk[length], size)
                    full = scores != _NONE
                    ends = np.cumsum(full.sum(axis=1))
                    part = np.full(len(own), TaskContext.get().partitionId(), np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array(part), list_array(scores[full], ids[full], ends)],
                        ["query_id", "part", "best"],
                    )

    found = rows.select("id", "vector").mapInArrow(search, f"query_id long, part int, best {LIST_TYPE}")
    return merge_lists(found, ["query_id"], size)


def _chunks(
    batches: Iterable[pa.RecordBatch], scale: float
) -> Iterator[dict[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """Candidates by length of their vectors, about ``CHUNK_BYTES`` at a time."""
    parts: dict[int, list] = {}
    held = 0

    def packed() -> dict[int, list]:
        return {
            size: list(_by_length(np.concatenate([i for i, _ in found]), np.concatenate([v for _, v in found])))
            for size, found in parts.items()
        }

    for batch in batches:
        for ids, values in _usable(batch.column(0), batch.column(1), scale):
            parts.setdefault(values.shape[1], []).append((ids, values))
            held += ids.nbytes + values.nbytes
        if held >= CHUNK_BYTES:
            yield packed()
            parts, held = {}, 0
    if parts:
        yield packed()
