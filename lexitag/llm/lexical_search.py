"""Rank documents for queries by the words they share, exactly.

A document earns points for every different term of the query that it holds:
more for rare terms, for repeated ones and in shorter documents (a whole-number
form of BM25, see :func:`term_weight` and :func:`impacts`).

The documents are read twice.  The first reading counts documents, terms and in
how many documents each query term stands.  In the second, every task builds
impact lists of its documents, a slice at a time: for each term, the documents by
falling points.  The best position algorithm searches them.  It reads each list
at the first position not seen yet, gets the document's whole score by direct
access, and marks its positions in all lists.  The points behind the unbroken run
of seen positions bound every unseen document.  The search of a slice stops once
this bound is strictly below the last score of the query's list, which a task
carries from slice to slice, so equal scores are never cut.  The lists of all tasks
are merged in a tree.  No text and no impact list is shuffled, so a term that
stands in a third of all documents needs no special care.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
count as a-z.  Null and empty texts have no terms: such documents are not counted
and such queries find nothing.  Documents without an id are left out.  Equal
scores go to the smaller id.  Rows that repeat an id are documents of their own;
equal query rows count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.text_arrays import RangeHasher, TextBlock, byte_slices
from lexitag.llm.top_lists import LIST_TYPE, list_array, merge_lists

#: Bytes of query text that one search looks for, and of documents in a slice.
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20

#: Positions read in every list in the first step of a search; later steps double.
_STEP = 16

_HASHER = RangeHasher(211)
_IN_TERM = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every term, with repeats."""
    block = TextBlock(column, lower=True)
    starts, ends = block.runs(_IN_TERM[block.data])
    return _HASHER.hashes(block.data, starts, ends), block.owner(starts)


def term_weight(documents: int, holding: np.ndarray) -> np.ndarray:
    """Points of a term that stands in ``holding`` of all documents."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def impacts(weights: np.ndarray, times: np.ndarray, sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Points that documents of ``sizes`` terms earn for terms they hold so many times."""
    lengths = 100 - 90 + (90 * sizes * documents) // terms
    return weights * ((1_000_000_000 * times) // (1000 * times + 8 * lengths))


@dataclass
class Queries:
    """Some queries with the terms they ask for."""

    ids: list
    hashes: np.ndarray  # different terms, sorted
    terms: list[np.ndarray]  # numbers of each query's terms

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Queries:
        found, owners = terms_of(pa.array(texts, pa.string()))
        hashes, numbers = np.unique(found, return_inverse=True)
        bounds = np.searchsorted(owners, np.arange(len(ids) + 1))
        return cls(ids, hashes, [np.unique(numbers[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)])

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text; then text, term and count of every query term held."""
        found, owners = terms_of(column)
        sizes = np.bincount(owners, minlength=len(column))
        if not len(self.hashes):
            return sizes, *np.zeros((3, 0), np.int64)
        at = np.searchsorted(self.hashes, found)
        at[at == len(self.hashes)] = 0
        known = self.hashes[at] == found
        pairs, times = np.unique(owners[known] * len(self.hashes) + at[known], return_counts=True)
        return sizes, *np.divmod(pairs, len(self.hashes)), times


class ImpactLists:
    """Points of documents by term, with direct access by document.

    ``documents``, ``terms`` and ``points`` are sorted by document, then term.
    """

    def __init__(self, documents: np.ndarray, terms: np.ndarray, points: np.ndarray, n_documents: int, n_terms: int):
        order = np.lexsort((documents, -points, terms))
        self.terms, self.points = terms, points
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        self.listed_documents = documents[order]
        self.listed_points = points[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.rows = np.searchsorted(documents, np.arange(n_documents + 1))
        self.highest = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.lists))
        self.highest[held] = self.listed_points[self.lists[held]]
        self._slots = np.full(n_terms, -1)

    def scores(self, documents: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole score of each document, and the pairs that it is made of."""
        pairs, owners = _ranges(self.rows[documents], self.rows[documents + 1])
        mine = slots[self.terms[pairs]] >= 0
        pairs = pairs[mine]
        totals = np.zeros(len(documents), np.int64)
        np.add.at(totals, owners[mine], self.points[pairs])
        return totals, pairs

    def best(self, query: np.ndarray, ids: np.ndarray, size: int, top: tuple[np.ndarray, np.ndarray]):
        """``top`` (scores and ids, best first) after a search for some terms."""
        if not self.highest[query].sum() or self._done(self.highest[query].sum(), size, top):
            return top
        query = query[self.highest[query] > 0]
        # The lists of this query end to end; behind each, one position that is never seen.
        sizes = self.lists[query + 1] - self.lists[query]
        starts = np.cumsum(sizes + 1) - (sizes + 1)
        slots = self._slots
        slots[query] = np.arange(len(query))
        shift = starts - self.lists[query]
        seen = np.zeros(starts[-1] + sizes[-1] + 1, bool)
        points = np.zeros(len(seen), np.int64)
        held = np.zeros(len(seen), np.int64)
        listed, owners = _ranges(self.lists[query], self.lists[query + 1])
        points[listed + shift[owners]], held[listed + shift[owners]] = (
            self.listed_points[listed], self.listed_documents[listed])
        step = _STEP
        while True:
            open_ = np.flatnonzero(~seen)
            first = np.searchsorted(open_, starts)
            bound = int(points[open_[first]].sum())
            if bound == 0 or self._done(bound, size, top):
                break
            last = np.minimum(first + step, np.searchsorted(open_, starts + sizes))
            documents = np.unique(held[open_[_ranges(first, last)[0]]])
            totals, pairs = self.scores(documents, slots)
            seen[self.place[pairs] + shift[slots[self.terms[pairs]]]] = True
            top = _join(top, (totals, ids[documents]), size)
            step *= 2
        slots[query] = -1
        return top

    @staticmethod
    def _done(bound: int, size: int, top: tuple[np.ndarray, np.ndarray]) -> bool:
        return len(top[0]) == size and bound < top[0][-1]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range of each."""
    sizes = ends - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes), owners


def _join(top: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray], size: int):
    enters = new[0] >= (top[0][-1] if len(top[0]) == size else 1)
    if not enters.any():
        return top
    new = new[0][enters], new[1][enters]
    scores, ids = np.append(top[0], new[0]), np.append(top[1], new[1])
    order = np.lexsort((ids, -scores))[:size]
    return scores[order], ids[order]


def query_blocks(queries: DataFrame, query_column: str, text_column: str) -> Iterator[Queries]:
    """The queries in blocks of at most about ``BLOCK_BYTES``."""
    rows = queries.select(F.col(query_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = rows.distinct()
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = 1 + total // (BLOCK_BYTES // 2)
    for number in range(count):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == number).orderBy("id", "text").collect()
        yield Queries.of([row["id"] for row in part], [row["text"] for row in part])


def _statistics(documents: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents holding each query term."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(queries.hashes) + 2, np.int64)
        for batch in batches:
            for rows in byte_slices(batch, "text"):
                sizes, _, terms, _ = queries.postings(rows.column("text"))
                totals[:-2] += np.bincount(terms, minlength=len(queries.hashes))
                totals[-2:] += (sizes > 0).sum(), sizes.sum()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["number", "n"])

    totals = np.zeros(len(queries.hashes) + 2, np.int64)
    counted = documents.mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        totals[row["number"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    size: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``size`` documents with the highest score for each query.

    Document ids are whole numbers.  Returns the query's id, ``rank`` from 1, the
    document's id and ``score``, which is above 0.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    source = source.where(F.col("id").isNotNull())
    kind = queries.schema[query_column].dataType.simpleString()
    query_type = queries.select(query_column).limit(0).toArrow().schema.field(0).type

    def ranked(block: Queries) -> DataFrame:
        n_documents, n_terms, holding = _statistics(source, block)
        weights = term_weight(n_documents, holding)

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block.ids)
            for batch in batches:
                for rows in byte_slices(batch, "text", SLICE_BYTES):
                    sizes, texts, terms, times = block.postings(rows.column("text"))
                    points = impacts(weights[terms], times, sizes[texts], n_documents, max(n_terms, 1))
                    lists = ImpactLists(texts, terms, points, rows.num_rows, len(block.hashes))
                    ids = rows.column("id").to_numpy()
                    tops = [lists.best(query, ids, size, top) for query, top in zip(block.terms, tops, strict=True)]
            held = [i for i, top in enumerate(tops) if len(top[0])]
            if held:
                scores, ids = (np.concatenate([tops[i][j] for i in held]) for j in (0, 1))
                best = list_array(scores, ids, np.cumsum([len(tops[i][0]) for i in held]))
                part = np.full(len(held), TaskContext.get().partitionId(), np.int32)
                asked = pa.array([block.ids[i] for i in held], query_type)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.int32()), asked, pa.array(part), best], ["number", "query", "part", "best"]
                )

        found = source.mapInArrow(search, f"number int, query {kind}, part int, best {LIST_TYPE}")
        return merge_lists(found, ["number", "query"], size)

    found = reduce(DataFrame.unionByName, [ranked(block) for block in query_blocks(queries, query_column, query_text_column)])
    return found.select(F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")
