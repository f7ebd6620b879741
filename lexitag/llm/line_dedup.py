"""Drop lines that many documents repeat, with an index that can be updated.

The index keeps one reference for each line and document that holds it.  Lines
with enough references are *repeated*: every document loses them except the
one with the largest id.  Repeated lines lie in shards, each an exact table of
line, largest document and references behind a cuckoo filter.  A document's
lines ask the small filter first; only hits are looked up in the table.

Documents can be added and removed.  Only the lines of those documents are
counted again, and their shards' filters gain or lose just the lines whose
state changed.  After a removal the index is the same as if the documents had
never been there, so every decision can be taken back.

Lines are compared by two independent 64-bit hashes of their key: the line
without outer white space and with A-Z in lower case.  A null or empty text is
one empty line, and comes back empty.  A null id counts as the smallest one.  Rows with the same id
are one document for the choice of the largest, but count one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.cuckoo import CuckooFilter
from lexitag.llm.session import keep
from lexitag.llm.shared_arrays import (
    bits_for,
    find_pairs,
    map_array,
    new_folder,
    read_columns,
    save_array,
    shard_of,
)
from lexitag.llm.text_arrays import RangeHasher, TextBlock, map_texts, sums_by

_FIRST, _SECOND = RangeHasher(71), RangeHasher(72)
_NO_ID = -(1 << 63)


@dataclass
class TextLines:
    """The lines of a slice of texts: their text, keys and whether they count."""

    owners: np.ndarray
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, least_characters: int) -> TextLines:
        block = TextBlock(column, lower=True)
        starts, ends, owners = block.lines()
        word_starts, word_ends = block.words()
        lead, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends) - 1
        full = last >= lead
        starts, ends = starts.copy(), starts.copy()
        starts[full], ends[full] = word_starts[lead[full]], word_ends[last[full]]
        characters = block.characters()
        return cls(
            owners,
            _FIRST.hashes(block.data, starts, ends),
            _SECOND.hashes(block.data, starts, ends),
            characters[ends] - characters[starts] >= least_characters,
        )


@dataclass
class LineIndex:
    """Repeated lines of a set of documents."""

    references: DataFrame
    least_documents: int = 3
    least_characters: int = 20
    bits: int = 0
    shards: dict[int, str] = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        least_documents: int = 3,
        least_characters: int = 20,
    ) -> LineIndex:
        """Index the lines of all documents; ids are whole numbers."""
        references = keep(_references(documents, id_column, text_column, least_characters))
        index = cls(references, least_documents, least_characters)
        repeated = keep(_counted(references).where(F.col("n") >= least_documents))
        index.bits = bits_for(repeated.count())
        index._apply(repeated)
        return index

    def update(
        self,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LineIndex:
        """The index after some documents came and others, given by id, went."""
        references, touched = self.references, []
        if removed is not None:
            gone = removed.select(F.coalesce(F.col(id_column), F.lit(_NO_ID)).alias("doc")).distinct()
            touched.append(references.join(gone, "doc", "left_semi"))
            references = references.join(gone, "doc", "left_anti")
        if added is not None:
            new = keep(_references(added, id_column, text_column, self.least_characters))
            touched.append(new)
            references = references.unionByName(new)
        if not touched:
            return self
        references = keep(references)
        keys = touched[0] if len(touched) == 1 else touched[0].unionByName(touched[1])
        keys = keys.select("first", "second").distinct()
        counted = _counted(references.join(keys, ["first", "second"], "left_semi"))
        changes = keys.join(counted, ["first", "second"], "left").fillna({"n": 0, "last": _NO_ID})
        index = LineIndex(references, self.least_documents, self.least_characters, self.bits, dict(self.shards))
        index._apply(changes.select("first", "second", "last", "n"))
        return index

    def _apply(self, changes: DataFrame) -> None:
        """Bring shards up to date with the new counts of some lines."""
        folder, bits, shards = new_folder(changes.sparkSession), self.bits, self.shards
        least = self.least_documents

        def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = read_columns(batches)
            if found is None:
                return
            first, second, last, n = (column.view(np.uint64) for column in found)
            shard = int(first[0]) >> (64 - bits)
            table = np.empty((4, 0), np.uint64)
            marks = CuckooFilter.sized_for(len(first))
            if shard in shards:
                table = np.array(map_array(f"{shards[shard]}-lines.npy"))
                marks = CuckooFilter(np.array(map_array(f"{shards[shard]}-filter.npy")))
                order = np.lexsort((second, first))
                first, second, last, n = first[order], second[order], last[order], n[order]
                known = find_pairs(first, second, table[0], table[1]) >= 0
                marks.remove(table[0][known], table[1][known])
                table = table[:, ~known]
            fresh = n >= least
            added = np.stack([first[fresh], second[fresh], last[fresh], n[fresh]])
            table = np.concatenate([table, added], 1)
            table = table[:, np.lexsort((table[1], table[0]))]
            size = table.shape[1]
            done = marks.add(added[0], added[1])
            while not done:  # too full: start again from the exact table, with more room
                size = size * 2 + 8
                marks = CuckooFilter.sized_for(size)
                done = marks.add(table[0], table[1])
            save_array(f"{folder}/{shard}-lines.npy", table)
            save_array(f"{folder}/{shard}-filter.npy", marks.slots)
            yield pa.RecordBatch.from_pydict({"shard": [shard]})

        dealt = changes.select("first", "second", "last", "n").repartitionById(1 << bits, shard_of(F.col("first"), bits))
        for row in dealt.mapInArrow(write, "shard long").collect():
            shards[row["shard"]] = f"{folder}/{row['shard']}"

    def drop_lines(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", counts: bool = False
    ) -> DataFrame:
        """Documents without the repeated lines they do not keep.

        Returns all columns with the text replaced; with ``counts``, the id,
        the text, ``n_lines`` (before) and ``n_dropped``.
        """
        bits, shards, least = self.bits, self.shards, self.least_characters
        names = [id_column, text_column]
        source = documents.select(*names) if counts else documents

        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            text = pc.fill_null(rows.column(text_column), "")
            ids = pc.fill_null(rows.column(id_column).cast(pa.int64()), _NO_ID).to_numpy(zero_copy_only=False)
            lines = TextLines.of(text, least)
            dropped = np.zeros(len(lines.first), bool)
            asked = np.flatnonzero(lines.counts)
            asked = asked[np.argsort(lines.first[asked])]
            last = _largest_documents(bits, shards, lines.first[asked], lines.second[asked])
            dropped[asked] = ids[lines.owners[asked]] < last
            hit = np.unique(lines.owners[dropped])
            if len(hit):
                values = text.to_pylist()
                begins = np.searchsorted(lines.owners, hit)
                for i, begin in zip(hit.tolist(), begins.tolist(), strict=True):
                    own = values[i].split("\n")
                    gone = dropped[begin : begin + len(own)].tolist()
                    values[i] = "\n".join([line for line, out in zip(own, gone, strict=True) if not out])
                text = pa.array(values, pa.string())
            columns = [text if name == text_column else rows.column(name) for name in rows.schema.names]
            out = pa.RecordBatch.from_arrays(columns, list(rows.schema.names))
            if counts:
                size = rows.num_rows
                totals = sums_by(lines.owners, size), sums_by(lines.owners[dropped], size)
                out = pa.RecordBatch.from_arrays([*columns, *map(pa.array, totals)], ["id", "text", "n_lines", "n_dropped"])
            return out

        if not counts:
            return map_texts(source, text_column, source.schema, lambda: handle)
        schema = f"id {source.schema[id_column].dataType.simpleString()}, text string, n_lines long, n_dropped long"
        cleaned = map_texts(source, text_column, schema, lambda: handle)
        return cleaned.withColumnsRenamed({"id": id_column, "text": text_column})


def _references(documents: DataFrame, id_column: str, text_column: str, least_characters: int) -> DataFrame:
    """One row for each document and different line key that is long enough."""

    def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
        lines = TextLines.of(rows.column(1), least_characters)
        first, second, owners = (x[lines.counts] for x in (lines.first, lines.second, lines.owners))
        order = np.lexsort((second, first, owners))
        first, second, owners = first[order], second[order], owners[order]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (owners[1:] != owners[:-1]))
        new = new[: len(first)]
        ids = rows.column(0).to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [pa.array(first[new].view(np.int64)), pa.array(second[new].view(np.int64)), pa.array(ids[owners[new]])],
            ["first", "second", "doc"],
        )

    source = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_column).alias("text")
    )
    return map_texts(source, "text", "first long, second long, doc long", lambda: handle)


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("first", "second").agg(F.max("doc").alias("last"), F.count("*").alias("n"))


def _largest_documents(bits: int, shards: dict[int, str], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The largest document of each repeated line; the smallest number for others.

    ``first`` is sorted.
    """
    last = np.full(len(first), _NO_ID, np.int64)
    numbers = np.right_shift(first, np.uint64(64 - bits)) if bits else np.zeros(len(first), np.uint64)
    present, starts = np.unique(numbers, return_index=True)
    for shard, start, end in zip(present.tolist(), starts, [*starts[1:], len(first)], strict=False):
        if shard in shards:
            marks = CuckooFilter(map_array(f"{shards[shard]}-filter.npy"))
            maybe = start + np.flatnonzero(marks.contains(first[start:end], second[start:end]))
            if len(maybe):
                table = map_array(f"{shards[shard]}-lines.npy")
                at = find_pairs(table[0], table[1], first[maybe], second[maybe])
                last[maybe[at >= 0]] = table[2][at[at >= 0]].view(np.int64)
    return last
