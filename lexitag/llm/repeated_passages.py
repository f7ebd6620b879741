"""Remove byte passages that also start earlier in the corpus.

A byte goes if it lies in a string of 100 bytes that occurs before, in a
document with a smaller id or further up in the same one.

Suffixes are sorted in buckets, never all at once.  *Anchors* decide which
suffixes can matter: in each 100-byte string, the 40-byte string with the
smallest hash.  Equal strings have equal anchors at equal places, so copies
always meet at an anchor.  Most text has anchors that occur once, and is done
after one count.  For the rest, the bytes around an anchor (its *context*) hold
all 100-byte strings that contain it, and equal contexts are one from then on.

What remains is sorted one bucket of anchors at a time.  Contexts have fixed
places, so every eighth place is a cover: any suffix meets it after eight bytes
at most.  The ranks of the cover's suffixes are computed first, from the back.
Any other suffix is then ordered by its first eight bytes, and long ties are
settled by the rank at the next cover place.  Neighbours that agree in 100
bytes are copies, and only the earliest stays.  Memory is bounded by a bucket.

An anchor with very many different contexts would fill a bucket.  Its strings
become single rows instead, and an aggregate finds the earliest of each.

Matches never cross documents.  A null or empty text has no bytes.  Ids are
whole numbers; a null id counts as the smallest.  Rows with one id are taken
as copies that start at the same place, so none of them goes because of the
other.  Contexts and strings are told apart by 128-bit hashes: a context goes by
64 bits, and where two contexts share these, by the other 64 as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.session import keep
from lexitag.llm.shared_arrays import SharedTable, write_table
from lexitag.llm.text_arrays import RangeHasher, TextBlock, map_texts, mix

#: Length of the strings that count, and of anchors.
STRING = 100
ANCHOR = 40

#: Strings that contain an anchor, and the bytes around it that hold them.
_STRINGS = STRING - ANCHOR + 1
_LEAD = STRING - ANCHOR
_CONTEXT = STRING + _LEAD

#: Cover places lie this many bytes apart.
_COVER = 8

#: Contexts of one anchor that a bucket takes; beyond, strings become rows.
_MOST_CONTEXTS = 20_000

#: Values in the parts of a running minimum.
_PART = 1 << 14

#: Contexts sorted at once, about.
_BUCKET_CONTEXTS = 20_000

#: Bits of a context's key; different contexts with equal keys get other keys.
_KEY_BITS = 64

_NO_ID = -(1 << 63)
_HASHER, _SECOND = RangeHasher(6), RangeHasher(7)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``width`` values, by doubling, in parts that fit the cache."""
    found = np.empty(len(values) - width + 1, values.dtype)
    for start in range(0, len(found), _PART):
        part, size = values[start : start + _PART + width - 1], 1
        while 2 * size <= width:
            part, size = best(part[:-size], part[size:]), 2 * size
        found[start : start + _PART] = best(part[: len(part) - (width - size)], part[width - size :])
    return found


@dataclass
class Anchors:
    """The anchors of a slice of texts with their contexts."""

    block: TextBlock
    sums: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Anchors:
        block = TextBlock(column)
        sums = _HASHER.sums(block.data)
        none = np.empty(0, np.int64)
        size = len(block.data)
        if size < STRING:
            return cls(block, sums, none, none.astype(np.uint64), none)
        hashes = _HASHER.windows(sums, ANCHOR)
        # The smallest hash of each string; a place is an anchor if it is the
        # smallest of any string around it.
        least = _sliding(hashes, _STRINGS, np.minimum)
        edge = np.zeros(_STRINGS - 1, np.uint64)
        places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), _STRINGS, np.maximum) == hashes)
        owners = block.owner(places)
        inside = (places + ANCHOR <= block.offsets[owners + 1]) & (np.diff(block.offsets)[owners] >= STRING)
        places = places[inside]
        return cls(block, sums, places, hashes[places], owners[inside])

    def only(self, rows: np.ndarray) -> Anchors:
        return Anchors(self.block, self.sums, self.places[rows], self.keys[rows], self.owners[rows])

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte of each context, cut at the ends of its text."""
        offsets = self.block.offsets
        low = np.maximum(self.places - _LEAD, offsets[self.owners])
        return low, np.minimum(self.places + STRING, offsets[self.owners + 1])

    def second_keys(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Another hash of contexts and where they are cut."""
        low, high = (x[rows] for x in self.bounds())
        if not len(low):
            return np.empty(0, np.uint64)
        cut = (self.places[rows] - low + 1000 * (high - self.places[rows])).astype(np.uint64)
        return mix(_SECOND.ranges(_SECOND.sums(self.block.data), low, high) ^ mix(cut))

    def contexts(self, bits: int, clashing: np.ndarray) -> np.ndarray:
        """One key for each context and where it is cut.

        ``clashing`` are keys that different contexts share.
        """
        low, high = self.bounds()
        cut = mix((self.places - low + 1000 * (high - self.places)).astype(np.uint64))
        keys = mix(_HASHER.ranges(self.sums, low, high) ^ cut) >> np.uint64(64 - bits)
        if len(clashing):
            again = np.flatnonzero(np.isin(keys, clashing))
            keys[again] = mix(keys[again] ^ self.second_keys(again))
        return keys

    def first_in_text(self, *contexts: np.ndarray) -> np.ndarray:
        """Whether each context is the first of its kind in its text."""
        order = np.lexsort((self.places, *contexts, self.owners))
        new = np.ones(len(order), bool)
        new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (*contexts, self.owners)], axis=0)
        first = np.zeros(len(order), bool)
        first[order] = new
        return first


def look_up(table: SharedTable, keys: np.ndarray, *names: str) -> list[np.ndarray]:
    """Row numbers and values for keys in any order."""
    known, back = np.unique(keys, return_inverse=True)
    return [values[back] for values in table.find(known, names)]


def later_copies(groups: np.ndarray, texts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each context, a bit for each of its strings that an earlier row has too.

    Rows are ordered from the earliest to the latest.  ``texts`` has a row of
    bytes for each context, valid from ``low`` to ``high``; only rows of the
    same group are compared.
    """
    size, width = texts.shape
    wide = np.zeros((size, width + 2 * _COVER), np.uint8)
    wide[:, :width] = texts
    words = [np.ascontiguousarray(wide[:, i : i + 8]).view(">u8").ravel().astype(np.uint64) for i in range(width)]

    def ranked(place: int, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((behind, words[place], groups))
        new = np.ones(size, bool)
        new[1:] = (
            (behind[order][1:] != behind[order][:-1])
            | (words[place][order][1:] != words[place][order][:-1])
            | (groups[order][1:] != groups[order][:-1])
        )
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        return order, rank

    cover = {-(-width // _COVER) * _COVER: np.zeros(size, np.int64)}
    for place in range(max(cover) - _COVER, 0, -_COVER):
        cover[place] = ranked(place, cover[place + _COVER])[1]
    found = np.zeros(size, np.int64)
    for start in range(_STRINGS):
        order = ranked(start, cover[start // _COVER * _COVER + _COVER])[0]
        order = order[(low[order] <= start) & (high[order] >= start + STRING)]
        if not len(order):
            continue
        rows = texts[order, start : start + STRING]
        same = (rows[1:] == rows[:-1]).all(1) & (groups[order][1:] == groups[order][:-1])
        number = np.cumsum(np.append(True, ~same))
        earliest = np.full(number[-1] + 1, size)
        np.minimum.at(earliest, number, order)
        found[order[order != earliest[number]]] |= 1 << start
    return found


_CONTEXT_ROW = "anchor long, doc long, place long, context long, low int, high int, bytes binary, many boolean"


@dataclass
class PassageIndex:
    """What must be known to remove repeated passages from any document."""

    anchors: SharedTable  # anchors that occur more than once
    contexts: SharedTable  # the first document of each context
    copies: SharedTable  # for first contexts, the strings that occur earlier elsewhere
    bits: int
    clashing: np.ndarray

    @classmethod
    def build(cls, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> PassageIndex:
        source = _source(documents, id_column, text_column)

        def count_anchors(rows: pa.RecordBatch) -> pa.RecordBatch:
            keys, n = np.unique(Anchors.of(rows.column(1)).keys, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        counted = map_texts(source, "text", "key long, n long", lambda: count_anchors)
        repeated = keep(counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"))
        anchors = write_table(repeated, repeated.count(), {})

        bits = _KEY_BITS

        def different_contexts(clashing: np.ndarray) -> DataFrame:
            def find_contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
                own = Anchors.of(rows.column(1))
                own = own.only(np.flatnonzero(look_up(anchors, own.keys)[0] >= 0))
                keys, second = own.contexts(bits, clashing), own.second_keys()
                first = own.first_in_text(keys, second)
                ids = rows.column(0).to_numpy(zero_copy_only=False)[own.owners]
                columns = *(x.view(np.int64)[first] for x in (keys, second, own.keys)), ids[first]
                return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "second", "anchor", "doc"])

            found = map_texts(source, "text", "key long, second long, anchor long, doc long", lambda: find_contexts)
            least = [F.min(name).alias(name) for name in ("anchor", "doc", "second")]
            return keep(found.groupBy("key").agg(*least, F.max("second").alias("other")))

        different = different_contexts(clashing := np.empty(0, np.uint64))
        # By chance, 10^11 contexts have about 300 such keys, and most corpora have none.
        if shared := different.where("second != other").select("key").collect():
            clashing = np.array([row["key"] for row in shared]).view(np.uint64)
            different = different_contexts(clashing)
        # An anchor with one context has no other strings to compare.
        kinds = different.groupBy("anchor").count().where("count > 1")
        kind = F.when(F.col("count") > _MOST_CONTEXTS, 2).when(F.col("count") > 1, 1).otherwise(0)
        labelled = keep(different.join(kinds, "anchor", "left").select("key", "doc", kind.alias("kind")))
        contexts = write_table(labelled, labelled.count(), {"doc": "int64", "kind": "uint8"})

        def read_contexts(rows: pa.RecordBatch) -> pa.RecordBatch | None:
            own, keys, firsts, kinds = _known_contexts(rows, anchors, contexts, bits, clashing)
            chosen = np.flatnonzero(firsts & (kinds > 0))
            if not len(chosen):
                return None
            own = own.only(chosen)
            low, high = own.bounds()
            begin = own.places - _LEAD
            padded = np.concatenate([np.zeros(_LEAD, np.uint8), own.block.data, np.zeros(STRING, np.uint8)])
            texts = np.lib.stride_tricks.sliding_window_view(padded, _CONTEXT)[own.places]
            ids = rows.column(0).to_numpy(zero_copy_only=False)[own.owners]
            offsets = pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * _CONTEXT)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(own.keys.view(np.int64)),
                    pa.array(ids),
                    pa.array(own.places - own.block.offsets[own.owners]),
                    pa.array(keys[chosen].view(np.int64)),
                    pa.array((low - begin).astype(np.int32)),
                    pa.array((high - begin).astype(np.int32)),
                    pa.BinaryArray.from_buffers(
                        pa.binary(), len(chosen), [None, offsets.buffers()[1], pa.py_buffer(texts.tobytes())]
                    ),
                    pa.array(kinds[chosen] > 1),
                ],
                ["anchor", "doc", "place", "context", "low", "high", "bytes", "many"],
            )

        texts = map_texts(source, "text", _CONTEXT_ROW, lambda: read_contexts)
        has_many = labelled.where("kind = 2").limit(1).count() > 0
        few = texts.where("not many") if has_many else texts
        sorted_rows = few.drop("many").repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
        copies = sorted_rows.mapInArrow(_sort_buckets, "key long, copies long")
        if has_many:
            copies = copies.unionByName(_copies_by_row(keep(texts.where("many"))))
        copies = keep(copies)
        return cls(anchors, contexts, write_table(copies, copies.count(), {"copies": "int64"}), bits, clashing)

    def remove(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Sizes and digest of each document without its repeated passages.

        Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
        remaining bytes, which can cut through a character.
        """

        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            block, gone = self._removed(rows)
            starts, ends = block.runs(gone)
            size = len(block)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.offsets])
            kept = block.data[~gone]
            offsets = (block.offsets - np.concatenate([[0], np.cumsum(removed)])).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [
                    rows.column(2),
                    pa.array(np.diff(block.offsets)),
                    pa.array(removed.astype(np.int64)),
                    pa.array(np.bincount(block.owner(starts), minlength=size)),
                    pa.BinaryArray.from_buffers(
                        pa.binary(), size, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(kept.tobytes())]
                    ),
                ],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

        source = _source(documents, id_column, text_column)
        schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
        return map_texts(source, "text", schema, lambda: handle).withColumnRenamed("id", id_column)

    def _removed(self, rows: pa.RecordBatch) -> tuple[TextBlock, np.ndarray]:
        """Which bytes of a slice of texts go."""
        own, keys, firsts, kinds = _known_contexts(
            rows, self.anchors, self.contexts, self.bits, self.clashing
        )
        low, high = own.bounds()
        begin = own.places - _LEAD
        asked = np.flatnonzero(firsts & (kinds > 0))
        # All strings of a context that is not the first of its kind are copies.
        copies = np.where(firsts, 0, -1)
        copies[asked] = look_up(self.copies, keys[asked], "copies")[1]
        depth = np.zeros(len(own.block.data) + 1, np.int64)
        for start in range(_STRINGS):
            string = begin + start
            hit = string[(copies >> start & 1 > 0) & (string >= low) & (string + STRING <= high)]
            depth[hit] = 1
        strings = np.flatnonzero(depth[:-1])
        steps = np.bincount(strings, minlength=len(depth)) - np.bincount(strings + STRING, minlength=len(depth))
        return own.block, np.cumsum(steps[:-1]) > 0


def _source(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    given = F.col(id_column).cast("long")
    return documents.select(
        F.coalesce(given, F.lit(_NO_ID)).alias("id"), F.col(text_column).alias("text"), given.alias("given")
    )


def _known_contexts(
    rows: pa.RecordBatch, anchors: SharedTable, contexts: SharedTable, bits: int, clashing: np.ndarray
) -> tuple[Anchors, np.ndarray, np.ndarray, np.ndarray]:
    """Repeated anchors, their contexts, whether these are the first, and their kind."""
    own = Anchors.of(rows.column(1))
    own = own.only(np.flatnonzero(look_up(anchors, own.keys)[0] >= 0))
    keys = own.contexts(bits, clashing)
    _, doc, kind = look_up(contexts, keys, "doc", "kind")
    ids = rows.column(0).to_numpy(zero_copy_only=False)[own.owners]
    return own, keys, own.first_in_text(keys) & (ids == doc), kind


def _sort_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of rows in order of their anchors, some anchors at a time."""
    waiting: list[pa.RecordBatch] = []

    def work(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        anchor, context, low, high = (
            table[name].to_numpy() for name in ("anchor", "context", "low", "high")
        )
        texts = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, _CONTEXT)
        groups = np.cumsum(np.append(True, anchor[1:] != anchor[:-1]))
        copies = later_copies(groups, texts, low, high)
        some = np.flatnonzero(copies)
        return pa.RecordBatch.from_arrays([pa.array(context[some]), pa.array(copies[some])], ["key", "copies"])

    for batch in batches:
        for start in range(0, batch.num_rows, _BUCKET_CONTEXTS):
            part = batch.slice(start, _BUCKET_CONTEXTS)
            anchors = part.column(0).to_numpy()
            # The last anchor may go on in the next part.
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                yield work([*waiting, part.slice(0, last)])
                waiting = []
            elif waiting and waiting[-1].column(0)[-1].as_py() != anchors[0]:
                yield work(waiting)
                waiting = []
            waiting.append(part.slice(last))
    if waiting:
        yield work(waiting)


def _copies_by_row(texts: DataFrame) -> DataFrame:
    """The same as sorting a bucket, with one row for each string."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 5_000):
                part = batch.slice(first, 5_000)
                data = np.frombuffer(b"".join(part.column(6).to_pylist()), np.uint8)
                low, high = part.column(4).to_numpy(), part.column(5).to_numpy()
                row, start = np.nonzero(
                    (low[:, None] <= np.arange(_STRINGS)) & (high[:, None] >= np.arange(_STRINGS) + STRING)
                )
                begin = row * _CONTEXT + start
                keys = (hasher.ranges(hasher.sums(data), begin, begin + STRING) for hasher in (_HASHER, _SECOND))
                picked = part.select(["anchor", "context", "doc", "place"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(key.view(np.int64)) for key in keys), *picked.columns, pa.array(start)],
                    ["string", "second", "anchor", "context", "doc", "place", "start"],
                )

    columns = ("string", "second", "anchor", "context", "doc", "place", "start")
    rows = texts.mapInArrow(strings, ", ".join(f"{name} long" for name in columns))
    earliest = F.min(F.struct("doc", "place", "context", "start")).alias("first")
    firsts = rows.groupBy("string", "second", "anchor", "start").agg(earliest).select("first.*")
    bit = F.expr("shiftleft(1L, cast(start as int))")
    own = firsts.groupBy("context").agg(F.bit_or(bit).alias("own"))
    # Strings that fit into the context, without those that are the earliest of their kind.
    fitting = F.expr(f"if(high - low < {STRING}, 0L, shiftleft(1L, high - {STRING - 1}) - shiftleft(1L, low))")
    copies = fitting.bitwiseAND(F.bitwise_not(F.coalesce("own", F.lit(0).cast("long"))))
    found = texts.select("context", "low", "high").join(own, "context", "left")
    return found.select(F.col("context").alias("key"), copies.alias("copies")).where("copies != 0")
