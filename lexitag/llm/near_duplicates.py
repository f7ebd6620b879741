"""Group near-duplicate texts by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits; texts are linked if theirs differ in few bits.
Different fingerprints are compared inside buckets.  The 64 bits are cut into
six blocks, and fingerprints that differ in at most three bits agree in three
blocks at least, so a bucket for each choice of three blocks misses no pair.

Inside a bucket a table holds the Hamming distance of every fingerprint to a
set of reference fingerprints, the pivots.  By the triangle inequality, no
distance to a pivot differs by more than the distance of the pair.  Pairs with
a larger difference in any coordinate are discarded, and survivors are
verified bit by bit.  Only a tree of links leaves a bucket, never all pairs.

A bucket with very many fingerprints is cut again by its other 32 bits in the
same way.  The smallest buckets then differ in 16 bits, which bounds their size.

Equal texts share one fingerprint and are one row from the start.  A text
without words has the fingerprint zero and is linked like any other; a null
text counts as empty.  Ids are whole numbers; a null id takes part as the
smallest one and is returned as null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.operators.components import connected_components
from lexitag.llm.session import keep
from lexitag.llm.text_arrays import map_texts, mix

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_NO_ID = -(1 << 63)

#: Most bits that the choice of buckets covers.
MOST_BITS = 3

#: Reference fingerprints: scattered ones, of about 32 set bits each.
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

#: Larger buckets are cut again.
_BUCKET_ROWS = 4096

#: Rows compared with the rest of their bucket at once.
_BLOCK_ROWS = 256


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits of the hashes of all word shingles, repeats included."""
    words = _WORD.findall(text.translate(_TO_LOWER) if not text.isascii() else text.lower())
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*[words[i:] for i in range(shingle_words)], strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, 42) for shingle in shingles], np.uint64)
    # Count each byte value in each of the eight byte places, then its bits.
    places = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.bincount(places[:, i], minlength=256) for i in range(8)])
    ones = (counts @ _BYTE_BITS).reshape(64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(documents: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """Id and fingerprint of every text."""

    def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
        marks = [fingerprint(text or "", shingle_words) for text in rows.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"]
        )

    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return map_texts(source, "text", "id long, fingerprint long", lambda: handle)


def block_masks(bits: list[int]) -> list[int]:
    """Masks of each choice of three out of six blocks of the given bit places."""
    blocks = [sum(1 << bit for bit in bits[i::6]) for i in range(6)]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def near_links(marks: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket with few differing bits.

    Returns places in ``marks``.  The links connect the same fingerprints as
    all close pairs would, but there are fewer of them than fingerprints.
    """
    size = len(marks)
    table = np.bitwise_count(marks[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    marks, table = marks[order], table[order]
    group = np.arange(size)
    links = []
    for start in range(0, size, _BLOCK_ROWS):
        stop = min(start + _BLOCK_ROWS, size)
        end = int(np.searchsorted(table[:, 0], table[stop - 1, 0] + most_bits, side="right"))
        a, b = np.nonzero(np.abs(table[start:stop, None, 0] - table[None, start:end, 0]) <= most_bits)
        later = b > a
        a, b = a[later] + start, b[later] + start
        for pivot in range(1, table.shape[1]):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= most_bits
            a, b = a[near], b[near]
        near = np.bitwise_count(marks[a] ^ marks[b]) <= most_bits
        a, b = a[near], b[near]
        while len(a):  # hang groups onto smaller ones until the close pairs are inside groups
            left, right = group[a], group[b]
            apart = left != right
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            if not len(a):
                break
            high, first = np.unique(np.maximum(left, right), return_index=True)
            links.append((a[first], b[first]))
            parent = np.arange(size)
            parent[high] = np.minimum(left, right)[first]
            while (parent != (above := parent[parent])).any():
                parent = above
            group = parent[group]
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return order[np.concatenate([x for x, _ in links])], order[np.concatenate([x for _, x in links])]


def _links_in_buckets(most_bits: int):
    """Find links bucket by bucket in rows sorted by bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch | None:
            choice, bucket, mark, node = columns
            mark = mark.view(np.uint64)
            edges = np.flatnonzero((choice[1:] != choice[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            starts = np.concatenate([[0], edges])
            sizes = np.diff(np.append(starts, len(mark)))
            found = []
            # Buckets of two are most of all: compare them side by side.
            two = starts[sizes == 2]
            close = np.bitwise_count(mark[two] ^ mark[two + 1]) <= most_bits
            found.append((two[close], two[close] + 1))
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                a, b = near_links(mark[start : start + size], most_bits)
                found.append((a + start, b + start))
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"]) if len(a) else None

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            same = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            last = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            if last:  # the last bucket may go on in the next batch
                whole = [np.concatenate([*[w[i] for w in waiting], c[:last]]) for i, c in enumerate(columns)]
                if (out := linked(whole)) is not None:
                    yield out
                waiting = []
            waiting.append([c[last:] for c in columns])
        if waiting:
            out = linked([np.concatenate([w[i] for w in waiting]) for i in range(4)])
            if out is not None:
                yield out

    return run


def _bucketed(marks: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """A row for each fingerprint and choice of blocks."""
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(_signed(mask)).alias("mask")) for i, mask in masks])
    return marks.select("fingerprint", "node", F.explode(choices).alias("c")).select(
        F.col("c.choice").alias("choice"),
        F.col("fingerprint").bitwiseAND(F.col("c.mask")).alias("bucket"),
        "fingerprint",
        "node",
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    most_bits: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every row.

    The component is the smallest id that can be reached over links between
    fingerprints that differ in at most ``most_bits`` bits.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be found")
    marked = keep(fingerprints(documents, shingle_words, id_column, text_column))
    # One node for each fingerprint, named after its smallest document.
    nodes = keep(marked.groupBy("fingerprint").agg(F.min(F.coalesce("id", F.lit(_NO_ID))).alias("node")))
    outer = block_masks(list(range(64)))
    buckets = _bucketed(nodes, list(enumerate(outer)))
    large = keep(buckets.groupBy("choice", "bucket").count().where(F.col("count") > _BUCKET_ROWS).drop("count"))
    found = buckets
    if large.count():
        found = buckets.join(large, ["choice", "bucket"], "left_anti")
        again = buckets.join(large, ["choice", "bucket"], "left_semi")
        for i, mask in enumerate(outer):
            inner = block_masks([bit for bit in range(64) if not mask >> bit & 1])
            own = again.where(F.col("choice") == i).select("fingerprint", "node")
            finer = [((i + 1) * 100 + j, mask | part) for j, part in enumerate(inner)]
            found = found.unionByName(_bucketed(own, finer))
    links = (
        found.select("choice", "bucket", "fingerprint", "node")
        .repartition("choice", "bucket")
        .sortWithinPartitions("choice", "bucket")
        .mapInArrow(_links_in_buckets(most_bits), "a long, b long")
    )
    components = connected_components(links)
    named = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    result = marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")
    return result.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.when(F.col("component_id") != _NO_ID, F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each_group(
    documents: DataFrame,
    shingle_words: int = 3,
    most_bits: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Ids should be distinct: rows that share one stay or go together.  Rows
    without an id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, most_bits, id_column, text_column)
    others = groups.where(~F.col("component_id").eqNullSafe(F.col(id_column))).select(id_column).distinct()
    return documents.join(others, id_column, "left_anti").select(documents.columns)
