"""Sorted hash arrays in the shared folder, memory-mapped by the workers.

A lookup table that grows with the corpus cannot be broadcast.  It is written
once instead, in shards of bounded size, and every worker maps the shards it
asks for, so the pages are shared and nothing is loaded whole.  A folder on a
remote store works too: a worker then copies a shard before it maps it.

Tasks write under a temporary name and rename the file when it is complete, so
a repeated task or a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm.session import shared_folder

#: Rows in a shard, about.
SHARD_ROWS = 2_000_000


def new_folder(spark: SparkSession) -> str:
    """A folder name of its own inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/arrays-{uuid.uuid4()}"


def _local(path: str) -> str | None:
    parts = urlparse(path)
    return parts.path if parts.scheme in ("", "file") else None


def save_array(path: str, values: np.ndarray) -> None:
    """Write an array to a path that all executors share."""
    local = _local(path)
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        part = f"{local}.{uuid.uuid4()}"
        with open(part, "wb") as file:
            np.save(file, values)
        os.replace(part, local)
        return
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    part = f"{name}.{uuid.uuid4()}"
    with store.open_output_stream(part) as stream:
        np.save(stream, values)
    store.move(part, name)


@lru_cache(maxsize=4096)
def map_array(path: str) -> np.ndarray:
    """Map an array that :func:`save_array` wrote."""
    local = _local(path)
    if local is not None:
        return np.load(local, mmap_mode="r")
    store, name = fs.FileSystem.from_uri(path)
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy:  # stays mapped when its name is gone
        with store.open_input_stream(name) as stream:
            while block := stream.read(1 << 24):
                copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def bits_for(rows: int, shard_rows: int = SHARD_ROWS) -> int:
    """Leading key bits that number the shards of a table of ``rows`` rows."""
    return max(0, (rows // shard_rows).bit_length())


def shard_of(key, bits: int):
    """The shard of a 64-bit key column."""
    return F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)


def read_columns(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray] | None:
    """All rows of one task as one array for each column."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches if batch.num_rows]
    return [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else None


def find_pairs(first: np.ndarray, second: np.ndarray, asked_first: np.ndarray, asked_second: np.ndarray) -> np.ndarray:
    """Where each asked key lies in arrays sorted by both hashes; -1 if absent."""
    out = np.full(len(asked_first), -1, np.int64)
    at, open_ = np.searchsorted(first, asked_first), np.arange(len(asked_first))
    while len(open_ := open_[at[open_] < len(first)]):
        open_ = open_[first[at[open_]] == asked_first[open_]]
        same = second[at[open_]] == asked_second[open_]
        out[open_[same]] = at[open_[same]]
        open_ = open_[~same]
        at[open_] += 1
    return out


@dataclass
class SharedTable:
    """Values for 64-bit keys, in sorted shards by the leading bits of the key."""

    folder: str
    bits: int
    columns: dict[str, str]
    rows: dict[int, int] = field(default_factory=dict)

    @property
    def first_row(self) -> dict[int, int]:
        """Number of rows in the shards before each shard."""
        out, total = {}, 0
        for shard in sorted(self.rows):
            out[shard] = total
            total += self.rows[shard]
        return out

    def find(self, keys: np.ndarray, columns: Iterable[str]) -> list[np.ndarray]:
        """The row number of each key, -1 if absent, and its values, 0 if absent.

        ``keys`` are sorted unsigned numbers.
        """
        columns = list(columns)
        where = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys), self.columns[c]) for c in columns]
        first = self.first_row
        shards = np.right_shift(keys, np.uint64(64 - self.bits)) if self.bits else np.zeros(len(keys), np.uint64)
        present, starts = np.unique(shards, return_index=True)
        for shard, start, end in zip(present.tolist(), starts, [*starts[1:], len(keys)], strict=False):
            if shard not in self.rows:
                continue
            known = map_array(f"{self.folder}/key-{shard}.npy")
            asked = keys[start:end]
            at = np.searchsorted(known, asked)
            at[at == len(known)] = 0
            hit = np.flatnonzero(known[at] == asked)
            where[start + hit] = first[shard] + at[hit]
            for name, value in zip(columns, values, strict=True):
                value[start + hit] = map_array(f"{self.folder}/{name}-{shard}.npy")[at[hit]]
        return [where, *values]


def write_table(frame: DataFrame, rows: int, columns: dict[str, str]) -> SharedTable:
    """Write a frame with a distinct ``key`` column and value columns.

    ``rows`` is its row count, which sets the number of shards; ``columns``
    gives the array type of each value column.
    """
    table = SharedTable(new_folder(frame.sparkSession), bits_for(rows), columns)
    folder, bits = table.folder, table.bits

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = read_columns(batches)
        if found is None:
            return
        keys = found[0].view(np.uint64)
        order = np.argsort(keys)
        shard = int(keys[0]) >> (64 - bits)
        save_array(f"{folder}/key-{shard}.npy", keys[order])
        for (name, kind), values in zip(columns.items(), found[1:], strict=True):
            save_array(f"{folder}/{name}-{shard}.npy", values[order].astype(kind))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "rows": [len(keys)]})

    dealt = frame.select("key", *columns).repartitionById(1 << bits, shard_of(F.col("key"), bits))
    table.rows = {row["shard"]: row["rows"] for row in dealt.mapInArrow(write, "shard long, rows long").collect()}
    return table
