"""Text columns as flat byte arrays, for operators that work inside tasks.

A ``TextBlock`` holds the UTF-8 bytes of a run of texts end to end.  Words,
lines and any other byte ranges get 64-bit hashes from one running sum, so a
task hashes millions of words without a Python loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Space, and tab to carriage return: the bytes that separate words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

#: Longer ranges get a hash of another kind, as different strings of about 1,000
#: bytes can be built that have equal sums whatever the seed.
_LONG_RANGE = 256

#: Values worked on at once where each takes several steps.
_PART = 1 << 14

_IS_SPACE = np.isin(np.arange(256), SPACES)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = np.asarray(values, dtype=np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Hashes of byte ranges from a running sum of weighted byte codes.

    Two hashers with different seeds are independent, and give 128 bits
    together where a result must be exact over a very large corpus.
    """

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
        self._base = int(mix(np.array([seed + 977], np.uint64))[0]) & ~7 | 3
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            size = max(size, 2 * len(self._powers))
            for name, base in (("_powers", self._base), ("_inverses", pow(self._base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of ``data``, to pass to :meth:`ranges`."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._codes[data] * self._powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each byte range; equal bytes give equal hashes."""
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, in parts that fit the cache."""
        found = np.empty(len(sums) - width, np.uint64)
        for start in range(0, len(found), _PART):
            part = slice(start, min(start + _PART, len(found)))
            ends = slice(part.start + width, part.stop + width)
            found[part] = mix((sums[ends] - sums[part]) * self._inverses[part])
        return found

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like :meth:`ranges`, for ranges of any length."""
        found = self.ranges(self.sums(data), starts, ends)
        for i in np.flatnonzero(ends - starts > _LONG_RANGE).tolist():
            found[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]], self._seed)
        return found


class TextBlock:
    """The bytes of consecutive texts; a null text is an empty one."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        data = data[offsets[0] : offsets[-1]]
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of marked bytes within one text."""
        size = len(inside)
        before = np.zeros(size + 1, bool)
        before[1:] = inside
        after = np.zeros(size + 1, bool)
        after[:size] = inside
        before[self.offsets] = False
        starts = np.flatnonzero(after & ~before)
        before[1:] = inside
        after[self.offsets] = False
        return starts, np.flatnonzero(before & ~after)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        return self.runs(~_IS_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; a text has one more than newlines."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        owners = np.concatenate([np.arange(len(self)), self.owner(breaks)])
        order = np.lexsort((starts, owners))
        starts, owners = starts[order], owners[order]
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        last = np.flatnonzero(np.append(owners[1:] != owners[:-1], True)) if len(owners) else []
        ends[last] = self.offsets[owners[last] + 1]
        return starts, ends, owners

    def characters(self) -> np.ndarray:
        """Number of code points before each byte position."""
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def byte_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about equal text size, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    frame: DataFrame,
    text: str,
    schema: StructType | str,
    work: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to slices of rows whose texts fit in memory.

    ``work`` is called once in each task and returns the function for slices,
    so models are opened once.  No row is skipped and no text is cut.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = work()
        for batch in batches:
            for part in byte_slices(batch, text, limit):
                out = handle(part)
                if out is not None and out.num_rows:
                    yield out

    return frame.mapInArrow(run, schema)


def sums_by(owners: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Whole-number totals for each of ``size`` texts."""
    return np.bincount(owners, weights, size).astype(np.int64)
