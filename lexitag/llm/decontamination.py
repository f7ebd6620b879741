"""Find benchmark items inside documents, also in edited or paraphrased form.

Every run of three words of an item is a seed, unless more than ``SHARED_BY``
items have it.  Such a common run is made longer until few enough items share
it, so a phrase that opens thousands of questions leads to none of them by
itself.  A copy is found as long as its edits leave one seed whole.  The text
around each find is aligned with the item by Smith-Waterman, unless it holds too
few of the item's words for any alignment to suffice.  The documents are read in
place and no text is shuffled.

With ``exhaustive`` every single word is a seed, and the alignment covers all
places that a copy can reach.  This finds every copy, at a much higher cost.

An alignment earns two points for an equal word and loses one for another,
missing or additional word.  A document holds an item if the best alignment
reaches half of the points of a full copy.  Words are runs of letters, marks and
digits in lower case, so case, punctuation and white space of any script do not
matter.  In scripts without spaces every character is a word.

Items are handled in blocks of bounded size, one after the other; each block is
one more reading of the documents.  Items with fewer than three words are not
looked for, as they cannot be told from ordinary text.  Null and empty texts
hold nothing.  Equal items under several ids are each reported.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.session import keep
from lexitag.llm.text_arrays import RangeHasher, TextBlock, map_texts, mix

SEED_WORDS = 3
_EQUAL, _OTHER, _GAP = 2, -1, 1

#: Items that may share a seed; runs that more items have are made longer.
SHARED_BY = 8

#: Bytes of benchmark text that one reading of the documents looks for.
BLOCK_BYTES = 4 << 20

#: Alignments worked on side by side have about this many cells in a row.
_CELLS = 1 << 18

_HASHER = RangeHasher(5)

#: First and last characters of scripts written without spaces: Thai to Myanmar,
#: Khmer, Japanese syllables, and Chinese characters with their extensions.
_UNSPACED = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3041, 0x30FF),
    (0x31F0, 0x31FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
_BETWEEN, _INSIDE, _ALONE = range(3)


@cache
def _kinds() -> np.ndarray:
    """For each character: between words, inside a word, or a word alone."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.fromiter((c[0] in "LMN" for c in categories), np.uint8, sys.maxunicode + 1)
    for first, last in _UNSPACED:
        kinds[first : last + 1] *= _ALONE
    return kinds


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word."""
    block = TextBlock(pc.utf8_lower(column))
    places = np.flatnonzero((block.data & 0xC0) != 0x80)  # first byte of each character
    if len(places) == len(block.data):
        kinds = _kinds()[block.data]
    else:
        kinds = _kinds()[np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    inside, alone = kinds == _INSIDE, kinds == _ALONE
    joined = inside[1:] & inside[:-1]  # with the character before
    edges = np.searchsorted(places, block.offsets)
    joined[edges[(edges > 0) & (edges < len(kinds))] - 1] = False
    starts = places[alone | (inside & ~np.append(False, joined)[: len(kinds)])]
    ends = np.append(places, len(block.data))[1:][alone | (inside & ~np.append(joined, False)[: len(kinds)])]
    return _HASHER.hashes(block.data, starts, ends), block.owner(starts)


def _extended(runs: np.ndarray, words: np.ndarray, at: np.ndarray, low: int, high: int) -> np.ndarray:
    """Hashes of runs of ``high`` words from those of their first ``low``."""
    for i in range(low, high):
        runs = mix(runs * np.uint64(3) + words[at + i])
    return runs


def _room(owners: np.ndarray) -> np.ndarray:
    """How many words of its text stand from each word to the end."""
    return np.searchsorted(owners, owners, side="right") - np.arange(len(owners))


def align(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item with the text in the same row.

    ``items`` is padded with 0 behind its ``sizes``, and ``texts`` with 1.
    """
    rows, width = texts.shape
    steps = np.arange(1, width + 1, dtype=np.int32) * _GAP
    above = np.zeros((rows, width + 1), np.int32)
    best = np.zeros(rows, np.int32)
    for i in range(int(sizes.max(initial=0))):
        earned = np.where(texts == items[:, i, None], _EQUAL, _OTHER)
        cells = np.maximum(np.maximum(above[:, :-1] + earned, above[:, 1:] - _GAP), 0)
        # A gap in the item carries on the best cell to the left, less its length.
        cells = np.maximum.accumulate(cells + steps, axis=1) - steps
        above[:, 1:] = np.where((i < sizes)[:, None], cells, 0)
        best = np.maximum(best, above.max(1))
    return best


def shared_words(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many words of each item also occur in the text in the same row."""
    rows = mix(np.arange(len(items), dtype=np.uint64))[:, None]
    return np.isin(items ^ rows, texts ^ rows).sum(1)


def _slices(order: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of ``order``, which ascends by size, to work on side by side."""
    start = 0
    while start < len(order):
        wide = int((sizes[order[start]] * 5) // 2 + 16)
        yield order[start : start + max(1, _CELLS // wide)]
        start += max(1, _CELLS // wide)


@dataclass
class SeedLevel:
    """Seeds of one length, and the runs of this length that longer seeds begin with."""

    size: int
    seeds: np.ndarray  # sorted hashes, with the item and place of each
    items: np.ndarray
    places: np.ndarray
    longer: np.ndarray  # sorted hashes


def seed_sizes(words: np.ndarray, owners: np.ndarray, least: int, shared_by: int) -> np.ndarray:
    """How many words the seed has that starts at each word of the items; 0 for none."""
    room = _room(owners)
    sizes = np.zeros(len(words), np.int64)
    at, size = np.flatnonzero(room >= least), least
    runs = _extended(np.zeros(len(at), np.uint64), words, at, 0, size)
    while len(at):
        number = np.unique(runs, return_inverse=True)[1]
        holders = np.unique(number * (owners[-1] + 1) + owners[at]) // (owners[-1] + 1)
        common = np.bincount(holders)[number] > shared_by
        sizes[at[~common]] = size
        longer = size + max(1, size // 2)
        at, runs = at[common & (room[at] >= longer)], runs[common & (room[at] >= longer)]
        runs = _extended(runs, words, at, size, longer)
        size = longer
    # An item of nothing but common phrases is looked for as a whole.
    starts = np.searchsorted(owners, np.setdiff1d(owners, owners[sizes > 0]))
    sizes[starts] = room[starts]
    return sizes


def seed_levels(words: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> list[SeedLevel]:
    """The seeds of all items, from the shortest to the longest."""
    places = np.arange(len(words)) - np.searchsorted(owners, owners)
    at, known, levels = np.flatnonzero(sizes), 0, []
    runs = np.zeros(len(at), np.uint64)
    for size in np.unique(sizes[at]).tolist():
        runs = _extended(runs, words, at, known, size)
        own = sizes[at] == size
        seeds = at[own][np.argsort(runs[own], kind="stable")]
        at, longer, known = at[~own], runs[~own], size
        levels.append(SeedLevel(size, np.sort(runs[own]), owners[seeds], places[seeds], np.unique(longer)))
        runs = longer
    return levels


@dataclass
class ItemBlock:
    """Some different benchmark items: their ids, words, and the seeds that lead to them."""

    ids: list[list]
    words: np.ndarray
    starts: np.ndarray
    levels: list[SeedLevel]
    exhaustive: bool

    @classmethod
    def of(cls, ids: list, texts: list[str | None], exhaustive: bool = False) -> ItemBlock:
        words, owners = words_of(pa.array(texts, pa.string()))
        bounds = np.searchsorted(owners, np.arange(len(ids) + 1)).tolist()
        equal: dict[bytes, list[int]] = {}
        for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if end - start >= SEED_WORDS:
                equal.setdefault(words[start:end].tobytes(), []).append(i)
        kept = np.isin(owners, [rows[0] for rows in equal.values()])
        words, owners = words[kept], np.unique(owners[kept], return_inverse=True)[1]
        starts = np.searchsorted(owners, np.arange(len(equal) + 1))
        sizes = seed_sizes(words, owners, *((1, len(ids)) if exhaustive else (SEED_WORDS, SHARED_BY)))
        own = [[ids[i] for i in rows] for rows in equal.values()]
        return cls(own, words, starts, seed_levels(words, owners, sizes), exhaustive)

    def _hits(self, words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each seed found in the texts: its first word there, its item and its place."""
        room = _room(owners)
        found = [np.zeros((3, 0), np.int64)]
        at, runs, known = np.arange(len(words)), np.zeros(len(words), np.uint64), 0
        for level in self.levels:
            open_ = room[at] >= level.size
            at, runs = at[open_], runs[open_]
            runs = _extended(runs, words, at, known, level.size)
            first = np.searchsorted(level.seeds, runs)
            count = np.searchsorted(level.seeds, runs, side="right") - first
            hits = np.flatnonzero(count)
            count = count[hits]
            seeds = np.repeat(first[hits] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            found.append(np.stack([np.repeat(at[hits], count), level.items[seeds], level.places[seeds]]))
            if not len(level.longer):
                break
            where = np.searchsorted(level.longer, runs)
            where[where == len(level.longer)] = 0
            goes_on = level.longer[where] == runs
            at, runs, known = at[goes_on], runs[goes_on], level.size
        return tuple(np.concatenate(found, axis=1))

    def find(self, column: pa.Array, least_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and share of the full score of each copy, once for a pair."""
        words, owners = words_of(column)
        at, item, place = self._hits(words, owners)
        text, begin = owners[at], at - place  # where the item would begin
        sizes = np.diff(self.starts)
        order = np.lexsort((begin, item, text))
        item, text, begin = item[order], text[order], begin[order]
        slack = sizes[item] if self.exhaustive else sizes[item] // 4 + 4
        # Seeds that point to about the same place are one possible copy.
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (begin[1:] // slack[1:] != begin[:-1] // slack[1:])
        item, text, begin, slack = item[new], text[new], begin[new] // slack[new] * slack[new], slack[new]
        bounds = np.searchsorted(owners, np.arange(len(column) + 1))
        low, high = np.maximum(begin - slack, bounds[text]), np.minimum(begin + sizes[item] + 2 * slack, bounds[text + 1])
        scores = np.zeros(len(item), np.int32)

        def both(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            own = _padded(self.words, self.starts[item[rows]], self.starts[item[rows] + 1], 0)
            return own, _padded(words, low[rows], high[rows], 1)

        order = np.argsort(sizes[item], kind="stable")
        # Only equal words earn points, so their number bounds the score.
        enough = [rows[shared_words(*both(rows)) / sizes[item[rows]] >= least_share] for rows in _slices(order, sizes[item])]
        for rows in _slices(np.concatenate([order[:0], *enough]), sizes[item]):
            own, around = both(rows)
            scores[rows] = align(own, sizes[item[rows]], around)
        share = scores / np.maximum(_EQUAL * sizes[item], 1)
        good = np.flatnonzero(share >= least_share)
        good = good[np.lexsort((-share[good], item[good], text[good]))]
        once = np.ones(len(good), bool)
        once[1:] = (item[good][1:] != item[good][:-1]) | (text[good][1:] != text[good][:-1])
        good = good[once]
        return text[good], item[good], share[good]


def _padded(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, fill: int) -> np.ndarray:
    """Ranges of words as rows of one width."""
    width = int((ends - starts).max(initial=1))
    places = starts[:, None] + np.arange(width)
    return np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], np.uint64(fill))


def item_blocks(
    benchmark: DataFrame, item_column: str, item_text: str, exhaustive: bool = False
) -> Iterator[tuple[ItemBlock, bool]]:
    """The items with their seeds, in blocks of at most about ``BLOCK_BYTES``.

    The second value says whether it is the last block.
    """
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = F.octet_length("text")
    total = items.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    count = 1 + total // (BLOCK_BYTES // 2)
    # A running total would need one sorted task, so items are dealt out by hash.
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == number).orderBy("id", "text").collect()
        yield ItemBlock.of([row["id"] for row in rows], [row["text"] for row in rows], exhaustive), number == count - 1


def find_items(
    documents: DataFrame,
    benchmark: DataFrame,
    least_share: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    exhaustive: bool = False,
) -> DataFrame:
    """Pairs of document and item with the ``score`` of the copy, 1 for a full one."""
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = source.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    item_type = benchmark.select(item_column).limit(0).toArrow().schema.field(0).type
    schema = f"id {kinds[0]}, item {kinds[1]}, score double"

    def pairs(block: ItemBlock) -> DataFrame:
        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            text, item, share = block.find(rows.column(1), least_share)
            again = [len(block.ids[i]) for i in item.tolist()]  # once for each id of the item
            text, share = np.repeat(text, again), np.repeat(share, again)
            ids = pa.array([x for i in item.tolist() for x in block.ids[i]], item_type)
            return pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), ids, pa.array(share)], ["id", "item", "score"]
            )

        return map_texts(source, "text", schema, lambda: handle)

    blocks = item_blocks(benchmark, item_column, item_text_column, exhaustive)
    found = [pairs(block) if last else keep(pairs(block)) for block, last in blocks]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id_column, "item": item_column})


def drop_documents_with_items(
    documents: DataFrame,
    benchmark: DataFrame,
    least_share: float = 0.5,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""

    def without(left: DataFrame, block: ItemBlock) -> DataFrame:
        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            clean = np.ones(rows.num_rows, bool)
            clean[block.find(rows.column(text_column), least_share)[0]] = False
            return rows.filter(pa.array(clean))

        return map_texts(left, text_column, left.schema, lambda: handle)

    left = documents
    for block, last in item_blocks(benchmark, item_column, item_text_column):
        left = without(left, block) if last else keep(without(left, block))
    return left
