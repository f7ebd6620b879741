"""Quality rules for whole texts, led by a test for repeated passages.

The repetition test builds a suffix array over the words of each text.  Every
interval of common prefixes in it is a substring that occurs twice or more and
cannot be extended; its occurrences are the spans to mark.  The test limits
the share of words that long repeats cover and the length of the longest one.

All texts of a slice share one array: suffixes are first ordered by text, so
repeats never cross texts.  Order and common prefixes come from doubling: the
classes of equal prefixes of 1, 2, 4, ... words.  Only suffixes that still tie
are sorted again.

A null or empty text has no words and fails.  Repeated rows each get a row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.text_arrays import RangeHasher, TextBlock, map_texts, sums_by

#: Characters counted as symbols.
SYMBOLS = "[#*$%&|<>]"
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])

_HASHER = RangeHasher(4)


@dataclass(frozen=True)
class QualityLimits:
    """What a text may have at most, or must have at least."""

    least_words: int = 50
    repeated_window: int = 3
    repeated_window_percent: int = 50
    #: Repeats of at least this many words count as repeated passages.
    passage_words: int = 10
    #: Both limits lie well above what clean prose repeats: under 20 percent of
    #: its words, in passages of under 15 words.
    passage_percent: int = 25
    longest_passage: int = 50


def repeat_lengths(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also occur elsewhere in its text.

    ``words`` holds a hash for each word and ``texts`` the number of its text,
    in ascending order.
    """
    size = len(words)
    if not size:
        return np.empty(0, np.int64)
    order = np.lexsort((words, texts))
    fresh = np.append(True, (words[order][1:] != words[order][:-1]) | (texts[order][1:] != texts[order][:-1]))
    starts = np.flatnonzero(fresh)
    rank = np.empty(size, np.int64)  # equal for suffixes that begin alike
    rank[order] = np.repeat(starts, np.diff(np.append(starts, size)))
    ends = np.searchsorted(texts, texts, side="right")
    tied = order[np.repeat(np.diff(np.append(starts, size)) > 1, np.diff(np.append(starts, size)))]
    levels, step = [rank], 1
    while len(tied):
        after = tied + step
        following = np.where(after < ends[tied], rank[np.minimum(after, size - 1)] + 1, 0)
        by = np.lexsort((following, rank[tied]))
        tied, following = tied[by], following[by]
        old = rank[tied]
        first = np.append(True, old[1:] != old[:-1])
        fresh = first | np.append(True, following[1:] != following[:-1])
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(first, at, 0))
        part = np.maximum.accumulate(np.where(fresh, at, 0))
        rank = rank.copy()
        rank[tied] = old + part - group
        levels.append(rank)
        sizes = np.diff(np.append(np.flatnonzero(fresh), len(tied)))
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[rank] = np.arange(size)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(size - 1, np.int64)
    alive = np.arange(size - 1)
    for level in range(len(levels) - 1, -1, -1):
        rank, step = levels[level], 1 << level
        a, b = left[alive], right[alive]
        same = alive[rank[a] == rank[b]]
        common[same] += step
        left[same] += step
        right[same] += step
        alive = alive[(left[alive] < size) & (right[alive] < size)]
    longest = np.zeros(size, np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in the union of the spans."""
    depth = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def text_statistics(column: pa.Array, limits: QualityLimits) -> dict[str, np.ndarray]:
    """One value for each text: counts, repetition and the two verdicts."""
    block = TextBlock(column)
    size = len(block)
    starts, ends = block.words()
    owners = block.owner(starts)
    characters = block.characters()
    n_words = sums_by(owners, size)
    repeats = repeat_lengths(_HASHER.hashes(block.data, starts, ends), owners)

    window = np.flatnonzero(repeats >= limits.repeated_window)
    in_window = covered(window, np.full(len(window), limits.repeated_window), len(starts))
    n_repeat_words = sums_by(owners[in_window], size)
    long = np.flatnonzero(repeats >= limits.passage_words)
    n_passage_words = sums_by(owners[covered(long, repeats[long], len(starts))], size)
    longest = np.zeros(size, np.int64)
    np.maximum.at(longest, owners[long], repeats[long])

    line_starts, line_ends, line_owners = block.lines()
    has_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_owners = line_owners[has_word]
    lines = _HASHER.hashes(block.data, line_starts[has_word], line_ends[has_word])
    order = np.lexsort((lines, line_owners))
    again = (lines[order][1:] == lines[order][:-1]) & (line_owners[order][1:] == line_owners[order][:-1])

    failed = (n_words < limits.least_words) | (100 * n_repeat_words > limits.repeated_window_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": sums_by(owners, size, characters[ends] - characters[starts]),
        "n_symbols": sums_by(block.owner(np.flatnonzero(_IS_SYMBOL[block.data])), size),
        "n_dup_lines": sums_by(line_owners[order][1:][again], size),
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
        "kept": ~failed
        & (100 * n_passage_words <= limits.passage_percent * n_words)
        & (longest <= limits.longest_passage),
        "n_passage_words": n_passage_words,
        "longest_passage": longest,
    }


_STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_passage_words long, longest_passage long"
)


def quality_report(
    documents: DataFrame,
    limits: QualityLimits | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The statistics and verdicts of every text, one row for each input row.

    ``base_failed`` is the verdict of word count and repeated windows alone;
    ``kept`` also needs the repeated passages to stay within their limits.
    """
    limits = limits or QualityLimits()

    def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = text_statistics(rows.column(1), limits)
        return pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, values.values())], ["id", *values])

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, {_STATISTICS}"
    return map_texts(source, "text", schema, lambda: handle).withColumnRenamed("id", id_column)


def keep_good_texts(documents: DataFrame, limits: QualityLimits | None = None, text_column: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns as they were."""
    limits = limits or QualityLimits()

    def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pa.array(text_statistics(rows.column(text_column), limits)["kept"]))

    return map_texts(documents, text_column, documents.schema, lambda: handle)
