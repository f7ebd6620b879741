"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs.  Words are numbered by their place in a
sorted array of word hashes, and pairs of numbers lie in sorted arrays too.
Workers map these arrays into memory, so the model can grow with the corpus
and is loaded by nobody.

Pairs are dealt out by their first word, whose totals then arise in one place.
A very frequent first word is dealt out by the second word as well.  Its
totals are summed afterwards, like those of all words.

Texts are read in lower case (A-Z only) and end with an end mark, which counts
as a word.  A null or empty text is just the end mark.  Repeated rows count
and are scored each time.  Words never seen in training share the probability
that one more word would have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.session import keep
from lexitag.llm.shared_arrays import SHARD_ROWS, SharedTable, map_array, new_folder, save_array, write_table
from lexitag.llm.text_arrays import RangeHasher, TextBlock, map_texts, mix

_HASHER = RangeHasher(2)
_END = np.uint64(1)
_SLICE_BYTES = 2 << 20

#: A number beyond all words, and its key in the table of totals.
_NO_WORD = 1 << 40
_OVERALL = int(mix(np.array([_NO_WORD], np.uint64)).view(np.int64)[0])


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, their texts, and where each text begins."""
    block = TextBlock(column, lower=True)
    starts, ends = block.words()
    owners = block.owner(starts)
    words = _HASHER.hashes(block.data, starts, ends)
    stops = np.searchsorted(owners, np.arange(len(block)), side="right")
    tokens = np.insert(words, stops, _END)
    begins = np.concatenate([[0], stops[:-1] + np.arange(1, len(block))]).astype(np.int64)
    return tokens, np.insert(owners, stops, np.arange(len(block))), begins


def discounts(counts: list[int]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more.

    ``counts`` says how many things were seen once, twice, three and four
    times.  Where a small corpus lacks some of them, a half is taken.
    """
    one, two, three, four = counts
    if not (one and two and three):
        return np.array([0.0, 0.5, 0.5, 0.5])
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0, *np.clip(found, [0.05, 0.1, 0.1], [1.0, 2.0, 3.0])])


@dataclass
class BigramModel:
    """A trained model: settings, and shared arrays of words, pairs and totals."""

    words: SharedTable  # by word hash: count
    totals: SharedTable  # by mixed word number: pairs that begin and end with it
    pairs: str
    shards: int
    n_words: int
    n_tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_pairs: int
    left_over: float  # of the single-word level, for the uniform one

    @classmethod
    def train(cls, documents: DataFrame, text_column: str = "text") -> BigramModel:
        source = documents.select(F.col(text_column).alias("text"))

        def count_words(rows: pa.RecordBatch) -> pa.RecordBatch:
            words, n = np.unique(token_hashes(rows.column(0))[0], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["key", "count"])

        found = map_texts(source, "text", "key long, count long", lambda: count_words, _SLICE_BYTES)
        counted = keep(found.groupBy("key").agg(F.sum("count").alias("count")))
        n_words, n_tokens = counted.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
        if n_words >= 1 << 32:
            raise ValueError("the model numbers words with 32 bits; this corpus has more words")
        words = write_table(counted, n_words, {"count": "int64"})
        shards = 1 + n_tokens // (2 * SHARD_ROWS)

        def count_pairs(rows: pa.RecordBatch) -> pa.RecordBatch:
            before, word, frequent, _, _ = _numbered(words, n_words, rows.column(0))
            packed, first, n = np.unique((before << 32) | word, return_index=True, return_counts=True)
            shard = _shard(packed, frequent[first], shards)
            order = np.argsort(shard, kind="stable")
            present, starts = np.unique(shard[order], return_index=True)
            parts = np.split(order, starts[1:])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(present),
                    pa.array([len(part) for part in parts], pa.int32()),
                    pa.array([pack_pairs(packed[part], n[part]) for part in parts], pa.binary()),
                ],
                ["shard", "size", "pairs"],
            )

        folder = new_folder(documents.sparkSession)
        pairs = map_texts(source, "text", "shard int, size int, pairs binary", lambda: count_pairs, _SLICE_BYTES)
        sums = (
            pairs.repartitionById(shards, F.col("shard"))
            .mapInArrow(_write_pairs(folder), "key long, " + ", ".join(f"{name} long" for name in _TOTALS))
            .groupBy("key")
            .agg(*[F.sum(name).alias(name) for name in _TOTALS])
        )
        sums = keep(sums)
        known = sums.where(F.col("key") != _OVERALL)
        kinds = [F.count_if(F.col("lefts") == i) for i in (1, 2, 3, 4)]
        *seen, more, n_pairs, rows = known.agg(
            *kinds, F.count_if(F.col("lefts") > 2), F.coalesce(F.sum("lefts"), F.lit(0)), F.count("*")
        ).first()
        word_discounts = discounts(seen)
        overall = sums.where(F.col("key") == _OVERALL).select("one", "two", "more", "total").first() or (0, 0, 0, 0)
        left_over = float(word_discounts @ [0, seen[0], seen[1], more]) / n_pairs if n_pairs else 1.0
        return cls(
            words,
            write_table(known, rows, {name: "int64" for name in _TOTALS}),
            folder,
            shards,
            n_words,
            n_tokens,
            discounts(list(overall)),
            word_discounts,
            n_pairs,
            left_over,
        )

    def score(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Tokens, known tokens and log10 probabilities of every text.

        ``base_score`` comes from single words with one added to each count,
        ``score`` from the model; perplexity is 10 ** (-score / n_tokens).
        """

        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            before, word, frequent, counts, owners = _numbered(self.words, self.n_words, rows.column(1))
            size = rows.num_rows
            base = np.log10((counts + 1) / (self.n_tokens + self.n_words + 1))
            chances = np.log10(self._chances(before, word, frequent))
            return pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(np.bincount(owners, minlength=size)),
                    pa.array(np.bincount(owners, counts > 0, size).astype(np.int64)),
                    pa.array(np.bincount(owners, base, size)),
                    pa.array(np.bincount(owners, chances, size)),
                ],
                ["id", "n_tokens", "n_known", "base_score", "score"],
            )

        source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        kind = source.schema["id"].dataType.simpleString()
        schema = f"id {kind}, n_tokens long, n_known long, base_score double, score double"
        return map_texts(source, "text", schema, lambda: handle, _SLICE_BYTES).withColumnRenamed("id", id_column)

    def _chances(self, before: np.ndarray, word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """The probability of each word after the one before it.

        Unknown words have the number one beyond the known ones and the start.
        """
        packed, first, back = np.unique((before << 32) | word, return_index=True, return_inverse=True)
        shard = _shard(packed, frequent[first], self.shards)
        together = np.zeros(len(packed), np.int64)
        order = np.argsort(shard, kind="stable")
        present, starts = np.unique(shard[order], return_index=True)
        for number, start, end in zip(present.tolist(), starts, [*starts[1:], len(order)], strict=True):
            own = order[start:end]
            path = f"{self.pairs}/pair-{number}.npy"
            known = map_array(path)
            if len(known):
                at = np.searchsorted(known, packed[own])
                at[at == len(known)] = 0
                hit = known[at] == packed[own]
                together[own[hit]] = map_array(f"{self.pairs}/count-{number}.npy")[at[hit]]
        before, word = packed >> 32, packed & 0xFFFFFFFF
        lefts = self._totals_of(word, ["lefts"])[0]
        single = (lefts - self.word_discounts[np.minimum(lefts, 3)]) / max(self.n_pairs, 1)
        single += self.left_over / (self.n_words + 1)
        total, one, two, more = self._totals_of(before, ["total", "one", "two", "more"])
        d = self.pair_discounts
        seen = np.maximum(total, 1)
        rest = np.where(total > 0, (d[1] * one + d[2] * two + d[3] * more) / seen, 1.0)
        return ((together - d[np.minimum(together, 3)]) / seen + rest * single)[back]

    def _totals_of(self, numbers: np.ndarray, names: list[str]) -> list[np.ndarray]:
        keys, back = np.unique(mix(numbers.astype(np.uint64)), return_inverse=True)
        return [values[back] for values in self.totals.find(keys, names)[1:]]


#: For each word: tokens after it, and different words seen once, twice or
#: more often after it, and different words before it.
_TOTALS = ("total", "one", "two", "more", "lefts")


def _numbered(words: SharedTable, n_words: int, column: pa.Array) -> tuple[np.ndarray, ...]:
    """Numbers of each token and the one before, whether that is frequent, counts and texts."""
    tokens, owners, begins = token_hashes(column)
    known, back = np.unique(tokens, return_inverse=True)
    where, count = words.find(known, ["count"])
    number = np.where(where < 0, n_words + 1, where)[back]
    count = count[back]
    before, often = np.empty_like(number), np.zeros(len(number), bool)
    before[1:], often[1:] = number[:-1], count[:-1] > SHARD_ROWS // 4
    before[begins], often[begins] = n_words, True
    return before, number, often, count, owners


def _shard(packed: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    by = np.where(frequent, packed, packed >> 32).astype(np.uint64)
    return (mix(by + np.uint64(11)) % np.uint64(shards)).astype(np.int32)


def pack_pairs(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs and their counts, compressed to a few bytes each.

    First words are kept as steps from one to the next.  Bytes of equal weight
    lie together, so the many zeros among them take no room.
    """
    columns = np.stack([np.diff(pairs >> 32, prepend=0), pairs & 0xFFFFFFFF, counts]).astype(np.uint32)
    planes = columns.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_pairs(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs and counts that :func:`pack_pairs` took."""
    planes = np.frombuffer(pa.decompress(data, 12 * size, codec="zstd"), np.uint8).reshape(3, 4, size)
    columns = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32)[:, :, 0]
    steps, word, counts = columns.astype(np.int64)
    return (np.cumsum(steps) << 32) | word, counts


def _write_pairs(folder: str):
    """Add up and save the pairs of a shard; return the totals of its words.

    One more row, for no word, holds how many pairs were seen once to four times.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [
            unpack_pairs(data, size)
            for rows in batches
            for size, data in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True)
        ]
        shard = TaskContext.get().partitionId()
        if not found:
            save_array(f"{folder}/pair-{shard}.npy", np.empty(0, np.int64))
            return
        pair, n = (np.concatenate(parts) for parts in zip(*found, strict=True))
        del found
        order = np.argsort(pair)
        pair, n = pair[order], n[order]
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        pair, n = pair[starts], np.add.reduceat(n, starts)
        save_array(f"{folder}/pair-{shard}.npy", pair)
        save_array(f"{folder}/count-{shard}.npy", n.astype(np.min_scalar_type(int(n.max()))))
        before, word = pair >> 32, pair & 0xFFFFFFFF
        starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        parts = [np.add.reduceat(x.astype(np.int64), starts) for x in (n, n == 1, n == 2, n > 2)]
        yield _totals_batch(before[starts], *parts, np.zeros(len(starts), np.int64))
        ends, lefts = np.unique(word, return_counts=True)
        none = np.zeros(len(ends), np.int64)
        yield _totals_batch(ends, none, none, none, none, lefts)
        one, two, three, four = (np.array([(n == i).sum()]) for i in (1, 2, 3, 4))
        yield _totals_batch(np.array([_NO_WORD]), four, one, two, three, np.zeros(1, np.int64))

    return write


def _totals_batch(*columns: np.ndarray) -> pa.RecordBatch:
    keys = mix(columns[0].astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, *columns[1:])], ["key", *_TOTALS])
