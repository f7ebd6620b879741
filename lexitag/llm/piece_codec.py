"""Encode text to SentencePiece ids and back, with the N best segmentations.

A text is a lattice: every vocabulary piece that matches at a position is an
edge with a log-probability.  A forward Viterbi pass gives the best score of
every prefix.  A backward A* search then uses these scores as its heuristic.
They are exact, so complete segmentations leave the queue in order of their
score, and the search touches little more than the paths it returns.

No piece joins a letter and a non-letter or spans the start of a word, so the
lattice falls apart there.  The forward pass runs over all different parts of
a batch at once.  It also shows how much a part loses in its second-best
segmentation.  Only the n - 1 parts of a text that lose least can take part in
its n best segmentations, so the A* search is run for those alone.

A null text is encoded like an empty one, to no ids.  Characters that no piece
covers become byte pieces, so decoding always returns the text itself.  So
does the model's own space sign U+2581 where a text holds it, as its piece
stands for a space.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from heapq import nsmallest
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.text_arrays import map_texts

SPACE_SIGN = "▁"

#: Stands for a space sign that the text itself holds.  It is half a surrogate
#: pair, which no valid text has and no piece covers.
_OWN_SIGN = "\ud800"

#: Runs of letters or of other characters, each with the spaces before it.
#: Superscript digits are among the others, as pieces join them to signs.
_PART = re.compile(rf"{SPACE_SIGN}*[^\W\d_²³¹]+|{SPACE_SIGN}*(?:(?!{SPACE_SIGN})[\W\d_²³¹])+|{SPACE_SIGN}+")

#: Scores are whole numbers of this many steps, so sums and ties are exact.
_STEPS = 1_000_000

#: A byte piece costs this much more than the least likely piece.
_BYTE_PENALTY = 10 * _STEPS

#: Longer parts are searched one by one.
_LONGEST_IN_BATCH = 40

#: Texts encoded together, in bytes.
_BATCH_BYTES = 4 << 20

_FIRST_TWO = itemgetter(0, 1)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Bits of a hash behind its first 20.
_REST = np.uint64(44)


class PieceLattice:
    """The pieces of a model and the search over them.

    ``ranked`` says that the file holds merge ranks instead of
    log-probabilities; a piece of rank r then gets -log(r + 2), which follows
    Zipf's law.
    """

    def __init__(self, model: bytes, ranked: bool = True) -> None:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [loaded.id_to_piece(i) for i in range(len(loaded))]
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in range(len(loaded)) if loaded.is_byte(i)}
        special = {i for i in range(len(loaded)) if loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i)}
        self.edges: dict[str, tuple[int, int]] = {}
        for i, piece in enumerate(self.pieces):
            if i not in special:
                score = loaded.get_score(i)
                self.edges[piece] = (i, round((-math.log(2 - score) if ranked else score) * _STEPS))
        if any(len(_PART.findall(piece)) != 1 for piece in self.edges):
            raise ValueError("the model has pieces that span a part of the text")
        codes = {_code_hash(piece): edge for piece, edge in self.edges.items()}
        self._hashes = np.array(sorted(codes), np.uint64)
        # Which first bits occur among the hashes; most strings are ruled out by them.
        self._begun = np.zeros(1 << 20, bool)
        self._begun[self._hashes >> _REST] = True
        self._ids = np.array([codes[h][0] for h in self._hashes.tolist()], np.int32)
        self._scores = np.array([codes[h][1] for h in self._hashes.tolist()], np.int64)
        if len(codes) != len(self.edges):
            raise ValueError("two pieces have the same hash")
        self.longest = max(map(len, self.edges), default=1)
        # The longest piece that begins, and that ends, with each two characters.
        self.reach: dict[str, int] = {}
        self.tail: dict[str, int] = {}
        for piece in self.edges:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 0), len(piece))
            self.tail[piece[-2:]] = max(self.tail.get(piece[-2:], 0), len(piece))
        self.byte_score = min((score for _, score in self.edges.values()), default=0) - _BYTE_PENALTY

    def search(self, part: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``part``: scores and ids, best first."""
        size, edges, reach, tail = len(part), self.edges.get, self.reach.get, self.tail.get
        best = [-math.inf] * (size + 1)
        best[0] = 0
        for start in range(size):
            here = best[start]
            edge = edges(part[start])
            end = start + 1
            score = here + (self.byte_score * len(_utf8(part[start])) if edge is None else edge[1])
            if score > best[end]:
                best[end] = score
            for end in range(start + 2, min(size, start + reach(part[start : start + 2], 0)) + 1):
                edge = edges(part[start:end])
                if edge is not None and here + edge[1] > best[end]:
                    best[end] = here + edge[1]
        # Each hypothesis: minus its best whole score, its age, where it begins,
        # minus the score of what follows, and a link to its pieces.
        queue: list[tuple[int, int, int, int, tuple | None]] = [(-best[size], 0, size, 0, None)]
        results: list[tuple[int, tuple[int, ...]]] = []
        order = 0
        while queue:
            known, _, end, behind, link = queue.pop(0)
            if not end:
                results.append((-known, self._spell(part, link)))
                if len(results) == n:
                    break
                continue
            longest = min(end, max(1, tail(part[max(0, end - 2) : end], 0)))
            for start in range(end - longest, end):
                edge = edges(part[start:end])
                if edge is None:
                    if start < end - 1:
                        continue
                    # Byte pieces, marked by a negative id.
                    edge = (-1 - start, self.byte_score * len(_utf8(part[start])))
                order -= 1  # of equal hypotheses, the newest goes on first
                queue.append((behind - edge[1] - best[start], order, start, behind - edge[1], (edge[0], link)))
            # Every hypothesis leads to a result of its own, so no more than this many can count.
            queue.sort(key=_FIRST_TWO)
            del queue[n - len(results) :]
        return results

    def _spell(self, part: str, link: tuple | None) -> tuple[int, ...]:
        """The linked ids, with byte ids in the place of characters that no piece covers."""
        ids: list[int] = []
        while link is not None:
            piece, link = link
            if piece >= 0:
                ids.append(piece)
            else:
                ids += map(self.byte_ids.__getitem__, _utf8(part[-1 - piece]))
        return tuple(ids)

    def best(self, parts: list[str]) -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
        """For each part the best ids, their score, and the loss of the runner-up.

        The loss is infinite for a part with one segmentation.
        """
        ids: list[tuple[int, ...]] = [()] * len(parts)
        scores, losses = np.zeros(len(parts)), np.full(len(parts), np.inf)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        alone = list(np.flatnonzero(sizes > _LONGEST_IN_BATCH))
        for size in np.unique(sizes[sizes <= _LONGEST_IN_BATCH]).tolist():
            rows = np.flatnonzero(sizes == size)
            text = "".join([parts[i] for i in rows])
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size).T.astype(np.uint64)
            covered, paths, total, loss = self._viterbi(codes)
            alone += rows[~covered].tolist()
            scores[rows], losses[rows] = total, loss
            for row, path in zip(rows.tolist(), paths, strict=True):
                ids[row] = path
        for row in alone:
            first, *second = self.search(parts[row], 2)
            scores[row], ids[row] = first
            losses[row] = first[0] - second[0][0] if second else np.inf
        return ids, scores, losses

    def _viterbi(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]], np.ndarray, np.ndarray]:
        """Forward and backward passes over parts of one length, side by side.

        ``codes`` has a row for each character and a column for each part.
        """
        size, count = codes.shape
        edges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        covered = np.ones(count, bool)
        for start in range(size):
            seen = np.zeros(count, np.uint64)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                seen = _add_code(seen, codes[end - 1])
                live = np.flatnonzero(self._begun[seen >> _REST])
                at = np.searchsorted(self._hashes, seen[live])
                at[at == len(self._hashes)] = 0
                same = self._hashes[at] == seen[live]
                live = live[same]
                edges[start, end] = live, at[same]
                if end == start + 1:
                    covered[np.setdiff1d(np.arange(count), live, assume_unique=True)] = False
        lowest = np.iinfo(np.int64).min // 4
        ahead, behind = np.full((size + 1, count), lowest), np.full((size + 1, count), lowest)
        ahead[0], behind[size] = 0, 0
        came, piece = np.zeros((size + 1, count), np.int8), np.zeros((size + 1, count), np.int32)
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                live, at = edges[start, end]
                reached = ahead[start, live] + self._scores[at]
                better = reached > ahead[end, live]
                live, at = live[better], at[better]
                ahead[end, live], came[end, live], piece[end, live] = reached[better], start, self._ids[at]
        for start in range(size - 1, -1, -1):
            for end in range(start + 1, min(size, start + self.longest) + 1):
                live, at = edges[start, end]
                behind[start, live] = np.maximum(behind[start, live], behind[end, live] + self._scores[at])
        used = np.zeros((size + 1, count), bool)  # ends of pieces on the best path
        place, columns = np.full(count, size), np.arange(count)
        while len(columns):
            used[place[columns], columns] = True
            place[columns] = came[place[columns], columns]
            columns = columns[place[columns] > 0]
        second = np.full(count, lowest)
        for (start, end), (live, at) in edges.items():
            other = ~(used[end, live] & (came[end, live] == start))
            live, at = live[other], at[other]
            second[live] = np.maximum(second[live], ahead[start, live] + self._scores[at] + behind[end, live])
        flat, lengths = piece.T[used.T].tolist(), np.cumsum(used.sum(0)).tolist()
        paths = [tuple(flat[a:b]) for a, b in zip([0, *lengths], lengths, strict=False)]
        loss = np.where(second > lowest // 2, ahead[size] - second, np.inf)
        return covered, paths, ahead[size], loss


def marked(text: str) -> str:
    """The text as the lattice reads it: one more space in front, and spaces as signs."""
    return SPACE_SIGN + text.replace(SPACE_SIGN, _OWN_SIGN).replace(" ", SPACE_SIGN)


def _utf8(character: str) -> bytes:
    return (SPACE_SIGN if character == _OWN_SIGN else character).encode("utf-8")


def _add_code(seen, code):
    """Extend hashes of code points by one code point."""
    return ((seen ^ (seen >> np.uint64(29))) + code + np.uint64(1)) * _FACTOR


def _code_hash(piece: str) -> int:
    seen = np.zeros(1, np.uint64)
    for character in piece:
        seen = _add_code(seen, np.uint64(ord(character)))
    return int(seen[0])


class PieceEncoder:
    """Encodes batches of texts; ``n`` segmentations each."""

    def __init__(self, lattice: PieceLattice, n: int) -> None:
        self.lattice, self.n = lattice, n

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, list[dict]]]:
        """Ids of the best segmentation, and all ``n`` as changes to the best.

        Each change replaces ``drop`` ids from position ``at`` by ``ids``.
        """
        index: defaultdict[str, int] = defaultdict()
        index.default_factory = index.__len__  # parts are numbered as they come
        found = [_PART.findall(marked(text)) if text else [] for text in texts]
        which = [np.fromiter(map(index.__getitem__, row), np.int64, len(row)) for row in found]
        parts = list(index)
        ids, scores, losses = self.lattice.best(parts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        begins = np.cumsum(sizes) - sizes
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
        searched: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        out = []
        for row in which:
            loss, size = losses[row], sizes[row]
            near = np.argsort(loss, kind="stable")[: self.n - 1] if len(row) < 64 else _smallest(loss, self.n - 1)
            places = np.cumsum(size) - size  # of each part's first id
            choices = []
            for place in sorted(near[loss[near] < np.inf].tolist()):
                part = int(row[place])
                if part not in searched:
                    searched[part] = self.lattice.search(parts[part], self.n)
                options = [
                    (scores[part] - score, {"at": int(places[place]), "drop": len(ids[part]), "ids": list(new)})
                    for score, new in searched[part]
                    if new != ids[part]
                ]
                choices.append(options[: self.n - 1])
            own = flat[np.repeat(begins[row] - places, size) + np.arange(size.sum())]
            out.append((own, self._merge(float(scores[row].sum()), choices)))
        return out

    def _merge(self, total: float, choices: list[list[tuple[float, dict]]]) -> list[dict]:
        """The best combinations of the parts' segmentations."""
        sums: list[tuple[float, tuple]] = [(0.0, ())]
        for options in choices:
            more = [(cost + loss, (*changes, change)) for loss, change in options for cost, changes in sums]
            sums = nsmallest(self.n, sums + more, key=lambda x: x[0])
        return [{"score": (total - cost) / _STEPS, "changes": list(changes)} for cost, changes in sums]


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` smallest values; the first of equal ones."""
    if not n:
        return np.empty(0, np.int64)
    within = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return within[np.argsort(values[within], kind="stable")][:n]


def apply_changes(ids: Sequence[int], changes: list) -> list[int]:
    """The ids of another segmentation, from the best one and its changes."""
    out, done = [], 0
    for change in changes:
        out += [*ids[done : change["at"]], *change["ids"]]
        done = change["at"] + change["drop"]
    return [*out, *ids[done:]]


class PieceDecoder:
    """Turns ids back into text."""

    def __init__(self, lattice: PieceLattice) -> None:
        codes = {i: bytes([code]) for code, i in lattice.byte_ids.items()}
        self._bytes = [codes.get(i) or p.replace(SPACE_SIGN, " ").encode("utf-8") for i, p in enumerate(lattice.pieces)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


_SEGMENTATIONS = "array<struct<score: double, changes: array<struct<at: int, drop: int, ids: array<int>>>>>"


def encode_pieces(
    documents: DataFrame,
    model: bytes,
    n_best: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranked: bool = True,
) -> DataFrame:
    """Encode every text and decode it again.

    ``model`` is the content of a SentencePiece model file.  Returns the id,
    ``piece_ids`` of the best segmentation, ``n_pieces``, ``segmentations``
    (up to ``n_best``, best first, as changes to the best; see
    :func:`apply_changes`) and ``round_trip``: the ids decode to the text.
    """

    def work():
        lattice = PieceLattice(model, ranked)
        encoder, decoder = PieceEncoder(lattice, n_best), PieceDecoder(lattice)
        nested = pa.list_(
            pa.struct(
                [
                    ("score", pa.float64()),
                    ("changes", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
                ]
            )
        )

        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            texts = [text or "" for text in rows.column(1).to_pylist()]
            coded = encoder.encode(texts)
            ids = [x[0] for x in coded]
            offsets = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            same = [decoder.decode(x.tolist()) == t for x, t in zip(ids, texts, strict=True)]
            return pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(offsets), pa.int32()),
                    pa.array([x[1] for x in coded], nested),
                    pa.array(same),
                ],
                ["id", "piece_ids", "n_pieces", "segmentations", "round_trip"],
            )

        return handle

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece_ids array<int>, n_pieces int, segmentations {_SEGMENTATIONS}, round_trip boolean"
    return map_texts(source, "text", schema, work, _BATCH_BYTES).withColumnRenamed("id", id_column)


def decode_pieces(
    coded: DataFrame, model: bytes, id_column: str = "doc_id", pieces_column: str = "piece_ids"
) -> DataFrame:
    """Turn id lists back into texts; a null list gives an empty text."""

    def run(batches):
        decoder = PieceDecoder(PieceLattice(model))
        for rows in batches:
            texts = [decoder.decode(ids or []) for ids in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], ["id", "text"])

    source = coded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)
