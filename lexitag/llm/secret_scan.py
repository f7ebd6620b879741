"""Find credentials in whole texts, by their form and by their randomness.

Three patterns find assignments to secret names, access keys and long
hexadecimal strings.  A battery of tests then looks at every other long run of
token characters.  The smallest alphabet that holds all its characters is its
encoding.  Three tests must not tell the run from random characters of that
alphabet: chi-squared for equal frequencies, the number of runs of one
character class, and the correlation of neighbours.

Short strings pass such tests by chance, so a second question is how likely an
ordinary string is to look as random.  What the three tests look at is weighed
together: which characters there are, how often their class changes, and which
follow one another.  Letter pairs are learned from the words of the corpus.  If
random characters of the encoding make a string r times as likely as ordinary
text does, the chance of an ordinary string to reach r is at most 1 / r.  These
chances are compared among all strings of one encoding and similar length, and
the Benjamini-Hochberg rule bounds the share of false finds in each group.

A null or empty text has no spans.  Repeated rows each get a row.  Positions
count code points, ends are exclusive.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitag.llm.session import keep
from lexitag.llm.text_arrays import TextBlock, map_texts

#: The kinds of spans, in the order they are listed at one position.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LEAST_VALUE, _LEAST_ACCESS, _LEAST_HEX = 6, 20, 24

#: Runs of token characters that are long enough to test.
_LEAST_RUN = 20
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{_LEAST_RUN},}}")
_IN_RUN = np.array([bool(re.match(r"[A-Za-z0-9+/_=-]", chr(i))) for i in range(256)])

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "lower letters": _LOWER,
    "upper letters": _UPPER,
    "base32": _UPPER + "234567",
    "upper": _UPPER + _DIGITS,
    "lower": _LOWER + _DIGITS,
    "letters": _UPPER + _LOWER,
    "alphanumeric": _UPPER + _LOWER + _DIGITS,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}

#: A test rejects randomness beyond this many standard deviations.
_REJECT = 4.0

#: How often an ordinary identifier changes its character class from one
#: character to the next.
_ORDINARY_CHANGE = 0.2

#: Share of letters in ordinary text that follow no learned pair, as in names,
#: abbreviations and rare languages.
_ODD_LETTERS = 0.1

#: English letters from a to z in 10,000, for corpora with little text, and how
#: many letters of the corpus they weigh as much as.
_LETTERS = np.array(
    [817, 149, 278, 425, 1270, 223, 202, 609, 697, 15, 77, 403, 241, 675, 751, 193, 10, 599, 633, 906, 276, 98, 236, 15, 197, 7]
)
_LETTERS_WEIGH, _PAIRS_WEIGH = 1000, 100
_LETTER = np.array([ord(chr(i).lower()) - ord("a") if chr(i).isascii() and chr(i).isalpha() else -1 for i in range(256)])

#: Lower ends of the length groups, and steps for each power of ten.
_LENGTHS = (20, 32, 48, 96)
_PER_DECADE = 4


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.isupper() else 2 if character.islower() else 3


def letter_pairs(block: TextBlock) -> np.ndarray:
    """How often each letter follows each other one in words too short for keys."""
    starts, ends = block.runs(_IN_RUN[block.data])
    short = ends - starts < _LEAST_RUN
    steps = np.zeros(len(block.data) + 1, np.int8)
    steps[starts[short]] += 1
    steps[ends[short] - 1] -= 1  # the last character of a word has no follower
    first = np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))
    before, after = _LETTER[block.data[first]], _LETTER[block.data[first + 1]]
    both = (before >= 0) & (after >= 0)
    return np.bincount(before[both] * 26 + after[both], minlength=26 * 26)


def ordinary_chances(pairs: np.ndarray) -> dict[str, np.ndarray]:
    """For each encoding, how much likelier ordinary text than random characters
    is to go on from one character (row) with another (column), as log10."""
    pairs = pairs.reshape(26, 26)
    single = pairs.sum(0) + _LETTERS_WEIGH * _LETTERS / _LETTERS.sum()
    single = single / single.sum()
    follow = (pairs + _PAIRS_WEIGH * single) / (pairs.sum(1, keepdims=True) + _PAIRS_WEIGH)
    out = {}
    for name, alphabet in ENCODINGS.items():
        kinds = np.array([_kind(c) for c in alphabet])
        letters = np.array([_LETTER[ord(c)] for c in alphabet])
        present = np.unique(kinds)
        chances = np.empty((len(alphabet), len(alphabet)))
        for kind in present:
            own = kinds == kind
            within = np.full((len(alphabet), own.sum()), 1 / own.sum())
            if letters[own][0] >= 0:
                learned = np.where(own[:, None], follow[letters][:, letters[own]], single[letters[own]])
                learned /= learned.sum(1, keepdims=True)
                within = _ODD_LETTERS * within + (1 - _ODD_LETTERS) * learned
            change = _ORDINARY_CHANGE / max(len(present) - 1, 1)
            stay = 1 - _ORDINARY_CHANGE if len(present) > 1 else 1
            chances[:, own] = within * np.where(own, stay, change)[:, None]
        out[name] = np.log10(chances * len(alphabet))
    return out


def encoding_of(token: str) -> str | None:
    """The encoding with the smallest alphabet that holds all characters."""
    used = set(token.rstrip("="))
    return next((name for name, alphabet in ENCODINGS.items() if used <= set(alphabet)), None)


def looks_random(token: str) -> bool:
    """True if no test tells ``token`` from random characters of its encoding."""
    encoding = encoding_of(token)
    token = token.rstrip("=")
    n = len(token)
    if encoding is None or n < 2:
        return False
    alphabet = ENCODINGS[encoding]
    size = len(alphabet)
    values = np.array([alphabet.index(c) for c in token], float)
    counts = np.bincount(values.astype(int), minlength=size)
    spread = ((counts - n / size) ** 2).sum() * size / n
    uniform = (spread - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    classes = [_kind(c) for c in token]
    shares = np.bincount([_kind(c) for c in alphabet], minlength=4) / size
    change = 1 - float((shares**2).sum())
    changes = sum(a != b for a, b in zip(classes, classes[1:], strict=False))
    runs = (changes - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change)) if change else 0.0
    around = values - values.mean()
    serial = float((around[1:] * around[:-1]).sum() / max((around**2).sum(), 1e-9)) * math.sqrt(n)
    return uniform < _REJECT and abs(runs) < _REJECT and abs(serial) < _REJECT


def _surprise(token: str, chances: dict[str, np.ndarray]) -> int:
    """How unlikely ordinary text is to look as random, in steps."""
    encoding = encoding_of(token)
    places = np.array([ENCODINGS[encoding].index(c) for c in token.rstrip("=")])
    return max(0, int(-chances[encoding][places[:-1], places[1:]].sum() * _PER_DECADE))


def pattern_spans(text: str, runs: bool = True) -> list[tuple[int, int, int]]:
    """Start, kind and end of each span that a pattern finds.

    ``runs`` says whether the text can hold long keys at all.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    if runs:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= _LEAST_ACCESS]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text) if len(m[0]) >= _LEAST_HEX]
    return sorted(found)


def _candidates(text: str, found: list[tuple[int, int, int]], chances: dict[str, np.ndarray]) -> list[dict]:
    """The tested runs outside the spans found so far."""
    out, names = [], [*ENCODINGS, None]
    for match in _RUN.finditer(text):
        start, end = match.span()
        if not any(a < end and start < b for a, _, b in found):
            length = sum(end - start >= least for least in _LENGTHS[1:])
            group = names.index(encoding_of(match[0])) * len(_LENGTHS) + length
            surprise = _surprise(match[0], chances) if looks_random(match[0]) else 0
            out.append({"start": start, "end": end, "group": group, "surprise": surprise})
    return out


def find_secrets(
    documents: DataFrame, false_share: float = 0.01, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id of every row and its ``spans``: start, kind (see ``KINDS``) and end.

    Of the spans of kind ``random``, at most about ``false_share`` are
    ordinary strings.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    tested = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("group", pa.int32()), ("surprise", pa.int32())])
    )

    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        n = letter_pairs(TextBlock(rows.column(0)))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], ["pair", "n"])

    words = map_texts(documents.select(F.col(text_column).alias("text")), "text", "pair long, n long", lambda: count)
    pairs = np.zeros(26 * 26)
    for row in words.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"]] = row["n"]
    chances = ordinary_chances(pairs)

    def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
        block = TextBlock(rows.column(1))
        starts, ends = block.runs(_IN_RUN[block.data])
        long = np.zeros(len(block), bool)
        long[block.owner(starts[ends - starts >= _LEAST_RUN])] = True
        found, runs = [], []
        for text, has_runs in zip(pc.fill_null(rows.column(1), "").to_pylist(), long.tolist(), strict=True):
            own = pattern_spans(text, has_runs)
            found.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
            runs.append(_candidates(text, own, chances) if has_runs else [])
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(found, spans), pa.array(runs, tested)], ["id", "spans", "tested"]
        )

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = (
        f"id {source.schema['id'].dataType.simpleString()}, spans array<struct<start: int, kind: int, end: int>>, "
        "tested array<struct<start: int, end: int, group: int, surprise: int>>"
    )
    scanned = keep(map_texts(source, "text", schema, lambda: handle))

    # One row for each group and step of surprise: a few thousand rows at most.
    steps = scanned.select(F.explode("tested").alias("t")).groupBy("t.group", "t.surprise").count()
    above = Window.partitionBy("group").orderBy(F.desc("surprise"))
    chance = F.pow(F.lit(10.0), -F.col("surprise") / _PER_DECADE)
    limits = (
        steps.withColumn("found", F.sum("count").over(above))
        .withColumn("all", F.sum("count").over(Window.partitionBy("group")))
        .where((F.col("surprise") > 0) & (chance * F.col("all") <= false_share * F.col("found")))
        .groupBy("group")
        .agg(F.min("surprise").alias("least"))
        .collect()
    )

    def accepted(t):
        limit = F.lit(None).cast("int")
        for row in limits:
            limit = F.when(t["group"] == row["group"], row["least"]).otherwise(limit)
        return F.coalesce(t["surprise"] >= limit, F.lit(False))

    added = F.transform(
        F.filter("tested", accepted),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")),
    )
    return scanned.select(F.col("id").alias(id_column), F.array_sort(F.concat("spans", added)).alias("spans"))
