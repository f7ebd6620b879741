"""Format conversations for training: token ids, loss mask and readable text.

A conversation is assembled from tokens, not from one string.  Every role and
text is encoded on its own by a byte-level BPE, and reserved ids beyond its
vocabulary mark the parts of a turn:

    <turn> role <text> text </turn>

The mask of the tokens to train on comes from prefix sums: each trained text
adds one where it starts and takes one away where it ends.

A text may hold the marks as ordinary characters.  They get a backslash behind
the ``<`` (and one more if there are some already), so the string form reads
back unambiguously and no text can begin or end a turn.

Turns are ordered by their number, then by role and text; a null number comes
first.  A null role or text counts as empty.  Repeated rows are turns of their
own, and rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.text_arrays import map_texts

#: The marks of a turn, in the order of their reserved ids.
MARKS = ("<turn>", "<text>", "</turn>")

_PLAIN_MARK = re.compile(r"<(\\*)(turn|text|/turn)>")
_ESCAPED_MARK = re.compile(r"<\\(\\*)(turn|text|/turn)>")
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>", re.DOTALL)

#: How the ranks file's vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Finished conversations leave a task in batches of about this many tokens.
_BATCH_TOKENS = 500_000

#: Longer texts are encoded in pieces of at least this many characters.
_PIECE = 100_000

#: Places where the split pattern always ends a token: before white space behind
#: anything else, and before these signs behind a letter or digit.
_BREAK = re.compile(r"(?<=\S)(?=[\x20\t\r\n])|(?<=[^\W_])(?=[.,;:!?。、，！？])")

#: A run of white space that the split pattern takes as one token.  It runs out
#: of stack on very long ones, so these go to the merges directly.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{{_PIECE},}}(?![^{_SPACE}])")


def escape(text: str) -> str:
    return _PLAIN_MARK.sub(r"<\\\1\2>", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1\2>", text)


class ChatCodec:
    """Builds and reads back the token form of conversations."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        # A pattern without a look-ahead, so that a run of any length is one match.
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=vocabulary, special_tokens={})
        self.first_mark = max(vocabulary.values()) + 1

    def encode(self, text: str) -> list[int]:
        """Ids of the escaped text; they never include a reserved id."""
        text = escape(text)
        ids: list[int] = []
        start = 0
        for space in _LONG_SPACE.finditer(text):
            ids += self._encode_part(text[start : space.start()])
            ids += self._spaces.encode_ordinary(space[0])
            start = space.end()
        return ids + self._encode_part(text[start:])

    def _encode_part(self, text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        while start < len(text):
            cut = _BREAK.search(text, start + _PIECE)
            end = cut.start() if cut else len(text)
            ids += self._bpe.encode_ordinary(text[start:end])
            start = end
        return ids

    def assemble(self, turns: list[tuple[str, list[int], list[int]]], trained: tuple[str, ...]) -> tuple[list[int], np.ndarray]:
        """Splice encoded turns (role, its ids, text ids) and derive the loss mask."""
        begin, middle, end = range(self.first_mark, self.first_mark + 3)
        ids: list[int] = []
        edges: list[tuple[int, int]] = []
        for role, role_ids, text_ids in turns:
            ids += [begin, *role_ids, middle]
            if role in trained:
                edges += [(len(ids), 1), (len(ids) + len(text_ids), -1)]
            ids += text_ids
            ids.append(end)
        steps = np.zeros(len(ids) + 1, np.int64)
        for place, step in edges:
            steps[place] += step
        return ids, np.cumsum(steps)[: len(ids)] > 0

    def render(self, ids: list[int]) -> str:
        """The string form: texts with escaped marks, and marks for reserved ids."""
        marks = [mark.encode() for mark in MARKS]
        decode = self._bpe.decode_single_token_bytes
        return b"".join([decode(i) if i < self.first_mark else marks[i - self.first_mark] for i in ids]).decode("utf-8")

    def masked_text(self, ids: list[int], mask: list[bool]) -> str:
        """The texts under the mask, one after the other and without escapes."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(mask, np.int8), [0]])))
        return "".join([unescape(self.render(ids[a:b])) for a, b in edges.reshape(-1, 2).tolist()])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of the string form."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(
    turns: DataFrame,
    ranks: bytes,
    trained_roles: tuple[str, ...] = ("assistant",),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row for each conversation: id, ``token_ids``, ``loss_mask``, ``formatted``.

    ``ranks`` is the content of a file with the ranks of a byte-level BPE.
    Turns are encoded row by row, before they meet in their conversation.
    """

    def encoding():
        codec = ChatCodec(ranks)

        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            coded = [
                pa.array([codec.encode(text) for text in rows.column(name).to_pylist()], pa.list_(pa.int32()))
                for name in ("role", "text")
            ]
            return pa.RecordBatch.from_arrays([*rows.columns, *coded], [*rows.schema.names, "role_ids", "text_ids"])

        return handle

    def assembling(batches):
        codec = ChatCodec(ranks)
        kinds = (pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.string())
        for batch in batches:
            start, size, built = 0, 0, []
            for i in range(batch.num_rows):
                own = batch.column(1)[i].as_py()
                ids, mask = codec.assemble([(t["role"], t["role_ids"], t["text_ids"]) for t in own], trained_roles)
                built.append((ids, mask, codec.render(ids)))
                size += len(ids)
                if size >= _BATCH_TOKENS or i == batch.num_rows - 1:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*built, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(built)), *columns], ["id", "token_ids", "loss_mask", "formatted"]
                    )
                    start, size, built = i + 1, 0, []

    source = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    kinds = {name: source.schema[name].dataType.simpleString() for name in ("id", "turn")}
    coded = map_texts(
        source,
        "text",
        f"id {kinds['id']}, turn {kinds['turn']}, role string, text string, role_ids array<int>, text_ids array<int>",
        encoding,
    )
    whole = coded.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("turns")
    )
    slim = whole.select("id", F.transform("turns", lambda t: F.struct(t["role"], t["role_ids"], t["text_ids"])).alias("turns"))
    return slim.mapInArrow(
        assembling, f"id {kinds['id']}, token_ids array<int>, loss_mask array<boolean>, formatted string"
    ).withColumnRenamed("id", id_column)
