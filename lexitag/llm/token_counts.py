"""Count the tokens of whole texts with a SentencePiece model.

Texts go through the tokenizer in Arrow batches of about equal bytes, and
only lengths come back.  No piece of such a model spans the start of a run of
spaces, so a text can be split there and the counts of its parts added up.
That bounds the work on a very long text, and a part that occurs many times
is encoded once.

A null text counts as empty (0 bytes, 0 tokens); a null id is kept.  Repeated
rows each get a row.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.text_arrays import map_texts

#: The model's own sign for a space.
SPACE_SIGN = "▁"

#: One space, then the part up to the next run of spaces.
_PART = re.compile(r" ( *[^ ]+| +\Z|\Z)")

#: Parts whose counts a worker remembers, and the longest one remembered.
_REMEMBERED = 200_000
_LONGEST_REMEMBERED = 64


class TokenCounter:
    """Token counts of texts, without begin, end or added special tokens."""

    def __init__(self, model: bytes) -> None:
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self._encoder.id_to_piece(i) for i in range(len(self._encoder)))
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
            raise ValueError("the model has pieces that span the start of a word")
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self._known) > _REMEMBERED:
            self._known = {}
        parts = [_PART.findall(" " + text.replace(SPACE_SIGN, " ")) if text else [] for text in texts]
        fresh = list({part for found in parts for part in found} - self._known.keys())
        counts = dict(zip(fresh, map(len, self._encoder.encode(fresh, num_threads=1)), strict=True)) if fresh else {}
        if "" in counts:  # a single space at the end of a text is one token
            counts[""] = 1
        known = self._known
        known.update(counts)
        totals = [sum(map(known.__getitem__, found)) for found in parts]
        for part in fresh:
            if len(part) > _LONGEST_REMEMBERED:
                del known[part]
        return totals


def count_tokens(
    documents: DataFrame,
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 4096,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``model`` is the content of a SentencePiece model file.  Returns the id,
    ``n_bytes``, ``n_tokens`` and ``over_limit``; other columns are not read.
    """

    def work():
        counter = TokenCounter(model)

        def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
            texts = pc.fill_null(rows.column(1), "")
            counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            return pa.RecordBatch.from_arrays(
                [rows.column(0), sizes, counts, pc.greater(counts, limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )

        return handle

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(source, "text", schema, work).withColumnRenamed("id", id_column)
