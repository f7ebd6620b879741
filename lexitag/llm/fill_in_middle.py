"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units (characters, words or lines) and falls into a prefix, a
middle and a suffix at two places drawn from the document's id.  With the marks
``<P>``, ``<S>`` and ``<M>`` the output is

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
* ``plain``: the text as it is.

A share of the texts stays plain, and so does every text that is empty or holds
a mark, which keeps the output reversible (:func:`restored_text`).

The draw depends on nothing but the id, so a repeated task gives the same
output, and repeated rows are rearranged alike.  A null text is an empty one, and
a null id draws like an empty one.  Long texts are worked on in windows, so memory
does not grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.llm.text_arrays import TextBlock, map_texts

MARKS = ("<P>", "<S>", "<M>")

#: Units that are handled at once.
WINDOW_UNITS = 1 << 20

_PREFIX, _MIDDLE, _SUFFIX = range(3)


def unit_starts(block: TextBlock, unit: str) -> np.ndarray:
    """Where the units of all texts start: characters, words or lines.

    White space belongs to the word before it, and a newline to its line.
    """
    first = np.zeros(len(block.data), bool)
    if unit == "character":
        first = (block.data & 0xC0) != 0x80
    elif unit == "line":
        first[1:] = block.data[:-1] == 0x0A
    elif unit == "word":
        first[block.words()[0]] = True
    else:
        raise ValueError(f"unknown unit {unit!r}")
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    first[filled] = True
    return np.flatnonzero(first)


def unit_lists(block: TextBlock, starts: np.ndarray) -> Iterator[tuple[pa.LargeListArray, np.ndarray]]:
    """The units of each text as lists, in windows, with the units seen before."""
    bounds = np.searchsorted(starts, block.offsets)
    edges = np.append(starts, len(block.data)).astype(np.int64)
    data = pa.py_buffer(np.ascontiguousarray(block.data))
    for low in range(0, max(len(starts), 1), WINDOW_UNITS):
        high = min(low + WINDOW_UNITS, len(starts))
        units = pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(edges[low : high + 1]), data)
        yield pa.LargeListArray.from_arrays(np.clip(bounds, low, high) - low, units), np.maximum(low - bounds[:-1], 0)


def cut_texts(block: TextBlock, starts: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after so many units."""
    pieces: list[list[pa.Array]] = [[], [], []]
    nothing = pa.scalar("", pa.large_string())
    for lists, before in unit_lists(block, starts):
        units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
        begins = pc.subtract(lists.offsets[:-1], pa.array(before))
        ordinals = pc.subtract(pa.array(np.arange(len(units))), begins.take(parents))
        roles = pc.add(
            pc.greater_equal(ordinals, pa.array(first).take(parents)).cast(pa.int8()),
            pc.greater_equal(ordinals, pa.array(second).take(parents)).cast(pa.int8()),
        )
        for role, found in enumerate(pieces):
            chosen = pc.equal(roles, pa.scalar(role, pa.int8()))
            owners = parents.filter(chosen).to_numpy()
            offsets = np.searchsorted(owners, np.arange(len(block) + 1))
            found.append(pc.binary_join(pa.LargeListArray.from_arrays(offsets, units.filter(chosen)), nothing))
    return [found[0] if len(found) == 1 else pc.binary_join_element_wise(*found, nothing) for found in pieces]


def _check(marks: tuple[str, str, str]) -> None:
    """A mark must not arise where a text and another mark meet."""
    if not all(marks) or len(set(marks)) < 3 or any(a[0] in b[1:] for a in marks for b in marks):
        raise ValueError("marks must differ, and the first character of a mark may stand nowhere else in them")
    if any(a != b and b.startswith(a) for a in marks for b in marks):
        raise ValueError("no mark may begin with another one")


def fill_in_middle(
    documents: DataFrame,
    unit: str = "character",
    seed: str = "1",
    percent: int = 90,
    suffix_first_percent: int = 20,
    marks: tuple[str, str, str] = MARKS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Texts rearranged for ``percent`` of the documents.

    Of these, ``suffix_first_percent`` have the form ``spm``.  Returns the id,
    ``n_units``, ``form``, ``prefix_units`` and ``middle_units`` (null if plain)
    and ``output``.
    """
    _check(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    source = documents.select(
        F.col(id_column).alias("id"),
        text.alias("text"),
        *[draw.alias(f"draw{i}") for i, draw in enumerate(draws)],
    )
    prefix, suffix, middle = marks

    def handle(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = rows.column("text").cast(pa.large_string())
        one, two, third, fourth = (rows.column(f"draw{i}").to_numpy() for i in range(4))
        block = TextBlock(texts)
        starts = unit_starts(block, unit)
        sizes = np.diff(np.searchsorted(starts, block.offsets))
        first, second = np.sort([one % (sizes + 1), two % (sizes + 1)], axis=0)
        marked = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in marks]
        plain = (sizes == 0) | np.any(marked, axis=0) | (third % 100 >= percent)
        turned = fourth % 100 < suffix_first_percent
        outputs = [texts.filter(pa.array(plain))]
        order = [np.flatnonzero(plain)]
        for form, lead in ((False, (prefix, suffix)), (True, (suffix, prefix))):
            chosen = np.flatnonzero(~plain & (turned == form))
            own = TextBlock(texts.take(pa.array(chosen)))
            head, body, tail = cut_texts(own, unit_starts(own, unit), first[chosen], second[chosen])
            parts = (tail, head) if form else (head, tail)
            joined = pc.binary_join_element_wise(
                *(pa.scalar(mark, pa.large_string()) if isinstance(mark, str) else mark
                  for mark in (lead[0], parts[0], lead[1], parts[1], middle, body, "")),
            )
            outputs.append(joined)
            order.append(chosen)
        back = pa.array(np.argsort(np.concatenate(order)))
        forms = np.where(plain, "plain", np.where(turned, "spm", "psm"))
        return pa.RecordBatch.from_arrays(
            [
                rows.column("id"),
                pa.array(sizes),
                pa.array(forms.tolist(), pa.string()),
                pa.array(first, mask=plain),
                pa.array(second - first, mask=plain),
                pa.concat_arrays(outputs).take(back).cast(pa.string()),
            ],
            ["id", "n_units", "form", "prefix_units", "middle_units", "output"],
        )

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_units long, form string, prefix_units long, middle_units long, output string"
    return map_texts(source, "text", schema, lambda: handle).withColumnRenamed("id", id_column)


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    prefix, suffix, middle = marks

    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, left, -1), right, 1)

    body = F.substring_index(output, middle, -1)
    return (
        F.when(form == "psm", F.concat(between(prefix, suffix), body, between(suffix, middle)))
        .when(form == "spm", F.concat(between(prefix, middle), body, between(suffix, prefix)))
        .otherwise(output)
    )
