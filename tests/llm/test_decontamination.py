"""Benchmark items in every script, behind common phrases, and in edited copies."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lexitag.llm.decontamination import SHARED_BY, ItemBlock, find_items, words_of


def split(text: str) -> list[str]:
    """Words of the few scripts that these tests use."""
    return re.findall("[\u4e00-\u9fff\u3041-\u30ff\u0e01-\u0e5b]|[a-z0-9éüжа-я]+", text.lower())


def test_words_of_every_script():
    texts = ["Ab, c\u2014d e\u0301f", None, "", "第34 日本語。かな\u00a0x", "a\u2019b", "Дом \u00abМой\u00bb", "ไทย", "\u3000"]
    words, owners = words_of(pa.array(texts))
    assert np.bincount(owners, minlength=len(texts)).tolist() == [4, 0, 0, 8, 2, 2, 3, 0]
    same = words_of(pa.array(["a b日", "A\u2003B 日", "a-b-日"]))[0].reshape(3, 3)
    assert (same == same[0]).all()


def test_items_are_found_in_every_script(spark):
    items = ["下列哪一项最能说明光合作用在植物生长过程中的主要作用是什么", "Где находится самая высокая гора в Европе", "What is the boiling point of water?"]
    rows = [(0, f"前言。{items[0]}？后记"), (1, f"а {items[1].upper()}!"), (2, re.sub(" ", "\u00a0", items[2])),
            (3, re.sub(" ", " \u2014 ", items[2])), (4, "光合作用很重要"), (5, items[0].replace("植物", "动物"))]
    found = find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (3, 2), (5, 0)}


def score(item: list[str], text: list[str]) -> int:
    """Smith-Waterman over the whole text."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best


def test_exhaustive_search_equals_aligning_everything(spark):
    rng = random.Random(31)
    words = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(40)] + ["w1 w2 w3", "W1, w2 w3"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(40)] + [(40, None)]
    found = find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
        exhaustive=True,
    )
    expected = {
        (i, j, score(split(item), split(text or "")) / (2 * len(split(item))))
        for i, text in rows for j, item in enumerate(items) if len(split(item)) > 2
    }
    assert set(map(tuple, found.collect())) == {x for x in expected if x[2] >= 0.5}


def questions(rng: random.Random, count: int) -> list[str]:
    """Made-up questions that all open alike."""
    words = [f"w{i}" for i in range(5000)]
    return ["Which of the following best describes " + " ".join(rng.choices(words, k=rng.randint(4, 25))) for _ in range(count)]


def test_common_phrases_lead_to_few_items():
    rng = random.Random(32)
    items = questions(rng, 5000)
    block = ItemBlock.of(list(range(len(items))), items)
    words, owners = words_of(pa.array([" ".join(questions(rng, 100))]))
    hits = block._hits(words, owners)[1]
    assert len(hits) < SHARED_BY * 200  # and not 100 questions times 5,000 items
    # Items of nothing but a phrase that many others hold are looked for as a whole.
    block = ItemBlock.of([*range(len(items)), -1], [*items, "which of the following best"])
    found = block.find(pa.array(["say which of the following best", "which of the following"]), 0.9)
    assert [block.ids[i] for i in found[1]] == [[-1]] and found[0].tolist() == [0]


@pytest.mark.parametrize("every", [8, 6, 5, 4])
def test_edited_copies_are_found(every):
    rng = random.Random(33)
    items = questions(rng, 2000)
    block = ItemBlock.of(list(range(len(items))), items)
    edited = []
    for item in items[:500]:
        shift = rng.randrange(every)
        edited.append(" ".join("other" if (i + shift) % every == 0 else w for i, w in enumerate(item.split())))
    text, item, _ = block.find(pa.array(edited), 0.5)
    assert len(set(text[text == item].tolist())) >= 0.9 * len(edited)
