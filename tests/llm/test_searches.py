"""Ranked search, nearest vectors and rearranged texts against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexitag.llm import fill_in_middle as middle
from lexitag.llm import top_lists, vector_search
from lexitag.llm.fill_in_middle import fill_in_middle, restored_text
from lexitag.llm.lexical_search import ImpactLists, rank_documents
from lexitag.llm.text_arrays import TextBlock
from lexitag.llm.vector_search import best_of_chunk, nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(rows, items, size):
    """Every query's best documents, from the score of every document."""
    documents = [(i, Counter(terms(text))) for i, text in rows if i is not None and terms(text)]
    total = sum(held.total() for _, held in documents)
    holding = Counter(term for _, held in documents for term in held)
    out = []
    for item, text in sorted(set(items)):
        scores = []
        for i, held in documents:
            length = 100 - 90 + (90 * held.total() * len(documents)) // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * len(documents) + 2) / (2 * holding[t] + 1)))
                * ((1000000000 * held[t]) // (1000 * held[t] + 8 * length))
                for t in set(terms(text)) if t in held), i))
        best = sorted(s for s in scores if s[0])[:size]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return out


def test_ranked_documents_equal_a_full_scoring(spark):
    rng = random.Random(21)
    words = [f"w{i}" for i in range(40)] + ["É", "日本", "Frequent", "frequent", "FREQUENT"] * 8
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))
    rows = [(i, text(rng.randint(1, 60))) for i in range(300)]
    rows += [(i + 300, rows[i % 4][1]) for i in range(100)]  # copies, so many scores tie
    rows += [(400, None), (401, ""), (402, " .,; "), (403, text(30_000)), (None, "w1 w2"), (5, "w1 w3"), (5, "w1 w3")]
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(12, "nowhere to be seen"), (13, ""), (14, rows[1][1])]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, score int")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for size, parts in ((10, 7), (3, 1), (1000, 3)):
        found = rank_documents(documents.repartition(parts), queries, size)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == ranked_by_hand(rows, items, size)
    nothing = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert rank_documents(documents, nothing).count() == 0
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert rank_documents(documents, queries.limit(0)).count() == 0


def test_search_of_impact_lists_stops_early_and_keeps_ties():
    rng = np.random.default_rng(22)
    pairs = np.unique(rng.integers(0, 2000 * 30, 20_000))
    documents, held = np.divmod(pairs, 30)
    points = rng.integers(1, 6, len(pairs)) * 10 ** rng.integers(0, 4, len(pairs))
    lists = ImpactLists(documents, held, points, 2000, 30)
    ids = rng.permutation(2000)
    read = []
    scores = lists.scores
    lists.scores = lambda *args: read.append(len(args[0])) or scores(*args)
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for query in ([3], [1, 2], [4, 9, 20], list(range(12))):
        totals = np.bincount(documents[np.isin(held, query)], points[np.isin(held, query)], 2000).astype(np.int64)
        order = np.lexsort((ids, -totals))[:10]
        read.clear()
        top = lists.best(np.array(query), ids, 10, none)
        assert (top[0] == totals[order]).all() and (top[1] == ids[order]).all()
        if len(query) < 4:
            assert sum(read) < (totals > 0).sum()
        high = totals[order] + 1, np.arange(10)  # a full list that no document here can enter
        kept = lists.best(np.array(query), ids, 10, (np.full(10, 10**9), high[1]))
        assert (kept[0] == 10**9).all()


def neighbours_by_hand(rows, is_query, size):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out, limit = [], (1 << 63) - 1
    for i, asked in {i: v for i, v in usable if is_query(i)}.items():
        scores = [(-max(-limit, min(limit, sum(a * b for a, b in zip(asked, v, strict=True)))), j)
                  for j, v in usable if j != i and len(v) == len(asked)]
        out += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:size], 1)]
    return sorted(out)


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    rng = random.Random(23)
    vector = lambda n=8: [rng.uniform(-1, 1) for _ in range(n)]
    rows = [(i, vector()) for i in range(400)]
    rows += [(i + 400, rows[3][1]) for i in range(150)]  # copies, so many scores tie
    rows += [(600, None), (610, [None] * 8), (620, [math.nan, *vector(7)]), (630, [math.inf, *vector(7)]), (None, vector()),
             (640, []), (650, []), (660, vector(3)), (661, vector(3)), (670, [1e7] * 8), (680, [1e30, -1e30, *vector(6)]),
             (681, [3000.0, *vector(7)]), (5, rows[5][1]), (690, vector(2))]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, id string, part int")
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", 1000)  # several blocks of queries
    monkeypatch.setattr(top_lists, "FAN_IN", 3)  # and a tree of several levels
    for size, parts in ((10, 1), (4, 11), (1000, 2)):
        found = nearest_vectors(frame.repartition(parts), F.col("vec_id") % 10 == 0, size)
        assert sorted(map(tuple, found.collect())) == neighbours_by_hand(rows, lambda i: i % 10 == 0, size)
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(frame, F.lit(False)).count() == 0


def test_vectors_in_many_tiles(monkeypatch):
    monkeypatch.setattr(vector_search, "_TALL", 7)
    monkeypatch.setattr(vector_search, "_WIDE", 16)
    rng = np.random.default_rng(24)
    values = rng.integers(-3, 4, (300, 4)).astype(float)
    ids = np.arange(300) * 2
    scores, found = best_of_chunk(values[:50], ids[:50], [(0, ids, values)], 5)
    for i in range(50):
        products = values @ values[i]
        products[i] = -np.inf
        order = np.lexsort((ids, -products))[:5]
        assert (scores[i] == products[order]).all() and (found[i] == ids[order]).all()


def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(25)
    texts = ["".join(rng.choices(["a", "É", "日", "🙂", " ", "\n", "b\n", "é", "<", "S>"], k=rng.randint(1, 80))) for _ in range(300)]
    texts += [None, "", "\n", " ", "x", "a<M>b", "<P", "🙂" * 5000]
    return [*enumerate(texts), (None, "no id"), (3, texts[3])]


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_rearranged_texts_come_back(spark, unit):
    rows = odd_texts()
    pattern = {"character": r"(?s).", "line": r"[^\n]*\n|[^\n]+", "word": r"\A[\t-\r ]+|[^\t-\r ]+[\t-\r ]*"}[unit]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(3)
    formed = fill_in_middle(frame, unit=unit).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    found = defaultdict(list)
    for row in formed.collect():
        found[row["doc_id"]].append(row)
    forms = Counter()
    for i, text in rows:
        for row in found[i]:
            units = re.findall(pattern, text or "")
            assert "".join(units) == row["restored"] == (text or "") and row["n_units"] == len(units)
            if row["form"] == "plain":
                assert row["output"] == (text or "") and row["prefix_units"] is None and row["middle_units"] is None
            else:
                first, second = row["prefix_units"], row["prefix_units"] + row["middle_units"]
                head, body, tail = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
                outputs = {"psm": f"<P>{head}<S>{tail}<M>{body}", "spm": f"<S>{tail}<P>{head}<M>{body}"}
                assert row["output"] == outputs[row["form"]]
            forms[row["form"]] += 1
    assert forms["psm"] > forms["spm"] > 20 and forms["plain"] > 20
    assert fill_in_middle(frame.limit(0)).count() == 0


def test_long_texts_are_cut_in_windows(monkeypatch):
    monkeypatch.setattr(middle, "WINDOW_UNITS", 7)
    texts = ["", "abcdefghij" * 3, "é", "日本語" * 6, "", "xy"]
    block = TextBlock(pa.array(texts))
    first, second = np.array([0, 11, 0, 7, 0, 2]), np.array([0, 25, 1, 7, 0, 2])
    pieces = middle.cut_texts(block, middle.unit_starts(block, "character"), first, second)
    cuts = zip(texts, first, second, strict=True)
    assert list(zip(*(p.to_pylist() for p in pieces), strict=True)) == [(t[:a], t[a:b], t[b:]) for t, a, b in cuts]


def test_marks_that_could_arise_by_chance_are_refused(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for marks in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("<", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError, match="mark"):
            fill_in_middle(frame, marks=marks)
    with pytest.raises(ValueError, match="unit"):
        middle.unit_starts(TextBlock(pa.array(["a"])), "page")
