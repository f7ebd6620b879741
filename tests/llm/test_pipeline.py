"""The whole pipeline over a small folder: what goes, what stays, and odd tables."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

import corpus_pipeline

# All texts are made up for the test.
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "sh", "lt", "m")]
LINE = "This very line stands in many of the documents"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, kept boolean, key long"


def prose(seed: int, size: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def save(spark, folder, documents, items):
    rows = [(i, text, "en", "web", len(text or ""), "x", False, 7) for i, text in documents]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def decoded(frame) -> dict[int | None, str]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    return {row["doc_id"]: model.decode(row["piece_ids"]) for row in frame.collect()}


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    item = prose(1, 30)
    clean = {i: prose(i) for i in range(10, 30)}
    documents = [
        *clean.items(),
        (None, prose(60)),
        (1, None), (2, ""), (3, "too short"), (4, "again and again " * 60),
        *[(i, f"{prose(i)}\n{LINE}") for i in (31, 32, 33)],
        (40, prose(40)), (40, prose(40)), (41, prose(41)), (42, prose(41).upper()),
        (43, f"{prose(43)} {item} {prose(44)}"),
    ]
    folder = save(spark, scratch, documents, [(1, item), (2, None)])
    rows = corpus_pipeline.run(spark, folder)
    found = decoded(rows)
    assert found.keys() == {*clean, None, 31, 32, 33, 40, 41} and rows.count() == len(found) + 1
    assert all(found[i] == text for i, text in clean.items())
    assert [LINE in found[i] for i in (31, 32, 33)] == [False, False, True]


@pytest.mark.parametrize("documents", [[], [(1, prose(1))]])
def test_empty_tables(spark, scratch, documents):
    found = corpus_pipeline.run(spark, save(spark, scratch, documents, []))
    assert {row["doc_id"] for row in found.collect()} == {i for i, _ in documents}


def test_stages_but_the_last_keep_the_columns(spark, scratch):
    folder = save(spark, scratch, [(i, prose(i)) for i in range(5)], [(1, prose(99, 20))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes and kept.count() == 5
