"""Prepare a corpus of documents for language-model training.

Each stage takes the documents that the one before kept.  The first four
return the columns of ``documents``; the last returns token ids.  Every result
is written to the shared folder, so a lost executor costs no earlier stage.

Null and empty texts are too short for the first stage and go there.  Rows that
repeat an id are one document to the near duplicates, and stay or go together.
Rows without an id are documents like any others.  More columns of any name are
carried along up to the last stage.  An empty table of documents or of benchmark
items is allowed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm.decontamination import drop_documents_with_items
from lexitag.llm.line_dedup import LineIndex
from lexitag.llm.near_duplicates import keep_one_of_each_group
from lexitag.llm.piece_codec import encode_pieces
from lexitag.llm.quality_rules import keep_good_texts
from lexitag.llm.queries import piece_model
from lexitag.llm.session import shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short or mostly repeat themselves."""
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that three or more documents repeat, except from the last one."""
    cut = LineIndex.build(docs).drop_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle_words=3, most_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_documents_with_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids."""
    return encode_pieces(docs, piece_model(), n_best=3)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
