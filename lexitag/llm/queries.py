"""The text operators applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and returns one row for each document
(or conversation) with counts and digests of what its operator found.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm.chat_format import ChatCodec, format_chats, read_turns
from lexitag.llm.decontamination import find_items
from lexitag.llm.fill_in_middle import fill_in_middle, restored_text
from lexitag.llm.lexical_search import rank_documents
from lexitag.llm.line_dedup import LineIndex
from lexitag.llm.near_duplicates import near_duplicate_groups
from lexitag.llm.ngram_model import BigramModel
from lexitag.llm.piece_codec import encode_pieces
from lexitag.llm.quality_rules import quality_report
from lexitag.llm.repeated_passages import PassageIndex
from lexitag.llm.secret_scan import KINDS, find_secrets
from lexitag.llm.token_counts import count_tokens
from lexitag.llm.vector_search import nearest_vectors


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def piece_model() -> bytes:
    """The 32k-piece model from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 4,096 tokens."""
    return count_tokens(read_documents(spark, folder), piece_model(), limit=4096)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition statistics of every document with its verdict."""
    return quality_report(read_documents(spark, folder))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, with a digest of the pattern finds."""
    found = find_secrets(read_documents(spark, folder))
    by_pattern = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "random"],
        F.sha2(_listed(by_pattern), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        _count("random").alias("n_random"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document with its three best segmentations."""
    return encode_pieces(read_documents(spark, folder), piece_model(), n_best=3)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that three or more documents repeat."""
    documents = read_documents(spark, folder)
    cleaned = LineIndex.build(documents).drop_lines(documents, counts=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back from the formatted output."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def read_back(batches):
        codec = ChatCodec(ranks)
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                conv_id, ids, mask, formatted = (column[i].as_py() for column in batch.columns)
                own = read_turns(formatted)
                trained = codec.masked_text(ids, mask)
                turns_sha256 = digest("".join([f"{role}\n{text}\n" for role, text in own]))
                rows.append((conv_id, len(own), turns_sha256, len(trained), digest(trained), len(formatted)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))

    return format_chats(turns, ranks).mapInArrow(
        read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one document in seven is held out."""
    documents = read_documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = BigramModel.train(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = near_duplicate_groups(read_documents(spark, folder), shingle_words=3, most_bits=3)
    return grouped.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited, with the item."""
    return find_items(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 100 bytes that start earlier in the corpus."""
    documents = read_documents(spark, folder)
    removed = PassageIndex.build(documents).remove(documents)
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_lexical_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare terms."""
    return rank_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), size=10)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, and a digest of both ways."""
    formed = fill_in_middle(read_documents(spark, folder))
    return formed.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = nearest_vectors(vectors, F.col("vec_id") % 100 == 0, size=10, scale=1024.0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
