"""The containment join applied to the shared ``part`` and ``documents`` tables.

Both show the operator on data other than strain names: part names tagged
with the words of the part-name vocabulary, and document sentences tagged
with a dictionary of frequent-length words, the latter large enough that the
substring index matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators.containment import containment_join
from lexitag.operators.vocabulary import build_vocabulary
from lexitag.sources.shared_folder import shared_folder
from lexitag.sources.tables import read_table

# How many dictionary words the document query keeps, ordered by MD5.
DOCUMENT_DICTIONARY_SIZE = 5000


def entry_part_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Which part-name words each normalised ``p_name p_brand`` contains.

    Dictionary: the distinct words (split on single spaces) of ``p_name``
    with at least four characters, as they are.  Keys containing no word get
    one row with ''.
    """
    part = read_table(spark, folder, "part", ["p_name", "p_brand"])
    named = part.where(F.col("p_name").isNotNull() & F.col("p_brand").isNotNull())
    keys = build_vocabulary(named.select(F.concat_ws(" ", "p_name", "p_brand").alias("strain")))
    words = (
        part.where(F.col("p_name").isNotNull())
        .select(F.explode(F.split("p_name", " ")).alias("master_strain"))
        .where(F.length("master_strain") >= 4)
        .distinct()
        .checkpoint()
    )
    return containment_join(keys, words, how="left")


ENTRY_PART_TAGGING_SQL = """
WITH keys AS (
  SELECT DISTINCT regexp_replace(lower(p_name || ' ' || p_brand), '[^a-zA-Z0-9]', '', 'g') AS strain
  FROM part WHERE p_name IS NOT NULL AND p_brand IS NOT NULL),
k AS (SELECT strain FROM keys WHERE strain <> ''),
words AS (
  SELECT DISTINCT w AS master_strain FROM (SELECT unnest(string_split(p_name, ' ')) AS w FROM part)
  WHERE length(w) >= 4)
SELECT k.strain, coalesce(w.master_strain, '') AS master_strain
FROM k LEFT JOIN words w ON contains(k.strain, w.master_strain)"""


#: What separates words, apart from the newline that also ends a sentence.
_BLANKS = " \t\r\f\x0b"


def document_pieces(documents: DataFrame) -> DataFrame:
    """Distinct keys of all sentences and words, each with its ``kind``.

    Lower-casing never creates or removes a separator.  So every text is normalised
    once, with its separators left in, and then cut in both ways; what separates
    the other kind is deleted from the pieces.  Only keys leave the scan, no text.
    """
    kept = F.regexp_replace(F.lower("text"), r"[^a-z0-9.\s]", "")
    texts = documents.where(F.col("text").isNotNull()).select(kept.alias("kept"))
    cuts = F.array(
        F.struct(F.lit("sentence").alias("kind"), F.split("kept", r"[.\n]+").alias("pieces")),
        F.struct(F.lit("word").alias("kind"), F.split("kept", r"\s+").alias("pieces")),
    )
    both = texts.select(F.explode(cuts).alias("cut")).select("cut.kind", F.explode("cut.pieces").alias("piece"))
    key = reduce(lambda text, other: F.replace(text, F.lit(other)), f"{_BLANKS}.", F.col("piece"))
    keys = both.select("kind", key.alias("key"))
    size = F.length("key")
    fitting = ((F.col("kind") == "sentence") & size.between(1, 60)) | ((F.col("kind") == "word") & size.between(6, 12))
    return keys.where(fitting).distinct()


def document_words(pieces: DataFrame, size: int = DOCUMENT_DICTIONARY_SIZE) -> DataFrame:
    """The first ``size`` distinct words by MD5 order: a fixed-size, reproducible choice.

    It runs as a top-k in every partition and one merge.
    """
    words = pieces.where("kind = 'word'").select(F.col("key").alias("master_strain"))
    return words.orderBy(F.md5("master_strain")).limit(size)


def document_term_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Which dictionary words each normalised document sentence contains.

    The pieces are kept in the checkpoint folder, so the documents are read once for
    sentences and words together.
    """
    shared_folder(spark)
    pieces = document_pieces(read_table(spark, folder, "documents", ["text"])).checkpoint()
    dictionary = document_words(pieces).checkpoint()
    return containment_join(pieces.where("kind = 'sentence'").select(F.col("key").alias("strain")), dictionary)


DOCUMENT_TERM_CONTAINMENT_SQL = f"""
WITH pieces AS (
  SELECT unnest(regexp_split_to_array(text, '[.\\n]')) AS piece FROM documents WHERE text IS NOT NULL),
names AS (
  SELECT DISTINCT regexp_replace(lower(piece), '[^a-zA-Z0-9]', '', 'g') AS strain FROM pieces),
n AS (SELECT strain FROM names WHERE length(strain) BETWEEN 1 AND 60),
words AS (
  SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM documents WHERE text IS NOT NULL),
wkeys AS (
  SELECT DISTINCT regexp_replace(lower(word), '[^a-zA-Z0-9]', '', 'g') AS master_strain FROM words),
m AS (
  SELECT master_strain FROM wkeys WHERE length(master_strain) BETWEEN 6 AND 12
  ORDER BY md5(master_strain) LIMIT {DOCUMENT_DICTIONARY_SIZE})
SELECT n.strain, m.master_strain FROM n JOIN m ON contains(n.strain, m.master_strain)"""
