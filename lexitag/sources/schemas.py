"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job from silently changing behaviour
when an upstream table changes shape: a column of the wrong type fails the
read instead of flowing into the match.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RETAIL_MENU = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("store_license", StringType()),
        StructField("strain", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("listed_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

RETAIL_ARCHIVE = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("snapshot_date", DateType()),
        StructField("store_license", StringType()),
        StructField("strain", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("archived_at", TimestampType()),
    ]
)

PRODUCT_CATALOG = StructType(
    [
        StructField("product_id", LongType()),
        StructField("brand", StringType()),
        StructField("strain", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("thc_pct", DoubleType()),
        StructField("description", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

MASTER_STRAINS = StructType(
    [
        StructField("master_id", LongType()),
        StructField("strain", StringType()),
        StructField("lineage", StringType()),
        StructField("added_at", TimestampType()),
    ]
)

# The lookup table: one row per (name key, contained dictionary entry).
# master_strain '' marks a key that contains no entry; null marks a key whose
# matches an earlier keys-only run erased.
LOOKUP = StructType(
    [
        StructField("strain", StringType()),
        StructField("master_strain", StringType()),
    ]
)

PART = StructType(
    [
        StructField("p_partkey", LongType()),
        StructField("p_name", StringType()),
        StructField("p_brand", StringType()),
        StructField("p_type", StringType()),
        StructField("p_size", IntegerType()),
        StructField("p_retailprice", DoubleType()),
    ]
)

DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "retail_menu": RETAIL_MENU,
    "retail_archive": RETAIL_ARCHIVE,
    "product_catalog": PRODUCT_CATALOG,
    "master_strains": MASTER_STRAINS,
    "strain_matches": LOOKUP,
    "part": PART,
    "documents": DOCUMENTS,
}

# The tables that supply raw names, in the order a run loads them.
SOURCE_TABLES: tuple[str, ...] = ("retail_menu", "retail_archive", "product_catalog")
MASTER_TABLE = "master_strains"
LOOKUP_TABLE = "strain_matches"
