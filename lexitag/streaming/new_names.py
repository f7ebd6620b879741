"""Report names in the listing stream that the lookup table does not hold yet.

Each micro-batch counts its rows per (listing, spelling), keys the
spellings, drops keys the lookup table holds, and appends one partial
aggregate per (key, listing): earliest load time and row count.  The partials are committed with the batch
id, so replayed batches are skipped and nothing is counted twice.  The
report merges the partials: earliest load, total rows, distinct listings.

Keeping partials per (key, listing) rather than per key spreads a hot key
over many rows, and no late row is ever dropped, because there is no
watermark to evict state: the state is the partial table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lexitag.operators.vocabulary import key_of_counted
from lexitag.sources.lookup_store import LookupTable
from lexitag.streaming.append_stream import start_append_stream
from lexitag.streaming.table_stream import check_files, pick_columns

PARTIALS = StructType(
    [
        StructField("strain", StringType()),
        StructField("listing_id", LongType()),
        StructField("first_loaded_at", TimestampType()),
        StructField("n_rows", LongType()),
    ]
)


def batch_partials(batch: DataFrame) -> DataFrame:
    """One row per (key, listing) of a batch.

    Rows are first counted per (listing, spelling), so the key is computed
    once per spelling instead of once per row; empty keys are then dropped.
    """
    per_spelling = (
        batch.where(F.col("strain").isNotNull())
        .groupBy("listing_id", "strain")
        .agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("n_rows"))
    )
    keyed = per_spelling.select(
        key_of_counted().alias("strain"), "listing_id", "first_loaded_at", "n_rows"
    ).where(F.col("strain") != "")
    return keyed.groupBy("strain", "listing_id").agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """The report: one row per key over all committed partials."""
    return partials.groupBy("strain").agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("listing_id").cast("bigint").alias("n_listings"),
    )


def start_new_names_stream(
    listings: DataFrame,
    partials: LookupTable,
    checkpoint_location: str,
    *,
    application: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_attempts: int = 8,
    max_parts: int | None = 64,
) -> StreamingQuery:
    """Start the stream that keeps the partials of all names in ``partials``.

    ``partials`` must be a table created with the :data:`PARTIALS` schema.
    Once the batches leave more than ``max_parts`` data folders the small ones
    are merged.  Batches are recorded as in the match stream.
    """
    columns = ["listing_id", "strain", "loaded_at"]

    def partials_of(batch: DataFrame) -> DataFrame:
        check_files(batch, columns)
        return batch_partials(batch)

    return start_append_stream(
        pick_columns(listings, columns),
        partials,
        checkpoint_location,
        partials_of,
        application=application,
        available_now=available_now,
        processing_time=processing_time,
        max_attempts=max_attempts,
        max_parts=max_parts,
    )


def new_names_report(partials: LookupTable, lookup: DataFrame) -> DataFrame:
    """The current report: names that ``lookup`` lacks now, with whole counts."""
    handled = lookup.select("strain").where(F.col("strain").isNotNull()).distinct()
    return merge_partials(partials.read().join(handled, "strain", "left_anti"))
