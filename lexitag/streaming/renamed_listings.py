"""Report listings that return under another name, from two feeds at once.

The listing feed and the archive feed are joined as they arrive.  A menu row and an
archive row of one listing pair up if their names have different keys and the
snapshot is at most ``days`` older than the listing.  Spark keeps the rows of both
feeds as state, because the other row of a pair may come however late; rows that
repeat are dropped before they become state.  Each renaming is committed once,
with its batch id, so a restart from the checkpoint neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lexitag.functions.normalize import name_key
from lexitag.sources.lookup_store import LookupTable
from lexitag.streaming.append_stream import start_append_stream

RENAMINGS = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("old_strain", StringType()),
        StructField("new_strain", StringType()),
    ]
)


def _utc_date(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def renamings(menu: DataFrame, archive: DataFrame, days: int = 180) -> DataFrame:
    """Each ``(listing_id, old_strain, new_strain)`` once; for streams and stored tables alike."""
    new = menu.select("listing_id", name_key("strain").alias("new_strain"), _utc_date("listed_at").alias("listed_on"))
    old = archive.select(F.col("listing_id").alias("old_id"), name_key("strain").alias("old_strain"), "snapshot_date")
    age = F.datediff("listed_on", "snapshot_date")
    same = (F.col("listing_id") == F.col("old_id")) & (F.col("old_strain") != F.col("new_strain")) & age.between(0, days)
    pairs = new.where("new_strain != ''").dropDuplicates().join(old.where("old_strain != ''").dropDuplicates(), same)
    return pairs.select("listing_id", "old_strain", "new_strain").dropDuplicates()


def start_renamed_listings_stream(
    menu: DataFrame,
    archive: DataFrame,
    table: LookupTable,
    checkpoint_location: str,
    *,
    days: int = 180,
    application: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that adds every new renaming to ``table``.

    ``menu`` and ``archive`` are streaming DataFrames of the two feeds; ``table``
    must be created with the :data:`RENAMINGS` schema.
    """
    return start_append_stream(
        renamings(menu, archive, days),
        table,
        checkpoint_location,
        lambda batch: batch,
        application=application,
        available_now=available_now,
        processing_time=processing_time,
    )
