"""Append what a stream produces to a versioned table, each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexitag.sources.lookup_store import SMALL_PART_BYTES, ConcurrentCommitError, LookupTable


def append_once(
    table: LookupTable, rows: DataFrame, application: str, batch_id: int, max_attempts: int = 8, max_parts: int | None = 64
) -> bool:
    """Append the rows of a batch, unless the table already holds that batch.

    Once the batches leave more than ``max_parts`` data folders the small ones
    are merged.
    """
    for _ in range(max_attempts):
        snap = table.snapshot()
        done = snap.last_txn(application)
        if done is not None and int(done) >= batch_id:
            return False
        try:
            snap = table.commit(snap, rows, "append", txn=(application, str(batch_id)))
        except ConcurrentCommitError:
            continue
        if max_parts is not None and len(snap.parts) > max_parts:
            try:
                table.compact(small_bytes=SMALL_PART_BYTES)
            except ConcurrentCommitError:
                pass
        return True
    raise ConcurrentCommitError(f"batch {batch_id} kept conflicting on {table.root}")


def start_append_stream(
    stream: DataFrame,
    table: LookupTable,
    checkpoint_location: str,
    rows_of: Callable[[DataFrame], DataFrame],
    *,
    application: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_attempts: int = 8,
    max_parts: int | None = 64,
) -> StreamingQuery:
    """Append ``rows_of`` each batch to ``table``.

    Batches are recorded under the id that Spark keeps in the checkpoint, or under
    ``application``.  ``available_now`` processes what has arrived and stops.
    """
    query_id: Future[str] = Future()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        app = application or f"stream:{query_id.result()}"
        append_once(table, rows_of(batch), app, batch_id, max_attempts, max_parts)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    query_id.set_result(query.id)
    return query
