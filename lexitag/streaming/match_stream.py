"""Match the names of a listing stream as they arrive.

Every micro-batch turns its names into keys, removes the keys the lookup
table already holds (including those appended by earlier batches), matches
the rest against the dictionary and appends the new rows.  Each append is
committed together with the batch id, so a batch that Spark replays after a
failure finds its id in the commit log and adds nothing: with the stream's
own checkpoint this makes the appends exactly-once.

The dictionary is read once when the stream starts and checkpointed, so it
stays fixed for the run even if the table changes underneath.

A batch with a file that lacks the name column stops the stream before anything
is recorded, so the file is read again once it is mended.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexitag.operators.state import pending_names
from lexitag.operators.vocabulary import build_vocabulary
from lexitag.plans.incremental import MatchOptions, match_rows
from lexitag.sources.handled_names import HandledNames
from lexitag.sources.lookup_store import SMALL_PART_BYTES, ConcurrentCommitError, LookupTable
from lexitag.streaming.table_stream import check_files, pick_columns


def append_batch_matches(
    table: LookupTable,
    batch: DataFrame,
    batch_id: int,
    masters: DataFrame,
    *,
    application: str,
    options: MatchOptions = MatchOptions(),
    handled: HandledNames | None = None,
    max_attempts: int = 8,
    max_parts: int | None = 64,
) -> bool:
    """Append the matches of one batch's new keys; False if already committed.

    Once the appends leave more than ``max_parts`` data folders the small ones
    are merged, so a long-running stream keeps reads cheap.
    """
    for _ in range(max_attempts):
        snap = table.snapshot()
        done = snap.last_txn(application)
        if done is not None and int(done) >= batch_id:
            return False
        vocabulary = build_vocabulary(batch.select("strain"))
        pending = handled.pending(vocabulary, snap) if handled else pending_names(vocabulary, snap.frame())
        pending = pending.persist()
        txn = (application, str(batch_id))
        try:
            if pending.isEmpty():
                snap = table.commit_parts(snap, [], "append", txn=txn)
            else:
                snap = table.commit(snap, match_rows(pending, masters, options), "append", txn=txn)
        except ConcurrentCommitError:
            continue
        finally:
            pending.unpersist()
        if max_parts is not None and len(snap.parts) > max_parts:
            try:
                table.compact(small_bytes=SMALL_PART_BYTES)
            except ConcurrentCommitError:
                pass
        return True
    raise ConcurrentCommitError(f"batch {batch_id} kept conflicting on {table.root}")


def start_match_stream(
    listings: DataFrame,
    masters: DataFrame,
    table: LookupTable,
    checkpoint_location: str,
    *,
    application: str | None = None,
    handled: HandledNames | None = None,
    options: MatchOptions = MatchOptions(),
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that appends new names' matches to ``table``.

    ``listings`` is a streaming DataFrame with a ``strain`` column;
    ``masters`` is a batch DataFrame of entries in ``master_strain``.
    ``available_now`` processes what has arrived and stops; otherwise the
    stream runs on ``processing_time`` (default: as fast as data arrives).
    With ``handled`` a batch looks for its names in the bucketed copy, so the names
    of the table are not shuffled for every batch.

    Committed batches are recorded under the id that Spark keeps in the
    checkpoint.  A new checkpoint starts under a new id, so none of its batches
    is taken for an earlier one.  ``application`` sets another name.
    """
    query_id: Future[str] = Future()
    fixed = masters.select("master_strain").checkpoint()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        app = application or f"stream:{query_id.result()}"
        check_files(batch, ["strain"])
        append_batch_matches(table, batch, batch_id, fixed, application=app, options=options, handled=handled)

    writer = (
        pick_columns(listings, ["strain"])
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    query_id.set_result(query.id)
    return query
