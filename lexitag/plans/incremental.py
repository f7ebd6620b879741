"""The incremental matching job and its full-rebuild variant.

One run gathers raw names, turns them into keys, removes the keys the lookup
table already holds, matches the rest against the dictionary and publishes
the merged table.  The job is written to survive lost executors and lost
drivers:

* The pending keys are checkpointed into the cluster's shared checkpoint
  folder (``spark.checkpoint.dir``) before anything else happens.  The
  emptiness test, the match and the publish then read that durable copy
  instead of re-scanning the sources, and a lost executor only recomputes
  from the copy.  A run with nothing pending writes nothing to the table.
* The new version is written into a fresh folder and made visible by one
  atomic commit record (see :mod:`lexitag.sources.lookup_store`), so a run
  that stops anywhere before the commit leaves the old table intact, and a
  restart needs no cleanup.
* When another run commits first, the run starts over from the new state, so
  concurrent runs neither lose nor duplicate each other's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lexitag.operators.containment import (
    DEFAULT_BROADCAST_MAX_ROWS,
    DEFAULT_GRAM_LENGTH,
    containment_join,
    master_names,
)
from lexitag.operators.stage_counts import pending_with_counts, stage_sizes
from lexitag.operators.state import merge_state
from lexitag.operators.vocabulary import build_vocabulary, union_sources
from lexitag.sources.lookup_store import SMALL_PART_BYTES, ConcurrentCommitError, LookupTable, Snapshot
from lexitag.sources.schemas import MASTER_TABLE, SOURCE_TABLES
from lexitag.sources.tables import read_table, source_names


@dataclass(frozen=True)
class MatchOptions:
    """Tuning of the containment join; results never depend on these."""

    gram_length: int = DEFAULT_GRAM_LENGTH
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
    partitions: int | None = None


@dataclass(frozen=True)
class RunResult:
    """What one run did.

    ``new_rows`` counts the rows the run added (matches plus '' markers); it
    is observed while the rows are written, so it costs no extra pass.
    ``stages`` holds the size of every stage: the distinct raw names of each
    source, ``vocabulary``, ``seen`` (names in the table before), ``pending`` and
    ``output`` (rows of the table after the run).
    """

    published: bool
    snapshot: Snapshot
    pending: int
    attempts: int
    new_rows: int = 0
    stages: dict[str, int] = field(default_factory=dict)


def match_rows(names: DataFrame, masters: DataFrame, options: MatchOptions = MatchOptions()) -> DataFrame:
    """The rows a run adds for ``names``: all matches, or ``(name, '')``."""
    return containment_join(
        names,
        masters,
        how="left",
        gram_length=options.gram_length,
        broadcast_max_rows=options.broadcast_max_rows,
        partitions=options.partitions,
    )


def match_new_names(
    table: LookupTable,
    raw_names: DataFrame | Mapping[str, DataFrame],
    read_masters: Callable[[], DataFrame],
    *,
    history: str = "preserve",
    rewrite: bool = False,
    options: MatchOptions = MatchOptions(),
    max_attempts: int = 8,
    before_commit: Callable[[], None] | None = None,
    max_parts: int | None = 64,
) -> RunResult:
    """Run one incremental match of ``raw_names`` against ``table``.

    ``raw_names`` has a ``strain`` column of raw names; a mapping of several such
    frames also has their names counted apart.  ``read_masters`` returns the dictionary, with the entries in
    ``strain``; it is called only when some key is pending, so a run with
    nothing to do neither reads the dictionary nor writes.

    ``history="preserve"`` keeps every earlier row; by default the new rows
    are then committed as an append, which writes only the new rows.
    ``rewrite=True`` writes the whole merged table into one new folder
    instead.  ``history="keys_only"`` reproduces the original job, which
    collapses every earlier row to ``(name, null)``; it always rewrites.
    Once appends leave more than ``max_parts`` data folders, the run
    merges the small ones; a merge that loses a race to another writer is
    left to the next run.
    """
    if history not in ("preserve", "keys_only"):
        raise ValueError(f"unknown history mode {history!r}")
    sources = raw_names if isinstance(raw_names, Mapping) else {"names": raw_names}
    for attempt in range(1, max_attempts + 1):
        base = table.snapshot()
        state = base.frame()
        # Materialise the pending keys once in the shared checkpoint folder:
        # the counts, the match and the publish all read this copy.
        found = pending_with_counts(sources, state).checkpoint()
        sizes = {row["stage"]: row["n"] for row in stage_sizes(found, sources).collect()}
        n_pending, before = sizes["pending"], sizes.pop("state")
        if n_pending == 0:
            return RunResult(False, base, 0, attempt, stages=sizes | {"output": before})
        pending = found.where(F.col("strain").isNotNull()).select("strain")
        observed = Observation(f"new-rows-{attempt}")
        delta = match_rows(pending, master_names(read_masters()), options).observe(
            observed, F.count(F.lit(1)).alias("rows")
        )
        try:
            if history == "preserve" and not rewrite:
                snap = table.commit(base, delta, "append", before_commit=before_commit)
            else:
                merged = merge_state(state, delta, history)
                snap = table.commit(base, merged, "replace", before_commit=before_commit)
        except ConcurrentCommitError:
            continue
        if max_parts is not None and len(snap.parts) > max_parts:
            try:
                snap = table.compact(SMALL_PART_BYTES)
            except ConcurrentCommitError:
                pass
        new_rows = int(observed.get["rows"])
        output = (before if history == "preserve" else sizes["seen"]) + new_rows
        return RunResult(True, snap, n_pending, attempt, new_rows, sizes | {"output": output})
    raise ConcurrentCommitError(f"gave up after {max_attempts} conflicting commits on {table.root}")


def read_raw_names(
    spark: SparkSession, folder: str, sources: Iterable[str] = SOURCE_TABLES, column: str = "strain"
) -> DataFrame:
    """Distinct raw names of the source tables in ``folder``, read by name."""
    return union_sources(source_names(spark, folder, sources, column).values())


def run_incremental_match(
    spark: SparkSession,
    folder: str,
    table: LookupTable,
    *,
    history: str = "preserve",
    rewrite: bool = False,
    sources: Iterable[str] = SOURCE_TABLES,
    master_table: str = MASTER_TABLE,
    options: MatchOptions = MatchOptions(),
    before_commit: Callable[[], None] | None = None,
) -> RunResult:
    """The whole job over the named tables of ``folder``."""
    return match_new_names(
        table,
        source_names(spark, folder, sources),
        lambda: read_table(spark, folder, master_table, ["strain"]),
        history=history,
        rewrite=rewrite,
        options=options,
        before_commit=before_commit,
    )


def rebuild_lookup_table(
    spark: SparkSession,
    folder: str,
    table: LookupTable,
    *,
    sources: Iterable[str] = SOURCE_TABLES,
    master_table: str = MASTER_TABLE,
    options: MatchOptions = MatchOptions(),
    max_attempts: int = 8,
) -> Snapshot:
    """Match every key from scratch and replace whatever the table held."""
    vocabulary = build_vocabulary(read_raw_names(spark, folder, sources))
    masters = master_names(read_table(spark, folder, master_table, ["strain"]))
    rows = match_rows(vocabulary, masters, options)
    part = table.write_part(rows)
    for _ in range(max_attempts):
        try:
            return table.commit_parts(table.snapshot(), [part], "replace")
        except ConcurrentCommitError:
            continue
    raise ConcurrentCommitError(f"gave up after {max_attempts} conflicting commits on {table.root}")


def seed_lookup_table(spark: SparkSession, table: LookupTable, rows: DataFrame) -> Snapshot:
    """Start ``table`` from existing lookup rows, e.g. an exported older table."""
    if table.snapshot().exists:
        raise ValueError(f"{table.root} already holds a lookup table")
    return table.replace(rows.select("strain", "master_strain"))
