"""Daily replays and monthly backfills of the lookup table.

Running the job once per day or per month in a driver loop would re-scan the
sources for every step.  Both jobs here instead find, in one Spark pass, the
first day (or month) in which every key appears, match every new key once,
and write those rows partitioned by that day.  Each step then commits a new
table version that refers to the partitions it needs, so the table is
published after every step while the per-step work is one small commit
record.  The result of every step equals that of running the job on the rows
available up to that step.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.operators.containment import containment_join, master_names
from lexitag.operators.skew import spread_join
from lexitag.operators.state import collapse_to_keys, pending_names
from lexitag.operators.vocabulary import key_of_counted
from lexitag.plans.incremental import MatchOptions, match_rows
from lexitag.sources.lookup_store import LookupTable, Snapshot

_MICROS_PER_DAY = 86_400_000_000
# New keys per staged file; a step with more keys is split over several tasks.
KEYS_PER_FILE = 1_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def first_appearance(rows: DataFrame, step: Column) -> DataFrame:
    """``(strain, step)``: each non-empty key with the first step it appears in.

    The first step is taken per raw spelling first, with a partial aggregate
    in every scan task, so a name that fills a third of the rows costs one
    row per task, and the key is computed once per spelling, not per row.
    """
    per_spelling = (
        rows.where(F.col("strain").isNotNull())
        .groupBy("strain")
        .agg(F.min(step).alias("step"), F.count(F.lit(1)).alias("n_rows"))
    )
    keyed = per_spelling.select(key_of_counted().alias("strain"), "step")
    return keyed.where(F.col("strain") != "").groupBy("strain").agg(F.min("step").alias("step"))


def _step_label(value) -> str:
    return value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)


def _step_counts(new_keys: DataFrame) -> dict:
    """New keys per step; one row per day or month, so the collect is bounded."""
    return {r.step: int(r.n) for r in new_keys.groupBy("step").agg(F.count(F.lit(1)).alias("n")).collect()}


def _stage_new_rows(
    table: LookupTable,
    new_keys: DataFrame,
    counts: dict,
    masters: DataFrame,
    options: MatchOptions,
    with_key_rows: bool,
) -> str:
    """Write match rows (and optionally ``(key, null)`` rows) by step."""
    keys = new_keys.select("strain")
    matches = match_rows(keys, masters, options).join(new_keys, "strain")
    staged = matches.withColumn("kind", F.lit("match"))
    if with_key_rows:
        staged = staged.unionByName(
            new_keys.select(
                "strain", F.lit(None).cast("string").alias("master_strain"), "step",
                F.lit("key").alias("kind"),
            )
        )
    return _write_by_step(table, staged, counts)


def _write_by_step(table: LookupTable, staged: DataFrame, counts: dict) -> str:
    """Write rows partitioned by kind and step.

    Rows are hash-partitioned on (kind, step, bucket) so every task writes
    whole folders in parallel.  A step gets one bucket per
    :data:`KEYS_PER_FILE` keys, so a step holding most of the keys (the first
    day usually does) is spread over several tasks instead of one.
    """
    buckets = F.create_map(
        *[x for step, n in counts.items() for x in (F.lit(step), F.lit(-(-n // KEYS_PER_FILE)))]
    )
    bucket = F.pmod(F.xxhash64("strain"), buckets[F.col("step")])
    partitions = int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    part = table.new_part()
    staged.withColumn("_bucket", bucket).repartition(partitions, "kind", "step", "_bucket").select(
        "strain", "master_strain", F.col("step").cast("string").alias("step"), "kind"
    ).write.partitionBy("kind", "step").parquet(table.part_path(part))
    return part


def replay_daily_runs(
    table: LookupTable,
    menu: DataFrame,
    read_masters: Callable[[], DataFrame],
    *,
    options: MatchOptions = MatchOptions(),
    application: str = "daily-replay",
    on_step: Callable[[str], None] | None = None,
) -> Snapshot:
    """Replay one keys-only run per UTC load date of ``menu``.

    ``menu`` has ``strain`` and ``loaded_at``.  The run of day ``d`` sees the
    rows loaded on or before ``d``; when it finds pending keys it collapses
    the current table to ``(name, null)`` rows and adds the day's matches,
    as the original job did.  Days without pending keys change nothing.
    Returns the table after the last day.
    """
    base = table.snapshot()
    state = base.frame()
    firsts = first_appearance(menu, utc_date(F.col("loaded_at")))
    new_keys = pending_names(firsts.select("strain"), state).join(firsts, "strain").checkpoint()
    counts = _step_counts(new_keys)
    days = sorted(counts)
    if not days:
        return base
    staged = _stage_new_rows(table, new_keys, counts, master_names(read_masters()), options, True)
    collapsed = table.write_part(collapse_to_keys(state))
    snap = base
    for i, day in enumerate(days):
        label = _step_label(day)
        parts = [collapsed]
        parts += [f"{staged}/kind=key/step={_step_label(d)}" for d in days[:i]]
        parts.append(f"{staged}/kind=match/step={label}")
        if on_step is not None:
            on_step(label)
        snap = table.commit_parts(snap, parts, "replace", txn=(application, label))
    return snap


def backfill_by_month(
    table: LookupTable,
    archive: DataFrame,
    read_masters: Callable[[], DataFrame],
    *,
    options: MatchOptions = MatchOptions(),
    application: str = "monthly-backfill",
    on_step: Callable[[str], None] | None = None,
) -> Snapshot:
    """Append each snapshot month's new keys to the table, one commit per month.

    ``archive`` has ``strain`` and ``snapshot_date``.  Months run in
    ascending order; each appends the matches of keys first seen in it.  The
    last committed month is recorded in the commit log, so a run that stops
    resumes after it without repeating or losing a month.

    Rows can reach the archive late.  Keys of months that are already
    committed join the first month of this run, or are appended on their own
    if there is no new month.
    """
    base = table.snapshot()
    done = base.last_txn(application)
    firsts = first_appearance(archive, F.trunc("snapshot_date", "month"))
    new_keys = pending_names(firsts.select("strain"), base.frame()).join(firsts, "strain")
    # One small row per calendar month, so collecting the list is bounded.
    month_col = F.trunc("snapshot_date", "month").alias("step")
    months = archive.select(month_col).where(F.col("step").isNotNull()).distinct()
    if done is not None:
        months = months.where(F.col("step") > F.lit(done).cast("date"))
    months = sorted(r.step for r in months.collect())
    if done is not None:
        earliest = F.lit(months[0] if months else done).cast("date")
        new_keys = new_keys.withColumn("step", F.greatest("step", earliest))
    new_keys = new_keys.checkpoint()
    counts = _step_counts(new_keys)
    with_rows = set(counts)
    staged = None
    if with_rows:
        staged = _stage_new_rows(table, new_keys, counts, master_names(read_masters()), options, False)
    snap = base
    for month in months:
        label = _step_label(month)
        parts = [f"{staged}/kind=match/step={label}"] if month in with_rows else []
        if on_step is not None:
            on_step(label)
        snap = table.commit_parts(snap, parts, "append", txn=(application, label))
    if not months and with_rows:
        snap = table.commit_parts(snap, [f"{staged}/kind=match/step={done}"], "append")
    return snap


def replay_monthly_runs(
    table: LookupTable,
    sources: Mapping[str, DataFrame],
    masters: DataFrame,
    *,
    options: MatchOptions = MatchOptions(),
    application: str = "monthly-replay",
) -> DataFrame:
    """Fill an empty table month by month from all sources; return a log of the runs.

    Each source has ``strain`` and ``seen_at``, and ``masters`` has ``strain``
    and ``added_at``.  A run sees the rows and dictionary entries of its UTC
    month and before.  Runs without pending names publish nothing.  The log
    has a row for each month: distinct names of each source so far, keys
    (``vocabulary``), those ``handled`` before and ``pending``, and the rows
    added by the run and in the table.
    """
    snap = table.snapshot()
    if snap.exists:
        raise ValueError(f"{table.root} already holds a lookup table")

    def month(column: str) -> Column:
        return F.trunc(utc_date(F.col(column)), "month").alias("step")

    rows = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("source"), "strain", month("seen_at")) for name, df in sources.items()],
    )
    names = rows.groupBy("source", "strain").agg(F.min("step").alias("step")).checkpoint()
    keys = first_appearance(names, F.col("step")).checkpoint()
    entries = masters.where(F.col("strain").isNotNull()).select(
        F.col("strain").alias("master_strain"), month("added_at").alias("entry_step")
    )
    hits = containment_join(
        keys.select("strain"),
        entries.select("master_strain").distinct(),
        gram_length=options.gram_length,
        broadcast_max_rows=options.broadcast_max_rows,
        partitions=options.partitions,
    )
    hits = (
        spread_join(hits, entries, "master_strain")
        .join(keys, "strain")
        .where(F.col("entry_step") <= F.col("step"))
        .select("strain", "master_strain", "step")
        .checkpoint()
    )
    misses = keys.join(hits, "strain", "left_anti").select("strain", F.lit("").alias("master_strain"), "step")
    added = hits.unionByName(misses)

    # All of these have one row per month, so collecting them is bounded.
    months = sorted(r.step for r in rows.select("step").where("step is not null").distinct().collect())
    new_names = {(r.source, r.step): r["count"] for r in names.groupBy("source", "step").count().collect()}
    new_keys, new_rows = _step_counts(keys), _step_counts(added)
    staged = _write_by_step(table, added.withColumn("kind", F.lit("match")), new_keys) if new_keys else None

    log = []
    so_far = Counter()
    for step in months:
        pending = new_keys.get(step, 0)
        if pending:
            label = _step_label(step)
            snap = table.commit_parts(snap, [f"{staged}/kind=match/step={label}"], "append", txn=(application, label))
        so_far.update({source: new_names.get((source, step), 0) for source in sources})
        handled = so_far["keys"]
        so_far.update(keys=pending, rows=new_rows.get(step, 0))
        found = [so_far[source] for source in sources]
        log.append(
            (f"{step:%Y-%m}", *found, handled + pending, handled, pending, new_rows.get(step, 0), so_far["rows"])
        )
    counts = [*(f"{source}_names" for source in sources), "vocabulary", "handled", "pending", "new_rows", "output_rows"]
    return table.spark.createDataFrame(log, "month string, " + ", ".join(f"{name} long" for name in counts))


def last_committed_step(table: LookupTable, application: str) -> str | None:
    """The last day or month ``application`` committed to ``table``."""
    return table.snapshot().last_txn(application)
