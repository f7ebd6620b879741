"""Match names again that earlier runs have already handled.

An ordinary run never looks at a handled name again, so entries added to the
dictionary later are missing from its lookup rows.  The query shows what such
entries would add; the job publishes a table in which every handled name has
all of its entries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators.containment import containment_join, master_names
from lexitag.plans.context import MatchContext
from lexitag.plans.incremental import MatchOptions, RunResult, match_rows
from lexitag.sources.lookup_store import ConcurrentCommitError, LookupTable

#: Entries added after this time count as new by default.
DICTIONARY_CHANGE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def rematch_after_master_change(
    spark: SparkSession, folder: str, since: dt.datetime = DICTIONARY_CHANGE
) -> DataFrame:
    """Rows that entries added after ``since`` would give to handled names."""
    ctx = MatchContext(spark, folder)
    added = ctx.master_rows(["strain", "added_at"]).where((F.col("added_at") > F.lit(since)) & (F.col("strain") != ""))
    state = ctx.state()
    names = state.select("strain").where(F.col("strain").isNotNull()).distinct()
    recorded = state.select("strain", "master_strain").distinct()
    return containment_join(names, master_names(added)).join(recorded, ["strain", "master_strain"], "left_anti")


REMATCH_AFTER_MASTER_CHANGE_SQL = f"""
WITH names AS (SELECT DISTINCT strain FROM strain_matches WHERE strain IS NOT NULL)
SELECT n.strain, m.strain AS master_strain FROM names n JOIN master_strains m ON contains(n.strain, m.strain)
WHERE m.strain <> '' AND m.added_at > TIMESTAMPTZ '{DICTIONARY_CHANGE.isoformat()}'
  AND NOT EXISTS (SELECT 1 FROM strain_matches s WHERE s.strain = n.strain AND s.master_strain = m.strain)"""


def rematch_handled_names(
    table: LookupTable,
    read_masters: Callable[[], DataFrame],
    *,
    options: MatchOptions = MatchOptions(),
    max_attempts: int = 8,
) -> RunResult:
    """Give every name of ``table`` the entries it contains but lacks.

    Rows that name an entry stay as they are.  The '' and null markers of a
    name are replaced by its new entries, or by a single '' if it has none.
    The whole table is published in one commit, and a run that would change
    nothing writes nothing.  In the result, ``pending`` counts the names of
    the table and ``new_rows`` the matches that were missing.
    """
    for attempt in range(1, max_attempts + 1):
        base = table.snapshot()
        state = base.frame().select("strain", "master_strain")
        is_marker = F.col("strain").isNotNull() & (F.coalesce("master_strain", F.lit("")) == "")
        kept = state.where(~is_marker)
        names = state.select("strain").where(F.col("strain").isNotNull()).distinct()
        entries = master_names(read_masters()).where(F.col("master_strain") != "")
        # A name that keeps a row needs no marker, so '' counts as recorded.
        recorded = kept.unionByName(kept.select("strain", F.lit("").alias("master_strain"))).distinct()
        fresh = match_rows(names, entries, options).join(recorded, ["strain", "master_strain"], "left_anti").checkpoint()
        n_matches, n_markers = fresh.agg(
            F.count_if(F.col("master_strain") != ""), F.count_if(F.col("master_strain") == "")
        ).first()
        n_names, n_old, n_null = state.agg(
            F.count_distinct("strain"), F.count_if(is_marker), F.count_if(is_marker & F.col("master_strain").isNull())
        ).first()
        # With no new match, names without entries keep at least one marker.
        if not n_matches and not n_null and n_markers == n_old:
            return RunResult(False, base, n_names, attempt)
        try:
            snap = table.replace(kept.unionByName(fresh), base)
        except ConcurrentCommitError:
            continue
        return RunResult(True, snap, n_names, attempt, n_matches)
    raise ConcurrentCommitError(f"gave up after {max_attempts} conflicting commits on {table.root}")
