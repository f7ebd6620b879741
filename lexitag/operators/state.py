"""Operators over the lookup table used as the state of incremental runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seen_names(state: DataFrame, column: str = "strain") -> DataFrame:
    """Distinct names already handled by earlier runs; null counts once."""
    return state.select(column).distinct()


def pending_names(vocabulary: DataFrame, state: DataFrame, column: str = "strain") -> DataFrame:
    """Vocabulary keys no earlier run handled (a left anti join).

    Unlike SQL ``NOT IN``, a null name in the state rejects nothing, and a
    key counts as handled whatever its lookup rows hold ('', null or names).
    """
    # The lookup table repeats a name once per contained entry; a partial
    # distinct in every scan task shrinks the shuffle before the join.
    handled = state.select(column).where(F.col(column).isNotNull()).distinct()
    return vocabulary.select(column).join(handled, column, "left_anti")


def collapse_to_keys(state: DataFrame, column: str = "strain", master_col: str = "master_strain") -> DataFrame:
    """One ``(name, null)`` row per distinct state name, null name once.

    This is what a keys-only run keeps of earlier results.
    """
    return seen_names(state, column).select(column, F.lit(None).cast("string").alias(master_col))


HISTORY_MODES = ("preserve", "keys_only")


def merge_state(state: DataFrame, delta: DataFrame, history: str = "preserve") -> DataFrame:
    """The table a run publishes: earlier rows plus the run's new rows.

    ``history="preserve"`` keeps every earlier row unchanged.
    ``history="keys_only"`` collapses earlier rows to bare names with a null
    entry, the behaviour of the original job, which loses earlier matches.
    """
    if history == "preserve":
        kept = state.select("strain", "master_strain")
    elif history == "keys_only":
        kept = collapse_to_keys(state)
    else:
        raise ValueError(f"history must be one of {HISTORY_MODES}, not {history!r}")
    return kept.unionByName(delta.select("strain", "master_strain"))


def union_missing_columns(seen: DataFrame, delta: DataFrame) -> DataFrame:
    """Stack names without an entry column on full rows, filling it with null."""
    return seen.unionByName(delta, allowMissingColumns=True)
