"""Gather raw names and turn them into a vocabulary of matching keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.functions.normalize import name_key


def union_sources(frames: Iterable[DataFrame], column: str = "strain") -> DataFrame:
    """Distinct values of ``column`` over any number of tables (UNION DISTINCT).

    Values are kept exactly as stored; null counts as one value.  Each scan is
    pruned to the one column, and the distinct runs as a partial aggregate in
    every scan task before the shuffle, so a hot name costs one row per task.
    """
    cols = [df.select(F.col(column).alias("strain")) for df in frames]
    if not cols:
        raise ValueError("union_sources needs at least one table")
    return reduce(DataFrame.unionByName, cols).distinct()


def distinct_per_source(frames: Mapping[str, DataFrame], column: str = "strain") -> DataFrame:
    """``(source, strain)``: the distinct raw values of each table, null once."""
    parts = [
        df.select(F.lit(name).alias("source"), F.col(column).alias("strain")).distinct()
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


ROWS = "n_rows"


def count_spellings(raw: DataFrame, column: str = "strain", by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per distinct value of ``column`` (within ``by``), as ``n_rows``.

    The count runs as a partial aggregate in every scan task, so a spelling
    that fills a third of the table costs one row per task.
    """
    return raw.groupBy(*by, column).agg(F.count(F.lit(1)).alias(ROWS))


def key_of_counted(column: str = "strain", rows: str = ROWS) -> Column:
    """The key of a spelling counted by :func:`count_spellings`.

    The key is tied to the row count, which is always positive.  That keeps
    Catalyst from pushing a filter on the key below the count, or from
    merging the count into a later aggregate over keys: either rewrite
    would run the regular expression on every row instead of once per
    distinct spelling, which costs far more than hashing the row.
    """
    return F.when(F.col(rows) > 0, name_key(F.col(column)))


def nonempty_keys(raw: DataFrame, column: str = "strain") -> DataFrame:
    """One key per distinct non-null value whose key is not empty.

    Different raw spellings with the same key give repeated rows.
    """
    counted = count_spellings(raw.where(F.col(column).isNotNull()), column)
    keys = counted.select(key_of_counted(column).alias("strain"))
    return keys.where(F.col("strain") != "")


def build_vocabulary(raw: DataFrame, column: str = "strain") -> DataFrame:
    """Distinct, non-empty matching keys of the raw names in ``column``.

    Raw values are counted per spelling before they are normalised, so the
    regular expression runs once per distinct spelling rather than per row.
    """
    return nonempty_keys(raw, column).distinct()


def vocabulary_of(frames: Iterable[DataFrame], column: str = "strain") -> DataFrame:
    """The vocabulary over several source tables together."""
    return build_vocabulary(union_sources(frames, column))
