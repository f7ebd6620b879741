"""The stages of one matching run over a folder of named tables.

:class:`MatchContext` builds each stage as a lazy DataFrame: the raw names,
the vocabulary, the handled names, the pending keys, and the new rows.  Query
functions compose these; nothing here triggers work except the bounded
dictionary checks inside the containment join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators.containment import containment_join, master_names
from lexitag.operators.state import pending_names, seen_names
from lexitag.operators.vocabulary import (
    build_vocabulary,
    count_spellings,
    key_of_counted,
    union_sources,
)
from lexitag.plans.incremental import MatchOptions, match_rows
from lexitag.sources.schemas import LOOKUP_TABLE, MASTER_TABLE, SOURCE_TABLES
from lexitag.sources.tables import read_table, read_table_or_empty, source_names


class MatchContext:
    """Lazy stages of a run over the tables stored in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Iterable[str] = SOURCE_TABLES,
        master_table: str = MASTER_TABLE,
        lookup_table: str = LOOKUP_TABLE,
        options: MatchOptions = MatchOptions(),
    ):
        self.spark = spark
        self.folder = folder
        self.sources = tuple(sources)
        self.master_table = master_table
        self.lookup_table = lookup_table
        self.options = options

    def source_frames(self) -> dict[str, DataFrame]:
        """The ``strain`` column of each source table, by table name."""
        return source_names(self.spark, self.folder, self.sources)

    def raw_names(self) -> DataFrame:
        """Distinct raw names over all sources, null once."""
        return union_sources(self.source_frames().values())

    def vocabulary(self) -> DataFrame:
        """Distinct non-empty keys of the non-null raw names."""
        return build_vocabulary(self.raw_names())

    def master_rows(self, columns: Iterable[str] = ("strain",)) -> DataFrame:
        return read_table(self.spark, self.folder, self.master_table, list(columns))

    def masters(self) -> DataFrame:
        """Dictionary entries as ``master_strain``, as stored, repeats kept."""
        return master_names(self.master_rows())

    def state(self) -> DataFrame:
        """The lookup table left by earlier runs; empty when it is absent."""
        return read_table_or_empty(self.spark, self.folder, self.lookup_table)

    def seen(self) -> DataFrame:
        return seen_names(self.state())

    def pending(self) -> DataFrame:
        return pending_names(self.vocabulary(), self.state())

    def hits(self, names: DataFrame | None = None) -> DataFrame:
        """Matches of ``names`` (default: the pending keys), no misses."""
        return containment_join(
            self.pending() if names is None else names,
            self.masters(),
            gram_length=self.options.gram_length,
            broadcast_max_rows=self.options.broadcast_max_rows,
            partitions=self.options.partitions,
        )

    def delta(self, names: DataFrame | None = None) -> DataFrame:
        """Matches plus ``(key, '')`` misses of ``names`` (default: pending)."""
        return match_rows(self.pending() if names is None else names, self.masters(), self.options)

    def spelling_counts(self) -> DataFrame:
        """``(source, strain, key, n_rows)``: rows per raw spelling of each source.

        Rows are counted per spelling first, with a partial aggregate in every
        scan task, so a spelling that fills a third of a table costs one row
        per task, and the regular expression of the key then runs once per
        distinct spelling instead of once per row.  Null spellings are kept.
        """
        frames = [
            count_spellings(df).select(
                F.lit(name).alias("source"), "strain", "n_rows", key_of_counted().alias("key")
            )
            for name, df in self.source_frames().items()
        ]
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out
