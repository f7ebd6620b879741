"""Find the pending names of a run and count all its stages in the same pass.

Every source and the lookup table are scanned once.  Each spelling carries one
mark for each source that has it, so the distinct names of a source and the
vocabulary come from the same aggregate.  The result is small enough to keep: the
pending keys, and one row that sums up everything else.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.functions.normalize import name_key

#: Rows of the lookup table, and its distinct names.
_ROWS, _SEEN, _VOCABULARY = "_rows", "_seen", "_vocabulary"


def pending_with_counts(sources: Mapping[str, DataFrame], state: DataFrame) -> DataFrame:
    """The keys of ``sources`` that ``state`` lacks, with the counts of all stages.

    ``sources`` maps names to frames of raw names in ``strain``.  Returns one row
    for each pending key, and one with a null key for the rest; :func:`stage_sizes`
    adds up their other columns.  Keep the result before using it twice.
    """
    marks = {name: f"_in_{i}" for i, name in enumerate(sources)}
    raw = [
        frame.select("strain", *[F.lit(int(own == name)).alias(mark) for own, mark in marks.items()])
        for name, frame in sources.items()
    ]
    spelled = reduce(DataFrame.unionByName, raw).groupBy("strain").agg(*[F.max(m).alias(m) for m in marks.values()])
    # The key depends on the counted marks, so it is computed for each spelling and not for each row.
    key = F.when(F.greatest(*marks.values(), F.lit(0)) > 0, name_key("strain"))
    keyed = spelled.select(F.nullif(key, F.lit("")).alias("strain"), *marks.values())
    vocabulary = keyed.groupBy("strain").agg(*[F.sum(m).alias(m) for m in marks.values()])
    held = state.groupBy("strain").agg(F.count(F.lit(1)).alias(_ROWS))
    both = vocabulary.withColumn(_VOCABULARY, F.col("strain").isNotNull()).join(held, "strain", "full_outer")
    pending = F.col(_VOCABULARY) & F.col(_ROWS).isNull()
    return both.groupBy(F.when(pending, F.col("strain")).alias("strain")).agg(
        *[F.sum(m).alias(m) for m in marks.values()],
        F.count_if(_VOCABULARY).alias(_VOCABULARY),
        F.count(_ROWS).alias(_SEEN),
        F.sum(_ROWS).alias(_ROWS),
    )


def stage_sizes(found: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """``(stage, n)``: distinct names of each source, vocabulary, seen, pending and state rows."""
    columns = {name: F.sum(f"_in_{i}") for i, name in enumerate(sources)}
    columns |= {"vocabulary": F.sum(_VOCABULARY), "seen": F.sum(_SEEN), "pending": F.count("strain"), "state": F.sum(_ROWS)}
    totals = found.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(stage) for stage, n in columns.items()])
    return totals.unpivot([], list(columns), "stage", "n")
