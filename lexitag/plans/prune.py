"""Remove what a lookup table only keeps because nothing ever removed it.

An incremental match adds rows and never takes any away.  Names that no source
offers any more stay, and so do matches with entries that have left the dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators.components import keep
from lexitag.operators.skew import spread_join
from lexitag.operators.vocabulary import build_vocabulary
from lexitag.plans.incremental import read_raw_names
from lexitag.sources.lookup_store import ConcurrentCommitError, LookupTable, Snapshot
from lexitag.sources.schemas import MASTER_TABLE
from lexitag.sources.tables import read_table

_PRUNED = "pruned:"


def marked_rows(state: DataFrame, vocabulary: DataFrame, masters: DataFrame) -> DataFrame:
    """The lookup rows with ``stays``: their name is offered and their entry exists.

    The markers null and '' stay with their name.  A frequent entry or '' is shared
    out over several tasks.
    """
    offered = vocabulary.select("strain", F.lit(True).alias("offered"))
    entries = masters.select(F.col("strain").alias("master_strain"), F.lit(True).alias("listed"))
    listed = entries.where(F.col("master_strain") != "").distinct()
    marked = spread_join(state.join(offered, "strain", "left"), listed, "master_strain", "left")
    no_entry = F.coalesce(F.col("master_strain") == "", F.lit(True))
    stays = F.col("offered").isNotNull() & (no_entry | F.col("listed").isNotNull())
    return marked.select("strain", "master_strain", stays.alias("stays"))


def prune_lookup_table(
    spark: SparkSession, folder: str, table: LookupTable, *, master_table: str = MASTER_TABLE, max_attempts: int = 8
) -> Snapshot:
    """Publish ``table`` without its outdated rows; :func:`removed_rows` still has them.

    A name that loses all its rows is new to the next match, if a source offers it.
    The removed rows are written first, and the commit that removes them names
    their folder, so both happen or neither.  Without outdated rows nothing is
    written.
    """
    vocabulary = build_vocabulary(read_raw_names(spark, folder))
    masters = read_table(spark, folder, master_table, ["strain"])
    for _ in range(max_attempts):
        base = table.snapshot()
        rows = keep(marked_rows(base.frame(), vocabulary, masters))
        removed = rows.where(~F.col("stays"))
        if removed.isEmpty():
            return base
        part = table.write_part(removed)
        try:
            return table.commit(base, rows.where("stays"), "replace", txn=(f"{_PRUNED}{part}", part))
        except ConcurrentCommitError:
            continue
    raise ConcurrentCommitError(f"gave up after {max_attempts} conflicting commits on {table.root}")


def removed_rows(table: LookupTable) -> DataFrame:
    """All rows that clean-ups have removed from ``table``."""
    txns = table.snapshot().txns
    return table.read_parts([part for name, part in txns.items() if name.startswith(_PRUNED)])
