"""Handled names in a catalog table bucketed by name.

The lookup table grows with every run, and each run and each micro-batch of a
stream asks it which names are new.  Spark would shuffle all its names for every such
join.  A copy of the names that is bucketed and sorted by name stays where it is:
only the names that are asked for move.

Each copy belongs to one version of the lookup table.  Data folders that were added
since are few and are read beside it.  After a rewrite of the table older copies no
longer fit, and the names are read from the table until a new copy is made.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.operators.state import pending_names
from lexitag.sources.lookup_store import LookupTable, Snapshot

_PARTS = "lexitag.parts"


class HandledNames:
    """The names of ``table``, with bucketed copies in Spark's catalog.

    The copies are called ``name`` and their version.  Older ones may be dropped
    once nothing reads them.
    """

    def __init__(self, table: LookupTable, name: str):
        self.table, self.name = table, name

    def save(self, buckets: int) -> str:
        """Copy the names of the latest version; returns the name of the copy.

        ``buckets`` should equal the partitions that joins use, or a multiple.
        """
        snap = self.table.snapshot()
        copy = f"{self.name}_{snap.version:012d}"
        names = snap.frame().select("strain").where(F.col("strain").isNotNull()).distinct()
        placed = names.repartition(buckets, "strain")  # one file for each bucket
        placed.write.bucketBy(buckets, "strain").sortBy("strain").format("parquet").saveAsTable(copy)
        # A copy without this mark is incomplete and never used.
        self.table.spark.sql(f"ALTER TABLE {copy} SET TBLPROPERTIES ('{_PARTS}' = '{json.dumps(snap.parts)}')")
        return copy

    def _newest_copy(self, snap: Snapshot) -> tuple[str, list[str]] | None:
        """The latest copy that holds only names of ``snap``, and the folders it lacks."""
        spark = self.table.spark
        found = [row["tableName"] for row in spark.sql(f"SHOW TABLES LIKE '{self.name}_*'").collect()]
        for copy in sorted(found, reverse=True):
            properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {copy}").collect()}
            parts = json.loads(properties.get(_PARTS, "null"))
            if parts is not None and set(parts) <= set(snap.parts):
                return copy, [part for part in snap.parts if part not in parts]
        return None

    def pending(self, vocabulary: DataFrame, snap: Snapshot | None = None) -> DataFrame:
        """The keys of ``vocabulary`` that the table does not hold."""
        snap = snap or self.table.snapshot()
        newest = self._newest_copy(snap)
        if newest is None:
            return pending_names(vocabulary, snap.frame())
        copy, later = newest
        unknown = vocabulary.select("strain").join(self.table.spark.table(copy), "strain", "left_anti")
        return pending_names(unknown, self.table.read_parts(later)) if later else unknown
