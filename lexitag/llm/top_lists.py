"""Merge the best entries that tasks found for each query, in a tree.

Every task sends one short list for each query.  A node of the tree merges the
lists of at most ``FAN_IN`` tasks, so no task ever holds the lists of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.session import keep

#: Tasks whose lists are merged at once.
FAN_IN = 64

#: Type of a list: entries with a smaller ``loss``, then a smaller ``id``, are better.
LIST_TYPE = "array<struct<loss: long, id: long>>"


def list_array(scores: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Lists of ``LIST_TYPE`` from flat entries and the end of each list."""
    entries = pa.StructArray.from_arrays([pa.array(~scores), pa.array(ids)], ["loss", "id"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), entries)


def merge_lists(found: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The ``size`` best entries of each key, with ``rank`` from 1, ``id`` and ``score``.

    ``found`` has the key columns, ``part`` (the number of the task) and
    ``best``, a list of ``LIST_TYPE``.  It is kept in the shared folder first,
    so a lost executor does not repeat the search.
    """
    found = keep(found)
    last = found.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, size).alias("best")
    while True:
        last //= FAN_IN
        node = F.floor(F.col("part") / FAN_IN).cast("int").alias("part")
        found = found.groupBy(*keys, node).agg(merged)
        if last == 0:
            break
    ranked = found.select(*keys, F.posexplode("best"))
    return ranked.select(
        *keys,
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("id"),
        F.bitwise_not("col.loss").alias("score"),
    )
