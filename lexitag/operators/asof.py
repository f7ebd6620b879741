"""Find what was last known about a key at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TIME, _PERIOD, _FACT, _ROW = "_time", "_period", "_fact", "_row"


def add_last_known(
    rows: DataFrame, facts: DataFrame, on: str, time: str, known_at: str, fact: str, period: str = "month"
) -> DataFrame:
    """Add to each row the greatest ``fact`` of its key that was known at its time.

    ``fact`` is a value with an order, such as a struct that begins with a date; a
    fact counts from its ``known_at`` on, that moment included.  Without any, or
    without a key, null is added.

    Rows and facts of a key are put in order of time together, so their pairs are
    never built.  This happens for each ``period`` by itself, which begins with the
    greatest fact of all periods before.  A key with very many rows is thus shared
    out over its periods.
    """
    kind = facts.schema[fact].dataType
    asked = rows.select(on, F.col(time).alias(_TIME), F.lit(None).cast(kind).alias(_FACT), F.struct(*rows.columns).alias(_ROW))
    none = F.lit(None).cast(asked.schema[_ROW].dataType).alias(_ROW)
    told = facts.where(F.col(on).isNotNull()).select(on, F.col(known_at).alias(_TIME), F.col(fact).alias(_FACT), none)
    events = asked.unionByName(told).withColumn(_PERIOD, F.date_trunc(period, _TIME))
    before = Window.partitionBy(on).orderBy(_PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    begins = events.groupBy(on, _PERIOD).agg(F.max(_FACT).alias(_FACT)).withColumn(_FACT, F.max(_FACT).over(before))
    begins = begins.select(on, F.lit(None).cast("timestamp").alias(_TIME), _FACT, none, _PERIOD)
    so_far = Window.partitionBy(on, _PERIOD).orderBy(F.asc_nulls_first(_TIME))  # equal times included
    known = events.unionByName(begins).withColumn(_FACT, F.max(_FACT).over(so_far))
    return known.where(F.col(_ROW).isNotNull()).select(f"{_ROW}.*", F.col(_FACT).alias(fact))
