"""Joins that stay even when one key fills a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"


def spread_join(rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """Join ``rows`` with a ``lookup`` table that has few rows for each key.

    The lookup rows are copied to every salt and each row takes one salt by
    the hash of its values, so the rows of a frequent key are shared out over
    ``salts`` tasks.  The hash gives the same salt when a task is repeated.
    """
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    copies = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(copies, [on, _SALT], how).drop(_SALT)
