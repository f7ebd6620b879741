"""Read names from a database over JDBC, and write new matches back.

The matching jobs take DataFrames, so any source works; this module covers
tables kept in a relational database.  The distinct load of a source table
is pushed down to the database as ``SELECT DISTINCT``: Spark's JDBC reader
would otherwise fetch every row and de-duplicate them itself.  Identifiers
are quoted, so mixed-case table names such as ``Retail_Historical`` keep
their case.

One statement is one task, so a large table is better read in parallel: given
a numeric column, every task reads one range of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str) -> str:
    """A double-quoted SQL identifier, with embedded quotes doubled."""
    return '"' + name.replace('"', '""') + '"'


def distinct_column_query(table: str, column: str = "strain") -> str:
    """The statement that loads the distinct values of one column."""
    return f"SELECT DISTINCT {quote_identifier(column)} AS strain FROM {quote_identifier(table)}"


def column_query(table: str, column: str = "strain") -> str:
    """The statement that loads one column, every row kept."""
    return f"SELECT {quote_identifier(column)} AS strain FROM {quote_identifier(table)}"


def read_jdbc_names(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    *,
    column: str = "strain",
    distinct: bool = True,
) -> DataFrame:
    """One name column of a database table as a ``strain`` DataFrame.

    ``properties`` holds the JDBC options (``user``, ``password``,
    ``driver``, ``fetchsize`` ...).  With ``distinct`` the database returns
    each value once; the result has one partition, as a single query does.
    """
    query = distinct_column_query(table, column) if distinct else column_query(table, column)
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


@dataclass(frozen=True)
class ReadRanges:
    """How to share out a table: a numeric column, its span, and the number of tasks.

    Rows outside the span are read too, by the first and the last task.
    """

    column: str
    lowest: int
    highest: int
    tasks: int


def read_jdbc_names_in_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    ranges: ReadRanges,
    *,
    column: str = "strain",
) -> DataFrame:
    """One name column of a large table, read by several tasks at once."""
    parts = f"SELECT {quote_identifier(ranges.column)} AS part_id, {quote_identifier(column)} AS strain"
    reader = spark.read.format("jdbc").options(
        **properties,
        url=url,
        dbtable=f"({parts} FROM {quote_identifier(table)}) names",
        partitionColumn="part_id",
        lowerBound=ranges.lowest,
        upperBound=ranges.highest,
        numPartitions=ranges.tasks,
    )
    return reader.load().select("strain")


def append_jdbc_rows(rows: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Add lookup rows, such as those a run published, to a database table.

    Each task writes in a transaction of its own.  A task that is repeated
    after its commit got through writes its rows twice, so readers should
    take distinct rows.
    """
    target = rows.select("strain", "master_strain").write.format("jdbc")
    target.options(**properties, url=url, dbtable=quote_identifier(table)).mode("append").save()


def read_jdbc_sources(
    spark: SparkSession,
    url: str,
    tables: Iterable[str],
    properties: Mapping[str, str],
    column: str = "strain",
) -> dict[str, DataFrame]:
    """The distinct names of each source table, keyed by table name."""
    return {t: read_jdbc_names(spark, url, t, properties, column=column) for t in tables}
