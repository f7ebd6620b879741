"""Read named tables from a folder of Parquet tables.

A folder holds one table per name, stored as ``<folder>/<name>.parquet`` (a
file or a directory of part files).  Every read uses the declared schema and
selects only the columns asked for, so the scan reads just those columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitag.sources.schemas import SCHEMAS, SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(spark: SparkSession, path: str, columns: Sequence[str], name: str | None = None) -> None:
    """Fail if Parquet data lacks a column; the error calls the data ``name``.

    With a declared schema Spark would read an absent column as nulls.
    """
    stored = {column.lower() for column in spark.read.parquet(path).columns}
    absent = [column for column in columns if column.lower() not in stored]
    if absent:
        raise ValueError(f"{name or path} has no column {', '.join(absent)}")


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read table ``name`` with its declared schema, optionally projecting.

    A missing table, an absent column or one of the wrong type raises; callers
    that treat a missing table as empty use :func:`read_table_or_empty`.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(folder, name)
    require_columns(spark, path, columns or declared.names, f"table {name} in {folder}")
    df = spark.read.schema(declared).parquet(path)
    return df.select(*columns) if columns else df


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a directory on its file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table_or_empty(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`read_table`, but an absent table reads as zero rows.

    Only absence is forgiven: a table that exists but cannot be read (bad
    files, wrong types, no permission) still fails the caller.
    """
    if not path_exists(spark, table_path(folder, name)):
        df = empty_frame(spark, SCHEMAS[name])
        return df.select(*columns) if columns else df
    return read_table(spark, folder, name, columns)


def source_names(
    spark: SparkSession,
    folder: str,
    sources: Iterable[str] = SOURCE_TABLES,
    column: str = "strain",
) -> dict[str, DataFrame]:
    """The raw name column of each source table, keyed by table name."""
    return {s: read_table(spark, folder, s, [column]) for s in sources}
