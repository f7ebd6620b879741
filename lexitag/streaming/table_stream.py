"""Read a stored table as a stream, and notice files that lack a column.

A stream is read with the declared schema, which turns an absent column into
nulls.  A batch of such rows would add nothing and be recorded as done, and its
files would never be read again.  So every row carries the file it comes from, and
a file without a single value in a needed column has its own schema looked at.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.sources.schemas import SCHEMAS
from lexitag.sources.tables import is_directory, require_columns, table_path

SOURCE_FILE = "source_file"


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream with its declared schema.

    A table stored as a directory is streamed file by file; a table stored as
    one file is picked out of its folder with a file-name filter.  Rows have one
    more column, ``source_file``.
    """
    path = table_path(folder, name)
    try:
        require_columns(spark, path, SCHEMAS[name].names, f"table {name} in {folder}")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file has arrived yet
            raise
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        rows = reader.parquet(path)
    else:
        rows = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return rows.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))


def pick_columns(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The needed columns of a stream, with the source file if it has one."""
    return stream.select(*columns, *[c for c in stream.columns if c == SOURCE_FILE])


def check_files(batch: DataFrame, columns: Sequence[str]) -> None:
    """Fail if a file of the batch lacks one of the columns."""
    if SOURCE_FILE not in batch.columns:
        return
    unfilled = reduce(Column.__or__, [F.count(column) == 0 for column in columns])
    files = batch.groupBy(SOURCE_FILE).agg(unfilled.alias("unfilled")).where("unfilled").select(SOURCE_FILE)
    for row in files.collect():
        require_columns(batch.sparkSession, unquote(row[SOURCE_FILE]), columns)
