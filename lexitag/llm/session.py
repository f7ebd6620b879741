"""Keep intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexitag.sources.shared_folder import shared_folder

__all__ = ["keep", "shared_folder"]


def keep(frame: DataFrame) -> DataFrame:
    """Compute a result once and read it from the shared folder from then on."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()
