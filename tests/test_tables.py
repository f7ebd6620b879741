"""Reading source tables and placing the commit log."""

from __future__ import annotations

import pytest
from lexitag.sources.tables import read_table, read_table_or_empty


def test_an_absent_column_fails_and_an_absent_table_is_empty(spark, scratch):
    spark.createDataFrame([("OG Kush",)], "strain_name string").write.parquet(f"{scratch}/master_strains.parquet")
    with pytest.raises(ValueError, match="master_strains .* strain"):
        read_table(spark, scratch, "master_strains", ["strain"])
    assert read_table_or_empty(spark, scratch, "strain_matches").count() == 0
