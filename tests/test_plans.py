"""Plan shape: built-in expressions only, and no all-pairs join anywhere."""

from __future__ import annotations

import pytest

from lexitag.operators.stage_counts import pending_with_counts
from lexitag.plans import audits, curate, estimates, market, refine, rematch, shared_tables, shelf, stages
from lexitag.plans.context import MatchContext
from tests.conftest import data_dir

QUERIES = [
    (name, fn)
    for module in (stages, audits, shared_tables, estimates, market, refine, rematch, curate, shelf)
    for name, fn in sorted(vars(module).items())
    if callable(fn)
    and getattr(fn, "__module__", None) == module.__name__
    and not name.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "folder")
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "NestedLoopJoin")


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_python_and_no_all_pairs_join(spark, name, query):
    df = query(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_scans_read_only_the_name_column(spark):
    df = stages.anti_join_seen(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<strain:string>" in plan or "struct<strain:string>" in plan
    assert "listing_id" not in plan and "unit_price" not in plan


SPELLING_FIRST = [
    stages.normalize_vocabulary,
    stages.filter_nonempty,
    stages.anti_join_seen,
    stages.containment_left_join,
    audits.name_spelling_variants,
    audits.dropped_raw_names,
    audits.misses_by_source,
    audits.master_usage,
    audits.lookup_coverage,
    audits.listing_lookup_tags,
    audits.catalog_master_tags,
    audits.incremental_vs_rebuild_diff,
    shared_tables.entry_part_tagging,
    market.master_price_history,
    refine.most_specific_matches,
    estimates.approx_vocabulary_counts,
]


def _regex_on_scan_rows(plan: str) -> bool:
    """True if a regular expression runs between a scan and its first aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "FileScan" not in line and "Scan parquet" not in line:
            continue
        if "regexp_replace" in line:
            return True
        for above in reversed(lines[:i]):
            if any(w in above for w in ("HashAggregate", "Exchange", "Union", "Join", "FileScan")):
                break
            if "regexp_replace" in above:
                return True
    return False


@pytest.mark.parametrize("query", SPELLING_FIRST, ids=[q.__name__ for q in SPELLING_FIRST])
def test_names_are_keyed_per_spelling_not_per_row(spark, query):
    df = query(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not _regex_on_scan_rows(plan)


def test_per_row_keys_are_detected(spark):
    from pyspark.sql import functions as F

    from lexitag.functions import name_key
    from lexitag.sources.tables import read_table

    rows = read_table(spark, data_dir("sf0.001"), "retail_menu", ["strain"])
    per_row = rows.select(name_key("strain").alias("k")).where(F.col("k") != "").distinct()
    assert _regex_on_scan_rows(per_row._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("query", [stages.containment_left_join, audits.incremental_vs_rebuild_diff])
def test_names_are_keyed_and_matched_once(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    assert sum("transform(sequence(" in line for line in lines) == 1
    assert sum("regexp_replace" in line and "Project" in line for line in lines) == 1


def test_products_of_a_popular_name_are_shared_out(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = audits.catalog_master_tags(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    top = plan[plan.index("SortMergeJoin") :].splitlines()[0]
    assert "_salt" in top


def test_stage_counts_read_each_table_once(spark):
    ctx = MatchContext(spark, data_dir("sf0.001"))
    found = pending_with_counts(ctx.source_frames(), ctx.state())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 4  # three sources and the lookup table
    counts = stages.run_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert counts.count("FileScan") == 1 and "master_strains" in counts
    assert not _regex_on_scan_rows(plan)


def test_shelf_rows_are_computed_once_for_both_uses(spark):
    df = shelf.strain_shelf_periods(spark, data_dir("sf0.001"))
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [shelf.strain_shelf_periods, market.master_price_history])
def test_archive_rows_are_dealt_out_before_they_are_aggregated(spark, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "listing_id" in line]
    assert scans
    for scan in scans:
        first = next(line for line in reversed(lines[:scan]) if "Exchange" in line or "Aggregate" in line)
        assert "Exchange" in first


def test_substrings_are_compared_once_for_each_pair(spark):
    names = spark.createDataFrame([("abcdef",), ("abcdefg",)], "strain string")
    plan = curate.alike_pairs(names)._jdf.queryExecution().executedPlan().toString().splitlines()
    compared = [i for i, line in enumerate(plan) if "transform(sequence(" in line]
    assert compared and compared[-1] < next(i for i, line in enumerate(plan) if "Aggregate" in line)
