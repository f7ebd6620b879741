"""Reports and jobs on small tables with results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lexitag.plans import audits, market, refine, rematch
from lexitag.sources.schemas import SCHEMAS
from tests.helpers import spark_bag

OLD, NEW = dt.datetime(2024, 1, 5), dt.datetime(2024, 8, 5)
KEYS = {"retail_menu": "listing_id", "retail_archive": "listing_id", "product_catalog": "product_id"}


def save(spark, folder, name, rows):
    schema = SCHEMAS[name]
    rows = [tuple(row.get(field) for field in schema.names) for row in rows]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def tables(spark, scratch):
    """Names with every kind of lookup state: matched, unmatched, erased and unknown."""
    names = {
        "retail_menu": ["Blue Dream", "blue-dream", None, "!!", "New Kush"],
        "retail_archive": ["Frog", "Erased Kush", "Mystery"],
        "product_catalog": ["Mystery", "BLUE DREAM"],
    }
    for name, spellings in names.items():
        save(spark, scratch, name, [{KEYS[name]: i, "strain": s} for i, s in enumerate(spellings)])
    masters = [("bluedream", OLD), ("kush", OLD), ("dream", NEW), ("Frog", OLD), (None, OLD)]
    save(spark, scratch, "master_strains", [{"strain": s, "added_at": at} for s, at in masters])
    lookup = [
        ("bluedream", "bluedream"), ("frog", ""), ("erasedkush", None), ("gone", "kush"), ("gone", ""),
        (None, "kush"), ("Bad Name", ""),
    ]
    save(spark, scratch, "strain_matches", [{"strain": s, "master_strain": m} for s, m in lookup])
    return scratch


def test_coverage_counts_rows_by_state(spark, tables):
    assert set(spark_bag(audits.lookup_coverage(spark, tables))) == {
        ("retail_menu", "matched", 2), ("retail_menu", "dropped", 2), ("retail_menu", "unknown", 1),
        ("retail_archive", "unmatched", 1), ("retail_archive", "erased", 1), ("retail_archive", "unknown", 1),
        ("product_catalog", "unknown", 1), ("product_catalog", "matched", 1),
    }


def test_anomalies_name_the_broken_rule(spark, tables):
    assert set(spark_bag(audits.state_anomalies(spark, tables))) == {
        (None, "kush", "null_strain", 1), ("Bad Name", "", "not_normalised", 1),
        ("gone", "kush", "not_contained", 1), ("gone", "kush", "mixed_markers", 1), ("gone", "", "mixed_markers", 1),
    }


def test_misses_say_who_offers_them(spark, tables):
    assert set(spark_bag(audits.misses_by_source(spark, tables))) == {("mystery", False, True, True)}


def test_missing_matches_of_handled_names(spark, tables):
    found = {r[:2] for r in spark_bag(audits.rematch_candidates(spark, tables))}
    assert found == {("bluedream", "dream"), ("erasedkush", "kush")}
    assert set(spark_bag(rematch.rematch_after_master_change(spark, tables))) == {("bluedream", "dream")}


def test_fragments_and_near_misses(spark, scratch):
    names = ["foobar12", "foo x foobar", "abab", "northern lights", "nrthernlights", "zz northernlightz", "northernxlights"]
    for name, key in KEYS.items():
        save(spark, scratch, name, [{key: i, "strain": s} for i, s in enumerate(names)] if name == "retail_menu" else [])
    masters = ["foo", "foobar", "aba", "bab", "northernlights"]
    save(spark, scratch, "master_strains", [{"strain": s} for s in masters])
    save(spark, scratch, "strain_matches", [])
    best = set(spark_bag(refine.most_specific_matches(spark, scratch)))
    assert best == {
        ("foobar12", "foobar"), ("fooxfoobar", "foo"), ("fooxfoobar", "foobar"), ("abab", "aba"), ("abab", "bab"),
        ("northernlights", "northernlights"), ("nrthernlights", ""), ("zznorthernlightz", ""), ("northernxlights", ""),
    }
    near = set(spark_bag(refine.near_miss_suggestions(spark, scratch)))
    assert near == {(name, "northernlights") for name in ("nrthernlights", "zznorthernlightz", "northernxlights")}


def test_offers_count_only_current_listings(spark, scratch):
    menu = [
        (1, "s1", "Blue Dream", 9.0, OLD), (1, "s1", "BLUE dream", 12.0, NEW), (1, "s1", "BLUE dream", 12.0, NEW),
        (2, "s1", "bluedream!", float("nan"), OLD), (3, "s2", "bluedream", 11.0, OLD), (3, "s2", None, 1.0, NEW),
        (4, "s3", "Blue Dream Kush", 5.0, OLD),
    ]
    columns = ("listing_id", "store_license", "strain", "unit_price", "loaded_at")
    save(spark, scratch, "retail_menu", [dict(zip(columns, row, strict=True)) for row in menu])
    products = [(1, "Blue-Dream"), (2, "kush"), (3, "other"), (4, None)]
    save(spark, scratch, "product_catalog", [{"product_id": i, "strain": s} for i, s in products])
    save(spark, scratch, "master_strains", [{"strain": s} for s in ("bluedream", "bluedream", "kush", "")])
    assert set(spark_bag(market.product_retail_offers(spark, scratch))) == {(1, 2, 1, 12.0), (2, 0, 0, None)}
