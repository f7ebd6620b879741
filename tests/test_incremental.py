"""The incremental job: golden run, history modes, no-op reruns, failures."""

from __future__ import annotations

import os
import threading
from collections import Counter

import pytest

from lexitag.operators import build_vocabulary, union_sources
from lexitag.plans.incremental import (
    rebuild_lookup_table,
    run_incremental_match,
)
from lexitag.plans import stages

# Names, dictionary and lookup rows below are made up for the test.
RETAIL = ["Blue Dream", "blue dream", "OG Kush #18", "Sour Diesel", "Sour Diesel"]
HISTORICAL = ["BLUE-DREAM!", "Blue Dream x OG Kush", "***", "Sour Diesel"]
PRODUCT = ["Crème Brûlée", "Frog Kush", "  Mystery 7 ", "", None]
MASTER = ["bluedream", "dream", "ogkush", "kush", "kush", "Sour Diesel", "cremebrulee", None]
STATE = [("ogkush18", "ogkush"), ("ogkush18", "kush"), ("retired", "")]
DELTA = [
    ("bluedream", "bluedream"), ("bluedream", "dream"),
    ("bluedreamxogkush", "bluedream"), ("bluedreamxogkush", "dream"),
    ("bluedreamxogkush", "kush"), ("bluedreamxogkush", "kush"), ("bluedreamxogkush", "ogkush"),
    ("frogkush", "kush"), ("frogkush", "kush"), ("frogkush", "ogkush"),
    ("crmebrle", ""), ("mystery7", ""), ("sourdiesel", ""),
]


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "strain string")


def raw(spark):
    return union_sources([names(spark, RETAIL), names(spark, HISTORICAL), names(spark, PRODUCT)])


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_vocabulary(spark):
    got = sorted(r.strain for r in build_vocabulary(raw(spark)).collect())
    assert got == ["bluedream", "bluedreamxogkush", "crmebrle", "frogkush", "mystery7", "ogkush18", "sourdiesel"]


def _write_folder(spark, folder):
    def table(name, df):
        df.write.parquet(f"{folder}/{name}.parquet")

    table("retail_menu", names(spark, RETAIL))
    table("retail_archive", names(spark, HISTORICAL))
    table("product_catalog", names(spark, PRODUCT))
    table("master_strains", names(spark, MASTER))
