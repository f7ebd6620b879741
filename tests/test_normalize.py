"""Matching keys: full Unicode lower-casing, then ASCII letters and digits only."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexitag.functions import is_key_shaped, lower_name, match_position, name_key, strip_non_alnum


def py_key(s: str) -> str:
    return re.sub("[^a-zA-Z0-9]", "", s.lower())


# Raw names made up for the test, with deliberately messy spellings.
EDGE_NAMES = [
    "Blue Dream",
    "BLUE-DREAM!",
    "İce",
    "Straße",
    "大麻",
    "Crème Brûlée",
    "  Mystery 7 ",
    "***",
    "",
    "OG Kush #18 - 3.5g",
    "Sour Diesel (Vape)",
    "🌿 Kush 🌿",
    "ΣΟΦΙΑ",
    "KELVIN K",
    "tab\tand\nnewline",
]


def test_keys_match_python_rule(spark):
    df = spark.createDataFrame([(s,) for s in EDGE_NAMES] + [(None,)], "strain string")
    got = {r.strain: r.key for r in df.select("strain", name_key("strain").alias("key")).collect()}
    assert got[None] is None
    for s in EDGE_NAMES:
        assert got[s] == py_key(s), s
    assert got["İce"] == "ice"
    assert got["Straße"] == "strae"
    assert got["大麻"] == ""


def test_lowercase_is_full_unicode(spark):
    df = spark.createDataFrame([(s,) for s in EDGE_NAMES] + [(None,)], "strain string")
    got = {r.strain: r.lowered for r in df.select("strain", lower_name("strain").alias("lowered")).collect()}
    assert got[None] is None
    for s in EDGE_NAMES:
        assert got[s] == s.lower(), s
    assert got["İce"] == "i̇ce"
    assert got["Straße"] == "straße"


def test_strip_keeps_case_and_deletes_accents(spark):
    df = spark.createDataFrame([("Crème Brûlée",), ("A-b_C.9",), ("大麻",)], "s string")
    got = [r.x for r in df.select(strip_non_alnum("s").alias("x")).collect()]
    assert got == ["CrmeBrle", "AbC9", ""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=30))
def test_key_is_idempotent_and_matches_python(spark, names):
    df = spark.createDataFrame([(s,) for s in names], "s string")
    rows = df.select("s", name_key("s").alias("k"), name_key(name_key("s")).alias("kk")).collect()
    for r in rows:
        assert r.k == py_key(r.s)
        assert r.kk == r.k


def test_key_shape_and_positions(spark):
    df = spark.createDataFrame(
        [("abcabc", "bc"), ("abc", ""), ("abc", "x"), ("abc", None), ("a%c", "%")], "n string, m string"
    )
    rows = df.select(match_position("n", "m").alias("p"), is_key_shaped("m").alias("k")).collect()
    assert [r.p for r in rows] == [1, 0, -1, None, 1]
    assert [r.k for r in rows] == [True, True, True, None, False]
