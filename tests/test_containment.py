"""The containment join against a plain Python substring loop."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lexitag.operators import candidate_pairs, containment, containment_join


def brute(names, masters, how="inner"):
    out = Counter()
    for n in set(names):
        hit = False
        for m in masters:
            if m is not None and m in n:
                out[(n, m)] += 1
                hit = True
        if how == "left" and not hit:
            out[(n, "")] += 1
    return out


def run(spark, names, masters, **kw):
    ndf = spark.createDataFrame([(n,) for n in set(names)], "strain string")
    mdf = spark.createDataFrame([(m,) for m in masters], "master_strain string")
    return Counter(tuple(r) for r in containment_join(ndf, mdf, **kw).collect())


CASES = [
    (["bluedream", "bluedreamxogkush", "frogkush", "mystery7"], ["bluedream", "dream", "ogkush", "kush", "kush", "Sour Diesel"]),
    (["abc"], [None]),
    (["abc"], []),
    (["abc"], ["", "b"]),
    (["abab"], ["ab"]),
    (["ab"], ["a", "ab", "abcde"]),
    (["abc"], ["a_c", "a.c", "%"]),
    (["a", "b"], ["", ""]),
]


def test_edge_cases(spark):
    for names, masters in CASES:
        for how in ("inner", "left"):
            want = brute(names, masters, how)
            for gram in (1, 2, 4):
                assert run(spark, names, masters, how=how, gram_length=gram) == want, (names, masters, how, gram)


def test_shuffled_salted_index_when_not_broadcast(spark):
    for names, masters in CASES:
        want = brute(names, masters, "left")
        for salts in (1, 3):
            got = run(spark, names, masters, how="left", broadcast_max_rows=0, skew_salts=salts)
            assert got == want, (names, masters, salts)


alphabet = st.sampled_from("abc%_")


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.text(alphabet, min_size=0, max_size=9), min_size=1, max_size=25),
    st.lists(st.one_of(st.none(), st.text(alphabet, max_size=5)), max_size=12),
    st.integers(min_value=1, max_value=5),
)
def test_index_equals_python_loop(spark, names, masters, gram):
    assert run(spark, names, masters, how="left", gram_length=gram) == brute(names, masters, "left")


def test_candidates_cover_every_match(spark):
    names = ["moushryrbatch1", "shyxkush", "zz"]
    masters = ["moushryr", "shyx", "kush", "batch", "zzz"]
    ndf = spark.createDataFrame([(n,) for n in names], "strain string")
    mdf = spark.createDataFrame([(m,) for m in masters], "master_strain string")
    cands = set(tuple(r) for r in candidate_pairs(ndf, mdf, gram_length=3).collect())
    assert set(brute(names, masters)) <= cands


def test_plan_has_no_nested_loop_or_python(spark):
    ndf = spark.createDataFrame([("abc",)], "strain string")
    mdf = spark.createDataFrame([("b",), ("abcd",)], "master_strain string")
    plan = containment_join(ndf, mdf, how="left")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_entries_with_much_text_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(containment, "BROADCAST_MAX_BYTES", 10)
    monkeypatch.setitem(containment_join.__kwdefaults__, "skew_salts", 2)
    ndf = spark.createDataFrame([("longer name",), ("x",)], "strain string")
    mdf = spark.createDataFrame([("longer",), ("name",), ("onger",)], "master_strain string")
    joined = containment_join(ndf, mdf, how="left")
    assert "_salt" in joined._jdf.queryExecution().executedPlan().toString()
    want = {("longer name", "longer"), ("longer name", "name"), ("longer name", "onger"), ("x", "")}
    assert {tuple(r) for r in joined.collect()} == want
