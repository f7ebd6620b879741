"""Proposals, splits, groups of misspelt names and reach against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from lexitag.operators.asof import add_last_known
from lexitag.operators.components import connected_components
from lexitag.plans import curate, shelf
from lexitag.plans.incremental import run_incremental_match
from lexitag.plans.prune import prune_lookup_table
from lexitag.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import duckdb_rows, spark_bag
from tests.test_reports import save


def key(text: str | None) -> str:
    return re.sub("[^a-z0-9]", "", (text or "").lower())


def names_and_entries(spark, folder) -> tuple[set[str], set[str]]:
    names = set()
    for table in ("retail_menu", "retail_archive", "product_catalog"):
        names |= {row.strain for row in read_table(spark, folder, table, ["strain"]).distinct().collect()}
    entries = {row.strain for row in read_table(spark, folder, "master_strains", ["strain"]).collect()}
    return names - {None}, entries - {None, ""}


def made_up_tables(spark, folder):
    """Names made up of few syllables, so that entries overlap, repeat and contain one another."""
    rng = random.Random(51)
    name = lambda: rng.choice(["", "İ ", " "]) + rng.choice([" ", "-", " ", ""]).join(
        rng.choices(["ab", "abab", "Ba", "cab", "É", "kush", "1", "c", "Frost", "***"], k=rng.randint(0, 9))
    )
    save(spark, folder, "retail_menu", [{"strain": name()} for _ in range(300)] + [{"strain": None}])
    save(spark, folder, "retail_archive", [{"strain": name()} for _ in range(200)] + [{"strain": "ab" * 200}])
    save(spark, folder, "product_catalog", [{"strain": name()} for _ in range(50)])
    entries = ["ab", "aba", "bab", "cabab", "b", "abcab", "Ba", "", None, "ab", "kush1"]
    save(spark, folder, "master_strains", [{"strain": s} for s in entries])
    save(spark, folder, "strain_matches", [])
    return folder


@pytest.fixture(params=["sf0.01", "odd", "made up"])
def folder(request, spark, scratch):
    return made_up_tables(spark, scratch) if request.param == "made up" else data_dir(request.param)


def test_proposed_entries_equal_a_plain_count(spark, folder):
    names, entries = names_and_entries(spark, folder)
    unmatched = {name for name in names if key(name) and not any(entry in key(name) for entry in entries)}
    proposals = set()
    for name in unmatched:
        words = [key(word) for word in re.split(r"\s+", name)]
        proposals |= {"".join(words[i : i + n]) for i in range(len(words)) for n in (1, 2, 3)}
    keys = {key(name) for name in unmatched}
    counts = {p: sum(p in k for k in keys) for p in proposals if len(p) >= 5}
    expected = Counter((p, n) for p, n in counts.items() if n >= 3)
    assert spark_bag(curate.proposed_masters(spark, folder)) == expected


def best_split(name: str, entries: set[str]) -> tuple[list[str], str]:
    """The best of all splits, by trying every entry at every place."""
    longest = max(map(len, entries))

    @lru_cache(None)
    def best(start: int):
        if start == len(name):
            return 0, 0, ()
        ways = [best(start + 1)]
        for end in range(start + 1, min(len(name), start + longest) + 1):
            if name[start:end] in entries:
                covered, places, rest = best(end)
                ways.append((covered + end - start, places - 1, ((-start, end - start), *rest)))
        return max(ways)

    for start in range(len(name), 0, -1):  # keeps the recursion flat
        best(start)
    places = [(-start, -start + size) for start, size in best(0)[2]]
    rest = "".join(c for i, c in enumerate(name) if not any(a <= i < b for a, b in places))
    return [name[a:b] for a, b in places], rest


def test_names_are_split_in_the_best_way(spark, folder):
    names, entries = names_and_entries(spark, folder)
    found = curate.split_names_into_masters(spark, folder)
    assert found.columns == ["strain", "masters", "rest"]
    rows = {row.strain: (row.masters, row.rest) for row in found.collect()}
    assert rows == {k: best_split(k, entries) for k in map(key, names) if k}


def alike(names: set[str]) -> set[tuple[str, str]]:
    grams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names if len(name) > 2}
    holders = defaultdict(set)
    for name, own in grams.items():
        for gram in own:
            holders[gram].add(name)
    pairs = set()
    for name, own in grams.items():
        shared = Counter(other for gram in own for other in holders[gram] if other > name)
        pairs |= {(name, o) for o, n in shared.items() if 10 * n >= 7 * (len(own) + len(grams[o]) - n)}
    return pairs


@pytest.mark.parametrize("table", ["sf0.01", "odd", "made up"])
def test_names_that_are_alike_share_a_group(spark, scratch, table):
    folder = made_up_tables(spark, scratch) if table == "made up" else data_dir(table)
    names, entries = names_and_entries(spark, folder)
    pairs = alike({key(name) for name in names} - {""})
    exact = {node: node for pair in pairs for node in pair}
    for _ in exact:
        before = dict(exact)
        for a, b in pairs:
            exact[a] = exact[b] = min(exact[a], exact[b])
        if exact == before:
            break
    rows = curate.similar_name_groups(spark, folder).collect()
    group = {row.strain: row.group_name for row in rows}
    assert len(rows) == len(group)
    together = sum(a in group and group[a] == group.get(b) for a, b in pairs)
    assert together >= 0.95 * len(pairs)
    assert all(exact[name] == exact[first] for name, first in group.items())
    members = defaultdict(list)
    for name, first in group.items():
        members[first].append(name)
    assert all(first == min(own) and len(own) > 1 for first, own in members.items())
    assert all(row.matched == any(entry in row.strain for entry in entries) for row in rows)


def test_bit_maps_never_rule_out_shared_substrings(spark):
    rng = random.Random(54)
    names = sorted({"".join(rng.choices("abc1", k=rng.randint(3, 150))) for _ in range(60)})
    rows = spark.createDataFrame([(name, name[i : i + 3]) for name in names for i in range(len(name) - 2)], "name string, gram string")
    maps = rows.distinct().groupBy("name").agg(curate._gram_bits().alias("bits"))
    pairs = maps.crossJoin(maps.toDF("other", "other_bits"))
    bound = curate._most_shared(F.col("bits"), F.col("other_bits")).alias("bound")
    grams = {name: {name[i : i + 3] for i in range(len(name) - 2)} for name in names}
    found = pairs.select("name", "other", "bits.n", bound).collect()
    assert len(found) == len(names) ** 2
    assert all(len(grams[row.name]) == row.n for row in found)
    assert all(len(grams[row.name] & grams[row.other]) <= row.bound <= row.n for row in found)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    edges = [*chain, *[("hub", f"leaf{i}") for i in range(50)], ("x", "x"), ("b", "a"), ("a", "b")]
    found = connected_components(spark.createDataFrame(edges, "a string, b string"))
    expected = {f"n{i:03}": "n000" for i in range(61)} | {f"leaf{i}": "hub" for i in range(50)}
    assert dict(map(tuple, found.collect())) == expected | {"hub": "hub", "a": "a", "b": "a"}


def test_reach_of_any_range_of_months(spark, scratch):
    rng = random.Random(52)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(0, 700))
    rows = [
        {"store_license": f"S{rng.randrange(400)}", "listing_id": rng.randrange(3000), "snapshot_date": day(), "strain": name}
        for name in ["Blue Dream"] * 6000 + ["kush!"] * 300 + ["unknown", None]
    ]
    save(spark, scratch, "retail_archive", rows)
    lookup = [("bluedream", "dream"), ("bluedream", "blue"), ("kush", "kush"), ("kush", "kush"), ("kush", None), ("x", "")]
    save(spark, scratch, "strain_matches", [{"strain": s, "master_strain": m} for s, m in lookup])

    def exact(first, last):
        stores, listings = defaultdict(set), defaultdict(set)
        for row in rows:
            if first <= row["snapshot_date"].replace(day=1) <= last:
                for entry in {m for s, m in lookup if m and s == key(row["strain"])}:
                    stores[entry].add(row["store_license"])
                    listings[entry].add(row["listing_id"])
        return {entry: (len(stores[entry]), len(listings[entry])) for entry in stores}

    def close(found, expected):
        assert found.keys() == expected.keys()
        assert all(abs(a - b) <= 0.05 * b for k in found for a, b in zip(found[k], expected[k], strict=True))

    summaries = shelf.monthly_reach(spark, scratch).persist()
    for first, last in ((dt.date(2023, 3, 1), dt.date(2023, 3, 1)), (dt.date(2023, 2, 1), dt.date(2024, 5, 1))):
        found = shelf.reach_between(summaries, str(first), str(last)).collect()
        close({r.master_strain: (r.n_stores, r.n_listings) for r in found}, exact(first, last))
    trailing = defaultdict(dict)
    for row in shelf.strain_trailing_reach(spark, scratch).collect():
        trailing[row.month][row.master_strain] = row.n_stores, row.n_listings
    assert set(trailing) == {row["snapshot_date"].replace(day=1) for row in rows}
    for last, found in trailing.items():
        close(found, exact((last - dt.timedelta(330)).replace(day=1), last))


def test_trailing_reach_is_close_to_exact_counts(spark):
    sql = shelf._TAGGED_SQL + """
    SELECT master_strain, CAST(m AS DATE), count(DISTINCT store_license), count(DISTINCT listing_id)
    FROM (SELECT DISTINCT date_trunc('month', snapshot_date) AS m FROM retail_archive) JOIN tagged
      ON date_trunc('month', snapshot_date) BETWEEN m - INTERVAL 11 MONTH AND m GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in duckdb_rows(data_dir("sf0.01"), sql)}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in shelf.strain_trailing_reach(spark, data_dir("sf0.01")).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for k in found for a, b in zip(found[k], exact[k], strict=True))


def test_last_known_facts_equal_a_plain_lookup(spark):
    rng = random.Random(53)
    time = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 120, 6))
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), time()) for i in range(400)]
    facts = [(rng.choice([1, 1, 2, None]), time(), (rng.randrange(50), None if rng.random() < 0.2 else rng.random())) for _ in range(300)]
    asked = spark.createDataFrame(rows, "id long, key int, at timestamp")
    told = spark.createDataFrame(facts, "key int, known timestamp, fact struct<rank: int, price: double>")
    found = {r["id"]: r["fact"] and tuple(r["fact"]) for r in add_last_known(asked, told, "key", "at", "known", "fact").collect()}
    order = lambda fact: (fact[0], fact[1] is not None, fact[1] or 0)
    for i, key, at in rows:
        known = [fact for own, since, fact in facts if own == key is not None and since <= at]
        assert found[i] == max(known, key=order, default=None)
    assert len(found) == len(rows) and None in found.values()
