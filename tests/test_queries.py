"""Every query with stated SQL equals it on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import hashlib
import re

import pytest

from lexitag.plans import audits, estimates, market, refine, rematch, shared_tables, shelf, stages
from tests.conftest import data_dir
from tests.helpers import duckdb_bag, duckdb_rows, spark_bag

PAIRS = []
for _module in (stages, audits, shared_tables, market, refine, rematch, shelf):
    for _name in sorted(dir(_module)):
        if _name.endswith("_SQL") and not _name.startswith("_") and _name != "MATCH_STAGES_SQL":
            _fn = getattr(_module, _name[:-4].lower())
            PAIRS.append((_name[:-4].lower(), _fn, getattr(_module, _name)))

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_equals_sql(spark, folder, name, query, sql):
    path = data_dir(folder)
    assert spark_bag(query(spark, path)) == duckdb_bag(path, sql)


def test_sorted_queries_come_back_sorted(spark):
    path = data_dir("sf0.01")
    vocab = [r.strain for r in stages.sort_vocabulary(spark, path).collect()]
    assert vocab == sorted(vocab) and len(vocab) == len(set(vocab))
    want = [tuple(r) for r in duckdb_rows(path, stages.SORT_MATCHES_SQL)]
    got = [tuple(r) for r in stages.sort_matches(spark, path).collect()]
    assert got == want


def test_lowercase_names_follow_python_lower(spark):
    rows = stages.lowercase_names(spark, data_dir("odd")).collect()
    assert rows
    for r in rows:
        assert r.lowered == (None if r.strain is None else r.strain.lower())


def test_estimates_within_five_percent(spark):
    path = data_dir("sf0.01")
    got = {r.stage: r.n_estimate for r in estimates.approx_vocabulary_counts(spark, path).collect()}
    key = "regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g')"
    exact = {}
    for t in ("retail_menu", "retail_archive", "product_catalog"):
        sql = f"SELECT count(DISTINCT {key}) FROM {t} WHERE strain IS NOT NULL AND {key} <> ''"
        exact[t] = duckdb_rows(path, sql)[0][0]
    exact["vocabulary"] = len(duckdb_rows(path, stages.NORMALIZE_VOCABULARY_SQL))
    exact["pending"] = len(duckdb_rows(path, stages.ANTI_JOIN_SEEN_SQL))
    assert set(got) == set(exact)
    for stage, n in exact.items():
        assert abs(got[stage] - n) <= 0.05 * n, stage


def test_review_sample_is_a_bag_subset_of_hits(spark):
    path = data_dir("sf0.01")
    hits = duckdb_bag(path, stages.CONTAINMENT_MATCHES_SQL)
    sample = spark_bag(estimates.sample_match_review(spark, path))
    assert sum(sample.values()) == min(1000, sum(hits.values()))
    assert not (sample - hits)


def test_document_words_are_the_first_by_md5(spark):
    from lexitag.sources.tables import read_table

    docs = read_table(spark, data_dir("sf0.001"), "documents", ["text"])
    words = [r.master_strain for r in shared_tables.document_words(shared_tables.document_pieces(docs), 50).collect()]
    assert len(words) == 50
    texts = [r.text for r in docs.where("text is not null").collect()]
    keys = {re.sub("[^a-z0-9]", "", word.lower()) for text in texts for word in text.split()}
    by_digest = sorted((k for k in keys if 6 <= len(k) <= 12), key=lambda k: hashlib.md5(k.encode()).hexdigest())
    assert sorted(words) == sorted(by_digest[:50])


def test_index_candidates_hold_every_match(spark):
    path = data_dir("sf0.01")
    hits = duckdb_bag(path, stages.CONTAINMENT_MATCHES_SQL)
    candidates = spark_bag(stages.index_candidate_pairs(spark, path))
    assert not (hits - candidates)
