import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendloom.llm import postings, queries
from spendloom.llm.lexical_search import Ranking, rank_documents
from tests.llm.corpus import (
    assert_equals_sql,
    make_edge_case_rows,
    documents,
    generate_prose,
)


def reference_tokenize(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercased)


def brute_force_bm25(docs, items, k, k1=8, b=90):
    term_freqs = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    term_freqs = [(doc_id, tf) for doc_id, tf in term_freqs if tf]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    ranked = []
    for item_id in {key for key, _ in items if key is not None}:
        query_terms = {
            term
            for key, text in items
            if key == item_id
            for term in reference_tokenize(text)
        }
        scores = []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * n_docs // total_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & tf.keys()
            )
            scores += [(-score, doc_id)] * (score > 0)
        ranked += [
            (item_id, rank, doc_id, -s)
            for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(ranked)


def collect_rankings(spark, docs, items, k, ranking=Ranking()):
    items_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return sorted(
        map(
            tuple,
            rank_documents(documents(spark, docs), items_df, k, ranking).collect(),
        )
    )


@given(st.lists(st.text() | st.text("aZ09 _-\n\x00\x7f\x80É中"), min_size=1))
def test_tokenizes_runs_of_alphanumeric_and_non_ascii_characters(texts):
    assert postings.term_lists(pa.array(texts)).to_pylist() == [
        reference_tokenize(t) for t in texts
    ]


@pytest.mark.parametrize(
    "ranking",
    [
        Ranking(shard_documents=70, block_items=8),
        Ranking(k1_tenths=0, b_pct=100, owners=4),
        Ranking(k1_tenths=12, b_pct=75, owners=1),
    ],
    ids=["many lanes", "saturated terms", "one owner"],
)
def test_ranking_matches_brute_force_with_many_duplicate_documents(spark, ranking):
    rng = random.Random(3)
    docs = [
        (
            doc_id,
            f"everywhere {generate_prose(doc_id, rng.randint(1, 60)) if doc_id % 3 else generate_prose(0, 30)}",
        )
        for doc_id in rng.sample(range(-400, 400), 800)
    ]
    items = [(n, f"Everywhere {generate_prose(n, 1 + n % 12)}") for n in range(30)] + [
        (30, generate_prose(0, 9))
    ]
    expected = brute_force_bm25(docs, items, 4, ranking.k1_tenths, ranking.b_pct)
    assert collect_rankings(spark, docs, items, 4, ranking) == expected


def test_term_filter_false_positives_do_not_affect_ranking(spark, monkeypatch):
    match_all_filter = postings.TermFilter.of(spark.sql("SELECT 'x' AS term"))
    match_all_filter.words[:] = 2**64 - 1
    monkeypatch.setattr(postings.TermFilter, "of", lambda _: match_all_filter)
    docs = [(n, generate_prose(n)) for n in range(50)]
    items = [(1, generate_prose(1, 5))]
    assert collect_rankings(spark, docs, items, 3) == brute_force_bm25(docs, items, 3)


def test_handles_edge_case_documents_and_queries(spark):
    rows = make_edge_case_rows()
    items = [*rows, (90, "unheard-of"), (91, "É école")]
    assert (
        collect_rankings(spark, rows, items, 20)
        == brute_force_bm25(rows, items, 20)
        != []
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?!")], [(1, "a")])],
)
def test_returns_no_rows_when_either_input_has_no_terms(spark, docs, items):
    assert collect_rankings(spark, docs, items, 3) == []


def test_query_matches_reference_sql(spark, small_data):
    actual_df = queries.benchmark_matches(spark, small_data)
    assert_equals_sql(actual_df, queries.BENCHMARK_MATCHES_SQL, small_data)
