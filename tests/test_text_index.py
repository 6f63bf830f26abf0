"""The stored text index finds what a search over all postings finds, from fewer blocks."""

import random

from pyspark.sql import functions as F

from sparkyard.operators import retrieval as R
from sparkyard.operators import text_index as X

FIELDS = ["title", "body"]
BOOSTS = {"title": 3.0}


def _texts(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]  # few words are frequent, most are rare
    docs = [(f"d{i:04d}", ("a", "b")[i % 5 == 0], " ".join(rng.choices(words, common, k=4)),
             " ".join(rng.choices(words, common, k=rng.randint(5, 40)))) for i in range(600)]
    docs += [("copy1", "a", "w1 w2", "w3"), ("copy2", "a", "w1 w2", "w3"), ("empty", "a", "", None), ("lost", None, "w1", "w1")]
    queries = [(i, ("a", "b")[i % 4 == 0], " ".join(rng.choices(words, common, k=6))) for i in range(40)]
    queries += [(40, "a", "w1 w2"), (41, "a", "unknown"), (42, "a", None), (43, "c", "w1"), (44, None, "w1"), (45, "a", "w7 W7 w7")]
    return (spark.createDataFrame(docs, "doc_id string, part string, title string, body string"),
            spark.createDataFrame(queries, "query_id long, part string, text string"))


def test_index_search_equals_search_over_all_postings(spark, workdir):
    docs, queries = _texts(spark)
    index = X.build_text_index(docs, "doc_id", FIELDS, f"{workdir}/index", "part")
    got = {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 9))
           for r in X.search_text_index(index, queries, BOOSTS, 5).collect()}
    want = {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 9))
            for r in R.bm25_search(docs, queries, "doc_id", FIELDS, BOOSTS, 5, filter_col="part").collect()}
    assert got == want
    assert {q for q, _ in got}.isdisjoint({41, 42, 43, 44})


def test_blocks_that_cannot_reach_the_top_are_not_read(spark, workdir):
    docs, queries = _texts(spark)
    index = X.build_text_index(docs, "doc_id", FIELDS, f"{workdir}/index", "part")
    terms = X.query_terms(queries)
    bounds = X.ranked_blocks(index, terms, BOOSTS)
    first = X.score_blocks(index, terms, bounds.filter(F.col("place") <= 5), BOOSTS, 5)
    later = bounds.filter(F.col("place") > 5).count()
    assert X.remaining_blocks(bounds, first, 5).count() < later / 2


def test_many_queries_find_the_same_without_a_row_per_query_and_block(spark, workdir, monkeypatch):
    docs, queries = _texts(spark)
    index = X.build_text_index(docs, "doc_id", FIELDS, f"{workdir}/index", "part")
    few = {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 9))
           for r in X.search_text_index(index, queries, BOOSTS, 5).collect()}
    monkeypatch.setattr(X, "RANKED_PAIRS", 0)
    monkeypatch.setattr(X, "ranked_blocks", None)  # must not be needed
    many = {(r.query_id, r["rank"]): (r.doc_id, round(r.score, 9))
            for r in X.search_text_index(index, queries, BOOSTS, 5).collect()}
    assert few == many
