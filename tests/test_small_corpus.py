"""A four-document corpus with hand-computed counts, weights and rankings."""

import math

import pytest

from termlens.operators import search as S
from termlens.plans import jobs

DOCS = [("a.txt", "red fox, red hen\nred"), ("b.txt", "Red fox"), ("c.txt", "hen hen Hen!"), ("d.txt", "")]

EXPECTED_INDEX = {
    ("!", "c.txt"): 0.698970,
    (",", "a.txt"): 0.698970,
    ("Hen", "c.txt"): 0.698970,
    ("Red", "b.txt"): 0.698970,
    ("fox", "a.txt"): 0.477121,
    ("fox", "b.txt"): 0.477121,
    ("hen", "a.txt"): 0.477121,
    ("hen", "c.txt"): 0.620749,
    ("red", "a.txt"): 1.032463,
}

RANKINGS = [
    (["red"], [("a.txt", 1.032463), ("b.txt", 0.698970)]),
    (["hen"], [("c.txt", 1.319719), ("a.txt", 0.477121)]),
    (["RED", "fox"], [("a.txt", 1.509585), ("b.txt", 1.176091)]),
    (["fox"], [("a.txt", 0.477121), ("b.txt", 0.477121)]),
    (["fox", "wolf"], [("a.txt", 0.477121), ("b.txt", 0.477121)]),
    (["fox", "fox"], [("a.txt", 0.954243), ("b.txt", 0.954243)]),
    (["!"], [("c.txt", 0.698970)]),
    (["red fox"], []),
    ([","], [("a.txt", 0.698970)]),
    ([], []),
]


@pytest.fixture(scope="module")
def build(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, text string")
    return jobs.table_build(docs)


def test_index(build):
    got = {(r.term, r.doc_id): r.tfidf for r in build.index.collect()}
    assert set(got) == set(EXPECTED_INDEX)
    for key, value in EXPECTED_INDEX.items():
        assert got[key] == pytest.approx(value, abs=1e-6)


def test_empty_document_counts(build):
    assert build.n_docs.collect()[0].n_docs == 4
    stats = {(r.term, r.doc_id): r for r in build.statistics.collect()}
    assert stats[("fox", "a.txt")].idf == pytest.approx(math.log10(1 + 4 / 2))


def test_counts_sum_to_tokens(build):
    assert sum(r.n for r in build.counts.collect()) == build.tokens.count()


@pytest.mark.parametrize("words,expected", RANKINGS)
def test_rankings(spark, build, words, expected):
    ranked = S.ranked_search(build.index, S.query_words(spark, words))
    got = [(r.doc_id, r.score) for r in ranked.collect()]
    assert [d for d, _ in got] == [d for d, _ in expected]
    for (_, s), (_, e) in zip(got, expected):
        assert s == pytest.approx(e, abs=1e-6)


def test_scores_add_over_concatenated_queries(spark, build):
    def scores(words):
        df = S.search(build.index, S.query_words(spark, words))
        return {r.doc_id: r.score for r in df.collect()}

    left, right, both = scores(["red"]), scores(["hen", "!"]), scores(["red", "hen", "!"])
    for doc, value in both.items():
        assert value == pytest.approx(left.get(doc, 0) + right.get(doc, 0))


def test_top_k_and_breakdown(spark, build):
    words = S.query_words(spark, ["hen", "HEN", "red"])
    top = S.top_k(S.search(build.index, words), 2).collect()
    assert [(r.rank, r.doc_id) for r in top] == [(1, "c.txt"), (2, "a.txt")]
    parts = S.score_breakdown(build.index, words).collect()
    per_doc = {}
    for r in parts:
        per_doc[r.doc_id] = per_doc.get(r.doc_id, 0) + r.contribution
    full = {r.doc_id: r.score for r in S.search(build.index, words).collect()}
    assert per_doc.keys() == full.keys()
    for doc in full:
        assert per_doc[doc] == pytest.approx(full[doc])


def test_batch_search_matches_single_searches(spark, build):
    queries = spark.createDataFrame(
        [(1, ["red"]), (2, ["RED", "fox"]), (3, None), (4, []), (5, ["wolf"]), (6, ["fox", "fox"])],
        "query_id bigint, words array<string>",
    )
    got = S.batch_search(S.fold_index(build.index), queries, 10).collect()
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    assert set(by_query) == {1, 2, 6}
    assert [d for _, d, _ in sorted(by_query[2])] == ["a.txt", "b.txt"]
    assert sorted(by_query[6])[0][2] == pytest.approx(0.954243, abs=1e-6)


def test_partitioning_does_not_change_index(spark, build):
    base = sorted((r.term, r.doc_id, round(r.tfidf, 12)) for r in build.index.collect())
    docs = spark.createDataFrame(DOCS, "doc_id string, text string").repartition(7)
    again = sorted((r.term, r.doc_id, round(r.tfidf, 12)) for r in jobs.table_build(docs).index.collect())
    assert base == again
