"""Incremental refresh equals a full build; estimates stay within their bounds."""

import os

import pytest
from pyspark.sql import functions as F

from termlens.operators import approx
from termlens.plans import catalog
from termlens.sources.corpus import visible_files


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_estimates_within_bounds(spark, folder):
    build = catalog.corpus_build(spark, folder)
    est = approx.approx_distinct_terms(build.tokens).collect()[0]
    n_terms = build.counts.select("term").distinct().count()
    n_pairs = build.counts.count()
    assert abs(est.distinct_terms - n_terms) <= 0.02 * n_terms
    assert abs(est.distinct_pairs - n_pairs) <= 0.02 * n_pairs

    n_docs = build.n_docs.collect()[0].n_docs
    exact = {r.term: r.df for r in build.document_frequency.collect()}
    for r in approx.document_frequency_estimate(build).collect():
        assert exact[r.term] <= r.df_est <= exact[r.term] + 0.001 * n_docs

    files = catalog.table(spark, folder, "corpus_files")
    lengths = approx.document_lengths(build, visible_files(files))
    values = sorted(r.n_tokens for r in lengths.collect())
    assert len(values) == n_docs
    for r in approx.approx_length_quantiles(spark, lengths).collect():
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_query_word_popularity_is_exact_top(spark, folder):
    queries = catalog.log_queries(spark, folder)
    got = approx.query_word_popularity(queries).collect()
    words = [w.lower() for r in queries.where(F.col("words").isNotNull()).collect() for w in r.words]
    counts = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    for r in got:
        assert r.count_est == counts[r.word_key]
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    listed = {r.word_key for r in got}
    assert all(w in listed for w, c in counts.items() if c > kth)


def test_top_terms_by_df_estimate_bound(spark, folder):
    build = catalog.corpus_build(spark, folder)
    n_docs = build.n_docs.collect()[0].n_docs
    exact = {r.term: r.df for r in build.document_frequency.collect()}
    got = {r.term: r.df_est for r in approx.top_terms_by_df_estimate(build).collect()}
    assert len(got) == min(100, len(exact))
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    for term, df in exact.items():
        if df > kth + 0.001 * n_docs:
            assert term in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * n_docs
