"""Laws that hold for any corpus."""

import math
import os

import pytest
from pyspark.sql import functions as F

from termlens.plans import catalog


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return catalog.corpus_build(spark, os.path.join(data_dir, "sf0.001"))


def test_document_frequency_bounds(build):
    n_docs = build.n_docs.collect()[0].n_docs
    row = build.vocabulary.agg(F.min("df").alias("lo"), F.max("df").alias("hi"), F.min("idf").alias("idf")).collect()[0]
    assert 1 <= row.lo and row.hi <= n_docs
    assert row.idf >= math.log10(2) - 1e-12


def test_counts_sum_to_tokens_and_index_covers_counts(build):
    assert build.counts.agg(F.sum("n")).collect()[0][0] == build.tokens.count()
    assert build.index.count() == build.counts.count()
    assert build.index.where(F.col("tfidf") <= 0).count() == 0


def test_collection_laws(spark, data_dir):
    row = catalog.collection_stats(spark, os.path.join(data_dir, "sf0.001")).collect()[0]
    assert row.n_index_rows >= row.n_terms
    assert row.n_files == row.n_hidden + catalog.visible_files(
        catalog.table(spark, os.path.join(data_dir, "sf0.001"), "corpus_files")
    ).count()
    assert 0 <= row.n_empty_docs <= row.n_docs
