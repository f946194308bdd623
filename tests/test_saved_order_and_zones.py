"""Returned order of rankings, and refreshes outside UTC."""

import os
import time

import pytest
from pyspark.sql import functions as F

from termlens.plans import catalog


def test_rankings_come_back_in_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for ranked in (catalog.rank_saved_scores_job(spark, folder), catalog.index_search_rank_job(spark, folder)):
            scores = [r.score for r in ranked.collect()]
            assert len(scores) > 100
            assert all(a >= b - 1e-9 for a, b in zip(scores, scores[1:]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_query_keeps_the_id_type(spark, data_dir):
    found = catalog.documents_top_k_search(spark, os.path.join(data_dir, "sf0.001"), [])
    assert found.schema["doc_id"].dataType.simpleString() == "bigint" and found.count() == 0


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_refresh_outside_utc_equals_full_build(spark, data_dir, monkeypatch, zone):
    folder = os.path.join(data_dir, "sf0.001")
    full = catalog.corpus_build(spark, folder).index.select("term", "doc_id", F.round("tfidf", 9))
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        fresh = catalog.refresh_index_with_new_files(spark, folder).select("term", "doc_id", F.round("tfidf", 9))
        assert fresh.exceptAll(full).count() == full.exceptAll(fresh).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()
