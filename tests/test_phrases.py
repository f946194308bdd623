"""Phrases in lines: few places are shuffled, and numbers that collide change nothing."""

import pytest

from termlens.operators import phrases as P


@pytest.mark.parametrize("numbers", [1, P.PAIR_NUMBERS])
def test_places_that_begin_no_phrase_drop_out_before_the_join(spark, monkeypatch, numbers):
    monkeypatch.setattr(P, "PAIR_NUMBERS", numbers)
    lines = spark.createDataFrame([("a", "red fox, hen fox hen"), ("b", "Fox Hen fox"), ("c", "hen")], "doc_id string, line string")
    log = spark.createDataFrame([(["fox hen", "fox"],), (["FOX  hen", "hen, red"],)], "words array<string>")
    counts = P.count_phrases(lines, P.logged_phrases(log))
    assert sorted(map(tuple, counts.collect())) == [("fox hen", "a", 1), ("fox hen", "b", 1)]
    assert "LeftSemi" in counts._jdf.queryExecution().optimizedPlan().toString()
