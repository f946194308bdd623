"""Text exports of the corpus read back exactly; rankings are numbered without gaps."""

import os

import pytest
from pyspark.sql import functions as F

from termlens.plans import catalog
from termlens.sources import layouts


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _lines_table(df):
    return df.select(F.lit("part").alias("part_file"), F.monotonically_increasing_id().alias("line_no"), "line")


def _writable(df, delimiter):
    return df.where(~layouts.ambiguous_doc_id(F.col("doc_id"), delimiter))


def test_index_text_round_trip(spark, folder):
    lines = catalog.export_index_text(spark, folder)
    back = layouts.valid_records(layouts.parse_layout(_lines_table(lines), "index"), ["term", "doc_id", "tfidf"])
    expected = _writable(catalog.corpus_build(spark, folder).index, layouts.INDEX_DELIMITER)
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_counts_text_round_trip(spark, folder):
    lines = catalog.export_counts_text(spark, folder)
    back = layouts.valid_records(layouts.parse_layout(_lines_table(lines), "counts"), ["term", "doc_id", "n"])
    expected = _writable(catalog.corpus_build(spark, folder).counts, layouts.COUNT_DELIMITER)
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_ranking_text_positions(spark, folder):
    rows = sorted((r.position, r.line) for r in catalog.export_ranking_text(spark, folder).collect())
    assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
    scores = [float(line.split("\t", 1)[0]) for _, line in rows]
    assert scores == sorted(scores, reverse=True)
