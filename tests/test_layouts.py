"""Saved text layouts: parsing, quarantine and exact round trips."""

import pytest
from pyspark.sql import functions as F

from termlens.sources import layouts

TERMS = ["#", "!#", "######", "&#", "&#&#&", ",\t;", "   ", '"', "=", " "]
IDS = ["a.txt", "k=v.txt", "b c.txt"]


def _lines(spark, rows):
    return spark.createDataFrame(
        [("part-r-00000", i, line) for i, line in enumerate(rows)], "part_file string, line_no bigint, line string"
    )


@pytest.mark.parametrize("layout,value", [("index", "tfidf"), ("tf", "tf")])
def test_round_trip_awkward_terms(spark, scratch_dir, layout, value):
    rows = [(t, d, 1.0e-4) for t in TERMS for d in IDS]
    table = spark.createDataFrame(rows, f"term string, doc_id string, {value} double")
    lines, rejects = layouts.index_lines(table) if layout == "index" else layouts.tf_lines(table)
    assert rejects.count() == 0
    out = f"{scratch_dir}/{layout}"
    layouts.write_text(lines, out)
    back = layouts.parse_layout(layouts.read_text_lines(spark, out), layout)
    got = sorted((r.term, r.doc_id, r[value]) for r in layouts.valid_records(back, ["term", "doc_id", value]).collect())
    assert got == sorted(rows)
    text = {r.value for r in spark.read.text(out).collect()}
    assert "!######a.txt\t1.0E-4" in text if layout == "index" else True


def test_parse_index_lines(spark):
    rows = [
        "fox#####a.txt\t0.5",
        "",
        "no delimiter",
        "fox#####a.txt\toops",
        "fox#####a.txt\tNaN",
        "fox#####a.txt\tInfinity",
        "fox#####a.txt\t1,5",
        "#####a.txt\t1.0",
        "a######b\t 2.5E-3 ",
        "a\tb#####c.txt\t1",
        "fox#####a.txt 0.5",
    ]
    parsed = layouts.parse_layout(_lines(spark, rows), "index").orderBy("line_no").collect()
    status = [r.status for r in parsed]
    assert status == ["valid", "empty", "corrupt", "corrupt", "corrupt", "corrupt", "corrupt",
                      "corrupt", "valid", "valid", "corrupt"]
    assert (parsed[8].term, parsed[8].doc_id, parsed[8].tfidf) == ("a#", "b", 0.0025)
    assert (parsed[9].term, parsed[9].doc_id, parsed[9].tfidf) == ("a\tb", "c.txt", 1.0)


def test_parse_scores(spark):
    rows = ["a.txt\t0.5", "b c.txt\t 1.5 ", "x 2.0", "n\tn/a", "\t1.0", "t\tab\t3"]
    parsed = layouts.parse_layout(_lines(spark, rows), "scores").orderBy("line_no").collect()
    assert [r.status for r in parsed] == ["valid", "valid", "corrupt", "corrupt", "corrupt", "valid"]
    assert parsed[1].score == 1.5
    # the document is everything before the last tab
    assert (parsed[5].doc_id, parsed[5].score) == ("t\tab", 3.0)


def test_ambiguous_names_are_rejected(spark):
    table = spark.createDataFrame(
        [("x", "#a.txt", 1.0), ("x", "&a", 1.0), ("x", "", 1.0), ("x", "a#####b", 1.0), ("x", "ok.txt", 1.0)],
        "term string, doc_id string, tfidf double",
    )
    lines, rejects = layouts.index_lines(table)
    assert [r.line for r in lines.collect()] == ["x#####ok.txt\t1.0"]
    assert rejects.count() == 4


def test_existing_path_is_refused(spark, scratch_dir):
    lines = spark.createDataFrame([("a",)], "line string")
    layouts.write_text(lines, f"{scratch_dir}/out")
    with pytest.raises(Exception):
        layouts.write_text(lines, f"{scratch_dir}/out")


def test_count_layout_writes_integers(spark):
    counts = spark.createDataFrame([("red", "a.txt", 3)], "term string, doc_id string, n bigint")
    lines, _ = layouts.count_lines(counts)
    assert lines.collect()[0].line == "red&#&#&a.txt\t3"
    back = layouts.parse_layout(_lines(spark, ["red&#&#&a.txt\t3"]), "counts").collect()[0]
    assert (back.term, back.doc_id, back.n) == ("red", "a.txt", 3)


def test_failfast_mode_raises_on_corrupt_lines(spark):
    from termlens.plans import jobs

    good = _lines(spark, ["fox#####a.txt\t0.5", ""])
    assert jobs.import_saved(spark, good, "index", mode="failfast").count() == 1
    bad = _lines(spark, ["fox#####a.txt\t0.5", "fox#####a.txt\toops"])
    with pytest.raises(ValueError, match="oops"):
        jobs.import_saved(spark, bad, "index", mode="failfast")
    assert jobs.import_saved(spark, bad, "index").count() == 1
