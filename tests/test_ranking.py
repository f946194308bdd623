"""Ranking of saved scores: numeric descending order, ties by document name."""

from termlens.plans import jobs


def _lines(spark, rows):
    return spark.createDataFrame(
        [("part-r-00000", i, line) for i, line in enumerate(rows)], "part_file string, line_no bigint, line string"
    )


def test_worked_example(spark, scratch_dir):
    lines = _lines(spark, ["a\t1.0987", "b\t0.898765", "c\t1.4234", "d\t1.065"])
    ranked = jobs.rank_saved_scores_job(spark, lines, f"{scratch_dir}/out", f"{scratch_dir}/q")
    got = [(r.position, r.score, r.doc_id) for r in ranked.orderBy("position").collect()]
    assert got == [(1, 1.4234, "c"), (2, 1.0987, "a"), (3, 1.065, "d"), (4, 0.898765, "b")]
    import glob

    text = []
    for part in sorted(glob.glob(f"{scratch_dir}/out/part-*")):
        with open(part, encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == ["1.4234\tc", "1.0987\ta", "1.065\td", "0.898765\tb"]


def test_numeric_order_ties_and_corrupt(spark, scratch_dir):
    lines = _lines(spark, ["x\t9.5", "y\t10.5", "b\t2.0", "a\t2.0", "", "bad\toops", "nodelim 3.0", "s\t 1.5 "])
    ranked = jobs.rank_saved_scores_job(spark, lines, f"{scratch_dir}/out", f"{scratch_dir}/q")
    got = [(r.score, r.doc_id) for r in ranked.orderBy("position").collect()]
    assert got == [(10.5, "y"), (9.5, "x"), (2.0, "a"), (2.0, "b"), (1.5, "s")]
    quarantined = sorted(r.line for r in spark.read.parquet(f"{scratch_dir}/q").collect())
    assert quarantined == ["bad\toops", "nodelim 3.0"]


def test_positions_over_many_partitions(spark, scratch_dir):
    rows = [f"d{i:05d}\t{(i * 7919) % 1000 / 10}" for i in range(3000)]
    lines = _lines(spark, rows).repartition(6)
    ranked = jobs.rank_saved_scores_job(spark, lines, f"{scratch_dir}/out", f"{scratch_dir}/q", single_file=False)
    got = [(r.position, r.score, r.doc_id) for r in ranked.collect()]
    expected = sorted(((float(r.split("\t")[1]), r.split("\t")[0]) for r in rows), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, s, d) for i, (s, d) in enumerate(expected)]
    import glob

    parts = sorted(glob.glob(f"{scratch_dir}/out/part-*"))
    text = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == [f"{s}\t{d}" for s, d in expected]
