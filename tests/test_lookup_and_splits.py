"""Lookups in a stored index skip what cannot hold a key; large text files are read in splits."""

import os
import random

from pyspark.sql import functions as F

from termlens.plans import catalog
from termlens.plans.lookup import look_up, row_group_bounds
from termlens.sources.layouts import read_text_lines


def test_lookup_skips_no_group_with_the_key(spark, scratch_dir):
    rows = [(f"{c}{i:04}", f"d{i}", 0.5, 1) for c in "abéz" for i in range(3000)] + [("b0007", "x", 1.5, 1)]
    folded = spark.createDataFrame(rows, "term_key string, doc_id string, weight double, n_variants bigint")
    folded.orderBy("term_key", "doc_id").repartitionByRange(4, "term_key").sortWithinPartitions("term_key").write.option(
        "parquet.block.size", 8192
    ).option("parquet.page.size.row.check.min", 10).option("parquet.block.size.row.check.min", 10).parquet(f"{scratch_dir}/index")
    index = spark.read.parquet(f"{scratch_dir}/index")
    groups = row_group_bounds(index)
    found = {r.term_key: r for r in look_up(index, ["B0007", "b0007", None, "É0001", "none", "zz"], f"{scratch_dir}/rows").collect()}
    assert {k: (r.n_docs, r.weight_sum) for k, r in found.items()} == {"b0007": (2, 2.0), "é0001": (1, 0.5), "none": (0, 0.0), "zz": (0, 0.0)}
    assert spark.read.parquet(f"{scratch_dir}/rows").count() == 3
    for key, row in found.items():
        holding = sum(low <= key.encode() <= high for _, low, high in groups)
        assert (row.n_files, row.n_row_groups) == (4, len(groups)) and row.n_row_groups_skipped == len(groups) - holding
        assert row.n_docs == 0 or holding >= 1
        assert row.n_files_skipped >= 3
    assert look_up(index, [None], f"{scratch_dir}/nothing").count() == 0


def test_lookup_in_the_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = catalog.index_lookup_by_term_range(spark, folder, ["The", "license"]).collect()
    whole = catalog.folded_term_index(spark, folder)
    for row in found:
        expected = whole.where(F.col("term_key") == row.term_key).agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
        assert row.n_docs == expected[0] and abs(row.weight_sum - expected[1]) < 1e-9


def test_line_numbers_across_splits(spark, scratch_dir):
    rng = random.Random(1)
    expected = {}
    os.makedirs(f"{scratch_dir}/saved/deep")
    for name, folder in (("part-0", "saved"), ("part-1", "saved/deep"), ("part-2", "saved"), ("part-3", "saved")):
        lines = ["x" * rng.randrange(40) for _ in range(0 if name == "part-3" else 3000)]
        ends = [rng.choice(["\n", "\r\n"]) for _ in lines]
        with open(f"{scratch_dir}/{folder}/{name}", "w", newline="") as file:
            file.write("".join(a + b for a, b in zip(lines, ends, strict=True)))
        expected |= {(name, i): line for i, line in enumerate(lines)}
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000")
    try:
        found = read_text_lines(spark, f"{scratch_dir}/saved")
        assert found.rdd.getNumPartitions() > 1 and found.select("line").count() == len(expected)
        assert {(r.part_file, r.line_no): r.line for r in found.collect()} == expected
    finally:
        spark.conf.set(setting, before)
