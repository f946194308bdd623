"""Hot documents and hot terms: results stay exact when adaptive execution splits them."""

import collections
import math

import pytest

from termlens.operators.terms import tokenize
from termlens.plans import jobs


@pytest.fixture()
def skew_settings(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_document_and_term(spark, skew_settings):
    # made-up corpus: one document holds most lines, "." is in every document
    docs = [("hot.txt", "\n".join(f"w{i % 7} . hot" for i in range(3000)))]
    docs += [(f"d{i}.txt", f"w{i % 11} . x{i}") for i in range(400)]
    df = spark.createDataFrame(docs, "doc_id string, text string").repartition(16)
    build = jobs.table_build(df)

    counts = collections.Counter()
    for doc, text in docs:
        for line in text.split("\n"):
            for term in line.split(" "):
                counts[(term, doc)] += 1
    got = {(r.term, r.doc_id): r.n for r in build.counts.collect()}
    assert got == dict(counts)

    n_docs = len(docs)
    dfs = collections.Counter(term for term, _ in counts)
    index = {(r.term, r.doc_id): r.tfidf for r in build.index.collect()}
    assert len(index) == len(counts)
    for (term, doc), n in counts.items():
        want = (1 + math.log10(n)) * math.log10(1 + n_docs / dfs[term])
        assert index[(term, doc)] == pytest.approx(want)
    assert tokenize(build.lines).count() == sum(counts.values())


def test_log_index_equals_the_full_index_on_log_words(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from termlens.functions.casing import fold_key
    from termlens.operators.search import fold_index
    from termlens.plans import catalog

    folder = os.path.join(data_dir, "sf0.001")
    queries = catalog.log_queries(spark, folder)
    narrowed = catalog._log_folded_index(catalog.corpus_build(spark, folder), queries)
    keys = queries.select(F.explode("words").alias("w")).select(fold_key(F.col("w")).alias("term_key")).distinct()
    full = fold_index(catalog.corpus_build(spark, folder).index).join(keys, "term_key", "left_semi")
    cols = ["term_key", "doc_id", "weight", "n_variants"]
    rows = lambda df: sorted((r.term_key, r.doc_id, round(r.weight, 9), r.n_variants) for r in df.select(*cols).collect())
    assert rows(narrowed) == rows(full)
    assert len(rows(full)) > 0


def test_a_table_in_one_row_group_is_tokenized_by_several_tasks(spark, scratch_dir):
    from pyspark.sql import functions as F

    # the test's table is small, so what counts as a task's share must be too
    keys = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    spark.range(4000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("line")).coalesce(1).write.parquet(scratch_dir + "/t")
    rows = spark.read.parquet(scratch_dir + "/t")
    files = rows.select(F.col("id").alias("file_id"), F.concat(F.lit("/a/"), "id").alias("path"))
    lines = rows.select(F.col("id").alias("file_id"), F.lit(0).alias("byte_offset"), "line")
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        for build in (jobs.table_build(rows, "id", "line"), jobs.listing_build(files, lines)):
            tasks = build.lines.groupBy(F.spark_partition_id().alias("task")).count().collect()
            assert len(tasks) > 4 and sum(t["count"] for t in tasks) == 4000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_larger_texts_have_more_tasks_and_not_larger_ones(spark, monkeypatch):
    from pyspark.sql import functions as F

    from termlens.sources import corpus

    monkeypatch.setattr(corpus, "TASK_TEXT", 10_000)
    for n in (5_000, 20_000):
        lines = spark.range(n).select(F.lit(1).alias("file_id"), (F.col("id") * 101).alias("byte_offset"), F.repeat(F.lit("a"), 100).alias("line"))
        tasks = [r["count"] for r in corpus.dealt_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == n
        # a share is 100 lines; stretches of one large file are dealt out by a hash
        assert len(tasks) > n / 200 and max(tasks) <= 1_000


def test_counts_of_larger_texts_are_added_up_in_more_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from termlens.sources import corpus

    monkeypatch.setattr(corpus, "TASK_TEXT", 10_000)
    files = spark.createDataFrame([(1, "/a/x"), (2, "/b/x"), (3, "/b/y")], "file_id long, path string")
    lines = spark.range(30_000).select((F.col("id") % 3 + 1).alias("file_id"), (F.col("id") * 11).alias("byte_offset"), F.concat(F.lit("w"), F.col("id") + 10_000).alias("line"))
    counts = jobs.listing_build(files, lines).counts
    tasks = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 30_000 and len(tasks) > 15 and max(tasks) < 2_500
