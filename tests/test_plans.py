"""Physical plans: JVM-only expressions, broadcast queries, pushed-down filters."""

import os

import pytest

from termlens.operators import search as S
from termlens.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_index_build_runs_without_python(spark, folder):
    plan = _plan(catalog.corpus_build(spark, folder).index)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in plan


def test_search_broadcasts_the_query(spark, folder):
    index = catalog.corpus_build(spark, folder).index
    plan = _plan(S.search(index, S.query_words(spark, ["Ge", "to"])))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_folded_search_pushes_the_key_filter(spark, folder, scratch_dir):
    path = f"{scratch_dir}/folded"
    catalog.write_folded_index(S.fold_index(catalog.corpus_build(spark, folder).index), path)
    scores = S.search_folded(spark.read.parquet(path), S.query_words(spark, ["Ge", "TO", "to"]))
    plan = _plan(scores)
    assert "In(term_key, [ge,to])" in plan, plan


def test_one_off_search_counts_only_reachable_terms(spark, folder):
    plan = _plan(catalog.top_k_search(spark, folder))
    assert "lower(term" in plan and " IN (" in plan


def test_stored_index_files_hold_disjoint_sorted_term_ranges(spark, folder, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from termlens.plans import jobs

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.write_index_table(catalog.corpus_build(spark, folder).index, f"{scratch_dir}/index")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for path in sorted(glob.glob(f"{scratch_dir}/index/part-*.parquet")):
        terms = pq.read_table(path, columns=["term"]).column("term").to_pylist()
        if terms:
            encoded = [t.encode("utf-8") for t in terms]
            assert encoded == sorted(encoded)
            ranges.append((encoded[0], encoded[-1]))
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo
