"""Streaming index maintenance over a landing folder of corpus files.

The landing folder receives Parquet files of landed corpus files, one row per
raw line: ``file_id bigint, path string, landed_at timestamp, byte_offset
bigint, line string``. A file without lines arrives as one row with a null
``line`` so that it still counts as a document.

Each micro-batch tokenizes only its own lines and merges the result into
versioned stores (:mod:`termlens.streaming.store`):

* ``counts``  ``term, doc_id, n`` - occurrences; a later file with an
  existing base name adds to its document;
* ``dfs``     ``term, df``        - documents per term, raised by new pairs;
* ``docs``    ``doc_id``          - documents seen, empty ones included.

Only keys touched by the batch are read back (semi-joins on the batch's own
keys) and only changed rows are written. The TF-IDF weights of all rows
depend on ``n_docs``, which changes whenever a document arrives, so they are
not rewritten per batch: :func:`current_index` computes them from the stores, and
:func:`store_index` writes them when a run ends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlens.functions.text import base_name, drop_one_trailing_cr, is_hidden, split_lines
from termlens.operators.index import idf_of
from termlens.operators.terms import count_terms, tokenize
from termlens.streaming import store

LANDING_SCHEMA = "file_id bigint, path string, landed_at timestamp, byte_offset bigint, line string"
COUNTS = "term string, doc_id string, n bigint"
DFS = "term string, df bigint"
DOCS = "doc_id string"


def _paths(state_dir: str) -> dict[str, str]:
    return {name: os.path.join(state_dir, name) for name in ("counts", "dfs", "docs", "_progress")}


def batch_lines(batch: DataFrame) -> DataFrame:
    """``doc_id, line`` of the visible files of a landed batch (lines split again)."""
    visible = batch.withColumn("doc_id", base_name(F.col("path"))).where(~is_hidden(F.col("doc_id")))
    return visible.where(F.col("line").isNotNull()).select(
        "doc_id", F.explode(split_lines(drop_one_trailing_cr(F.col("line")))).alias("line")
    )


def merge_batch(batch: DataFrame, batch_id: int, state_dir: str, with_index_parts: bool) -> None:
    """Merge one landed micro-batch into the stores."""
    spark = batch.sparkSession
    paths = _paths(state_dir)
    batch = batch.persist()
    try:
        added = count_terms(tokenize(batch_lines(batch))).persist()
        # Most documents are new, so the few that are not leave little of the store to be shuffled. Their names
        # are counted here, so that Spark knows their size when it plans the join.
        names = added.select("doc_id").distinct().persist()
        names.count()
        before = store.read_before(spark, paths["counts"], batch_id, COUNTS).join(names, "doc_id", "left_semi")
        old = store.latest(before.join(added.select("term", "doc_id"), ["term", "doc_id"], "left_semi"),
                           ["term", "doc_id"], ["n"])
        merged = (
            added.alias("a")
            .join(old.alias("o"), ["term", "doc_id"], "left")
            .select("term", "doc_id", (F.col("a.n") + F.coalesce(F.col("o.n"), F.lit(0))).alias("n"),
                    F.col("o.n").isNull().alias("is_new"))
        ).persist()
        store.write_merged_batch(
            merged.select("term", "doc_id", "n"), paths["counts"], batch_id, COUNTS, ["term", "doc_id"], ["n"]
        )
        if with_index_parts:
            new_pairs = merged.where("is_new").groupBy("term").agg(F.count(F.lit(1)).alias("added"))
            old_df = store.latest(
                store.read_before(spark, paths["dfs"], batch_id, DFS).join(new_pairs.select("term"), "term", "left_semi"),
                ["term"], ["df"],
            )
            dfs = new_pairs.join(old_df, "term", "left").select(
                "term", (F.col("added") + F.coalesce(F.col("df"), F.lit(0))).alias("df")
            )
            store.write_merged_batch(dfs, paths["dfs"], batch_id, DFS, ["term"], ["df"])
            docs = (
                batch.select(base_name(F.col("path")).alias("doc_id"))
                .where(~is_hidden(F.col("doc_id")))
                .distinct()
                .join(store.read_before(spark, paths["docs"], batch_id, DOCS).select("doc_id"), "doc_id", "left_anti")
                .withColumn("seen", F.lit(True))
            )
            store.write_merged_batch(docs, paths["docs"], batch_id, f"{DOCS}, seen boolean", ["doc_id"], ["seen"])
        for kept in (merged, names, added):
            kept.unpersist()
    finally:
        batch.unpersist()


def start(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    with_index_parts: bool,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start the merge stream over everything landed so far and keep progress in ``state_dir``.

    Runs with ``availableNow``: every file present at start is processed, in
    micro-batches of ``files_per_batch`` landing files, and the query stops.
    With None all of them are one micro-batch: each has a fixed cost, and one
    landing may consist of many files.
    Rerunning with the same ``state_dir`` resumes after the last committed batch.
    """
    paths = _paths(state_dir)
    stream = store.landed_files(spark, LANDING_SCHEMA, files_per_batch).parquet(landing_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, state_dir, with_index_parts))
        .option("checkpointLocation", paths["_progress"])
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``term, doc_id, n`` as of the last committed micro-batch."""
    return store.current(spark, _paths(state_dir)["counts"], COUNTS, ["term", "doc_id"], ["n"])


def current_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """``term, doc_id, tfidf`` from the stores, with the current ``n_docs``."""
    paths = _paths(state_dir)
    counts = current_counts(spark, state_dir)
    dfs = store.current(spark, paths["dfs"], DFS, ["term"], ["df"])
    n_docs = (
        store.current(spark, paths["docs"], f"{DOCS}, seen boolean", ["doc_id"], ["seen"])
        .agg(F.count(F.lit(1)).cast("bigint"))
        .scalar()
    )
    return counts.join(dfs, "term").select(
        "term", "doc_id", ((1 + F.log10(F.col("n"))) * idf_of(F.col("df"), n_docs)).alias("tfidf")
    )


def store_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """Write the weights as of the last micro-batch to ``index/upto=<batch>``; returns the stored table.

    Doing so again after a stop replaces the same folder.
    """
    last = store.last_batch(spark, _paths(state_dir)["counts"])
    path = os.path.join(state_dir, "index", f"upto={last}")
    current_index(spark, state_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def count_terms_stream(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Run the count stream to the end of what has landed; return the stored counts."""
    query = start(spark, landing_dir, state_dir, with_index_parts=False)
    query.awaitTermination()
    return current_counts(spark, state_dir)


def index_stream(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Run the index stream to the end of what has landed; return the index as stored then."""
    query = start(spark, landing_dir, state_dir, with_index_parts=True)
    query.awaitTermination()
    return store_index(spark, state_dir)
