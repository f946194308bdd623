"""Batch jobs that read a corpus or saved files and write their results.

Every job takes its output paths as arguments and refuses a path that already
exists. A result that feeds several outputs is written once as a Parquet table
in the shared folder (``spark.checkpoint.dir``), which both avoids recomputing
it and cuts the lineage so a lost executor does not replay the whole job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.operators.index import IndexBuild, tfidf
from termlens.operators.search import TIE_DECIMALS, query_words, search
from termlens.session import fresh_dir
from termlens.sources import layouts
from termlens.sources.corpus import (
    dealt_lines,
    listing_corpus_size,
    listing_lines,
    stretch,
    table_corpus_size,
    table_lines,
    text_tasks,
)


def listing_build(files: DataFrame, lines: DataFrame) -> IndexBuild:
    """Index build over a file listing (``file_id, path, ...``) and its raw lines.

    The lines are dealt out in tasks of bounded size first, see :func:`termlens.sources.corpus.dealt_lines`.
    """
    tasks = text_tasks(lines, "line")
    return IndexBuild(
        listing_lines(files, dealt_lines(lines, tasks)).select("doc_id", "file_id", stretch().alias("stretch"), "line"),
        listing_corpus_size(files),
        tasks,
    )


def table_build(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> IndexBuild:
    """Index build over a document table, one document per row, dealt out as in :func:`listing_build`."""
    tasks = text_tasks(docs, text_col)
    even = docs.select(id_col, text_col).repartition(tasks, id_col)
    return IndexBuild(table_lines(even, id_col, text_col), table_corpus_size(docs), tasks)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    This cuts the lineage like a checkpoint, but stores compressed columns, so
    the outputs that read it again scan only the columns they need.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_with_rejects(
    pair: tuple[DataFrame, DataFrame], out_path: str, reject_path: str | None
) -> None:
    lines, rejects = pair
    layouts.write_text(lines, out_path)
    rejects.write.mode("errorifexists").parquet(reject_path or out_path.rstrip("/") + ".rejects")


def count_terms_job(build: IndexBuild, out_path: str, reject_path: str | None = None) -> DataFrame:
    """Count each term in each document; save the count layout.

    Returns ``term, doc_id, n`` for every pair, including pairs of documents
    whose names the text layout cannot carry (those go to ``reject_path``).
    """
    counts = checkpointed(build.counts)
    _write_with_rejects(layouts.count_lines(counts), out_path, reject_path)
    return counts


def term_frequency_job(build: IndexBuild, out_path: str, reject_path: str | None = None) -> DataFrame:
    """Log-scaled term frequency of each term in each document; save the TF layout."""
    tf = checkpointed(build.tf)
    _write_with_rejects(layouts.tf_lines(tf), out_path, reject_path)
    return tf


def build_index_job(build: IndexBuild, out_path: str, reject_path: str | None = None) -> DataFrame:
    """TF-IDF index of a corpus; save the index layout.

    One plan from lines to weights: no TF table is written in between.
    """
    index = checkpointed(build.index)
    _write_with_rejects(layouts.index_lines(index), out_path, reject_path)
    return index


def write_index_table(index: DataFrame, path: str) -> None:
    """Save an index as a Parquet table laid out for lookups by term.

    Rows are range-partitioned and sorted by ``term``, so each file covers a
    term range and its row-group statistics let a filtered scan skip the rest.
    """
    index.orderBy("term", "doc_id").write.mode("errorifexists").parquet(path)


def documents_index_job(docs: DataFrame, table_path: str) -> DataFrame:
    """TF-IDF index of a document table, written as a Parquet table; returns it read back."""
    write_index_table(table_build(docs).index, table_path)
    return docs.sparkSession.read.parquet(table_path)


def import_saved(
    spark: SparkSession,
    lines: DataFrame,
    layout: str,
    table_path: str | None = None,
    quarantine_path: str | None = None,
    mode: str = "permissive",
) -> DataFrame:
    """Typed rows of the valid lines of a saved layout, repeats kept.

    ``lines`` holds ``part_file, line_no, line`` (see
    :func:`termlens.sources.layouts.read_text_lines`). Corrupt lines go to
    ``quarantine_path`` with their file and line number; empty lines are
    skipped. With ``table_path`` the typed rows are also saved as Parquet.
    With ``mode="failfast"`` any corrupt line raises instead, naming the first.
    """
    value = {"index": "tfidf", "tf": "tf", "counts": "n", "scores": "score"}[layout]
    keys = ["doc_id", value] if layout == "scores" else ["term", "doc_id", value]
    parsed = layouts.parse_layout(lines, layout)
    if mode == "failfast":
        bad = layouts.corrupt_records(parsed).limit(1).collect()
        if bad:
            raise ValueError(f"corrupt {layout} line {bad[0].part_file}:{bad[0].line_no}: {bad[0].line!r}")
    elif mode != "permissive":
        raise ValueError(f"unknown mode {mode!r}")
    if table_path is None and quarantine_path is None:
        return layouts.valid_records(parsed, ["part_file", "line_no", *keys])
    parsed = checkpointed(parsed)
    valid = layouts.valid_records(parsed, ["part_file", "line_no", *keys])
    if quarantine_path is not None:
        layouts.corrupt_records(parsed).write.mode("errorifexists").parquet(quarantine_path)
    if table_path is not None:
        valid.write.mode("errorifexists").parquet(table_path)
        return spark.read.parquet(table_path)
    return valid


def resume_index_from_tf(
    spark: SparkSession,
    tf_lines: DataFrame,
    n_docs: int | DataFrame,
    out_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Finish an interrupted index build from its saved TF table.

    ``n_docs`` is the file count of the interrupted run. Every valid posting
    is weighted, repeats kept; ``df`` counts postings of a term. The index is
    written in the index layout; rerunning into a new path gives the same lines.
    """
    tf_table = import_saved(spark, tf_lines, "tf", quarantine_path=quarantine_path)
    index = checkpointed(tfidf(tf_table.select("term", "doc_id", "tf"), n_docs))
    _write_with_rejects(layouts.index_lines(index), out_path, None)
    return index


def search_saved_index_job(
    spark: SparkSession,
    index_lines: DataFrame,
    words: Sequence[str],
    out_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Score the documents of a saved index for ``words``; save ``doc<TAB>score`` lines."""
    index = import_saved(spark, index_lines, "index", quarantine_path=quarantine_path)
    scores = checkpointed(search(index.select("term", "doc_id", "tfidf"), query_words(spark, words)))
    _write_with_rejects(layouts.score_lines(scores), out_path, None)
    return scores


def ranking_with_positions(ranking: DataFrame, tie_decimals: int | None = None) -> DataFrame:
    """``position, score, doc_id``: 1-based rank order positions, computed distributedly.

    The ranking is range-partitioned by the sort key; each partition numbers
    its rows locally and adds the row count of all earlier partitions (a table
    with one row per partition, broadcast back). With ``tie_decimals`` scores
    equal to that many decimals tie (for sums of weights, whose last bits
    depend on summation order).
    """
    key = F.col("score") if tie_decimals is None else F.round("score", tie_decimals)
    order = [F.desc("_key"), F.asc("doc_id")]
    ordered = (
        ranking.select("score", "doc_id")
        .withColumn("_key", key)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    ordered = checkpointed(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id()
        )
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_before") + F.col("_local") - F.col("_first") + 1).alias("position"),
        "score",
        "doc_id",
    )


def rank_saved_scores_job(
    spark: SparkSession,
    score_lines: DataFrame,
    out_path: str,
    quarantine_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Order saved scores from highest to lowest; save ``score<TAB>doc`` lines in order.

    The ranking is written as part files, each a contiguous range of ranks,
    whose names follow rank order: read in name order they are one ordered
    text. ``single_file`` writes one file instead, through a single task, for
    rankings known to be small. Returns ``position, score, doc_id``.
    """
    scores = import_saved(spark, score_lines, "scores", quarantine_path=quarantine_path)
    ranked = checkpointed(ranking_with_positions(scores.select("doc_id", "score")))
    write_ranking_text(ranked, out_path, single_file)
    return ranked


def writable_ranking(scores: DataFrame) -> DataFrame:
    """Scores whose document names a ranking line can carry (no tab, CR or LF)."""
    return scores.where(~F.col("doc_id").rlike("[\\t\\r\\n]"))


def export_ranking_job(
    spark: SparkSession, score_lines: DataFrame, out_path: str, quarantine_path: str
) -> DataFrame:
    """Rank saved scores and write them as ordered text of ``score<TAB>doc`` lines.

    Documents whose names hold a tab, CR or LF are refused before ranking, so
    ``position`` is the line number in the written file. Returns ``position, line``.
    """
    scores = import_saved(spark, score_lines, "scores", quarantine_path=quarantine_path)
    ranked = checkpointed(ranking_with_positions(writable_ranking(scores.select("doc_id", "score"))))
    write_ranking_text(ranked, out_path)
    return ranking_lines(ranked)


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """``position, line`` with ``line = score<TAB>doc_id``; names with tab, CR or LF refused."""
    return writable_ranking(ranked).select(
        "position",
        F.concat(F.col("score").cast("string"), F.lit("\t"), F.col("doc_id")).alias("line"),
    )


def write_ranking_text(ranked: DataFrame, out_path: str, single_file: bool = False) -> None:
    """Write ``score<TAB>doc`` lines in rank order (see :func:`rank_saved_scores_job`)."""
    lines = ranking_lines(ranked)
    if single_file:
        lines = lines.repartition(1)
    else:
        lines = lines.repartitionByRange("position")
    lines.sortWithinPartitions("position").select("line").write.mode("errorifexists").text(out_path)


def index_search_rank_job(
    build: IndexBuild,
    words: Sequence[str],
    index_path: str,
    out_path: str,
) -> DataFrame:
    """Build and keep the index, score the documents for ``words``, save the ranking.

    Returns ``position, score, doc_id``.
    """
    spark = build.lines.sparkSession
    write_index_table(build.index, index_path)
    index = spark.read.parquet(index_path)
    scores = search(index, query_words(spark, words))
    ranked = checkpointed(ranking_with_positions(scores, tie_decimals=TIE_DECIMALS))
    write_ranking_text(ranked, out_path)
    return ranked


__all__ = [
    "listing_build",
    "table_build",
    "count_terms_job",
    "term_frequency_job",
    "build_index_job",
    "documents_index_job",
    "write_index_table",
    "import_saved",
    "resume_index_from_tf",
    "search_saved_index_job",
    "rank_saved_scores_job",
    "index_search_rank_job",
    "ranking_with_positions",
    "export_ranking_job",
    "write_ranking_text",
]
