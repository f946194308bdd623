"""Document lines from a file listing, from text files, or from a document table.

A document is identified by the base name of its file: files of the same name
in different folders form one document. Hidden files (names starting with
``_`` or ``.``) are neither read nor counted. Empty files give no lines but
still count as documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.text import (
    base_name,
    directory,
    drop_one_trailing_cr,
    is_hidden,
    split_lines,
)


def spread_over(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt to ``partitions`` tasks; as it is for None.

    Tokenizing costs far more per row than reading, so a table stored as a few
    large row groups, which few tasks scan, is worth one shuffle of its text.
    """
    return df if partitions is None else df.repartition(partitions)


#: Bytes of text whose terms one task counts, about. Its memory grows with them.
TASK_TEXT = 8 << 20


def text_tasks(texts: DataFrame, text_col: str) -> int:
    """Tasks of about :data:`TASK_TEXT` for a text, or 16 if that is less and the text not tiny."""
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return 1 + max(size // TASK_TEXT, min(size // (16 << 10), 15))


def stretch() -> Column:
    """The number of the stretch of its file that holds a line, each as long as a task's share."""
    return F.floor(F.col("byte_offset") / TASK_TEXT)


def dealt_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw lines of a listing dealt out to ``tasks``, or as many as :func:`text_tasks` says.

    A task counts the terms of all its text in memory, and a scan gives it whole
    row groups. The text is measured first, so that a larger collection has more
    tasks and not larger ones. Lines of a file stay together unless it is larger
    than a task's share.
    """
    lines = lines.select("file_id", "byte_offset", "line")
    return lines.repartition(tasks or text_tasks(lines, "line"), "file_id", stretch())


def visible_files(files: DataFrame) -> DataFrame:
    """Listing rows of files a scan reads, with ``doc_id`` (base name) and ``dir``.

    Input: a listing with at least ``file_id`` and ``path``; other columns pass through.
    """
    return (
        files.withColumn("doc_id", base_name(F.col("path")))
        .where(~is_hidden(F.col("doc_id")))
        .withColumn("dir", directory(F.col("path")))
    )


def listing_lines(files: DataFrame, lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Document lines of a file listing and its raw lines.

    ``lines`` holds ``(file_id, byte_offset, line)``. Each raw line loses one
    trailing carriage return and is split again at CRLF, CR or LF; every piece,
    empty ones included, becomes a row numbered by ``piece``.

    ``partitions`` deals the raw lines out first, see :func:`spread_over`.

    Output: ``doc_id string, file_id bigint, byte_offset bigint, piece int, line string``.
    """
    docs = visible_files(files).select("file_id", "doc_id")
    return (
        spread_over(lines.select("file_id", "byte_offset", "line"), partitions)
        .join(docs, "file_id")
        .select(
            "doc_id",
            "file_id",
            "byte_offset",
            F.posexplode(split_lines(drop_one_trailing_cr(F.col("line")))).alias("piece", "line"),
        )
    )


def listing_corpus_size(files: DataFrame) -> DataFrame:
    """One row ``n_docs``: distinct base names of the visible files, empty files included."""
    return visible_files(files).agg(F.count_distinct("doc_id").cast("bigint").alias("n_docs"))


def table_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Lines of a document table, one document per row; null text is an empty document.

    ``partitions`` deals the documents out first, see :func:`spread_over`.

    Output: ``doc_id, line`` (``doc_id`` keeps the id column's type).
    """
    return spread_over(docs.select(id_col, text_col), partitions).select(
        F.col(id_col).alias("doc_id"),
        F.explode(split_lines(F.col(text_col))).alias("line"),
    )


def table_corpus_size(docs: DataFrame) -> DataFrame:
    """One row ``n_docs``: the number of document rows, empty and null ones included."""
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"))


def _decoded_file_name() -> Column:
    # The scan reports file names percent-encoded; '+' is literal in a file name.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files, tagged with their base names.

    Accepts files, folders, globs and lists of them. Lines end at CRLF, CR or
    LF. Hidden files are skipped by the scan itself.

    Output: ``doc_id string, line string``.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(_decoded_file_name().alias("doc_id"), F.col("value").alias("line"))
    )


def text_files_corpus_size(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row ``n_docs``: distinct base names of the files a text scan lists.

    Empty files are listed and count; hidden files are not listed. The listing
    is what the driver already holds to plan the scan, not file contents.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    scan = spark.read.option("recursiveFileLookup", "true").text(paths)
    names = sorted({f.rsplit("/", 1)[-1] for f in scan.inputFiles()})
    listed = spark.createDataFrame([(n,) for n in names], "name string")
    return listed.select(
        F.url_decode(F.replace(F.col("name"), F.lit("+"), F.lit("%2B"))).alias("doc_id")
    ).agg(F.count_distinct("doc_id").cast("bigint").alias("n_docs"))
