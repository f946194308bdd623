"""The saved text layouts: parse, validate and write them.

Saved tables are text lines, one record per line:

===========  ===============================  =====================
layout       line                             columns
===========  ===============================  =====================
counts       ``term&#&#&doc<TAB>n``           term, doc_id, n
tf           ``term&#&#&doc<TAB>tf``          term, doc_id, tf
index        ``term#####doc<TAB>tfidf``       term, doc_id, tfidf
scores       ``doc<TAB>score``                doc_id, score
ranking      ``score<TAB>doc``                score, doc_id
===========  ===============================  =====================

Delimiters are not escaped, so records are read from the right: the value is
the text after the last tab, the document is the text between the rightmost
delimiter before that tab and the tab, and the term is everything before it
(terms may hold ``#``, ``&``, tabs and spaces). Writers refuse document names
that would read back differently.

Parsing never fails on a bad line. Each line gets a ``status`` of ``empty``,
``valid`` or ``corrupt``; readers keep the valid rows and route corrupt ones
to a quarantine table with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.functions.numbers import is_decimal, java_double_text

COUNT_DELIMITER = "&#&#&"
TF_DELIMITER = "&#&#&"
INDEX_DELIMITER = "#####"

EMPTY, VALID, CORRUPT = "empty", "valid", "corrupt"


def _status(line: Column, valid: Column) -> Column:
    return (
        F.when(line == "", F.lit(EMPTY))
        .when(F.coalesce(valid, F.lit(False)), F.lit(VALID))
        .otherwise(F.lit(CORRUPT))
    )


def parse_term_records(lines: DataFrame, delimiter: str, value_name: str) -> DataFrame:
    """Parse ``term<delimiter>doc<TAB>value`` lines.

    ``lines`` holds ``part_file, line_no, line``. Adds ``term, doc_id, <value_name>``
    (null unless valid) and ``status``.
    """
    record = f"(?s)\\A(.*)\\Q{delimiter}\\E(.*)\\t([^\\t]*)\\z"
    line = F.col("line")
    term = F.regexp_extract(line, record, 1)
    doc = F.regexp_extract(line, record, 2)
    value = F.regexp_extract(line, record, 3)
    valid = (
        line.rlike(record)
        & (term != "")
        & (doc != "")
        & ~doc.contains("\t")
        & is_decimal(value)
    )
    status = _status(line, valid)
    ok = status == VALID
    return lines.select(
        "*",
        F.when(ok, term).alias("term"),
        F.when(ok, doc).alias("doc_id"),
        F.when(ok, F.trim(value).try_cast("double")).alias(value_name),
        status.alias("status"),
    )


def parse_score_records(lines: DataFrame) -> DataFrame:
    """Parse ``doc<TAB>score`` lines; adds ``doc_id, score, status``."""
    record = "(?s)\\A(.*)\\t([^\\t]*)\\z"
    line = F.col("line")
    doc = F.regexp_extract(line, record, 1)
    value = F.regexp_extract(line, record, 2)
    valid = line.rlike(record) & (doc != "") & is_decimal(value)
    status = _status(line, valid)
    ok = status == VALID
    return lines.select(
        "*",
        F.when(ok, doc).alias("doc_id"),
        F.when(ok, F.trim(value).try_cast("double")).alias("score"),
        status.alias("status"),
    )


def parse_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Parse lines of a named layout: ``counts``, ``tf``, ``index`` or ``scores``."""
    if layout == "index":
        return parse_term_records(lines, INDEX_DELIMITER, "tfidf")
    if layout == "tf":
        return parse_term_records(lines, TF_DELIMITER, "tf")
    if layout == "counts":
        parsed = parse_term_records(lines, COUNT_DELIMITER, "n")
        return parsed.withColumn("n", F.col("n").cast("bigint"))
    if layout == "scores":
        return parse_score_records(lines)
    raise ValueError(f"unknown layout {layout!r}")


def valid_records(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of the valid lines."""
    return parsed.where(F.col("status") == VALID).select(*columns)


def corrupt_records(parsed: DataFrame) -> DataFrame:
    """``part_file, line_no, line`` of the non-empty lines that do not parse."""
    return parsed.where(F.col("status") == CORRUPT).select("part_file", "line_no", "line")


def read_text_lines(spark, paths) -> DataFrame:
    """Lines of saved text files as ``part_file, line_no, line``.

    Large files are read in splits, by as many tasks. The lines of each split are
    counted first, so ``line_no`` is the exact 0-based line number within the
    file. Lines end at CRLF, CR or LF; nothing after the last one is no line.
    """
    split = ["path", "start"]
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            F.col("_metadata.file_name").alias("part_file"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),  # rises by one from line to line of a split
            F.col("value").alias("line"),
        )
    )
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    splits = splits.select(*split, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(splits, split).select("part_file", (F.col("at") + F.col("shift")).alias("line_no"), "line")


# Document names a term layout cannot carry: they would read back differently.
def ambiguous_doc_id(doc_id: Column, delimiter: str) -> Column:
    """True for names that are empty, start with ``#`` or ``&``, or hold the
    delimiter, a tab, CR or LF."""
    return (
        doc_id.isNull()
        | (doc_id == "")
        | F.startswith(doc_id, F.lit("#"))
        | F.startswith(doc_id, F.lit("&"))
        | doc_id.contains(delimiter)
        | doc_id.rlike("[\\t\\r\\n]")
    )


def term_record_text(term: Column, doc_id: Column, value_text: Column, delimiter: str) -> Column:
    return F.concat(term, F.lit(delimiter), doc_id, F.lit("\t"), value_text)


def index_lines(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of an index in the index layout.

    ``lines`` has one column ``line``; ``rejects`` holds the refused index rows.
    """
    bad = ambiguous_doc_id(F.col("doc_id"), INDEX_DELIMITER)
    lines = index.where(~bad).select(
        term_record_text(
            F.col("term"), F.col("doc_id"), java_double_text(F.col("tfidf")), INDEX_DELIMITER
        ).alias("line")
    )
    return lines, index.where(bad)


def tf_lines(tf_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of a TF table in the TF layout."""
    bad = ambiguous_doc_id(F.col("doc_id"), TF_DELIMITER)
    lines = tf_table.where(~bad).select(
        term_record_text(
            F.col("term"), F.col("doc_id"), java_double_text(F.col("tf")), TF_DELIMITER
        ).alias("line")
    )
    return lines, tf_table.where(bad)


def count_lines(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of a count table in the count layout (``n`` in decimal)."""
    bad = ambiguous_doc_id(F.col("doc_id"), COUNT_DELIMITER)
    lines = counts.where(~bad).select(
        term_record_text(
            F.col("term"), F.col("doc_id"), F.col("n").cast("string"), COUNT_DELIMITER
        ).alias("line")
    )
    return lines, counts.where(bad)


def score_lines(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of scores in the ``doc<TAB>score`` layout."""
    bad = F.col("doc_id").isNull() | (F.col("doc_id") == "") | F.col("doc_id").rlike("[\\t\\r\\n]")
    lines = scores.where(~bad).select(
        F.concat(F.col("doc_id"), F.lit("\t"), java_double_text(F.col("score"))).alias("line")
    )
    return lines, scores.where(bad)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text files; fails if ``path`` exists."""
    lines.select("line").write.mode("errorifexists").text(path)
