"""Tokens, term counts and log-scaled term frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import line_terms


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per term occurrence: ``doc_id, term`` (case and punctuation kept)."""
    return lines.select("doc_id", F.explode(line_terms(F.col(line_col))).alias("term"))


def count_terms(tokens: DataFrame) -> DataFrame:
    """Occurrences of each term in each document: ``term, doc_id, n``.

    A hash aggregate with a map-side partial count, so a hot term or a huge
    document is collapsed before the shuffle.
    """
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def count_dealt_terms(lines: DataFrame, tasks: int) -> DataFrame:
    """As :func:`count_terms`, from lines dealt out by some of their columns.

    All columns but ``line`` are keys of the first count, so it needs no
    shuffle. Its rows are then added up in ``tasks`` tasks. With more text there
    are more tasks, and each holds as many counts as before.
    """
    keys = [c for c in lines.columns if c != "line"]
    held = lines.select(*keys, F.explode(line_terms(F.col("line"))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))
    return held.select("term", "doc_id", "n").repartition(tasks, "term", "doc_id").groupBy("term", "doc_id").agg(F.sum("n").alias("n"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """``term, doc_id, tf`` with ``tf = 1 + log10(n)``."""
    return counts.select("term", "doc_id", (1 + F.log10(F.col("n"))).alias("tf"))
