"""Document frequency, inverse document frequency and TF-IDF weights.

Quantities, for a term ``t`` and a document ``d``:

* ``n(t, d)`` occurrences, case-sensitive;
* ``tf = 1 + log10(n)``;
* ``n_docs`` documents of the corpus, empty ones included;
* ``df(t)`` documents containing ``t``;
* ``idf = log10(1 + n_docs / df)`` with real division, so a term found in
  every document still weighs ``log10(2)``;
* ``tfidf = tf * idf``, without length normalisation.

``n_docs`` is passed as a one-row DataFrame and used as a scalar subquery: Spark
computes it once and hands the value to every task, with no join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.operators.terms import count_dealt_terms, count_terms, term_frequency, tokenize


def n_docs_value(n_docs: DataFrame | Column | int) -> Column:
    """``n_docs`` as a column: a scalar subquery for a one-row DataFrame."""
    if isinstance(n_docs, DataFrame):
        return n_docs.select(F.col("n_docs").cast("bigint")).scalar()
    if isinstance(n_docs, Column):
        return n_docs
    if n_docs is None or int(n_docs) <= 0:
        raise ValueError("n_docs must be a positive number of documents")
    return F.lit(int(n_docs)).cast("bigint")


def idf_of(df_col: Column, n_docs: Column) -> Column:
    """Smoothed inverse document frequency ``log10(1 + n_docs / df)``."""
    return F.log10(1 + n_docs.cast("double") / df_col.cast("double"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``term, df``: documents holding each term (rows of ``counts`` are distinct pairs).

    ``df`` counts the pairs with ``n > 0`` (all of them): referring to ``n``
    keeps this branch's view of ``counts`` identical to the other consumers',
    so Spark reuses one shuffle of the counts instead of tokenizing twice.
    """
    return counts.groupBy("term").agg(F.count(F.when(F.col("n") > 0, 1)).alias("df"))


def inverse_document_frequency(df_table: DataFrame, n_docs: DataFrame | Column | int) -> DataFrame:
    """``term, idf`` from ``term, df`` and the corpus size."""
    return df_table.select("term", idf_of(F.col("df"), n_docs_value(n_docs)).alias("idf"))


def with_document_frequency(counts: DataFrame) -> DataFrame:
    """``counts`` with ``df`` of its term attached.

    The per-term count is aggregated (map-side partial count) and joined back on
    ``term``. Spark reuses the shuffle of ``counts`` for both sides, chooses a
    broadcast when the per-term table is small, and otherwise splits hot terms
    (``.``, ``the``) of the sort-merge join with adaptive skew handling, which
    a window over ``term`` could not do.
    """
    return counts.join(document_frequency(counts), "term")


def tfidf(tf_table: DataFrame, n_docs: DataFrame | Column | int) -> DataFrame:
    """``term, doc_id, tfidf`` from a TF table (one row per posting) and the corpus size."""
    df_table = tf_table.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf_table.join(df_table, "term").select(
        "term", "doc_id", (F.col("tf") * idf_of(F.col("df"), n_docs_value(n_docs))).alias("tfidf")
    )


def postings(tf_table: DataFrame) -> DataFrame:
    """One posting list per term: ``term, df, postings array<struct<doc_id, tf>>``.

    Lists are sorted by ``doc_id``. A list is as long as the term's document
    frequency, so this is an export format, not a step on the way to the index.
    """
    return tf_table.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
    )


@dataclass
class IndexBuild:
    """The stages of an index build over document lines, each a lazy DataFrame.

    ``lines`` holds ``doc_id, line``; ``n_docs`` is a one-row DataFrame counted
    from the corpus itself (not from tokens, so empty documents count).
    ``tasks`` says for lines dealt out by their other columns into how many
    tasks; their terms are then counted in as many.
    """

    lines: DataFrame
    n_docs: DataFrame
    tasks: int | None = None

    @classmethod
    def from_counts(cls, counts: DataFrame, n_docs: DataFrame) -> "IndexBuild":
        """A build that starts from ``term, doc_id, n`` and needs no lines."""
        build = cls(None, n_docs)
        build.__dict__["counts"] = counts
        return build

    @cached_property
    def tokens(self) -> DataFrame:
        return tokenize(self.lines)

    @cached_property
    def counts(self) -> DataFrame:
        return count_dealt_terms(self.lines, self.tasks) if self.tasks else count_terms(self.tokens)

    @cached_property
    def tf(self) -> DataFrame:
        return term_frequency(self.counts)

    @cached_property
    def document_frequency(self) -> DataFrame:
        return document_frequency(self.counts)

    @cached_property
    def statistics(self) -> DataFrame:
        """``term, doc_id, n, df, n_docs, tf, idf, tfidf``: every quantity behind a weight."""
        n_docs = n_docs_value(self.n_docs)
        return (
            with_document_frequency(self.counts)
            .withColumn("n_docs", n_docs)
            .withColumn("tf", 1 + F.log10(F.col("n")))
            .withColumn("idf", idf_of(F.col("df"), F.col("n_docs")))
            .withColumn("tfidf", F.col("tf") * F.col("idf"))
            .select("term", "doc_id", "n", "df", "n_docs", "tf", "idf", "tfidf")
        )

    @cached_property
    def index(self) -> DataFrame:
        """``term, doc_id, tfidf``."""
        return self.statistics.select("term", "doc_id", "tfidf")

    @cached_property
    def vocabulary(self) -> DataFrame:
        """``term, df, cf, idf``: one row per distinct term."""
        n_docs = n_docs_value(self.n_docs)
        return (
            self.counts.groupBy("term")
            .agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("cf"))
            .select("term", "df", "cf", idf_of(F.col("df"), n_docs).alias("idf"))
        )

    def restricted_to_terms(self, keep: Column) -> "IndexBuild":
        """The same build over only the tokens for which ``keep`` holds.

        ``keep`` must depend on the term alone: then every kept term keeps all
        of its rows and its ``df`` is exact, while ``n_docs`` still counts the
        whole corpus. Searches use this to skip counting terms no query can reach.
        """
        restricted = IndexBuild(self.lines, self.n_docs)
        restricted.__dict__["tokens"] = self.tokens.where(keep)
        return restricted
