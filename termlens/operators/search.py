"""Keyword search over a TF-IDF index.

A query is a bag of words, not tokenized: a word holding a space or a comma is
one literal word, and a repeated word counts once per repeat. A word matches
every indexed term equal to it ignoring case (:mod:`termlens.functions.casing`),
so case variants of a term add up. ``score(d)`` sums the weights of all
(word occurrence, matching term of ``d``) pairs; a document with no match has
no score. Rankings order by score descending, then ``doc_id`` ascending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.functions.casing import fold_key
from termlens.operators.block_search import BlockIndex, best_documents, block_index, named, search_blocks
from termlens.session import stored

KeyFn = Callable[[Column], Column]

# Scores are sums of floating-point weights; sums of the same weights taken in
# a different order can differ in the last bits. Rankings compare scores
# rounded to this many decimals so that equal sums tie and fall back to doc_id.
TIE_DECIMALS = 9


def rank_order() -> list[Column]:
    """Sort keys of a ranking: score descending (to :data:`TIE_DECIMALS`), then ``doc_id``."""
    return [F.desc(F.round("score", TIE_DECIMALS)), F.asc("doc_id")]


def query_words(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """A query as rows ``position int, query_term string`` (repeats kept)."""
    rows = [(i, w) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "position int, query_term string")


def match_terms(index: DataFrame, words: DataFrame, key: KeyFn = fold_key) -> DataFrame:
    """One row per (word occurrence, index row) whose keys are equal.

    ``words`` is the (small) query, broadcast to the index scan: the index is
    never shuffled for a search. Output: ``query_term, term, doc_id, tfidf``.
    """
    q = F.broadcast(words.select("query_term").withColumn("_key", key(F.col("query_term"))))
    return index.join(q, key(index["term"]) == q["_key"]).select(
        "query_term", "term", "doc_id", "tfidf"
    )


def score_documents(matches: DataFrame) -> DataFrame:
    """``doc_id, score``: sum of matched weights per document."""
    return matches.groupBy("doc_id").agg(F.sum("tfidf").alias("score"))


def rank_documents(scores: DataFrame) -> DataFrame:
    """All scored documents as ``score, doc_id`` in rank order (ties by ``doc_id``)."""
    return scores.select("score", "doc_id").orderBy(*rank_order())


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents as ``rank int, doc_id, score``.

    ``orderBy().limit()`` plans as a partial top-k per partition followed by one
    merge of at most ``k`` rows per partition, so no task sees all scores.
    """
    best = scores.orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "doc_id", "score"
    )


def search(index: DataFrame, words: DataFrame, key: KeyFn = fold_key) -> DataFrame:
    """``doc_id, score`` of every document matching at least one word."""
    return score_documents(match_terms(index, words, key))


def ranked_search(index: DataFrame, words: DataFrame, key: KeyFn = fold_key) -> DataFrame:
    """Index and query to ranked documents: ``score, doc_id`` in rank order."""
    return rank_documents(search(index, words, key))


def score_breakdown(index: DataFrame, words: DataFrame) -> DataFrame:
    """Each word's contribution to each matching document.

    ``query_term, doc_id, n_occurrences, n_terms, contribution`` where
    ``contribution = n_occurrences * sum(tfidf of matching terms in the doc)``.
    """
    bag = words.groupBy("query_term").agg(F.count(F.lit(1)).cast("int").alias("n_occurrences"))
    once = match_terms(index, bag.select("query_term"))
    per_pair = once.groupBy("query_term", "doc_id").agg(
        F.count_distinct("term").alias("n_terms"), F.sum("tfidf").alias("weight")
    )
    return per_pair.join(F.broadcast(bag), "query_term").select(
        "query_term",
        "doc_id",
        "n_occurrences",
        "n_terms",
        (F.col("n_occurrences") * F.col("weight")).alias("contribution"),
    )


def fold_index(index: DataFrame, key: KeyFn = fold_key) -> DataFrame:
    """The index keyed by folded term: ``term_key, doc_id, weight, n_variants``.

    ``weight`` sums the weights of the document's terms sharing the key, so a
    word's matches in a document are one row, looked up by equality on the key.
    """
    return (
        index.withColumn("term_key", key(F.col("term")))
        .groupBy("term_key", "doc_id")
        .agg(F.sum("tfidf").alias("weight"), F.count(F.lit(1)).alias("n_variants"))
    )


def search_folded(folded: DataFrame, words: DataFrame, key: KeyFn = fold_key) -> DataFrame:
    """``doc_id, score`` from a stored folded index (``term_key, doc_id, weight``).

    The folded keys of the query are a literal ``IN`` list on ``term_key``, which
    reaches the Parquet scan as a pushed filter: with the table sorted by
    ``term_key``, files and row groups without those keys are skipped. The join
    with the query bag then applies repeat counts.
    """
    spark = words.sparkSession
    keys = sorted({r.k for r in words.select(key(F.col("query_term")).alias("k")).distinct().collect()})
    if not keys:
        return spark.createDataFrame([], "doc_id string, score double")
    bag = words.groupBy(key(F.col("query_term")).alias("term_key")).agg(F.count(F.lit(1)).alias("mult"))
    return (
        folded.where(F.col("term_key").isin(keys))
        .join(F.broadcast(bag), "term_key")
        .groupBy("doc_id")
        .agg(F.sum(F.col("mult") * F.col("weight")).alias("score"))
    )


def distinct_queries(log: DataFrame) -> DataFrame:
    """One row per ``query_id`` of a query log (repeated log rows are copies)."""
    return log.dropDuplicates(["query_id"])


def query_bags(queries: DataFrame, key: KeyFn = fold_key) -> DataFrame:
    """Queries reduced to the bag of their folded words.

    Input ``query_id, words``. Output ``query_id, bag, bag_id`` where ``bag``
    is the sorted array of folded words and ``bag_id`` a 128-bit hash of it
    (two independent 64-bit hashes), the compact key used for scoring.
    Queries with equal bags have equal results, so a hot query repeated
    across the log is scored once.
    """
    bag = F.array_sort(F.transform(F.col("words"), lambda w: key(w)))
    return (
        queries.select("query_id", bag.alias("bag"))
        .where(F.size("bag") > 0)
        .withColumn("bag_id", F.struct(F.xxhash64("bag").alias("h1"), F.xxhash64(F.lit(0x5EED), "bag").alias("h2")))
    )


def bag_words(bags: DataFrame) -> DataFrame:
    """``bag_id, term_key, mult``: each distinct folded word of each distinct bag."""
    return (
        bags.select("bag_id", "bag")
        .dropDuplicates(["bag_id"])
        .select("bag_id", F.explode("bag").alias("term_key"))
        .groupBy("bag_id", "term_key")
        .agg(F.count(F.lit(1)).alias("mult"))
    )


def top_k_per_group(scores: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` best rows per ``group`` by score, ties by ``doc_id``, with ``rank``.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so a group matching every document sends at most ``k`` rows per
    partition.
    """
    w = Window.partitionBy(group).orderBy(*rank_order())
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def batch_search(folded: DataFrame | BlockIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` documents of every query: ``query_id, rank, doc_id, score``.

    ``queries`` holds ``query_id, words`` (one row per query). Null, empty and
    matchless queries give no rows. The index may come in blocks already, which
    saves storing them for each of several sets of queries.
    """
    index = folded if isinstance(folded, BlockIndex) else block_index(folded)
    bags = stored(query_bags(queries), "query-bags")
    found = search_blocks(index, bags, k, TIE_DECIMALS, counted=False)
    best = best_documents(found, k, lambda score: F.round(score, TIE_DECIMALS))
    # The best of a query stay one row until the documents get their names.
    ranked = bags.select("query_id", "bag_id").join(best, "bag_id").select("query_id", F.posexplode("best").alias("at", "b"))
    ranked = ranked.select("query_id", (F.col("at") + 1).alias("rank"), "b.document", "b.score")
    return named(index, ranked).select("query_id", "rank", "doc_id", "score")


def count_matches(folded: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, n_matches, best_score`` of every query that matches a document."""
    bags = stored(query_bags(queries), "query-bags")
    found = search_blocks(block_index(folded), bags, 1, TIE_DECIMALS)
    per_bag = found.groupBy("bag_id").agg(F.sum("n_matches").alias("n_matches"), F.max("highest").alias("best_score"))
    return bags.join(per_bag, "bag_id").select("query_id", "n_matches", "best_score")
