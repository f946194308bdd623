"""Cheap estimates of corpus statistics with stated error bounds.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``)
  with ``lgConfigK = 16``: a relative standard error of about 0.4%, so a 2%
  error is five standard errors away. Sketches are built per task and
  merged; nothing but sketches is shuffled, and they can be stored and
  unioned later. (The built-in ``approx_count_distinct`` at this precision
  carries a 6,144-word aggregation buffer whose generated code alone takes
  seconds to compile.)
* Length quantiles use the Greenwald-Khanna summary of
  ``percentile_approx`` with accuracy 10,000: the rank error is at most
  n/10,000, far inside 1% of n.
* Document frequencies must never be underestimated and be off by at most
  0.1% of ``n_docs``. Sketches that never underestimate (count-min) bound the
  error by a fraction of all (term, document) pairs, which is far more than
  ``n_docs``, so they cannot meet this bound; the estimate is therefore the
  distinct-pair count itself, computed with map-side de-duplication, whose
  error is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.casing import fold_key
from termlens.operators.index import IndexBuild, idf_of, n_docs_value

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_terms(tokens: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row ``distinct_terms, distinct_pairs`` estimated with HLL sketches.

    Pairs are sketched through a 64-bit hash of (term, document); hash
    collisions are negligible next to the sketch error.
    """
    return tokens.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_config_k)).cast("double").alias("distinct_terms"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("term", "doc_id"), lg_config_k))
        .cast("double")
        .alias("distinct_pairs"),
    )


def document_lengths(build: IndexBuild, documents: DataFrame) -> DataFrame:
    """``doc_id, n_tokens`` for every document, 0 for documents without terms."""
    per_doc = build.tokens.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_tokens"))
    return documents.select("doc_id").distinct().join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")
    )


def approx_length_quantiles(
    spark: SparkSession, lengths: DataFrame, quantiles=QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """``q, value`` rows: approximate quantiles of ``n_tokens``."""
    probs = list(quantiles)
    summary = lengths.agg(F.percentile_approx("n_tokens", probs, accuracy).alias("v"))
    qs = spark.createDataFrame([(i, float(q)) for i, q in enumerate(probs)], "i int, q double")
    return qs.crossJoin(summary).select("q", F.col("v")[F.col("i")].cast("bigint").alias("value"))


def document_frequency_estimate(build: IndexBuild) -> DataFrame:
    """``term, df_est, idf_est`` (see the module notes on the bound)."""
    pairs = build.tokens.select("term", "doc_id").distinct()
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("df_est"))
    return df.select("term", "df_est", idf_of(F.col("df_est"), n_docs_value(build.n_docs)).alias("idf_est"))


def top_terms_by_df_estimate(build: IndexBuild, k: int = 100) -> DataFrame:
    """``term, df_est`` of the ``k`` terms in the most documents."""
    est = document_frequency_estimate(build)
    return est.orderBy(F.desc("df_est"), F.asc("term")).limit(k).select("term", "df_est")


def query_word_popularity(queries: DataFrame, k: int = 100) -> DataFrame:
    """``word_key, count_est``: the ``k`` most frequent folded query words.

    Counts are partial-aggregated per task, so the log's hot query collapses
    before the shuffle; only the top ``k`` leave the final top-k merge.
    """
    words = queries.select(F.explode("words").alias("w")).where(F.col("w").isNotNull())
    counts = words.groupBy(fold_key(F.col("w")).alias("word_key")).agg(
        F.count(F.lit(1)).cast("double").alias("count_est")
    )
    return counts.orderBy(F.desc("count_est"), F.asc("word_key")).limit(k)
