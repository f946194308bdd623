"""Named reports over a folder of Parquet tables.

Each function takes ``(spark, folder)``: ``folder`` holds one Parquet table per
name (``corpus_files``, ``corpus_lines``, ``documents``, ``saved_tf``,
``saved_index``, ``saved_scores``, ``search_log``). Jobs that must write
outputs put them in fresh folders under the shared folder of the session
(``spark.checkpoint.dir``). Search parameters have defaults that can be
overridden by keyword.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.casing import fold_key, java_fold_key
from termlens.operators import search as S
from termlens.operators import stats
from termlens.operators.index import IndexBuild, idf_of, n_docs_value, postings
from termlens.operators.pruned_search import pruned_batch_search
from termlens.plans import jobs
from termlens.session import fresh_dir, stored
from termlens.sources import layouts
from termlens.sources.corpus import listing_corpus_size, listing_lines, visible_files
from termlens.operators.terms import tokenize

# The most frequent query of the log, plus a case variant pair.
DEFAULT_WORDS = ("Ge", "clu", "CLA", "to", "TO")
# Words whose matches differ between full lowercasing and Java's per-unit rule.
JAVA_CASE_WORDS = ("İ", "ı", "I", "σ", "ς", "Σ", "STRASSE", "ß", "Ge", "to")
DOCUMENT_WORDS = ("The", "und", "QUE", "ö")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def corpus(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "corpus_files"), table(spark, folder, "corpus_lines")


def corpus_build(spark: SparkSession, folder: str) -> IndexBuild:
    return jobs.listing_build(*corpus(spark, folder))


def documents_build(spark: SparkSession, folder: str) -> IndexBuild:
    return jobs.table_build(table(spark, folder, "documents"))


def _folded_keys_filter(words: Sequence[str]):
    # Words are folded by the same expression as terms, since rules for case differ between runtimes.
    return fold_key(F.col("term")).isin([fold_key(F.lit(w)) for w in sorted(set(words))])


# ---------------------------------------------------------------- corpus steps


def read_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Document lines of the listing: each raw line of a visible file, split again at CR/LF, tagged with its base name."""
    return listing_lines(*corpus(spark, folder))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One row per term occurrence of the file corpus (case and punctuation kept)."""
    return tokenize(read_corpus_lines(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents of the file corpus: distinct visible base names, empty files included."""
    return listing_corpus_size(table(spark, folder, "corpus_files"))


def term_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One posting list per term: the documents holding it with their TF, sorted by document."""
    return postings(corpus_build(spark, folder).tf).select("term", "df", "postings")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents containing each term (case-sensitive)."""
    return corpus_build(spark, folder).document_frequency


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed IDF of each term, log10(1 + n_docs / df)."""
    b = corpus_build(spark, folder)
    return b.document_frequency.select(
        "term", idf_of(F.col("df"), n_docs_value(b.n_docs)).alias("idf")
    )


def index_with_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The index with n, df, n_docs, tf and idf behind every weight, for auditing scores."""
    return corpus_build(spark, folder).statistics


def vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per term: document frequency, total occurrences and IDF."""
    return corpus_build(spark, folder).vocabulary


def top_terms_by_df(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred terms found in the most documents."""
    return stats.top_terms_by_df(corpus_build(spark, folder))


def top_terms_by_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred terms with the most occurrences."""
    return stats.top_terms_by_occurrences(corpus_build(spark, folder))


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-weighted terms of each document."""
    return stats.document_keywords(corpus_build(spark, folder).index)


def case_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that differ only in case: search adds them, indexing weighs them apart."""
    return stats.case_variant_groups(corpus_build(spark, folder))


def document_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, empty ones included: files, bytes, lines, tokens, terms, largest count, weight sum."""
    files, lines = corpus(spark, folder)
    return stats.document_stats(jobs.listing_build(files, lines), visible_files(files))


def empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that count toward the corpus size but hold no term."""
    files, lines = corpus(spark, folder)
    return stats.empty_documents(jobs.listing_build(files, lines), visible_files(files))


def shared_base_names(spark: SparkSession, folder: str) -> DataFrame:
    """Documents formed by merging several files with the same base name."""
    return stats.shared_base_names(visible_files(table(spark, folder, "corpus_files")))


def collection_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row of the file corpus and its index."""
    files, lines = corpus(spark, folder)
    return stats.collection_stats(jobs.listing_build(files, lines), files, visible_files(files))


def write_folded_index(folded: DataFrame, path: str) -> None:
    """Save a folded index globally sorted by ``term_key``: each file holds a key range."""
    folded.orderBy("term_key", "doc_id").write.mode("errorifexists").parquet(path)


def folded_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index keyed by folded term, written as a table laid out by ``term_key``."""
    path = fresh_dir(spark, "folded_term_index")
    write_folded_index(S.fold_index(corpus_build(spark, folder).index), path)
    return spark.read.parquet(path)


def folded_index_search(
    spark: SparkSession, folder: str, words: Sequence[str] = DEFAULT_WORDS, k: int = 10
) -> DataFrame:
    """Ten best documents for ``words`` read from the stored folded index.

    The index is built and stored once; the search reads only the key ranges
    of its words (the ``term_key`` filter is pushed into the scan).
    """
    path = fresh_dir(spark, "folded_term_index")
    write_folded_index(S.fold_index(corpus_build(spark, folder).index), path)
    scores = S.search_folded(spark.read.parquet(path), S.query_words(spark, list(words)))
    return S.top_k(scores, k)


# ---------------------------------------------------------------- jobs over files


def count_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count each term in each document and save the count layout; returns the counts."""
    return jobs.count_terms_job(corpus_build(spark, folder), fresh_dir(spark, "counts"))


def term_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-scaled term frequency of each term in each document, saved in the TF layout."""
    return jobs.term_frequency_job(corpus_build(spark, folder), fresh_dir(spark, "tf"))


def build_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF index of the file corpus, saved in the index layout; returns the index."""
    return jobs.build_index_job(corpus_build(spark, folder), fresh_dir(spark, "index"))


def export_index_text(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus index written as index-layout text lines; returns the written lines."""
    out = fresh_dir(spark, "index-text")
    jobs.build_index_job(corpus_build(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def export_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """The count table written as count-layout text lines; returns the written lines."""
    out = fresh_dir(spark, "counts-text")
    jobs.count_terms_job(corpus_build(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def documents_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF index of the document table (one document per row), saved as a Parquet table."""
    return jobs.documents_index_job(table(spark, folder, "documents"), fresh_dir(spark, "documents-index"))


def documents_vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per term of the document table: document frequency, occurrences and IDF."""
    return documents_build(spark, folder).vocabulary


# ---------------------------------------------------------------- searches


def _restricted_search(build: IndexBuild, words: Sequence[str]) -> DataFrame:
    """Scores for ``words`` counting only the terms the words can match.

    A term's ``df`` depends only on its own rows and ``n_docs`` on the whole
    corpus, so dropping tokens no word can match before counting leaves every
    needed weight exact while skipping most of the shuffle.
    """
    spark = build.lines.sparkSession
    if not words:
        return build.lines.where(F.lit(False)).select("doc_id", F.lit(0.0).alias("score"))
    narrowed = build.restricted_to_terms(_folded_keys_filter(words))
    return S.search(narrowed.index, S.query_words(spark, words))


def documents_ranked_search(
    spark: SparkSession, folder: str, words: Sequence[str] = DOCUMENT_WORDS
) -> DataFrame:
    """All documents of the document table matching ``words``, best first."""
    scores = _restricted_search(documents_build(spark, folder), list(words))
    return S.rank_documents(scores)


def documents_top_k_search(
    spark: SparkSession, folder: str, words: Sequence[str] = DOCUMENT_WORDS, k: int = 10
) -> DataFrame:
    """The ``k`` best documents of the document table for ``words``."""
    return S.top_k(_restricted_search(documents_build(spark, folder), list(words)), k)


def top_k_search(
    spark: SparkSession, folder: str, words: Sequence[str] = DEFAULT_WORDS, k: int = 10
) -> DataFrame:
    """The ``k`` best documents of the file corpus for ``words``."""
    return S.top_k(_restricted_search(corpus_build(spark, folder), list(words)), k)


def match_query_terms(
    spark: SparkSession, folder: str, words: Sequence[str] = DEFAULT_WORDS
) -> DataFrame:
    """Every (word occurrence, index row) pair whose term equals the word ignoring case."""
    build = corpus_build(spark, folder).restricted_to_terms(_folded_keys_filter(words))
    return S.match_terms(build.index, S.query_words(spark, list(words)))


def score_breakdown(
    spark: SparkSession, folder: str, words: Sequence[str] = DEFAULT_WORDS
) -> DataFrame:
    """Each query word's contribution to each matching document's score."""
    build = corpus_build(spark, folder).restricted_to_terms(_folded_keys_filter(words))
    return S.score_breakdown(build.index, S.query_words(spark, list(words)))


def search_java_case_rules(
    spark: SparkSession, folder: str, words: Sequence[str] = JAVA_CASE_WORDS
) -> DataFrame:
    """Scores under Java's ``equalsIgnoreCase`` rule instead of full lowercasing."""
    words = list(words)
    build = corpus_build(spark, folder)
    source_keys = spark.createDataFrame([(w,) for w in words], "w string").select(
        java_fold_key(spark, F.col("w")).alias("k")
    )
    keys = [r.k for r in source_keys.distinct().collect()]
    narrowed = build.restricted_to_terms(java_fold_key(spark, F.col("term")).isin(keys))
    return S.search(
        narrowed.index, S.query_words(spark, words), key=lambda c: java_fold_key(spark, c)
    )


def index_search_rank_job(
    spark: SparkSession, folder: str, words: Sequence[str] = DEFAULT_WORDS
) -> DataFrame:
    """Build and keep the index, score the documents for ``words``, save the ranking; returns it."""
    ranked = jobs.index_search_rank_job(
        corpus_build(spark, folder),
        list(words),
        fresh_dir(spark, "search-index"),
        fresh_dir(spark, "search-ranking"),
    )
    return ranked.orderBy("position").select("score", "doc_id")


# ---------------------------------------------------------------- the query log


def log_queries(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_queries(table(spark, folder, "search_log"))


def _log_folded_index(build: IndexBuild, queries: DataFrame) -> DataFrame:
    """Folded index restricted to the keys of words that occur in the log.

    The filter is a semi-join on the counts, which the map-side partial
    aggregation has already collapsed. Every needed term keeps all its rows, so
    its ``df`` is exact. What is left is stored, since weighing reads it twice
    and would count the terms of the corpus again each time.
    """
    log_keys = (
        queries.select(F.explode("words").alias("w"))
        .select(fold_key(F.col("w")).alias("term_key"))
        .where(F.col("term_key").isNotNull())
        .distinct()
    )
    counts = build.counts.withColumn("term_key", fold_key(F.col("term")))
    counts = stored(counts.join(log_keys, "term_key", "left_semi").select("term", "doc_id", "n"), "log-counts")
    return S.fold_index(IndexBuild.from_counts(counts, build.n_docs).index)


def batch_for_log(build: IndexBuild, queries: DataFrame, k: int = 10) -> DataFrame:
    return S.batch_search(_log_folded_index(build, queries), queries, k)


def batch_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of every logged query, saved as a table."""
    queries = log_queries(spark, folder)
    result = batch_for_log(corpus_build(spark, folder), queries)
    path = fresh_dir(spark, "batch-search")
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pruned_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of every logged query, scoring only documents that can be among them.

    The part of the index that the log can reach is stored first, since it is read several times.
    """
    queries = log_queries(spark, folder)
    return pruned_batch_search(jobs.checkpointed(_log_folded_index(corpus_build(spark, folder), queries)), queries)


def documents_batch_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the document table for every logged query."""
    queries = log_queries(spark, folder)
    return batch_for_log(documents_build(spark, folder), queries)


def batch_search_saved_index(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of every logged query against the imported saved index."""
    queries = log_queries(spark, folder)
    saved = jobs.import_saved(spark, table(spark, folder, "saved_index"), "index")
    words = S.bag_words(S.query_bags(queries)).select("term_key").distinct()
    reachable = saved.select("term", "doc_id", "tfidf").withColumn("term_key", fold_key(F.col("term"))).join(words, "term_key", "left_semi")
    return S.batch_search(S.fold_index(reachable.drop("term_key")), queries)


def query_matches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(queries, matched)``: log queries and, for those that match, the match count and best score."""
    queries = log_queries(spark, folder)
    return queries, S.count_matches(_log_folded_index(corpus_build(spark, folder), queries), queries)


def zero_result_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Logged queries that match nothing, with the reason (null, empty, no_match).

    A query matches some document exactly when one of its folded words is the
    folded form of some indexed term, so no scoring is needed: the distinct
    folded words of the log are joined to the folded vocabulary (one row per
    key, aggregated map-side).
    """
    queries = log_queries(spark, folder)
    bags = S.query_bags(queries)
    vocabulary = corpus_build(spark, folder).document_frequency
    keys = vocabulary.select(fold_key(F.col("term")).alias("term_key")).distinct()
    matched_bags = S.bag_words(bags).join(keys, "term_key", "left_semi").select("bag_id").distinct()
    matched = bags.join(matched_bags, "bag_id", "left_semi").select("query_id")
    reason = (
        F.when(F.col("words").isNull(), F.lit("null"))
        .when(F.size("words") == 0, F.lit("empty"))
        .otherwise(F.lit("no_match"))
    )
    return queries.join(matched, "query_id", "left_anti").select("query_id", "asked_at", reason.alias("reason"))


def query_result_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged query: its length, matching documents, best score and log rows."""
    log = table(spark, folder, "search_log")
    queries, matched = query_matches(spark, folder)
    log_rows = log.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_log_rows"))
    return (
        queries.select("query_id", "words")
        .join(matched, "query_id", "left")
        .join(log_rows, "query_id")
        .select(
            "query_id",
            F.when(F.col("words").isNotNull(), F.size("words")).cast("int").alias("n_words"),
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
            "best_score",
            "n_log_rows",
        )
    )


def unmatched_query_words(spark: SparkSession, folder: str) -> DataFrame:
    """Logged words equal to no indexed term ignoring case, with their query and occurrence counts."""
    queries = log_queries(spark, folder)
    occurrences = queries.select("query_id", F.explode("words").alias("word")).where(F.col("word").isNotNull())
    per_word = occurrences.groupBy("word").agg(
        F.count_distinct("query_id").alias("n_queries"), F.count(F.lit(1)).alias("n_occurrences")
    )
    keyed = per_word.withColumn("term_key", fold_key(F.col("word")))
    # the corpus vocabulary (distinct terms, aggregated map-side) folded to keys
    vocabulary = corpus_build(spark, folder).document_frequency
    present = vocabulary.select(fold_key(F.col("term")).alias("term_key")).distinct()
    return keyed.join(present, "term_key", "left_anti").select("word", "n_queries", "n_occurrences")


# ---------------------------------------------------------------- saved layouts


def import_saved_index(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of a saved index; saves them and quarantines corrupt lines."""
    return jobs.import_saved(
        spark,
        table(spark, folder, "saved_index"),
        "index",
        table_path=fresh_dir(spark, "saved-index-table"),
        quarantine_path=fresh_dir(spark, "saved-index-quarantine"),
    )


def quarantine_saved_index(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines of a saved index that do not parse, with file and line number."""
    parsed = layouts.parse_layout(table(spark, folder, "saved_index"), "index")
    path = fresh_dir(spark, "saved-index-quarantine")
    layouts.corrupt_records(parsed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def import_saved_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of a saved TF table; corrupt lines are quarantined."""
    return jobs.import_saved(
        spark,
        table(spark, folder, "saved_tf"),
        "tf",
        quarantine_path=fresh_dir(spark, "saved-tf-quarantine"),
    )


def quarantine_saved_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines of a saved TF table that do not parse."""
    return layouts.corrupt_records(layouts.parse_layout(table(spark, folder, "saved_tf"), "tf"))


def import_saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of saved scores; corrupt lines are quarantined."""
    return jobs.import_saved(
        spark,
        table(spark, folder, "saved_scores"),
        "scores",
        quarantine_path=fresh_dir(spark, "saved-scores-quarantine"),
    )


def saved_layout_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per (layout, part file): all, empty, valid, corrupt and repeated valid lines.

    A valid line is repeated when the same text occurs earlier in the layout
    (lower file name, then lower line number). Each distinct valid text keeps
    its first position only (an aggregate, so a hot repeated line is
    collapsed map-side); every other valid line is a repeat.
    """
    parts = []
    for layout, name in (("tf", "saved_tf"), ("index", "saved_index"), ("scores", "saved_scores")):
        parsed = layouts.parse_layout(table(spark, folder, name), layout)
        parts.append(parsed.select(F.lit(layout).alias("layout"), "part_file", "line_no", "line", "status"))
    parsed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = parsed.groupBy("layout", "part_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == layouts.EMPTY, 1)).alias("n_empty"),
        F.count(F.when(F.col("status") == layouts.VALID, 1)).alias("n_valid"),
        F.count(F.when(F.col("status") == layouts.CORRUPT, 1)).alias("n_corrupt"),
    )
    firsts = (
        parsed.where(F.col("status") == layouts.VALID)
        .groupBy("layout", "line")
        .agg(F.min(F.struct("part_file", "line_no")).alias("first"))
        .groupBy("layout", F.col("first.part_file").alias("part_file"))
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    return counts.join(firsts, ["layout", "part_file"], "left").select(
        "layout",
        "part_file",
        "n_lines",
        "n_empty",
        "n_valid",
        "n_corrupt",
        (F.col("n_valid") - F.coalesce("n_first", F.lit(0))).alias("n_repeated"),
    )


def resume_index_from_tf(spark: SparkSession, folder: str, n_docs: int | DataFrame) -> DataFrame:
    """Finish an index from the saved TF table of a run over ``n_docs`` files.

    Only that run knows how many files it read, since files without terms leave
    no trace in the table.
    """
    lines = table(spark, folder, "saved_tf")
    return jobs.resume_index_from_tf(
        spark, lines, n_docs, fresh_dir(spark, "resumed-index"), fresh_dir(spark, "resumed-quarantine")
    ).select("term", "doc_id", "tfidf")


def search_saved_index_job(
    spark: SparkSession, folder: str, words: Sequence[str] = ("he", "Ge", "GE", "ga", "#")
) -> DataFrame:
    """Score the documents of a saved index for ``words`` and save ``doc<TAB>score`` lines."""
    return jobs.search_saved_index_job(
        spark,
        table(spark, folder, "saved_index"),
        list(words),
        fresh_dir(spark, "saved-search"),
        fresh_dir(spark, "saved-search-quarantine"),
    )


def rank_saved_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Saved scores from highest to lowest, saved as ordered ``score<TAB>doc`` lines."""
    ranked = jobs.rank_saved_scores_job(
        spark,
        table(spark, folder, "saved_scores"),
        fresh_dir(spark, "ranking"),
        fresh_dir(spark, "ranking-quarantine"),
    )
    return ranked.orderBy("position").select("score", "doc_id")


def export_ranking_text(spark: SparkSession, folder: str) -> DataFrame:
    """A ranking of saved scores as ordered text lines with their 1-based positions."""
    return jobs.export_ranking_job(
        spark,
        table(spark, folder, "saved_scores"),
        fresh_dir(spark, "ranking-text"),
        fresh_dir(spark, "ranking-text-quarantine"),
    )


# ---------------------------------------------------------------- estimates


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the number of distinct terms and of distinct (term, document) pairs."""
    from termlens.operators import approx

    return approx.approx_distinct_terms(corpus_build(spark, folder).tokens)


def approx_doc_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of document length in term occurrences."""
    from termlens.operators import approx

    files = table(spark, folder, "corpus_files")
    lengths = approx.document_lengths(corpus_build(spark, folder), visible_files(files))
    return approx.approx_length_quantiles(spark, lengths)


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of every term within the stated error bound."""
    from termlens.operators import approx

    return approx.document_frequency_estimate(corpus_build(spark, folder))


def approx_top_terms_by_df(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred terms in the most documents, with their document frequency."""
    from termlens.operators import approx

    return approx.top_terms_by_df_estimate(corpus_build(spark, folder))


def approx_query_word_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent folded words of the query log."""
    from termlens.operators import approx

    return approx.query_word_popularity(log_queries(spark, folder))


def refresh_index_with_new_files(spark: SparkSession, folder: str, t1=None, t2=None) -> DataFrame:
    """Index the files landed by ``t1``, then refresh the stored index to ``t2``.

    By default ``t1`` is the median landing time and ``t2`` the latest one,
    so the refreshed index covers the whole listing.
    """
    from termlens.plans import refresh

    files, lines = corpus(spark, folder)
    if t1 is None or t2 is None:
        bounds = files.agg(
            F.percentile_approx(F.unix_micros("landed_at"), 0.5).alias("t1"), F.unix_micros(F.max("landed_at")).alias("t2")
        ).collect()[0]
        t1 = t1 or bounds.t1
        t2 = t2 or bounds.t2
    store_dir = fresh_dir(spark, "stored-index")
    refresh.create_stored_index(files, lines, store_dir, t1)
    return refresh.refresh_stored_index(files, lines, store_dir, t2)


def withdraw_files_from_index(spark: SparkSession, folder: str, withdrawn: str = "/data/corpus/recipes/") -> DataFrame:
    """Index the whole listing, then take the files whose path starts with ``withdrawn`` out of the stored index."""
    from termlens.plans import refresh

    files, lines = corpus(spark, folder)
    latest = files.agg(F.unix_micros(F.max("landed_at")).alias("latest")).first().latest or 0
    store_dir = fresh_dir(spark, "stored-index")
    refresh.create_stored_index(files, lines, store_dir, latest)
    return refresh.withdraw_files(lines, store_dir, withdrawn)


def index_lookup_by_term_range(
    spark: SparkSession, folder: str, terms: Sequence[str | None] = ("Copyright", "license", "README")
) -> DataFrame:
    """Look up ``terms`` in the stored folded index, with the files and row groups that each lookup skips."""
    from termlens.plans.lookup import look_up

    return look_up(folded_term_index(spark, folder), terms, fresh_dir(spark, "lookup-rows"))
