"""Reference SQL (DuckDB dialect) stating what catalog reports return.

Tables are views named after their Parquet files. Tests run these statements
and compare them with the Spark results; they are checks, not an execution
path. The tokenizing pattern is the one Spark uses (both engines accept it),
and full Unicode lowercasing is spelled out because DuckDB's ``lower`` maps
``İ`` to a plain ``i`` and has no final-sigma rule.
"""

from termlens.functions.text import TOKEN

_WORDS_DEFAULT = ("Ge", "clu", "CLA", "to", "TO")
_WORDS_DOCUMENTS = ("The", "und", "QUE", "ö")


def full_lower(x: str) -> str:
    """SQL for the full, locale-independent lowercase of expression ``x``."""
    return (
        "lower(regexp_replace(replace({x}, 'İ', 'i̇'), "
        "'(\\p{{L}}\\p{{M}}*)Σ(\\P{{L}}|$)', '\\1ς\\2', 'g'))"
    ).format(x=x)


def _values(words) -> str:
    return ", ".join("({}, '{}')".format(i, w.replace("'", "''")) for i, w in enumerate(words))


CORPUS = f"""
files AS (SELECT *, regexp_extract(path, '[^/]*$') AS doc_id FROM corpus_files),
vis AS (SELECT * FROM files WHERE NOT (starts_with(doc_id, '_') OR starts_with(doc_id, '.'))),
raw AS (
  SELECT v.doc_id, l.file_id, l.byte_offset,
         regexp_split_to_array(regexp_replace(l.line, '\\r$', ''), '\\r\\n|\\r|\\n') AS pieces
  FROM corpus_lines l JOIN vis v USING (file_id)),
lines AS (
  SELECT doc_id, file_id, byte_offset,
         unnest(range(len(pieces)))::INTEGER AS piece, unnest(pieces) AS line FROM raw),
tokens AS (SELECT doc_id, unnest(regexp_extract_all(line, '{TOKEN}')) AS term FROM lines),
ndocs AS (SELECT count(DISTINCT doc_id)::BIGINT AS n_docs FROM vis),
counts AS (SELECT term, doc_id, count(*)::BIGINT AS n FROM tokens GROUP BY term, doc_id),
dfs AS (SELECT term, count(*)::BIGINT AS df, sum(n)::BIGINT AS cf FROM counts GROUP BY term),
stats AS (
  SELECT c.term, c.doc_id, c.n, d.df, (SELECT n_docs FROM ndocs) AS n_docs,
         1 + log10(c.n) AS tf,
         log10(1 + (SELECT n_docs FROM ndocs)::DOUBLE / d.df) AS idf
  FROM counts c JOIN dfs d USING (term)),
idx AS (SELECT term, doc_id, tf * idf AS tfidf FROM stats)
"""

DOCUMENTS = f"""
dlines AS (SELECT doc_id, unnest(regexp_split_to_array(coalesce(text, ''), '\\r\\n|\\r|\\n')) AS line FROM documents),
dtokens AS (SELECT doc_id, unnest(regexp_extract_all(line, '{TOKEN}')) AS term FROM dlines),
dndocs AS (SELECT count(*)::BIGINT AS n_docs FROM documents),
dcounts AS (SELECT term, doc_id, count(*)::BIGINT AS n FROM dtokens GROUP BY term, doc_id),
ddfs AS (SELECT term, count(*)::BIGINT AS df, sum(n)::BIGINT AS cf FROM dcounts GROUP BY term),
didx AS (
  SELECT c.term, c.doc_id,
         (1 + log10(c.n)) * log10(1 + (SELECT n_docs FROM dndocs)::DOUBLE / d.df) AS tfidf
  FROM dcounts c JOIN ddfs d USING (term))
"""

LOG = f"""
q AS (SELECT DISTINCT ON (query_id) query_id, asked_at, words FROM search_log ORDER BY query_id),
qw AS (SELECT query_id, {full_lower('w')} AS term_key
       FROM (SELECT query_id, unnest(words) AS w FROM q))
"""


def _layout(table: str, sep: str | None, p: str = "p", s: str = "s") -> str:
    num = "^ *[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)? *$"
    if sep is None:
        return f"""
{p} AS (SELECT part_file, line_no, line,
        regexp_extract(line, '(?s)^(.*)\\t([^\\t]*)$', 1) AS doc_id,
        regexp_extract(line, '(?s)^(.*)\\t([^\\t]*)$', 2) AS v,
        regexp_matches(line, '(?s)^(.*)\\t([^\\t]*)$') AS m FROM {table}),
{s} AS (SELECT *, CASE WHEN line = '' THEN 'empty'
        WHEN m AND doc_id <> '' AND regexp_matches(v, '{num}') THEN 'valid'
        ELSE 'corrupt' END AS status FROM {p})
"""
    rec = f"(?s)^(.*){sep}(.*)\\t([^\\t]*)$"
    return f"""
{p} AS (SELECT part_file, line_no, line,
        regexp_extract(line, '{rec}', 1) AS term,
        regexp_extract(line, '{rec}', 2) AS doc_id,
        regexp_extract(line, '{rec}', 3) AS v,
        regexp_matches(line, '{rec}') AS m FROM {table}),
{s} AS (SELECT *, CASE WHEN line = '' THEN 'empty'
        WHEN m AND term <> '' AND doc_id <> '' AND NOT contains(doc_id, chr(9))
             AND regexp_matches(v, '{num}') THEN 'valid'
        ELSE 'corrupt' END AS status FROM {p})
"""


def _search(words, index: str, ndocs_cte: str) -> str:
    return f"""
words(pos, query_term) AS (VALUES {_values(words)}),
scores AS (
  SELECT doc_id, sum(tfidf) AS score
  FROM {index} JOIN words ON {full_lower('term')} = {full_lower('query_term')}
  GROUP BY doc_id)
"""


def _top10_per_query(index: str) -> str:
    return f"""
fidx AS (SELECT {full_lower('term')} AS term_key, doc_id, sum(tfidf) AS weight
         FROM {index} GROUP BY 1, 2),
sc AS (SELECT qw.query_id, fidx.doc_id, sum(fidx.weight) AS score
       FROM qw JOIN fidx USING (term_key) GROUP BY 1, 2),
rk AS (SELECT query_id, doc_id, score,
         row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) AS rank
       FROM sc)
"""


QUERIES: dict[str, str] = {
    "read_corpus_lines": f"WITH {CORPUS} SELECT doc_id, file_id, byte_offset, piece, line FROM lines",
    "tokenize_corpus": f"WITH {CORPUS} SELECT doc_id, term FROM tokens",
    "corpus_size": f"WITH {CORPUS} SELECT n_docs FROM ndocs",
    "count_terms_job": f"WITH {CORPUS} SELECT term, doc_id, n FROM counts",
    "term_frequency_job": f"WITH {CORPUS} SELECT term, doc_id, 1 + log10(n) AS tf FROM counts",
    "build_index_job": f"WITH {CORPUS} SELECT term, doc_id, tfidf FROM idx",
    "document_frequency": f"WITH {CORPUS} SELECT term, df FROM dfs",
    "inverse_document_frequency": f"WITH {CORPUS} SELECT term, log10(1 + (SELECT n_docs FROM ndocs)::DOUBLE / df) AS idf FROM dfs",
    "index_with_statistics": f"WITH {CORPUS} SELECT term, doc_id, n, df, n_docs, tf, idf, tf * idf AS tfidf FROM stats",
    "vocabulary_stats": f"WITH {CORPUS} SELECT term, df, cf, log10(1 + (SELECT n_docs FROM ndocs)::DOUBLE / df) AS idf FROM dfs",
    "top_terms_by_df": f"WITH {CORPUS} SELECT (row_number() OVER (ORDER BY df DESC, term))::INTEGER AS rank, term, df, cf FROM dfs ORDER BY df DESC, term LIMIT 100",
    "top_terms_by_occurrences": f"WITH {CORPUS} SELECT (row_number() OVER (ORDER BY cf DESC, term))::INTEGER AS rank, term, cf, df FROM dfs ORDER BY cf DESC, term LIMIT 100",
    "document_keywords": f"""WITH {CORPUS}, r AS (SELECT doc_id, term, tfidf,
        row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS rank FROM idx)
        SELECT doc_id, rank::INTEGER AS rank, term, tfidf FROM r WHERE rank <= 10""",
    "empty_documents": f"""WITH {CORPUS} SELECT doc_id, count(*)::BIGINT AS n_files FROM vis
        WHERE doc_id NOT IN (SELECT doc_id FROM counts) GROUP BY doc_id""",
    "shared_base_names": f"""WITH {CORPUS} SELECT doc_id, count(*)::BIGINT AS n_files,
        sum(n_bytes)::BIGINT AS total_bytes,
        count(DISTINCT regexp_replace(path, '/[^/]*$', ''))::BIGINT AS n_dirs
        FROM vis GROUP BY doc_id HAVING count(*) >= 2""",
    "document_stats": f"""WITH {CORPUS},
        fd AS (SELECT doc_id, count(*)::BIGINT AS n_files, sum(n_bytes)::BIGINT AS n_bytes FROM vis GROUP BY doc_id),
        ld AS (SELECT doc_id, count(*)::BIGINT AS n_lines FROM lines GROUP BY doc_id),
        td AS (SELECT doc_id, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms, max(n)::BIGINT AS max_n,
                      sum(tf * idf) AS weight_sum FROM stats GROUP BY doc_id)
        SELECT fd.doc_id, n_files, n_bytes, coalesce(n_lines, 0)::BIGINT AS n_lines,
               coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_terms, 0)::BIGINT AS n_terms,
               max_n, coalesce(weight_sum, 0.0) AS weight_sum
        FROM fd LEFT JOIN ld USING (doc_id) LEFT JOIN td USING (doc_id)""",
    "collection_stats": f"""WITH {CORPUS} SELECT
        (SELECT count(*) FROM corpus_files)::BIGINT AS n_files,
        ((SELECT count(*) FROM corpus_files) - (SELECT count(*) FROM vis))::BIGINT AS n_hidden,
        (SELECT n_docs FROM ndocs) AS n_docs,
        (SELECT count(DISTINCT doc_id) FROM vis WHERE doc_id NOT IN (SELECT doc_id FROM counts))::BIGINT AS n_empty_docs,
        (SELECT count(*) FROM lines)::BIGINT AS n_lines,
        (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS n_tokens,
        (SELECT count(*) FROM dfs)::BIGINT AS n_terms,
        (SELECT count(*) FROM counts)::BIGINT AS n_index_rows""",
    "case_variant_groups": f"""WITH {CORPUS},
        k AS (SELECT {full_lower('term')} AS term_key, term, doc_id FROM counts),
        g AS (SELECT term_key, list_sort(list(DISTINCT term)) AS variants, count(DISTINCT doc_id)::BIGINT AS n_docs_any
              FROM k GROUP BY term_key)
        SELECT term_key, variants, n_docs_any FROM g WHERE len(variants) >= 2""",
    "folded_term_index": f"""WITH {CORPUS} SELECT {full_lower('term')} AS term_key, doc_id,
        sum(tfidf) AS weight, count(*)::BIGINT AS n_variants FROM idx GROUP BY 1, 2""",
    "match_query_terms": f"""WITH {CORPUS}, {_search(_WORDS_DEFAULT, 'idx', 'ndocs')}
        SELECT query_term, term, doc_id, tfidf FROM idx JOIN words ON {full_lower('term')} = {full_lower('query_term')}""",
    "score_breakdown": f"""WITH {CORPUS}, {_search(_WORDS_DEFAULT, 'idx', 'ndocs')},
        bag AS (SELECT query_term, count(*)::INTEGER AS n_occurrences FROM words GROUP BY query_term),
        m AS (SELECT b.query_term, i.doc_id, count(DISTINCT i.term)::BIGINT AS n_terms, sum(i.tfidf) AS w
              FROM idx i JOIN bag b ON {full_lower('i.term')} = {full_lower('b.query_term')} GROUP BY 1, 2)
        SELECT m.query_term, doc_id, n_occurrences, n_terms, n_occurrences * w AS contribution
        FROM m JOIN bag USING (query_term)""",
    "top_k_search": f"""WITH {CORPUS}, {_search(_WORDS_DEFAULT, 'idx', 'ndocs')}
        SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS rank, doc_id, score
        FROM scores ORDER BY round(score, 9) DESC, doc_id LIMIT 10""",
    "index_search_rank_job": f"""WITH {CORPUS}, {_search(_WORDS_DEFAULT, 'idx', 'ndocs')}
        SELECT score, doc_id FROM scores ORDER BY round(score, 9) DESC, doc_id""",
    "documents_index_job": f"WITH {DOCUMENTS} SELECT term, doc_id, tfidf FROM didx",
    "documents_vocabulary_stats": f"""WITH {DOCUMENTS} SELECT term, df, cf,
        log10(1 + (SELECT n_docs FROM dndocs)::DOUBLE / df) AS idf FROM ddfs""",
    "documents_ranked_search": f"""WITH {DOCUMENTS}, {_search(_WORDS_DOCUMENTS, 'didx', 'dndocs')}
        SELECT score, doc_id FROM scores ORDER BY round(score, 9) DESC, doc_id""",
    "documents_top_k_search": f"""WITH {DOCUMENTS}, {_search(_WORDS_DOCUMENTS, 'didx', 'dndocs')}
        SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS rank, doc_id, score
        FROM scores ORDER BY round(score, 9) DESC, doc_id LIMIT 10""",
    "batch_search_log": f"""WITH {CORPUS}, {LOG}, {_top10_per_query('idx')}
        SELECT query_id, rank::INTEGER AS rank, doc_id, score FROM rk WHERE rank <= 10""",
    "documents_batch_search_log": f"""WITH {DOCUMENTS}, {LOG}, {_top10_per_query('didx')}
        SELECT query_id, rank::INTEGER AS rank, doc_id, score FROM rk WHERE rank <= 10""",
    "zero_result_queries": f"""WITH {CORPUS}, {LOG}, {_top10_per_query('idx')}
        SELECT query_id, asked_at,
               CASE WHEN words IS NULL THEN 'null' WHEN len(words) = 0 THEN 'empty' ELSE 'no_match' END AS reason
        FROM q WHERE query_id NOT IN (SELECT query_id FROM sc)""",
    "query_result_counts": f"""WITH {CORPUS}, {LOG}, {_top10_per_query('idx')},
        agg AS (SELECT query_id, count(*)::BIGINT AS n_matches, max(score) AS best_score FROM sc GROUP BY 1),
        lr AS (SELECT query_id, count(*)::BIGINT AS n_log_rows FROM search_log GROUP BY 1)
        SELECT q.query_id, len(words)::INTEGER AS n_words, coalesce(n_matches, 0)::BIGINT AS n_matches,
               best_score, n_log_rows
        FROM q LEFT JOIN agg USING (query_id) JOIN lr USING (query_id)""",
    "unmatched_query_words": f"""WITH {CORPUS}, {LOG},
        occ AS (SELECT query_id, unnest(words) AS word FROM q),
        keys AS (SELECT DISTINCT {full_lower('term')} AS k FROM dfs)
        SELECT word, count(DISTINCT query_id)::BIGINT AS n_queries, count(*)::BIGINT AS n_occurrences
        FROM occ WHERE {full_lower('word')} NOT IN (SELECT k FROM keys) GROUP BY word""",
    "import_saved_index": f"WITH {_layout('saved_index', '#####')} SELECT part_file, line_no, term, doc_id, trim(v)::DOUBLE AS tfidf FROM s WHERE status = 'valid'",
    "quarantine_saved_index": f"WITH {_layout('saved_index', '#####')} SELECT part_file, line_no, line FROM s WHERE status = 'corrupt'",
    "import_saved_tf": f"WITH {_layout('saved_tf', '&#&#&')} SELECT part_file, line_no, term, doc_id, trim(v)::DOUBLE AS tf FROM s WHERE status = 'valid'",
    "quarantine_saved_tf": f"WITH {_layout('saved_tf', '&#&#&')} SELECT part_file, line_no, line FROM s WHERE status = 'corrupt'",
    "import_saved_scores": f"WITH {_layout('saved_scores', None)} SELECT part_file, line_no, doc_id, trim(v)::DOUBLE AS score FROM s WHERE status = 'valid'",
    "rank_saved_scores_job": f"WITH {_layout('saved_scores', None)} SELECT trim(v)::DOUBLE AS score, doc_id FROM s WHERE status = 'valid' ORDER BY score DESC, doc_id",
}

_SAVED_SEARCH_WORDS = ("he", "Ge", "GE", "ga", "#")

QUERIES.update({
    "term_postings": f"""WITH {CORPUS} SELECT term, count(*)::BIGINT AS df,
        list_sort(list(struct_pack(doc_id := doc_id, tf := 1 + log10(n)))) AS postings
        FROM counts GROUP BY term""",
    "search_saved_index_job": f"""WITH {_layout('saved_index', '#####')},
        ix AS (SELECT term, doc_id, trim(v)::DOUBLE AS tfidf FROM s WHERE status = 'valid'),
        {_search(_SAVED_SEARCH_WORDS, 'ix', '')}
        SELECT doc_id, score FROM scores""",
    "resume_index_from_tf": f"""WITH {_layout('saved_tf', '&#&#&')},
        tf AS (SELECT term, doc_id, trim(v)::DOUBLE AS tf FROM s WHERE status = 'valid'),
        nd AS (SELECT count(DISTINCT doc_id) AS n FROM tf),
        df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
        SELECT term, doc_id, tf * log10(1 + (SELECT n FROM nd)::DOUBLE / df) AS tfidf FROM tf JOIN df USING (term)""",
    "batch_search_saved_index": f"""WITH {_layout('saved_index', '#####')},
        ix AS (SELECT term, doc_id, trim(v)::DOUBLE AS tfidf FROM s WHERE status = 'valid'),
        {LOG}, {_top10_per_query('ix')}
        SELECT query_id, rank::INTEGER AS rank, doc_id, score FROM rk WHERE rank <= 10""",
    "saved_layout_validation_report": f"""WITH {_layout('saved_tf', '&#&#&', 'p1', 's1')},
        {_layout('saved_index', '#####', 'p2', 's2')}, {_layout('saved_scores', None, 'p3', 's3')},
        a AS (SELECT 'tf' AS layout, part_file, line_no, line, status FROM s1
              UNION ALL SELECT 'index', part_file, line_no, line, status FROM s2
              UNION ALL SELECT 'scores', part_file, line_no, line, status FROM s3),
        r AS (SELECT *, CASE WHEN status = 'valid' THEN row_number() OVER (
                PARTITION BY layout, status, line ORDER BY part_file, line_no) END AS occurrence FROM a)
        SELECT layout, part_file, count(*)::BIGINT AS n_lines,
               count(*) FILTER (WHERE status = 'empty')::BIGINT AS n_empty,
               count(*) FILTER (WHERE status = 'valid')::BIGINT AS n_valid,
               count(*) FILTER (WHERE status = 'corrupt')::BIGINT AS n_corrupt,
               count(*) FILTER (WHERE occurrence > 1)::BIGINT AS n_repeated
        FROM r GROUP BY layout, part_file""",
    "refresh_index_with_new_files": f"WITH {CORPUS} SELECT term, doc_id, tfidf FROM idx",
    "folded_index_search": QUERIES["top_k_search"],
})
