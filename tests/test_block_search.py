"""Many queries against blocks of documents: exact answers, and rows that do not multiply."""

import collections

import pytest
from termlens.plans import catalog, jobs

WORDS = [["all"], ["all", "even"], ["ALL", "three", "three"], ["nothing"], [], None, ["even", None, "d7"], ["all", "rare"]]


def _index(spark, n_docs, weight):
    # made-up index: "all" is in every document, so every query with it matches all of them
    rows = []
    for d in range(n_docs):
        name = f"d{d:03d}"
        held = ["all"] + ["even"] * (d % 2 == 0) + ["three"] * (d % 3 == 0) + ["rare"] * (d == 5) + ["d7"] * (d == 7)
        rows += [(term, name, weight(term, d)) for term in held]
    return rows, spark.createDataFrame(rows, "term_key string, doc_id string, weight double")


def _expected(rows, words):
    held = collections.defaultdict(dict)
    for term, doc, w in rows:
        held[doc][term] = w
    keys = [w.lower() for w in words or [] if w is not None]
    scores = {doc: sum(terms[k] for k in keys if k in terms) for doc, terms in held.items() if any(k in terms for k in keys)}
    return sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))


def test_terms_are_counted_once_for_a_log(spark):
    docs = spark.createDataFrame([(1, "Hen fox"), (2, "hen")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, ["hen"])], "query_id long, words array<string>")
    plan = catalog._log_folded_index(jobs.table_build(docs), queries)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan  # weighing starts from stored counts, not from the texts
