"""Java's per-unit case rule, checked against the JVM's own String comparison."""

import os

import pytest
from pyspark.sql import functions as F

from termlens.functions.casing import java_fold_key
from termlens.plans import catalog

WORDS = ["İ", "ı", "I", "i", "σ", "ς", "Σ", "STRASSE", "ß", "ǅ", "Ω", "ω", "Ω", "K", "k", "K", "Ge", "to", "ÉCOLE"]


def test_fold_key_agrees_with_equals_ignore_case(spark):
    # every BMP character with a case mapping, against the word list
    cased = [chr(cp) for cp in range(0x20, 0x10000)
             if not 0xD800 <= cp <= 0xDFFF and (chr(cp).upper() != chr(cp) or chr(cp).lower() != chr(cp))]
    letters = spark.createDataFrame([(c,) for c in cased], "c string")
    words = spark.createDataFrame([(w,) for w in WORDS], "w string")
    pairs = letters.crossJoin(F.broadcast(words)).select(
        "c",
        "w",
        F.expr("reflect('org.apache.commons.lang3.StringUtils', 'equalsIgnoreCase', c, w)").alias("java"),
        (java_fold_key(spark, F.col("c")) == java_fold_key(spark, F.col("w"))).alias("ours"),
    )
    bad = pairs.where(F.col("java").cast("boolean") != F.col("ours")).limit(5).collect()
    assert bad == []


def test_search_with_java_rule_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    words = ["İ", "ı", "Ge", "to", "TO", "σ"]
    got = {r.doc_id: r.score for r in catalog.search_java_case_rules(spark, folder, words).collect()}
    index = catalog.corpus_build(spark, folder).index
    w = spark.createDataFrame([(x,) for x in words], "w string")
    brute = (
        index.crossJoin(F.broadcast(w))
        .where(F.expr("reflect('org.apache.commons.lang3.StringUtils', 'equalsIgnoreCase', term, w)") == "true")
        .groupBy("doc_id")
        .agg(F.sum("tfidf").alias("score"))
    )
    want = {r.doc_id: r.score for r in brute.collect()}
    assert got.keys() == want.keys()
    for doc in want:
        assert got[doc] == pytest.approx(want[doc])
