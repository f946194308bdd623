"""Phrases: logged words that tokenizing splits into several terms, found and weighed like single terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.casing import fold_key
from termlens.functions.text import line_terms

#: Two terms have one of so many numbers, which bounds the table of those that begin a phrase.
PAIR_NUMBERS = 1 << 22


def logged_phrases(log: DataFrame) -> DataFrame:
    """``phrase, terms``: distinct elements of ``words`` that have two or more terms, in lower case.

    Null elements and those with a line break are no phrases.
    """
    words = log.select(F.explode("words").alias("word")).where(~F.col("word").rlike(r"[\r\n]")).distinct()
    terms = words.select(F.transform(line_terms(F.col("word")), fold_key).alias("terms")).where(F.size("terms") > 1)
    return terms.distinct().select(F.array_join("terms", " ").alias("phrase"), "terms")


def count_phrases(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """Occurrences of each phrase in each document: ``term, doc_id, n``, with the phrase as ``term``.

    ``lines`` holds ``doc_id, line``. A place in a line meets only the phrases that begin
    with the two terms found there, and takes along as many terms as the longest phrase has.
    Most places begin no phrase. They are left out by the numbers of their two terms before places are shuffled.
    """
    longest = phrases.agg(F.coalesce(F.max(F.size("terms")), F.lit(2)).alias("longest")).scalar()
    terms = lines.select("doc_id", F.transform(line_terms(F.col("line")), fold_key).alias("terms")).where(F.size("terms") > 1)
    places = terms.withColumn("longest", longest).select(
        "doc_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("terms") - 1), lambda i: F.slice("terms", i, F.col("longest")))).alias("here")
    )
    places = places.withColumns({"one": F.col("here")[0], "two": F.col("here")[1]})
    keyed = phrases.withColumns({"one": F.col("terms")[0], "two": F.col("terms")[1]})
    number = F.pmod(F.xxhash64("one", "two"), F.lit(PAIR_NUMBERS)).alias("number")
    places = places.select("*", number).join(F.broadcast(keyed.select(number).distinct()), "number", "left_semi")
    found = places.join(keyed, ["one", "two"]).where(F.slice("here", F.lit(1), F.size("terms")) == F.col("terms"))
    return found.groupBy(F.col("phrase").alias("term"), "doc_id").agg(F.count(F.lit(1)).alias("n"))
