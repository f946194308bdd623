"""Group spelling variants: words that differ by one letter, with the common form of each.

Every word is a path in a trie, and read backwards a path in a second one. The
nodes are numbered by a hash of the path that leads to them, so all tasks agree on
the numbers and no dictionary is shared. A word enters a dictionary of node pairs
at each position twice: once with the suffix that begins there, and once with the
letter there skipped. Words that meet under one pair differ by exactly that letter:
two skipped letters are a replacement, a skipped one and none an insertion.

At most one word per letter of the alphabet, and one without the letter, can meet
under a pair, so no group grows with the corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termlens.llm.staging import staged

#: Letters of Western European languages. The range holds two signs, for multiplication and division.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters in ``text``, with A-Z in lower case; null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word"))
    return runs.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _near(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one letter away, and the most frequent of them."""
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))
    pairs = at.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("skipped")).where("at + skipped <= char_length(word)")
    pairs = pairs.select(
        F.xxhash64(F.expr("left(word, at)")).alias("prefix"),
        F.xxhash64(F.expr("substr(word, at + skipped + 1)")).alias("suffix"),
        F.struct(
            (-F.col("n")).alias("order"),
            "word",
            "skipped",
            # Of a run of one letter, only the first counts as inserted.
            F.expr("skipped = 0 or at = 0 or substr(word, at, 1) <> substr(word, at + 1, 1)").alias("first"),
        ).alias("member"),
    )
    node = ["prefix", "suffix"]
    shared = pairs.withColumn("members", F.count("*").over(Window.partitionBy(*node))).where("members > 1")
    groups = shared.groupBy(*node).agg(F.array_sort(F.collect_list("member")).alias("members"))
    one = groups.select("members", F.explode("members").alias("one"))
    others = F.filter(
        "members",
        lambda other: ((other["skipped"] == F.col("one.skipped")) | (other["first"] & F.col("one.first")))
        & (F.levenshtein(other["word"], F.col("one.word")) == 1),  # tells apart paths whose numbers agree by chance
    )
    found = one.select("one.word", others.alias("others")).where(F.size("others") > 0)
    best = F.min(F.struct(F.col("others")[0]["order"].alias("order"), F.col("others")[0]["word"].alias("word")))
    return found.groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word with a form lead in the end.

    Each round doubles the steps taken. A form is several times as frequent as
    its word, so chains are short.
    """
    links = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links = staged(links, "spelling-roots")
    return links.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    ``words`` has a row per occurrence of a ``word``; null and empty words are
    left out, other columns are ignored. Words are near if they differ by exactly
    one inserted, deleted or replaced code point, and ``n_near`` counts the near
    words. ``form`` is the most frequent one of them (of equals the first in
    code-point order) if it occurs at least ``factor`` times (2 at least) as often
    as the word, else null. ``root`` is where following forms ends: the word itself if it
    has none.
    """
    if factor < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    counted = words.where(F.char_length("word") >= max(least_length, 1)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = staged(counted, "spelling-words")
    near = counted.join(_near(counted), "word", "left")
    common = -F.col("best.order") >= factor * F.col("n")
    forms = staged(
        near.select(
            "word",
            F.when(common, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    rooted = forms.join(_roots(forms.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
