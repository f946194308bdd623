"""The tokenizing pattern against a character-by-character statement of the rule."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termlens.functions.text import line_terms

WHITE = " \t\x0b\x0c"
# letters, digits, underscore, combining marks, punctuation, spaces of several kinds,
# CJK, Greek, a superscript digit, an emoji
ALPHABET = list("aZé_7ßΣς,.;'!#&-") + ["́", "̈", " ", "​", "中", "²", "\U0001f600"] + list(WHITE)


def _is_start(ch):
    return ch == "_" or unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd"


def _is_inner(ch):
    return _is_start(ch) or unicodedata.category(ch)[0] == "M"


def brute_terms(line):
    runs, i = [], 0
    while i < len(line):
        if _is_start(line[i]):
            j = i + 1
            while j < len(line) and _is_inner(line[j]):
                j += 1
            runs.append(("word", line[i:j]))
        else:
            j = i + 1
            while j < len(line) and not _is_start(line[j]):
                j += 1
            runs.append(("gap", line[i:j]))
        i = j
    if not any(kind == "word" for kind, _ in runs):
        return [line] if line else []
    terms = []
    for k, (kind, text) in enumerate(runs):
        if kind == "word":
            terms.append(text)
            continue
        if k > 0:
            text = text.lstrip(WHITE)
        if k < len(runs) - 1:
            text = text.rstrip(WHITE)
        if text:
            terms.append(text)
    return terms


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=50, max_size=120))
def test_pattern_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.terms) for r in df.select("i", line_terms(F.col("line")).alias("terms")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == brute_terms(line), repr(line)
