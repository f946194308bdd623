import pytest
from pyspark.sql import functions as F

from termlens.operators.terms import tokenize
from termlens.sources.corpus import table_lines

CASES = [
    ("Hello, world!", ["Hello", ",", "world", "!"]),
    ("don't", ["don", "'", "t"]),
    ("3.14", ["3", ".", "14"]),
    ("snake_case x-y", ["snake_case", "x", "-", "y"]),
    ("Book book", ["Book", "book"]),
    ("café straße", ["café", "straße"]),
    ("m² x", ["m", "²", "x"]),
    ("x### y", ["x", "###", "y"]),
    ("a , . b", ["a", ", .", "b"]),
    ("a,\t;b", ["a", ",\t;", "b"]),
    ("  -- a", ["  --", "a"]),
    ("a.  ", ["a", ".  "]),
    ("  a  ", ["a"]),
    ("   ", ["   "]),
    ("a.\n-b", ["a", ".", "-", "b"]),
    ("a.\r\n\r\nb", ["a", ".", "b"]),
    ("", []),
    (None, []),
    # decomposed accent: the combining mark stays in the word
    ("cafe\u0301 x", ["cafe\u0301", "x"]),
    # a mark after punctuation is punctuation
    ("a \u0301b", ["a", "\u0301", "b"]),
    # no-break and zero-width spaces are not white space
    ("a\u00a0b", ["a", "\u00a0", "b"]),
    ("a \u200b b", ["a", "\u200b", "b"]),
    # a lone carriage return inside a line ends it
    ("x\ry", ["x", "y"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_terms_of_text(spark, text, expected):
    docs = spark.createDataFrame([("d", text)], "doc_id string, text string")
    lines = table_lines(docs).withColumn("_n", F.monotonically_increasing_id())
    got = [r.term for r in tokenize(lines).collect()]
    assert sorted(got) == sorted(expected)
    # order within a line is the text order
    if text and "\n" not in text and "\r" not in text:
        assert got == expected
