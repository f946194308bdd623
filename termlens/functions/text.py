"""Line splitting and tokenization as Spark column expressions.

A line is split into terms the way a word-boundary split keeps them:

* a *word* is a maximal run of letters, decimal digits, ``_`` and combining
  marks that starts with a letter, digit or ``_``;
* the text between two words, before the first word or after the last one is
  a term too, after the white space touching a word is removed;
* a line with no word at all is one term, unchanged; empty pieces are dropped.

White space is the ASCII set `` \\t\\n\\x0B\\f\\r``; other space characters
(no-break space, zero-width space) are ordinary punctuation. Case, punctuation
and accent form are kept, so ``don't`` gives ``don``, ``'``, ``t``.

Everything runs inside the JVM as ``regexp_extract_all`` over one pattern, so
tokenizing stays in whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

_WORD = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{M}_]*"
_GAP = r"[^\p{L}\p{Nd}_]"
_MARK = r"[^\p{L}\p{Nd}_ \t\n\x0B\f\r]"

# One match per term of a single line (no line terminators inside):
#   a word | a line without words | the leading gap up to its last non-space |
#   the trailing gap from its first non-space | an inner gap trimmed at both ends.
TOKEN = (
    f"{_WORD}"
    f"|\\A{_GAP}+\\z"
    f"|\\A{_GAP}*{_MARK}"
    f"|{_MARK}{_GAP}*\\z"
    f"|{_MARK}(?:{_GAP}*{_MARK})?"
)


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text`` split at CRLF, CR or LF (empty pieces kept).

    Null text gives an empty array, so it behaves as an empty document.
    """
    return F.coalesce(F.split(text, LINE_BREAK, -1), F.array().cast("array<string>"))


def drop_one_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.regexp_replace(line, F.lit("\r\\z"), F.lit(""))


def line_terms(line: Column) -> Column:
    """Array of the terms of one line (no line terminators inside ``line``)."""
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def is_hidden(name: Column) -> Column:
    """True for names that start with ``_`` or ``.``, which scans skip."""
    return F.startswith(name, F.lit("_")) | F.startswith(name, F.lit("."))


def directory(path: Column) -> Column:
    """Path before the last ``/``."""
    return F.regexp_replace(path, F.lit("/[^/]*\\z"), F.lit(""))
