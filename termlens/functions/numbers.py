"""Number formats of the saved text layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent,
# with spaces allowed around it. NaN, Infinity and hexadecimal forms are not numbers.
DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)? *\z"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number in the saved-layout grammar."""
    return F.coalesce(text.rlike(DECIMAL), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """The value of ``text`` as a double, or null when it is not a decimal number."""
    return F.when(is_decimal(text), F.trim(text).try_cast("double"))


def java_double_text(value: Column) -> Column:
    """A double written the way the JVM prints it (``1.0``, ``4.1E-4``, ``1.2E7``)."""
    return value.cast("double").cast("string")
