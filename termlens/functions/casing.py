"""Case rules for matching query words to indexed terms.

Indexing is case-sensitive: ``Red`` and ``red`` are two terms with their own
weights. Search ignores case, so a query word adds the weights of every term
that equals it ignoring case. Two rules are offered:

* :func:`fold_key` - full, locale-independent Unicode lowercasing (Spark's
  ``lower``): ``É`` matches ``é``, ``İ`` lowercases to ``i`` plus a combining
  dot, ``ß`` does not match ``SS``.
* :func:`java_fold_key` - the per-UTF-16-unit rule of Java's
  ``String.equalsIgnoreCase``: two strings match when every pair of units is
  equal, or equal after uppercasing, or equal after lowercasing the uppercased
  forms. It maps each unit to ``lower(upper(unit))`` with single-unit mappings,
  so ``İ`` matches ``i``, ``ı`` matches ``I`` and ``ς`` matches ``σ``.

Both are plain column expressions, so they can key a join or a stored column.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def fold_key(term: Column) -> Column:
    """Full locale-independent Unicode lowercase of ``term``."""
    return F.lower(term)


_JAVA_FOLD_CACHE: dict[int, tuple[str, str]] = {}


def _java_fold_table(spark: SparkSession) -> tuple[str, str]:
    """Characters whose Java single-unit fold ``lower(upper(c))`` differs from ``c``.

    The table is derived from the JVM's own ``Character`` case data over the
    65,536 UTF-16 code units (surrogates excluded), so it is a fixed-size
    constant (about 1,400 pairs) independent of any input data.
    """
    key = id(spark.sparkContext)
    if key not in _JAVA_FOLD_CACHE:
        units = (
            spark.range(0, 0x10000, numPartitions=1)
            .where((F.col("id") < 0xD800) | (F.col("id") > 0xDFFF))
            .select(F.col("id").cast("int").alias("unit"))
            .withColumn(
                "upper",
                F.expr("cast(reflect('java.lang.Character', 'toUpperCase', unit) as int)"),
            )
            .withColumn(
                "fold",
                F.expr("cast(reflect('java.lang.Character', 'toLowerCase', upper) as int)"),
            )
            .where(F.col("fold") != F.col("unit"))
            .orderBy("unit")
        )
        pairs = [(r.unit, r.fold) for r in units.collect()]
        _JAVA_FOLD_CACHE[key] = (
            "".join(chr(u) for u, _ in pairs),
            "".join(chr(f) for _, f in pairs),
        )
    return _JAVA_FOLD_CACHE[key]


def java_fold_key(spark: SparkSession, term: Column) -> Column:
    """Key under which Java's ``equalsIgnoreCase`` treats strings as equal.

    Each UTF-16 unit is replaced by ``lower(upper(unit))``; the mapping never
    changes the length, so equal keys imply equal lengths as the rule requires.
    """
    source, target = _java_fold_table(spark)
    return F.translate(term, source, target)
