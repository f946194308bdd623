"""termlens: TF-IDF indexing and keyword search over text collections, on Spark.

The package is organised by role:

* ``termlens.functions`` - column expressions (tokenizing, case folding, number formats).
* ``termlens.sources``   - readers and writers: file corpora, tables, saved text layouts.
* ``termlens.operators`` - DataFrame-to-DataFrame steps: counts, TF, DF/IDF, TF-IDF, search, stats.
* ``termlens.plans``     - end-to-end jobs that read inputs and write their outputs.
* ``termlens.streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
