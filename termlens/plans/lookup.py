"""Look up terms in a stored index, and report what the scan could skip.

A folded index is stored in order of ``term_key``, so each Parquet row group
covers a short range of keys. The bounds of all row groups stand in the files'
footers. A filter on ``term_key`` lets the scan pass over the groups whose bounds
exclude every wanted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.functions.casing import fold_key


def row_group_bounds(index: DataFrame, column: str = "term_key") -> list[tuple[int, bytes | None, bytes | None]]:
    """``(file number, smallest, largest)`` of a text column for each row group, read from the footers.

    The footers pass through the driver, as they do when Spark plans a scan. A
    bound is None where a footer has none.
    """
    spark = index.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    found = []
    for number, name in enumerate(index.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            for block in reader.getFooter().getBlocks():
                for chunk in block.getColumns():
                    if chunk.getPath().toDotString() == column:
                        bounds = chunk.getStatistics()
                        known = bounds is not None and bounds.hasNonNullValue()
                        found.append((number, bytes(bounds.getMinBytes()) if known else None, bytes(bounds.getMaxBytes()) if known else None))
        finally:
            reader.close()
    return found


def look_up(index: DataFrame, terms: Sequence[str | None], rows_path: str) -> DataFrame:
    """Per distinct folded term: its index rows, their weight, and the files and row groups that its scan skips.

    ``index`` is a folded index as stored. The rows found are written to
    ``rows_path``; only row groups that may hold a wanted key are read for them.
    """
    spark = index.sparkSession
    listed = spark.createDataFrame([(t,) for t in terms if t is not None], "term string")
    keys = [r.term_key for r in listed.select(fold_key(F.col("term")).alias("term_key")).distinct().collect()]
    index.where(F.col("term_key").isin(keys) if keys else F.lit(False)).write.mode("errorifexists").parquet(rows_path)
    groups = row_group_bounds(index)
    files = {number for number, _, _ in groups}
    report = []
    for key in keys:
        read = [number for number, low, high in groups if low is None or low <= key.encode() <= high]
        report.append((key, len(files), len(files) - len(set(read)), len(groups), len(groups) - len(read)))
    report = spark.createDataFrame(report, "term_key string, n_files bigint, n_files_skipped bigint, n_row_groups bigint, n_row_groups_skipped bigint")
    sums = spark.read.schema(index.schema).parquet(rows_path).groupBy("term_key").agg(F.count("*").alias("n_docs"), F.sum("weight").alias("weight_sum"))
    return report.join(sums, "term_key", "left").select(
        "term_key", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"), F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
        "n_files", "n_files_skipped", "n_row_groups", "n_row_groups_skipped",
    )
