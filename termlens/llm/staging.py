"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termlens.session import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    Use it where several later steps read the same rows: they scan the columns
    they need, and a lost executor costs no more than a new scan. The table
    stays in the shared folder, because the returned DataFrame is lazy.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
