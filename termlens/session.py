"""Where jobs keep intermediate and output data.

Cluster jobs must write to shared storage, never to a machine-local folder.
The shared folder is the one the cluster names in ``spark.checkpoint.dir``;
jobs read it from the session and create fresh sub-folders inside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster.

    This is ``spark.checkpoint.dir`` when the session names it, else the
    checkpoint folder already set on the SparkContext. A local session with
    neither gets a folder under its SQL warehouse. On a cluster that folder may
    be local to one machine, so there a session must name a shared one.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_termlens_work"
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
