"""Where jobs without an explicit output location write their tables.

Written tables must live in a folder every executor can reach. The cluster
names one in ``spark.checkpoint.dir``; each call takes a fresh sub-folder of
it so that runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    ``spark.checkpoint.dir`` names it; a folder set on the context with
    ``setCheckpointDir`` is used when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by the cluster")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/refinery/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps read the files instead of computing it again, also after a lost
    executor, and Spark knows the table's real size when it plans joins.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
