"""Session helpers: shared scratch and state folders under the cluster's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it, so it must be a
    folder every executor can reach.  The session must have one set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a shared folder"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/netsift/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can reach."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
