"""Reading the connection tables and removing re-delivered copies."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.schema import CONN_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def connections(conn_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``conn_id``: re-delivered copies (identical rows) collapse to one.

    The projection is applied before the de-duplication so that only the needed
    columns cross the shuffle on ``conn_id``.  Keeping the first row of each id
    lets Spark drop later copies inside each task before the shuffle (a per-task
    group limit) and avoids a sort-based aggregate over every column.  Copies are
    identical in every column, so which copy survives does not matter.
    """
    cols = list(CONN_COLUMNS if columns is None else columns)
    if "conn_id" not in cols:
        cols = ["conn_id"] + cols
    w = Window.partitionBy("conn_id").orderBy("conn_id")
    return (conn_log.select(*cols).withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def dedupe_conn_log(conn_log: DataFrame) -> DataFrame:
    """The connection log with one row per ``conn_id`` and every column unchanged."""
    return connections(conn_log, list(conn_log.columns))


def new_version() -> str:
    """A version name that sorts by creation time and is unique."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version.

    Each run writes its own ``v=<version>`` folder and only then records the version
    in the table's ``_versions`` log, so nothing already stored is removed or changed,
    and a rerun over the same input yields the same table.  Readers see the latest
    recorded version (:func:`read_latest`).  Columns in ``by`` get a folder for each value, so a
    filter on them reads only its own files.
    """
    spark = df.sparkSession
    version = new_version()
    df.write.partitionBy(*by).mode("errorifexists").parquet(f"{path}/v={version}")
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(
        f"{path}/_versions")
    return spark.read.parquet(f"{path}/v={version}")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest recorded version of a table written by :func:`write_table`."""
    latest = spark.read.parquet(f"{path}/_versions").agg(F.max("version").alias("v")).collect()[0]["v"]
    if latest is None:
        raise ValueError(f"no version recorded at {path}")
    return spark.read.parquet(f"{path}/v={latest}")
