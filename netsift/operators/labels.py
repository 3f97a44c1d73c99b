"""Analyst label corrections: the latest valid correction of a connection wins.

They can be joined with the log in one go, kept in a stored table that is always current, or
laid out as each connection's label history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.labels import label_key
from netsift.sources.tables import connections
from netsift.sources.upserts import read_upserted, upsert

#: Connection ids that share a part of the label store. Ids rise with time, so corrections of
#: recent connections leave the parts of older ones alone.
IDS_PER_PART = 1 << 24
_LOGGED = "struct<label: string>"
_CORRECTED = "struct<updated_at: timestamp, update_id: bigint, key: string>"


def latest_corrections(label_updates: DataFrame) -> DataFrame:
    """Per ``conn_id``: the key and id of its latest update with a non-empty label key.

    Latest means greatest ``updated_at``, ties greatest ``update_id``; the choice does
    not depend on arrival order.  Partial aggregation keeps one candidate per
    connection per task before the shuffle.
    """
    valid = label_updates.select("conn_id", "update_id", "updated_at",
                                 label_key("label").alias("key")).where(F.col("key").isNotNull())
    latest = valid.groupBy("conn_id").agg(F.max(F.struct("updated_at", "update_id", "key")).alias("u"))
    return latest.select("conn_id", F.col("u.updated_at").alias("updated_at"),
                         F.col("u.update_id").alias("update_id"), F.col("u.key").alias("key"))


def apply_corrections(conns: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per connection: corrected label key, its source ('update' or 'log') and update id.

    Corrections naming connections missing from ``conns`` fall away in the join.
    """
    j = conns.select("conn_id", "label").join(latest.select("conn_id", "key", "update_id"),
                                              "conn_id", "left")
    has = F.col("key").isNotNull()
    return j.select(
        "conn_id",
        F.when(has, F.col("key")).otherwise(label_key("label")).alias("label"),
        F.when(has, F.lit("update")).otherwise(F.lit("log")).alias("label_source"),
        F.when(has, F.col("update_id")).cast("bigint").alias("update_id"))


def _add(changes: DataFrame, store: str) -> None:
    upsert(changes, store, ["conn_id"], F.floor(F.col("conn_id") / IDS_PER_PART))


def add_logged_labels(conn_log: DataFrame, store: str) -> None:
    """Add connections, with the labels they were logged with, to the label store."""
    _add(conn_log.select("conn_id", F.struct(label_key("label").alias("label")).alias("logged"),
                         F.lit(None).cast(_CORRECTED).alias("corrected")), store)


def add_corrections(label_updates: DataFrame, store: str) -> None:
    """Add corrections to the label store; those of connections not logged yet wait there."""
    latest = latest_corrections(label_updates)
    _add(latest.select("conn_id", F.lit(None).cast(_LOGGED).alias("logged"),
                       F.struct("updated_at", "update_id", "key").alias("corrected")), store)


def current_labels(spark: SparkSession, store: str) -> DataFrame:
    """The stored labels, in the columns of :func:`apply_corrections`."""
    schema = T.StructType.fromDDL(f"conn_id bigint, logged {_LOGGED}, corrected {_CORRECTED}")
    has = F.col("corrected").isNotNull()
    return read_upserted(spark, store, schema).where("logged is not null").select(
        "conn_id", F.when(has, F.col("corrected.key")).otherwise(F.col("logged.label")).alias("label"),
        F.when(has, F.lit("update")).otherwise(F.lit("log")).alias("label_source"),
        F.col("corrected.update_id").alias("update_id"))


def label_history(conn_log: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Each connection's labels over time: one row per ``version`` with ``valid_from`` and ``valid_to``.

    The logged label comes first and has no ``valid_from``; the last label has no ``valid_to``.
    An update that repeats the current label begins no new version. Updates without a time or of
    unknown connections are left out.
    """
    logged = connections(conn_log, ["conn_id", "label"]).select(
        "conn_id", F.lit(None).cast("timestamp").alias("valid_from"), label_key("label").alias("label"))
    valid = label_updates.select("conn_id", F.col("updated_at").alias("valid_from"), "update_id",
                                 label_key("label").alias("label")).where("label is not null and valid_from is not null")
    updates = valid.groupBy("conn_id", "valid_from").agg(F.max(F.struct("update_id", "label")).alias("u")).select(
        "conn_id", "valid_from", "u.label")
    in_order = Window.partitionBy("conn_id").orderBy(F.asc_nulls_first("valid_from"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    began = F.col("valid_from").isNull() | ~F.col("label").eqNullSafe(F.col("before"))
    known = F.first("valid_from").over(so_far).isNull()
    return (logged.unionByName(updates).withColumn("before", F.lag("label").over(in_order)).withColumn("known", known)
            .where(began & F.col("known"))
            .select("conn_id", F.row_number().over(in_order).alias("version"), "label", "valid_from",
                    F.lead("valid_from").over(in_order).alias("valid_to")))
