"""Streaming jobs.  Each takes (spark, folder[, state]) and runs its stream to the end of the
available input, with its checkpoint and sink below ``state`` (a fresh folder by default);
running again with the same ``state`` resumes from the checkpoint.  It returns the final
contents of its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.functions.labels import service_key
from netsift.operators.capture_store import has_batches, load_lines, read_store
from netsift.sources.capture import good_lines, judge_lines
from netsift.operators.labels import add_corrections, add_logged_labels, current_labels
from netsift.operators.scoring import SavedModel, active_model, active_model_row, score
from netsift.session import path_exists
from netsift.sources.tables import read_latest, read_table, write_table
from netsift.streaming.sources import (read_windows, run_to_end, state_folder, table_stream, unique_connections,
                                       window_writer)


def stream_dedupe_connections(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Forward each connection once to the clean store (a file sink, exactly once)."""
    base = state_folder(spark, "stream_dedupe", state)
    clean = unique_connections(table_stream(spark, folder, "conn_log"))
    run_to_end(clean.writeStream.format("parquet").option("path", f"{base}/sink").outputMode("append"),
               f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_window_counts(spark: SparkSession, folder: str, state: str | None = None,
                         minutes: int = 10) -> DataFrame:
    """Connections per tumbling 10-minute window and service key."""
    base = state_folder(spark, "stream_window_counts", state)
    conns = unique_connections(table_stream(spark, folder, "conn_log"))
    counts = conns.groupBy(F.window("ts", f"{minutes} minutes").alias("w"),
                           service_key("service").alias("service")).agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "service", F.col("n").cast("bigint").alias("n"))
    keys = ["window_start", "service"]
    run_to_end(out.writeStream.outputMode("update").foreachBatch(window_writer(f"{base}/sink", keys)),
               f"{base}/checkpoint")
    return read_windows(spark, f"{base}/sink", keys, out.schema).select(
        "window_start", "window_end", "service", "n")


def stream_host_top3(spark: SparkSession, folder: str, state: str | None = None,
                     minutes: int = 5, top: int = 3) -> DataFrame:
    """Per 5-minute window, the three destination hosts receiving the most connections.

    The stream keeps running counts per (window, host); ranking reads the final counts,
    and the rank filter keeps only the top rows of each window per task.
    """
    base = state_folder(spark, "stream_host_top3", state)
    conns = unique_connections(table_stream(spark, folder, "conn_log"))
    counts = conns.groupBy(F.window("ts", f"{minutes} minutes").alias("w"), "dst_ip").agg(
        F.count(F.lit(1)).alias("n"))
    out = counts.select(F.col("w.start").alias("window_start"), "dst_ip", F.col("n").cast("bigint"))
    keys = ["window_start", "dst_ip"]
    run_to_end(out.writeStream.outputMode("update").foreachBatch(window_writer(f"{base}/sink", keys)),
               f"{base}/checkpoint")
    final = read_windows(spark, f"{base}/sink", keys, out.schema)
    w = Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("dst_ip"))
    ranked = final.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("window_start", "rank", "dst_ip", "n")


def frozen_model(spark: SparkSession, folder: str, state: str) -> SavedModel:
    """The model that was active when the stream first started.

    It is kept in the stream's state, so a restart goes on with it whatever became active since.
    """
    models, centroids = f"{state}/model/detector_models", f"{state}/model/detector_centroids"
    if not path_exists(spark, f"{models}/_versions"):
        active = active_model_row(read_table(spark, folder, "detector_models"))
        write_table(read_table(spark, folder, "detector_centroids").join(active, "model_id", "left_semi"), centroids)
        write_table(active, models)
    return active_model(read_latest(spark, models), read_latest(spark, centroids))


def stream_anomaly_counts_by_window(spark: SparkSession, folder: str, state: str | None = None,
                                    minutes: int = 10) -> DataFrame:
    """Per 10-minute window and sensor: connections scored and flagged by the active model.

    The model is the one that was active at the first start; its centroids become constants
    of the streaming plan, and restarts use it too.
    """
    base = state_folder(spark, "stream_anomaly_counts", state)
    m = frozen_model(spark, folder, base)
    conns = unique_connections(table_stream(spark, folder, "conn_log"))
    scored = score(conns, m)
    counts = scored.groupBy(F.window("ts", f"{minutes} minutes").alias("w"), "sensor").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("score") >= F.lit(m.threshold)).alias("flagged"))
    out = counts.select(F.col("w.start").alias("window_start"), "sensor",
                        F.col("scored").cast("bigint"), F.col("flagged").cast("bigint"))
    keys = ["window_start", "sensor"]
    run_to_end(out.writeStream.outputMode("update").foreachBatch(window_writer(f"{base}/sink", keys)),
               f"{base}/checkpoint")
    return read_windows(spark, f"{base}/sink", keys, out.schema).select(
        "window_start", "sensor", "scored", "flagged")


def stream_score_connections(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each flagged connection once, scored with the model active at the first start (file sink, exactly once)."""
    base = state_folder(spark, "stream_score", state)
    m = frozen_model(spark, folder, base)
    conns = unique_connections(table_stream(spark, folder, "conn_log"))
    flagged = score(conns, m).where(F.col("score") >= F.lit(m.threshold)).select(
        "conn_id", "ts", "sensor", "dst_ip", "cluster", "score")
    run_to_end(flagged.writeStream.format("parquet").option("path", f"{base}/sink").outputMode("append"),
               f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/sink")


def stream_ingest_capture_files(spark: SparkSession, folder: str, state: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Load capture lines into the (file_name, line_no) store as they arrive; bad lines to quarantine.

    Each micro-batch is one load batch of the idempotent capture store, keyed by the
    micro-batch id, so a replay after a restart neither loses nor repeats lines.
    """
    base = state_folder(spark, "stream_capture", state)
    store = f"{base}/store"
    lines = table_stream(spark, folder, "capture_lines", files_per_batch)

    def load(df: DataFrame, batch_id: int) -> None:
        load_lines(df.sparkSession, df, F.lit(int(batch_id)), store)

    run_to_end(lines.writeStream.foreachBatch(load), f"{base}/checkpoint")
    if not has_batches(spark, store):
        return good_lines(judge_lines(read_table(spark, folder, "capture_lines").limit(0)))
    return read_store(spark, store)


def stream_label_corrections(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Keep the label store current as connections and corrections stream in, in any order.

    Both go into one stored table, where a micro-batch rewrites only the ranges of ids that it
    touches. Reading the labels is then a plain scan.
    """
    base = state_folder(spark, "stream_labels", state)
    store = f"{base}/labels"
    for name, add in (("conn_log", add_logged_labels), ("label_updates", add_corrections)):
        run_to_end(table_stream(spark, folder, name).writeStream.foreachBatch(lambda df, _, add=add: add(df, store)),
                   f"{base}/checkpoint_{name}")
    return current_labels(spark, store)


# Reference SQL (DuckDB) for the final results of the streams: the same figures computed in batch.
_CONNECTIONS = "SELECT * FROM conn_log QUALIFY row_number() OVER (PARTITION BY conn_id) = 1"

STREAM_DEDUPE_CONNECTIONS_SQL = f"SELECT * FROM ({_CONNECTIONS})"

STREAM_WINDOW_COUNTS_SQL = f"""
WITH c AS ({_CONNECTIONS})
SELECT to_timestamp(floor(epoch_us(ts) / 600000000) * 600) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 600000000) * 600 + 600) AS window_end,
       lower(regexp_replace(service, '^\\s+|\\s+$', '', 'g')) AS service, count(*) AS n
FROM c GROUP BY 1, 2, 3
"""

STREAM_HOST_TOP3_SQL = f"""
WITH c AS ({_CONNECTIONS}),
g AS (SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, dst_ip, count(*) AS n
      FROM c GROUP BY 1, 2)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, dst_ip) AS INTEGER) AS rank,
       dst_ip, n FROM g QUALIFY rank <= 3
"""
