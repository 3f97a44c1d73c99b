"""Fitting a saved detector again on current traffic, starting from its own centroids."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.operators.features import divisor_expr, no_missing
from netsift.operators.kmeans import assign, fit_from
from netsift.operators.scoring import SavedModel, nth_largest_score
from netsift.session import fresh_folder

CLUSTER_ROWS = "cluster int, size bigint, cost double, centroid array<double>, shift double, threshold double"


def refresh_model(conns: DataFrame, model: SavedModel, n: int = 100, max_rounds: int = 40, tol: float = 1e-5) -> DataFrame:
    """Move a model's centroids to current traffic; one row per cluster.

    Connections with a null or NaN feature take no part. ``size`` and ``cost`` come from the final
    centroids, ``shift`` is how far a centroid moved in all, and ``threshold`` is the ``n``-th largest
    final score (the smallest of fewer scores, null without any). The model itself stays as it is.
    """
    if not model.clusters:
        raise ValueError(f"model {model.model_id} has no centroids to start from")
    spark = conns.sparkSession
    vectors = conns.where(no_missing(conns, model.features)).select(
        F.array(*[divisor_expr(F.col(c), s) for c, s in zip(model.features, model.scales)]).alias("features"))
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_from(vectors, [model.centroids], max_rounds, tol)[0]
        path = fresh_folder(spark, "scores")
        assign(vectors, fit.centroids).write.parquet(path)
    finally:
        vectors.unpersist()
    scores = spark.read.parquet(path)
    threshold = nth_largest_score(scores, n).first()["threshold"]
    held = {r["cluster"]: (r["size"], r["cost"]) for r in scores.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("score").alias("cost")).collect()}
    shifts = ((fit.centroids - model.centroids) ** 2).sum(axis=1) ** 0.5
    return spark.createDataFrame(
        [(cluster, *held.get(i, (0, 0.0)), fit.centroids[i].tolist(), float(shifts[i]), threshold)
         for i, cluster in enumerate(model.clusters)], CLUSTER_ROWS)


def save_candidate(models: DataFrame, model: SavedModel, refreshed: DataFrame, path: str) -> str:
    """Save refreshed clusters as a candidate: tables ``detector_models`` and ``detector_centroids`` under ``path``.

    They have the columns of the tables that scoring jobs read. The candidate's id follows the
    highest among ``models``. Nothing that exists is changed.
    """
    spark = models.sparkSession
    number = models.agg(F.max("model_id")).first()[0] + 1
    threshold = refreshed.first()["threshold"]
    row = (number, f"{model.name}-refreshed", datetime.now(timezone.utc), len(model.clusters), model.features, model.scales,
           threshold, "candidate")
    spark.createDataFrame([row], "model_id bigint, name string, created_at timestamp, k int, features array<string>, "
                                 "scales array<double>, threshold double, status string").write.mode(
        "errorifexists").parquet(f"{path}/detector_models.parquet")
    refreshed.select(F.lit(number).cast("bigint").alias("model_id"), "cluster", "centroid").write.mode(
        "errorifexists").parquet(f"{path}/detector_centroids.parquet")
    return path
