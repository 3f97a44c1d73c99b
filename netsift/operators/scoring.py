"""Scoring connections against saved centroid models.

A saved model names conn_log columns (``features``), a divisor per feature
(``scales``), centroids in scaled space and a flag threshold.  Rows travel to a numpy
kernel in Arrow batches, whatever the model's size; several models share one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.frames import attach_scalars
from netsift.functions.nearest import Block, Centroids, exact_distances, nearest
from netsift.session import fresh_folder


@dataclass
class SavedModel:
    """One saved detector: feature columns, divisors, centroids (row i is ``clusters[i]``), threshold."""

    model_id: int
    name: str
    features: list[str]
    scales: list[float]
    threshold: float | None
    status: str
    clusters: list[int]
    centroids: np.ndarray


def active_model_row(detector_models: DataFrame) -> DataFrame:
    """The active model: status 'active', latest ``created_at``, ties highest ``model_id``."""
    return (detector_models.where(F.col("status") == "active")
            .orderBy(F.desc("created_at"), F.desc("model_id")).limit(1))


def load_models(detector_models: DataFrame, detector_centroids: DataFrame,
                active_only: bool = False) -> list[SavedModel]:
    """Saved models with their centroids, read in one job."""
    models = active_model_row(detector_models) if active_only else detector_models
    cents = detector_centroids.groupBy("model_id").agg(
        F.sort_array(F.collect_set(F.struct("cluster", "centroid"))).alias("cents"))
    rows = models.join(cents, "model_id", "left").select(
        "model_id", "name", "features", "scales", "threshold", "status", "cents").collect()
    return [SavedModel(
        model_id=r["model_id"], name=r["name"], features=list(r["features"]),
        scales=[float(s) if s is not None else 0.0 for s in r["scales"]],
        threshold=r["threshold"], status=r["status"],
        clusters=[c["cluster"] for c in r["cents"] or []],
        centroids=np.array([c["centroid"] for c in r["cents"] or []], dtype=np.float64))
        for r in rows]


def active_model(detector_models: DataFrame, detector_centroids: DataFrame) -> SavedModel:
    """The active saved model."""
    models = load_models(detector_models, detector_centroids, active_only=True)
    if not models:
        raise ValueError("no active model")
    return models[0]


def _scaled(batch: pa.RecordBatch, model: SavedModel) -> tuple[np.ndarray, Block]:
    """Which rows have every feature, and the scaled vectors of those rows."""
    raw = np.column_stack([batch.column(batch.schema.get_field_index(f))
                           .to_numpy(zero_copy_only=False).astype(np.float64) for f in model.features])
    whole = ~np.isnan(raw).any(axis=1)
    scales = np.array(model.scales, dtype=np.float64)
    x = np.zeros((int(whole.sum()), scales.size))
    return whole, Block(np.divide(raw[whole], scales, out=x, where=scales != 0))


def _map_models(df: DataFrame, models: list[SavedModel], keep: list[str], found: str, measure) -> DataFrame:
    """Run ``measure(model, prepared centroids, vectors)`` on every batch and model.

    It yields the ``found`` columns of the batch's rows, once or several times.  Rows with a
    null or NaN feature are left out.
    """
    features = dict.fromkeys(f for m in models for f in m.features)
    src = df.select(*keep, *[f for f in features if f not in keep])
    schema = T.StructType([src.schema[k] for k in keep] + T.StructType.fromDDL(found).fields)
    prepared = [(m, Centroids(m.centroids)) for m in models if m.clusters]

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            for model, cents in prepared:
                whole, block = _scaled(b, model)
                mask = pa.array(whole)
                kept = [b.column(b.schema.get_field_index(k)).filter(mask) for k in keep]
                for columns in measure(model, cents, block):
                    yield pa.RecordBatch.from_arrays(kept + columns, names=schema.names)

    return src.mapInArrow(run, schema)


def score_many(df: DataFrame, models: list[SavedModel], keep: list[str]) -> DataFrame:
    """``keep`` columns with model_id, cluster, score and threshold, for each row and each model
    under which it has no null or NaN feature.  The input is read once for all models."""

    def measure(model, cents, block):
        pos, dist = nearest(block, cents)
        yield [pa.array(np.full(pos.size, model.model_id, np.int64)),
               pa.array(np.array(model.clusters, dtype=np.int32)[pos]), pa.array(dist),
               pa.array([model.threshold] * pos.size, pa.float64())]

    return _map_models(df, models, keep, "model_id bigint, cluster int, score double, threshold double", measure)


def score(df: DataFrame, model: SavedModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default), ``cluster`` and ``score`` under one model; rows with a
    null or NaN feature are dropped."""
    return score_many(df, [model], keep or df.columns).drop("model_id", "threshold")


def squared_distances(df: DataFrame, model: SavedModel, keep: list[str]) -> DataFrame:
    """One row per (row, cluster) with the squared distance to that centroid, for scorable rows."""

    def measure(model, cents, block):
        rows = np.arange(block.x.shape[0])
        place = {tuple(c): i for i, c in enumerate(cents.distinct)}
        for cluster, centroid in zip(model.clusters, model.centroids):
            pos = np.full(rows.size, place[tuple(centroid)])
            yield [pa.array(np.full(rows.size, cluster, np.int32)), pa.array(exact_distances(block, rows, cents, pos))]

    return _map_models(df, [model], keep, "cluster int, distance double", measure)


def nth_largest_score(scored: DataFrame, n: int = 100, score_col: str = "score") -> DataFrame:
    """One row, ``threshold``: the ``n``-th largest score, duplicates counted (the smallest if
    fewer than ``n``; null if none).  A per-partition top-``n`` merge, not a sort."""
    return scored.select(score_col).orderBy(F.desc(score_col)).limit(n).agg(
        F.min(score_col).alias("threshold"))


def rows_over_threshold(conn_log: DataFrame, scores: DataFrame, n: int = 100) -> DataFrame:
    """Full rows of the connections scoring at or above the ``n``-th largest score (ties kept).

    ``scores`` holds (conn_id, cluster, score) and is read twice, so it should be stored.  The
    flagged ids are stored first: Spark then knows how few they are, and finds their rows while
    it scans the log, without shuffling it.
    """
    spark = conn_log.sparkSession
    flagged = attach_scalars(scores, nth_largest_score(scores, n)).where(F.col("score") >= F.col("threshold"))
    path = fresh_folder(spark, "flagged")
    flagged.write.parquet(path)
    return conn_log.join(spark.read.parquet(path), "conn_id").dropDuplicates(["conn_id"])
