"""Connections that break the usual correlations between features, by principal components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores closer together than this count as equal, and smaller ones as 0.
ROUNDING = 1e-9


@dataclass
class UsualTraffic:
    """The mean of some vectors and the directions (rows) in which they mostly vary."""

    mean: np.ndarray
    components: np.ndarray


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("features"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of each two centred dimensions."""
    size = mean.size

    def add(batches):
        total = np.zeros((size, size))
        for b in batches:
            if b.num_rows:
                x = _matrix(b) - mean
                total += x.T @ x
        yield pa.record_batch({"cell": np.arange(size * size, dtype=np.int32), "value": total.ravel()})

    found = vectors.select("features").mapInArrow(add, "cell int, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toArrow()
    out = np.zeros(size * size)
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(size, size)


def fit_usual_traffic(vectors: DataFrame, explained: float = 0.95) -> UsualTraffic | None:
    """The fewest principal components that hold a share ``explained`` of the variance; None without vectors.

    Tasks add up their own vectors, so only one matrix of the features' number squared comes to the driver.
    """
    means = vectors.select(F.posexplode("features").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean"))
    mean = np.array([r["mean"] for r in sorted(means.collect())])
    if not mean.size:
        return None
    variance, directions = np.linalg.eigh(_products(vectors, mean))
    variance, directions = np.maximum(variance[::-1], 0), directions.T[::-1]
    held = np.append(0, np.cumsum(variance))
    return UsualTraffic(mean, directions[:int(np.argmax(held >= explained * held[-1]))])


def correlation_scores(vectors: DataFrame, usual: UsualTraffic) -> DataFrame:
    """``conn_id`` and ``score``: the squared distance to the space that the usual directions span."""

    def measure(batches):
        for b in batches:
            if b.num_rows:
                x = _matrix(b) - usual.mean
                rest = x - (x @ usual.components.T) @ usual.components
                score = np.einsum("ij,ij->i", rest, rest)
                yield pa.record_batch({"conn_id": b.column(b.schema.get_field_index("conn_id")),
                                       "score": np.where(score < ROUNDING, 0.0, score)})

    return vectors.select("conn_id", "features").mapInArrow(measure, "conn_id bigint, score double")
