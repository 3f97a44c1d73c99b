"""Job that finds connections which distances to centroids miss."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators.correlation import ROUNDING, correlation_scores, fit_usual_traffic
from netsift.operators.scoring import nth_largest_score
from netsift.plans.fitting import scaled_numeric_vectors
from netsift.session import fresh_folder


def detect_correlation_breaks_job(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Connections at or above the ``n``-th largest distance from the log's usual correlations, ties kept."""
    vectors = scaled_numeric_vectors(spark, folder)[0].persist(StorageLevel.MEMORY_AND_DISK)
    path = fresh_folder(spark, "correlation_scores")
    try:
        usual = fit_usual_traffic(vectors)
        if usual is None:
            return spark.createDataFrame([], "conn_id bigint, score double, components int")
        correlation_scores(vectors, usual).write.parquet(path)
    finally:
        vectors.unpersist()
    scores = spark.read.parquet(path)
    threshold = nth_largest_score(scores, n).first()["threshold"]
    return scores.where(F.col("score") > threshold - ROUNDING).withColumn("components", F.lit(len(usual.components)))
