"""Approximate summaries that avoid exact distinct counts, global sorts and full rankings.

Each uses a mergeable sketch (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles) built per task and merged, so the work is one pass with no large
shuffle, and the error bound is set by the sketch's accuracy parameter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.frames import attach_scalars, rank_top
from netsift.operators.scoring import active_model, score
from netsift.schema import NUMERIC
from netsift.sources.tables import connections, read_table

# Relative standard error asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of quantile sketches: rank error at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def approx_distinct_sources_per_dst_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination host: exact connection count and a HyperLogLog estimate of distinct sources."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "dst_ip", "src_ip"])
    per = conns.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("src_ip", DISTINCT_RSD).alias("est"))
    est = F.least(F.greatest(F.col("est"), F.lit(1)), F.col("n"))
    return per.select("dst_ip", F.col("n").cast("bigint"), est.cast("bigint").alias("sources_est"))


def approx_feature_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of every numeric feature (null and NaN ignored)."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id"] + NUMERIC)
    types = dict(conns.dtypes)
    aggs = []
    for i, c in enumerate(NUMERIC):
        v = F.col(c).cast("double")
        if types[c] in ("double", "float"):
            v = F.when(~F.isnan(F.col(c)), v)
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.5, 0.99], QUANTILE_ACCURACY).alias(f"q{i}")]
    wide = conns.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"n{i}").cast("bigint").alias("n"),
        F.col(f"q{i}")[0].cast("double").alias("p50"), F.col(f"q{i}")[1].cast("double").alias("p99"))
        for i, c in enumerate(NUMERIC)]))
    return wide.select(rows.alias("r")).select("r.*")


def _active_scores(spark: SparkSession, folder: str) -> DataFrame:
    m = active_model(read_table(spark, folder, "detector_models"),
                     read_table(spark, folder, "detector_centroids"))
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id"] + m.features)
    return score(conns, m).select("conn_id", "cluster", "score")


def approx_score_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99, 0.999 of the active model's scores."""
    qs = [0.5, 0.9, 0.99, 0.999]
    scores = _active_scores(spark, folder)
    est = scores.agg(F.percentile_approx("score", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_anomaly_threshold_job(spark: SparkSession, folder: str, n: int = 100,
                                 slack: float = 0.0001) -> DataFrame:
    """Connections at or above an approximate top-``n`` threshold, with the threshold on every row.

    The threshold is a sketch quantile aimed at ``n + slack*N/2`` rows from the top;
    with a rank error of at most ``slack*N/2`` the number returned lies between ``n``
    and ``n + slack*N`` (plus ties at the threshold), and nothing above it is missed.
    """
    scores = _active_scores(spark, folder)
    total = scores.count()
    accuracy = max(QUANTILE_ACCURACY, int(math.ceil(2.0 / slack)))
    target = n + slack * total / 2.0
    q = max(0.0, 1.0 - target / total) if total else 0.0
    thr = scores.agg(F.percentile_approx("score", F.lit(q), accuracy).alias("threshold")) if q > 0 else \
        scores.agg(F.min("score").alias("threshold"))
    out = attach_scalars(scores, thr).where(F.col("score") >= F.col("threshold"))
    return out.select("conn_id", "score", "threshold")


def approx_heavy_sources_job(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The source hosts opening the most connections (counts combined per task before the shuffle)."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "src_ip"])
    per = conns.groupBy("src_ip").agg(F.count(F.lit(1)).cast("bigint").alias("n_est"))
    return rank_top(per, [F.desc("n_est"), F.asc("src_ip")], top).select("src_ip", "n_est")


# The heavy-source counts are exact, so their reference SQL is the exact top 20.
APPROX_HEAVY_SOURCES_SQL = """
WITH c AS (SELECT * FROM conn_log QUALIFY row_number() OVER (PARTITION BY conn_id) = 1)
SELECT src_ip, count(*) AS n_est FROM c GROUP BY src_ip ORDER BY n_est DESC, src_ip LIMIT 20
"""
