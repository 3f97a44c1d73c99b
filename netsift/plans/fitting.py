"""Clustering jobs: reproducible fixed-start k-means, its reports and detector, and sweeps over k.

Vectors are built once per job, cached for the duration of the fit and released
afterwards.  Categories stay positions inside fits; no vector is written out in full.
Results that are model-sized (one row per cluster or per k) are returned as small
DataFrames; scores and reports are returned as plans over the source table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.labels import label_key
from netsift.operators import evaluation as E
from netsift.operators import features as FE
from netsift.operators.detector import Detector, describe_detector, last_detector, load_detector, record_detector, save_detector
from netsift.operators.kmeans import KMeansFit, assign, fit_fixed_start, fit_summary, label_costs
from netsift.operators.scoring import nth_largest_score, rows_over_threshold
from netsift.plans.features import fit_mixed_space, kept_connections
from netsift.schema import CATEGORICAL, CONN_COLUMNS, NUMERIC
from netsift.session import checkpoint_root, fresh_folder
from netsift.sources.tables import connections, read_table

# Cluster counts compared by the sweeps: 60 to 270 in steps of 30.
SWEEP_KS = list(range(60, 271, 30))
SMALL_SWEEP_KS = list(range(2, 9))
DETECTOR_K = 180
MAX_ROUNDS = 40
TOLERANCE = 1e-5


def _numeric_conns(spark: SparkSession, folder: str, extra: list[str] = ()) -> DataFrame:
    return connections(read_table(spark, folder, "conn_log"), ["conn_id"] + NUMERIC + list(extra))


def scaled_numeric_vectors(spark: SparkSession, folder: str, extra: list[str] = ()):
    """(conn_id, features, *extra): numeric vectors scaled by sample deviations; and the divisors."""
    conns = _numeric_conns(spark, folder, extra)
    kept = conns.where(FE.no_missing(conns, NUMERIC))
    scales = [FE.clean_scale(s) for s in FE.sample_stddevs(kept, NUMERIC)]
    vec = kept.select("conn_id", *extra, F.array(*[FE.divisor_expr(F.col(c), s)
                                                   for c, s in zip(NUMERIC, scales)]).alias("features"))
    return vec, scales


def _cache(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a model-sized result (one row per cluster or per k) as a local DataFrame."""
    return spark.createDataFrame(df.collect(), df.schema)


def kmeans_fixed_start_job(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """k-means (k=8) on scaled numeric vectors from the lowest-id start: one row per cluster."""
    vec, _ = scaled_numeric_vectors(spark, folder)
    vec = _cache(vec.select("conn_id", "features"))
    try:
        fit = fit_fixed_start(vec, [k], max_rounds=MAX_ROUNDS, tol=TOLERANCE)[0]
        return _small(spark, fit_summary(vec, fit))
    finally:
        vec.unpersist()


def _mixed_vectors(spark: SparkSession, folder: str, extra: list[str] = ()):
    """The mixed layout and the cached vectors (features, hot) of the complete connections."""
    kept, space = fit_mixed_space(spark, folder, extra)
    return space, _cache(space.compact(kept).select("conn_id", "features", "hot", *extra))


def fit_mixed_model_fixed_start_job(spark: SparkSession, folder: str, k: int = DETECTOR_K,
                                    out: str | None = None) -> DataFrame:
    """Mixed-feature k-means at k=180 from the lowest-id start, saved as one model; one row per cluster."""
    space, vec = _mixed_vectors(spark, folder)
    tail = space.tail()
    try:
        fit = fit_fixed_start(vec, [k], max_rounds=MAX_ROUNDS, tol=TOLERANCE, tail=tail)[0]
        save_detector(spark, Detector(space, fit.centroids, None, fit.rounds),
                      out or fresh_folder(spark, "mixed_model"))
        return _small(spark, fit_summary(vec, fit, tail))
    finally:
        vec.unpersist()


def cluster_report_fixed_start_job(spark: SparkSession, folder: str, k: int = DETECTOR_K) -> DataFrame:
    """Connections per (cluster, label key) for the fixed-start k=180 mixed model, ranked in cluster."""
    space, vec = _mixed_vectors(spark, folder, ["label"])
    tail = space.tail()
    try:
        fit = fit_fixed_start(vec, [k], max_rounds=MAX_ROUNDS, tol=TOLERANCE, tail=tail)[0]
    finally:
        vec.unpersist()
    keyed = vec.select("features", "hot", label_key("label").alias("label_key"))
    return E.cluster_label_counts(assign(keyed, fit.centroids, tail)).select(
        "cluster", F.col("label_key").alias("label"), F.col("n").cast("bigint"), "rank")


def fit_detector_fixed_start(spark: SparkSession, folder: str, k: int = DETECTOR_K, n: int = 100,
                             out: str | None = None) -> tuple[str, DataFrame]:
    """Fit the fixed-start mixed model and save it as a detector whose threshold is the ``n``-th
    largest score; return its folder and the stored scores (conn_id, cluster, score)."""
    space, vec = _mixed_vectors(spark, folder)
    tail = space.tail()
    try:
        fit = fit_fixed_start(vec, [k], max_rounds=MAX_ROUNDS, tol=TOLERANCE, tail=tail)[0]
        path = fresh_folder(spark, "scores")
        assign(vec, fit.centroids, tail).write.parquet(path)
    finally:
        vec.unpersist()
    scores = spark.read.parquet(path)
    threshold = nth_largest_score(scores, n).collect()[0]["threshold"]
    saved = save_detector(spark, Detector(space, fit.centroids, threshold, fit.rounds),
                          out or fresh_folder(spark, "detector"))
    return saved, scores


def detect_anomalies_fixed_start_job(spark: SparkSession, folder: str, k: int = DETECTOR_K,
                                     n: int = 100, out: str | None = None) -> DataFrame:
    """Fit the fixed-start k=180 mixed model, score the same table and return rows at or above
    the ``n``-th largest score (ties kept), all columns plus cluster and score.

    The fitted layout, centroids and threshold are saved as one detector.
    """
    _, scores = fit_detector_fixed_start(spark, folder, k, n, out)
    return rows_over_threshold(read_table(spark, folder, "conn_log"), scores, n).select(
        *CONN_COLUMNS, "cluster", "score")


def _detector_log(spark: SparkSession, log: str | None) -> str:
    return log or f"{checkpoint_root(spark)}/netsift/detectors"


def export_detector_model_job(spark: SparkSession, folder: str, k: int = DETECTOR_K, out: str | None = None,
                              log: str | None = None) -> DataFrame:
    """Fit and save the fixed-start detector (encoders, divisors, centroids, threshold), and describe
    each saved dimension.

    The detector is recorded in a log, by default one that lasts as long as the Spark application.
    """
    saved, _ = fit_detector_fixed_start(spark, folder, k, out=out)
    record_detector(spark, _detector_log(spark, log), folder, saved)
    return describe_detector(spark, saved)


def exported_detector(spark: SparkSession, folder: str, log: str | None = None) -> str:
    """Folder of the detector last exported for these tables; one is exported first if there is none."""
    log = _detector_log(spark, log)
    if last_detector(spark, log, folder) is None:
        export_detector_model_job(spark, folder, log=log)
    return last_detector(spark, log, folder)


def score_with_exported_detector_job(spark: SparkSession, folder: str, detector: str | None = None,
                                     log: str | None = None) -> DataFrame:
    """Score every complete connection with a saved detector: the one in the given folder, or else
    the one last exported for these tables."""
    det = load_detector(spark, detector or exported_detector(spark, folder, log))
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id"] + NUMERIC + CATEGORICAL)
    return det.score(conns, ["conn_id"]).withColumn("flagged", F.col("score") >= F.lit(det.threshold))


def sweep_measures(vec: DataFrame, fits: list[KMeansFit], tail=None) -> list[dict]:
    """Per fit: rows ``n``, ``total_cost``, ``mean_cost`` and ``weighted_entropy`` of its labels."""
    counts = _cache(label_costs(vec, fits, tail))
    try:
        cost = counts.groupBy("fit").agg(F.sum("n").alias("n"), F.sum("cost").alias("total_cost"))
        per = E.cluster_entropy_of_counts(counts, ["fit"])
        mixed = per.groupBy("fit").agg((F.sum("weighted") / F.sum("size")).alias("weighted_entropy"))
        found = {r["fit"]: r.asDict() for r in cost.join(mixed, "fit", "left").collect()}
    finally:
        counts.unpersist()
    for r in found.values():
        r["mean_cost"] = r["total_cost"] / r["n"]
        r["weighted_entropy"] = r["weighted_entropy"] or 0.0
    return [found[i] for i in range(len(fits))]


def sweep_scaled_fixed_start_job(spark: SparkSession, folder: str, ks: list[int] = SWEEP_KS) -> DataFrame:
    """For each k, a fixed-start fit on scaled numeric vectors: cost and rounds per k.

    The vectors are built once and every pass over them advances all fits together.
    A table without complete connections gives no rows.
    """
    schema = "k int, n bigint, total_cost double, mean_cost double, rounds int"
    vec = _cache(scaled_numeric_vectors(spark, folder)[0].withColumn("label_key", F.lit(None).cast("string")))
    try:
        if vec.isEmpty():
            return spark.createDataFrame([], schema)
        fits = fit_fixed_start(vec, ks, max_rounds=MAX_ROUNDS, tol=TOLERANCE)
        rows = [(k, m["n"], m["total_cost"], m["mean_cost"], fit.rounds)
                for k, fit, m in zip(ks, fits, sweep_measures(vec, fits))]
        return spark.createDataFrame(rows, schema)
    finally:
        vec.unpersist()


def sweep_scaled_fixed_start_small_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same sweep over every k from 2 to 8."""
    return sweep_scaled_fixed_start_job(spark, folder, SMALL_SWEEP_KS)


def sweep_mixed_fixed_start_job(spark: SparkSession, folder: str, ks: list[int] = SWEEP_KS) -> DataFrame:
    """For each k, a fixed-start fit on mixed vectors: cost, weighted label entropy and rounds.

    Encoders and divisors are fitted once and shared by every fit.
    """
    space, vec = _mixed_vectors(spark, folder, ["label"])
    tail = space.tail()
    try:
        fits = fit_fixed_start(vec, ks, max_rounds=MAX_ROUNDS, tol=TOLERANCE, tail=tail)
        measured = sweep_measures(vec.withColumn("label_key", label_key("label")), fits, tail)
    finally:
        vec.unpersist()
    rows = [(k, m["n"], m["total_cost"], m["mean_cost"], m["weighted_entropy"], fit.rounds)
            for k, fit, m in zip(ks, fits, measured)]
    return spark.createDataFrame(rows, "k int, n bigint, total_cost double, mean_cost double, "
                                       "weighted_entropy double, rounds int")
