"""Jobs that score the connection log with saved detectors, each with reference SQL.

Models come from ``detector_models`` (features, divisors, threshold, status) and
``detector_centroids``.  "The active model" is the row with status 'active', latest
``created_at``, ties highest ``model_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.functions.frames import attach_scalars, rank_top
from netsift.functions.labels import label_key, service_key
from netsift.operators import evaluation as E
from netsift.operators.scoring import (active_model, load_models, nth_largest_score, rows_over_threshold,
                                       score, score_many, squared_distances)
from netsift.plans.sql_common import (CONN_LIST_SQL, CONNECTIONS_SQL, FAMILY_SQL, LABEL_KEY_SQL,
                                      TAXONOMY_SQL)
from netsift.schema import CONN_COLUMNS, NUMERIC
from netsift.session import fresh_folder
from netsift.sources.tables import connections, read_table
from netsift.sources.taxonomy import with_family


def _tables(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "conn_log"), read_table(spark, folder, "detector_models"),
            read_table(spark, folder, "detector_centroids"))


def _active_scored(spark: SparkSession, folder: str, extra: list[str]):
    conn_log, models, cents = _tables(spark, folder)
    m = active_model(models, cents)
    cols = ["conn_id"] + [c for c in extra if c != "conn_id"]
    cols += [f for f in m.features if f not in cols]
    return m, score(connections(conn_log, cols), m, ["conn_id"] + [c for c in extra if c != "conn_id"])


def _stored_scores(spark: SparkSession, folder: str):
    """The active model and the scores of all connections, written once so that they can be
    read several times."""
    m, scored = _active_scored(spark, folder, [])
    path = fresh_folder(spark, "scores")
    scored.write.parquet(path)
    return m, spark.read.parquet(path)


def _scores_sql(models_sql: str) -> str:
    """CTEs ending in ``s(conn_id, model_id, cluster, score, threshold)`` for the given models."""
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
    return f"""
c AS ({CONNECTIONS_SQL}),
m AS ({models_sql}),
f AS (SELECT m.model_id, r.j, m.features[r.j] AS name, m.scales[r.j] AS scale
      FROM m, LATERAL (SELECT range + 1 AS j FROM range(len(m.features))) r),
u AS (UNPIVOT (SELECT conn_id, {casts} FROM c) ON COLUMNS(* EXCLUDE (conn_id)) INTO NAME name VALUE v),
x AS (SELECT u.conn_id, f.model_id, f.j, u.v / f.scale AS x FROM u JOIN f ON u.name = f.name),
ok AS (SELECT x.conn_id, x.model_id FROM x JOIN m ON m.model_id = x.model_id
       GROUP BY x.conn_id, x.model_id, len(m.features)
       HAVING count(*) = len(m.features) AND count(*) FILTER (WHERE NOT isfinite(x.x) AND NOT isinf(x.x)) = 0),
cent AS (SELECT DISTINCT model_id, cluster, centroid FROM detector_centroids
         WHERE model_id IN (SELECT model_id FROM m)),
d AS (SELECT x.conn_id, x.model_id, cent.cluster, sum((x.x - cent.centroid[x.j]) * (x.x - cent.centroid[x.j]) ORDER BY x.j) AS dist
      FROM x JOIN ok ON ok.conn_id = x.conn_id AND ok.model_id = x.model_id
      JOIN cent ON cent.model_id = x.model_id GROUP BY 1, 2, 3),
s AS (SELECT d.conn_id, d.model_id, d.cluster, d.dist AS score, m.threshold FROM d JOIN m USING (model_id)
      QUALIFY row_number() OVER (PARTITION BY d.conn_id, d.model_id ORDER BY d.dist, d.cluster) = 1)"""


ACTIVE_MODEL_SQL = ("SELECT * FROM detector_models WHERE status = 'active' "
                    "ORDER BY created_at DESC, model_id DESC LIMIT 1")
ACTIVE_SCORES_SQL = _scores_sql(ACTIVE_MODEL_SQL)
ALL_SCORES_SQL = _scores_sql("SELECT * FROM detector_models")
_LK = LABEL_KEY_SQL.format(c="c.label")


def anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every connection: squared distance to its nearest active-model centroid."""
    _, scored = _active_scored(spark, folder, [])
    return scored.select("conn_id", "cluster", "score")


ANOMALY_SCORES_SQL = f"WITH {ACTIVE_SCORES_SQL} SELECT conn_id, cluster, score FROM s"


def cluster_assign_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest active-model centroid of every connection."""
    m, scored = _active_scored(spark, folder, [])
    return scored.select("conn_id", F.lit(m.model_id).cast("bigint").alias("model_id"), "cluster")


CLUSTER_ASSIGN_SQL = f"WITH {ACTIVE_SCORES_SQL} SELECT conn_id, model_id, cluster FROM s"


def squared_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Squared distance from every connection to every active-model centroid."""
    conn_log, models, cents = _tables(spark, folder)
    m = active_model(models, cents)
    conns = connections(conn_log, ["conn_id"] + m.features)
    return squared_distances(conns, m, ["conn_id"])


SQUARED_DISTANCE_SQL = f"WITH {ACTIVE_SCORES_SQL} SELECT conn_id, cluster, dist AS distance FROM d"


def anomaly_threshold_job(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n-th largest score, how many connections were scored and how many reach it."""
    m, scored = _stored_scores(spark, folder)
    thr = nth_largest_score(scored, n)
    both = attach_scalars(scored.select("score"), thr)
    out = both.agg(F.count(F.lit(1)).alias("scored"), F.max("threshold").alias("threshold"),
                   F.count_if(F.col("score") >= F.col("threshold")).alias("at_or_above"))
    empty = spark.range(1).select(F.lit(m.model_id).cast("bigint").alias("model_id"))
    return attach_scalars(empty, out).select(
        "model_id", F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"), "threshold",
        F.coalesce("at_or_above", F.lit(0)).cast("bigint").alias("at_or_above"))


_THRESHOLD_SQL = "(SELECT min(score) FROM (SELECT score FROM s ORDER BY score DESC LIMIT 100))"

ANOMALY_THRESHOLD_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT (SELECT model_id FROM m) AS model_id, CAST(count(*) AS BIGINT) AS scored,
       {_THRESHOLD_SQL} AS threshold,
       CAST(count(*) FILTER (WHERE score >= {_THRESHOLD_SQL}) AS BIGINT) AS at_or_above
FROM s
"""


def detect_with_saved_model_job(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Connections scoring at or above the n-th largest score (ties kept), all columns."""
    _, scores = _stored_scores(spark, folder)
    return rows_over_threshold(read_table(spark, folder, "conn_log"), scores, n).select(
        *CONN_COLUMNS, "cluster", "score")


DETECT_WITH_SAVED_MODEL_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT {', '.join('c.' + x for x in CONN_COLUMNS)}, s.cluster, s.score
FROM s JOIN c USING (conn_id) WHERE s.score >= {_THRESHOLD_SQL}
"""


def first_anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """The single highest-scoring connection (lowest id on ties)."""
    _, scored = _active_scored(spark, folder, [])
    top = rank_top(scored.select("conn_id", "cluster", "score"),
                   [F.desc("score"), F.asc("conn_id")], 1)
    return top.select("conn_id", "cluster", "score")


FIRST_ANOMALY_SQL = f"""
WITH {ACTIVE_SCORES_SQL} SELECT conn_id, cluster, score FROM s ORDER BY score DESC, conn_id LIMIT 1
"""


def flag_over_model_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connections whose score reaches the threshold saved with the active model."""
    m, scored = _active_scored(spark, folder, ["sensor", "ts"])
    flagged = scored.where(F.col("score") >= F.lit(m.threshold))
    return flagged.select("conn_id", "sensor", "ts", "cluster", "score")


FLAG_OVER_MODEL_THRESHOLD_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT s.conn_id, c.sensor, c.ts, s.cluster, s.score FROM s JOIN c USING (conn_id)
WHERE s.score >= s.threshold
"""


def anomalies_by_family_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and flagged connections per attack family under the active model."""
    m, scored = _active_scored(spark, folder, ["label"])
    flagged = scored.withColumn("flagged", F.col("score") >= F.lit(m.threshold))
    per_label = flagged.groupBy("label").agg(F.count(F.lit(1)).alias("scored"),
                                             F.count_if("flagged").alias("flagged"))
    fam = with_family(per_label, read_table(spark, folder, "attack_types"))
    out = fam.groupBy("family").agg(F.sum("scored").alias("scored"), F.sum("flagged").alias("flagged"))
    return out.select("family", F.col("scored").cast("bigint"), F.col("flagged").cast("bigint"),
                      (F.col("flagged") / F.col("scored")).alias("flag_rate"))


ANOMALIES_BY_FAMILY_SQL = f"""
WITH {ACTIVE_SCORES_SQL}, tax AS ({TAXONOMY_SQL}),
k AS (SELECT s.score >= s.threshold AS flagged, {_LK} AS key FROM s JOIN c USING (conn_id))
SELECT {FAMILY_SQL.format(k='k.key', f='tax.family')} AS family, count(*) AS scored,
       count(*) FILTER (WHERE flagged) AS flagged,
       count(*) FILTER (WHERE flagged) / count(*) AS flag_rate
FROM k LEFT JOIN tax ON k.key = tax.attack GROUP BY 1
"""


def anomaly_rate_by_service_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and flagged connections and flag rate per service."""
    m, scored = _active_scored(spark, folder, ["service"])
    out = scored.groupBy(service_key("service").alias("service")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("score") >= F.lit(m.threshold)).alias("flagged"))
    return out.select("service", F.col("scored").cast("bigint"), F.col("flagged").cast("bigint"),
                      (F.col("flagged") / F.col("scored")).alias("rate"))


ANOMALY_RATE_BY_SERVICE_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT lower(regexp_replace(c.service, '^\\s+|\\s+$', '', 'g')) AS service, count(*) AS scored,
       count(*) FILTER (WHERE s.score >= s.threshold) AS flagged,
       count(*) FILTER (WHERE s.score >= s.threshold) / count(*) AS rate
FROM s JOIN c USING (conn_id) GROUP BY 1
"""


def top_anomalies_per_sensor_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each sensor's ten highest-scoring connections.

    The rank filter lets Spark keep only the top rows of each sensor in every task
    before the shuffle, so a sensor with most of the traffic sends at most ``n`` rows
    per task.
    """
    _, scored = _active_scored(spark, folder, ["sensor"])
    w = Window.partitionBy("sensor").orderBy(F.desc("score"), F.asc("conn_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("sensor", F.col("rank").cast("int"), "conn_id", "cluster", "score")


TOP_ANOMALIES_PER_SENSOR_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT c.sensor, CAST(row_number() OVER (PARTITION BY c.sensor ORDER BY s.score DESC, s.conn_id) AS INTEGER) AS rank,
       s.conn_id, s.cluster, s.score
FROM s JOIN c USING (conn_id) QUALIFY rank <= 10
"""


def top_anomalous_sources_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The 20 source hosts with the most flagged connections."""
    m, scored = _active_scored(spark, folder, ["src_ip"])
    flagged = scored.where(F.col("score") >= F.lit(m.threshold))
    per = flagged.groupBy("src_ip").agg(F.count(F.lit(1)).cast("bigint").alias("flagged"),
                                        F.max("score").alias("max_score"))
    top = rank_top(per, [F.desc("flagged"), F.desc("max_score"), F.asc("src_ip")], n)
    return top.select("rank", "src_ip", "flagged", "max_score")


TOP_ANOMALOUS_SOURCES_SQL = f"""
WITH {ACTIVE_SCORES_SQL},
g AS (SELECT c.src_ip, count(*) AS flagged, max(s.score) AS max_score FROM s JOIN c USING (conn_id)
      WHERE s.score >= s.threshold GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, max_score DESC, src_ip) AS INTEGER) AS rank,
       src_ip, flagged, max_score FROM g QUALIFY rank <= 20
"""


def _labeled_active(spark: SparkSession, folder: str):
    _, scored = _active_scored(spark, folder, ["label"])
    return scored.withColumn("label_key", label_key("label"))


def cluster_label_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connections per (cluster, label key) under the active model, ranked within each cluster."""
    counts = E.cluster_label_counts(_labeled_active(spark, folder))
    return counts.select("cluster", F.col("label_key").alias("label"), F.col("n").cast("bigint"), "rank")


CLUSTER_LABEL_COUNTS_SQL = f"""
WITH {ACTIVE_SCORES_SQL},
g AS (SELECT s.cluster, {_LK} AS label, count(*) AS n FROM s JOIN c USING (conn_id) GROUP BY 1, 2)
SELECT cluster, label, n,
       CAST(row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""


def cluster_entropy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per active-model cluster: labeled size, label entropy and size times entropy."""
    return E.cluster_entropy(_labeled_active(spark, folder))


_CLUSTER_ENTROPY_BODY = """
g AS (SELECT model_id, cluster, key, count(*) AS n FROM k WHERE key IS NOT NULL GROUP BY 1, 2, 3),
z AS (SELECT model_id, cluster, sum(n) AS size FROM g GROUP BY 1, 2),
e AS (SELECT g.model_id, g.cluster, z.size, sum(g.n / z.size * ln(z.size / g.n)) AS entropy
      FROM g JOIN z USING (model_id, cluster) GROUP BY 1, 2, 3)"""

CLUSTER_ENTROPY_SQL = f"""
WITH {ACTIVE_SCORES_SQL},
k AS (SELECT s.model_id, s.cluster, {_LK} AS key FROM s JOIN c USING (conn_id)), {_CLUSTER_ENTROPY_BODY}
SELECT cluster, CAST(size AS BIGINT) AS size, entropy, size * entropy AS weighted FROM e
"""


def cluster_purity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per active-model cluster: most common label and its share of labeled connections."""
    return E.cluster_purity(_labeled_active(spark, folder))


CLUSTER_PURITY_SQL = f"""
WITH {ACTIVE_SCORES_SQL},
k AS (SELECT s.cluster, {_LK} AS key FROM s JOIN c USING (conn_id)),
g AS (SELECT cluster, key, count(*) AS n FROM k GROUP BY 1, 2),
t AS (SELECT cluster, key AS top_label, n AS top_n FROM g WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, key) = 1),
z AS (SELECT cluster, sum(n) AS size, coalesce(sum(n) FILTER (WHERE key IS NOT NULL), 0) AS labeled
      FROM g GROUP BY 1)
SELECT z.cluster, CAST(z.size AS BIGINT) AS size, CAST(z.labeled AS BIGINT) AS labeled, t.top_label,
       CAST(coalesce(t.top_n, 0) AS BIGINT) AS top_n,
       CASE WHEN z.labeled > 0 THEN coalesce(t.top_n, 0) / z.labeled END AS purity
FROM z LEFT JOIN t USING (cluster)
"""


def _all_scored(spark: SparkSession, folder: str, extra: list[str]):
    conn_log, models_df, cents = _tables(spark, folder)
    models = load_models(models_df, cents)
    cols = ["conn_id"] + extra
    for m in models:
        cols += [f for f in m.features if f not in cols]
    scored = score_many(connections(conn_log, cols), models, ["conn_id"] + extra)
    ids = spark.createDataFrame([(m.model_id,) for m in models], "model_id bigint")
    return ids, scored


def cluster_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model: scored connections, total and mean squared distance to the nearest centroid."""
    ids, scored = _all_scored(spark, folder, [])
    per = scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total_cost"))
    out = ids.join(per, "model_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select("model_id", n.cast("bigint").alias("n"),
                      F.coalesce(F.col("total_cost"), F.lit(0.0)).alias("total_cost"),
                      F.when(n > 0, F.col("total_cost") / n).alias("mean_cost"))


CLUSTER_COST_SQL = f"""
WITH {ALL_SCORES_SQL}
SELECT m.model_id, CAST(count(s.conn_id) AS BIGINT) AS n, coalesce(sum(s.score), 0.0) AS total_cost,
       CASE WHEN count(s.conn_id) > 0 THEN sum(s.score) / count(s.conn_id) END AS mean_cost
FROM m LEFT JOIN s USING (model_id) GROUP BY m.model_id
"""


def weighted_entropy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model: size-weighted mean label entropy of its clusters."""
    ids, scored = _all_scored(spark, folder, ["label"])
    keyed = scored.withColumn("label_key", label_key("label"))
    per = E.weighted_entropy(keyed, ["model_id"])
    out = ids.join(per, "model_id", "left")
    return out.select("model_id", F.coalesce("labeled", F.lit(0)).cast("bigint").alias("labeled"),
                      F.coalesce("weighted_entropy", F.lit(0.0)).alias("weighted_entropy"))


WEIGHTED_ENTROPY_SQL = f"""
WITH {ALL_SCORES_SQL},
k AS (SELECT s.model_id, s.cluster, {_LK} AS key FROM s JOIN c USING (conn_id)), {_CLUSTER_ENTROPY_BODY}
SELECT m.model_id, CAST(coalesce(sum(e.size), 0) AS BIGINT) AS labeled,
       coalesce(sum(e.size * e.entropy) / sum(e.size), 0.0) AS weighted_entropy
FROM m LEFT JOIN e USING (model_id) GROUP BY m.model_id
"""


def detector_precision_recall_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model: confusion counts, precision and recall of its flags for attack traffic."""
    ids, scored = _all_scored(spark, folder, ["label"])
    flags = scored.withColumn("label_key", label_key("label")).withColumn(
        "flagged", F.col("score") >= F.col("threshold"))
    per = E.precision_recall(flags, ["model_id"])
    out = ids.join(per, "model_id", "left")
    return out.select("model_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ["tp", "fp", "fn", "tn"]], "precision", "recall")


DETECTOR_PRECISION_RECALL_SQL = f"""
WITH {ALL_SCORES_SQL},
k AS (SELECT s.model_id, s.score >= s.threshold AS flagged, {_LK} AS key FROM s JOIN c USING (conn_id)),
g AS (SELECT model_id,
        count(*) FILTER (WHERE flagged AND key <> 'normal') AS tp,
        count(*) FILTER (WHERE flagged AND key = 'normal') AS fp,
        count(*) FILTER (WHERE NOT flagged AND key <> 'normal') AS fn,
        count(*) FILTER (WHERE NOT flagged AND key = 'normal') AS tn
      FROM k WHERE key IS NOT NULL GROUP BY 1)
SELECT m.model_id, CAST(coalesce(tp, 0) AS BIGINT) AS tp, CAST(coalesce(fp, 0) AS BIGINT) AS fp,
       CAST(coalesce(fn, 0) AS BIGINT) AS fn, CAST(coalesce(tn, 0) AS BIGINT) AS tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM m LEFT JOIN g USING (model_id)
"""


def cluster_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved centroid in long form: one row per (model, cluster, dimension), named and unscaled."""
    models = read_table(spark, folder, "detector_models").select("model_id", "features", "scales")
    cents = read_table(spark, folder, "detector_centroids").dropDuplicates(["model_id", "cluster"])
    joined = cents.join(models, "model_id", "left")
    long = joined.select("model_id", "cluster", "features", "scales",
                         F.posexplode("centroid").alias("dim", "value"))
    return long.select(
        "model_id", F.col("cluster").cast("int"), F.col("dim").cast("int"),
        F.try_element_at("features", F.col("dim") + 1).alias("feature"), "value",
        (F.col("value") * F.try_element_at("scales", F.col("dim") + 1)).alias("raw"))


CLUSTER_CENTROIDS_SQL = """
WITH cent AS (SELECT DISTINCT model_id, cluster, centroid FROM detector_centroids),
e AS (SELECT cent.model_id, cent.cluster, r.dim, cent.centroid[r.dim + 1] AS value
      FROM cent, LATERAL (SELECT range AS dim FROM range(len(cent.centroid))) r)
SELECT e.model_id, CAST(e.cluster AS INTEGER) AS cluster, CAST(e.dim AS INTEGER) AS dim,
       m.features[e.dim + 1] AS feature, e.value, e.value * m.scales[e.dim + 1] AS raw
FROM e LEFT JOIN detector_models m USING (model_id)
"""


STREAM_SCORE_CONNECTIONS_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT s.conn_id, c.ts, c.sensor, c.dst_ip, s.cluster, s.score FROM s JOIN c USING (conn_id)
WHERE s.score >= s.threshold
"""

STREAM_ANOMALY_COUNTS_BY_WINDOW_SQL = f"""
WITH {ACTIVE_SCORES_SQL}
SELECT to_timestamp(floor(epoch_us(c.ts) / 600000000) * 600) AS window_start, c.sensor,
       count(*) AS scored, count(*) FILTER (WHERE s.score >= s.threshold) AS flagged
FROM s JOIN c USING (conn_id) GROUP BY 1, 2
"""
