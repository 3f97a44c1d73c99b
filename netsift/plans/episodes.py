"""Job that shows which attack episodes the active detector caught."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators.episodes import attack_episodes
from netsift.operators.labels import apply_corrections, latest_corrections
from netsift.plans.labels import APPLY_LABEL_CORRECTIONS_SQL
from netsift.plans.saved_model import ACTIVE_SCORES_SQL, flag_over_model_threshold_job
from netsift.plans.sql_common import TAXONOMY_SQL
from netsift.sources.tables import connections, read_table
from netsift.sources.taxonomy import load_attack_taxonomy


def attack_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of attack traffic by corrected labels, with how much of each the active detector flags."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "ts", "src_ip", "dst_ip", "label"])
    labels = apply_corrections(conns, latest_corrections(read_table(spark, folder, "label_updates"))).select(
        "conn_id", F.col("label").alias("attack")).where("attack <> 'normal'")
    flagged = flag_over_model_threshold_job(spark, folder).select("conn_id", F.lit(True).alias("flagged"))
    attacks = (conns.drop("label").join(labels, "conn_id").join(flagged, "conn_id", "left")
               .join(load_attack_taxonomy(read_table(spark, folder, "attack_types")), "attack", "left"))
    return attack_episodes(attacks.select("src_ip", F.coalesce("family", F.lit("unknown")).alias("family"), "ts", "dst_ip",
                                          "flagged"))


ATTACK_EPISODES_SQL = f"""
WITH {ACTIVE_SCORES_SQL}, tax AS ({TAXONOMY_SQL}), labels_now AS ({APPLY_LABEL_CORRECTIONS_SQL}),
a AS (SELECT c.src_ip, coalesce(tax.family, 'unknown') AS family, c.ts, c.dst_ip,
             coalesce(s.score >= s.threshold, false) AS hit
      FROM c JOIN labels_now n ON n.conn_id = c.conn_id LEFT JOIN s ON s.conn_id = c.conn_id
      LEFT JOIN tax ON tax.attack = n.label
      WHERE n.label <> 'normal'),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS began
      FROM a WINDOW w AS (PARTITION BY src_ip, family ORDER BY ts)),
e AS (SELECT *, sum(began) OVER (PARTITION BY src_ip, family ORDER BY ts) AS episode FROM g)
SELECT src_ip, family, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS connections,
       count(DISTINCT dst_ip) AS targets, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit) > 0 AS detected
FROM e GROUP BY src_ip, family, episode
"""
