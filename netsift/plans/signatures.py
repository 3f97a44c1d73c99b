"""Job that mines attack signatures from the labeled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsift.operators.labels import apply_corrections, latest_corrections
from netsift.operators.signatures import SYMBOLIC, attack_signatures
from netsift.plans.labels import APPLY_LABEL_CORRECTIONS_SQL
from netsift.plans.sql_common import CONNECTIONS_SQL
from netsift.sources.tables import connections, read_table


def attack_signatures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable rules per attack, by corrected labels, for filters that can't run a model."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "label", *SYMBOLIC])
    labels = apply_corrections(conns, latest_corrections(read_table(spark, folder, "label_updates")))
    return attack_signatures(conns.drop("label").join(labels.select("conn_id", "label"), "conn_id"))


ATTACK_SIGNATURES_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), n AS ({APPLY_LABEL_CORRECTIONS_SQL}),
k AS (SELECT n.label, [{', '.join(f"'{c}=' || CAST(c.{c} AS VARCHAR)" for c in SYMBOLIC)}] AS f, count(*) AS n
      FROM c JOIN n USING (conn_id) WHERE n.label IS NOT NULL GROUP BY ALL),
s AS (SELECT label, n, m.m, [f[i + 1] FOR i IN range({len(SYMBOLIC)}) IF (m.m >> i) & 1 = 1] AS rule
      FROM k, (SELECT range AS m FROM range(1, {2 ** len(SYMBOLIC)})) m),
h AS (SELECT m, rule, label, sum(n) AS hits FROM s WHERE len(list_filter(rule, lambda x: x IS NULL)) = 0 GROUP BY ALL),
g AS (SELECT *, sum(hits) OVER (PARTITION BY m, rule) AS matched FROM h),
q AS (SELECT * FROM g WHERE label <> 'normal' AND hits * 1000 >= (SELECT sum(n) FROM k) AND hits * 100 >= matched * 95)
SELECT array_to_string(rule, ' and ') AS signature, label AS attack, CAST(matched AS BIGINT) AS matched,
       CAST(hits AS BIGINT) AS hits, hits / matched AS precision
FROM q WHERE NOT EXISTS (
  SELECT 1 FROM q p WHERE p.label = q.label AND len(p.rule) < len(q.rule) AND list_has_all(q.rule, p.rule))
"""
