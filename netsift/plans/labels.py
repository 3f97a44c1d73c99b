"""Label-correction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsift.operators.labels import apply_corrections, label_history, latest_corrections
from netsift.plans.sql_common import CONNECTIONS_SQL, LABEL_KEY_SQL
from netsift.session import fresh_folder
from netsift.sources.tables import connections, read_table, write_table


def apply_label_corrections_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Label store after merging corrections into the connection labels, written as a new version of a table."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "label"])
    merged = apply_corrections(conns, latest_corrections(read_table(spark, folder, "label_updates")))
    return write_table(merged, store or fresh_folder(spark, "label_store"))


APPLY_LABEL_CORRECTIONS_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}),
u AS (SELECT conn_id, update_id, updated_at, {LABEL_KEY_SQL.format(c='label')} AS key FROM label_updates),
l AS (SELECT * FROM u WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT c.conn_id, CASE WHEN l.key IS NOT NULL THEN l.key ELSE {LABEL_KEY_SQL.format(c='c.label')} END AS label,
       CASE WHEN l.key IS NOT NULL THEN 'update' ELSE 'log' END AS label_source,
       CASE WHEN l.key IS NOT NULL THEN l.update_id END AS update_id
FROM c LEFT JOIN l ON l.conn_id = c.conn_id
"""


def label_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every label that each connection carried, and from when to when."""
    return label_history(read_table(spark, folder, "conn_log"), read_table(spark, folder, "label_updates"))


LABEL_HISTORY_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}),
u AS (SELECT conn_id, updated_at, update_id, {LABEL_KEY_SQL.format(c='label')} AS label FROM label_updates),
l AS (SELECT * FROM u WHERE label IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY conn_id, updated_at ORDER BY update_id DESC) = 1),
a AS (SELECT conn_id, NULL AS valid_from, {LABEL_KEY_SQL.format(c='label')} AS label, 0 AS updated FROM c
      UNION ALL SELECT conn_id, updated_at, label, 1 FROM l WHERE conn_id IN (SELECT conn_id FROM c)),
p AS (SELECT *, lag(label) OVER w AS before FROM a WINDOW w AS (PARTITION BY conn_id ORDER BY updated, valid_from)),
k AS (SELECT * FROM p WHERE updated = 0 OR label IS DISTINCT FROM before)
SELECT conn_id, CAST(row_number() OVER w AS INTEGER) AS version, label, valid_from, lead(valid_from) OVER w AS valid_to
FROM k WINDOW w AS (PARTITION BY conn_id ORDER BY updated, valid_from)
"""
