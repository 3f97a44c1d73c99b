"""Job that derives the detector's traffic features from plain connection records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsift.operators.traffic import traffic_features
from netsift.plans.sql_common import CONNECTIONS_SQL
from netsift.sources.tables import connections, read_table

TRAFFIC_COLUMNS = [
    "conn_id", "count", "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]


def traffic_window_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic features of every connection, so that sensors need not deliver them."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "ts", "dst_ip", "service", "flag"])
    return traffic_features(conns).select(*TRAFFIC_COLUMNS)


def _measures_sql(prefix: str, order: str, preceding: int) -> str:
    """The nine measures over the rows up to ``preceding`` before each row along ``order``."""
    over = lambda keys: f"OVER (PARTITION BY {keys} ORDER BY {order} RANGE BETWEEN {preceding} PRECEDING AND CURRENT ROW)"
    host, service, both = (f"count(*) {over(keys)}" for keys in ("dst_ip", "service", "dst_ip, service"))
    return f"""
    {host} AS {prefix}count, {service} AS {prefix}srv_count,
    sum(syn) {over('dst_ip')} / {host} AS {prefix}serror_rate, sum(syn) {over('service')} / {service} AS {prefix}srv_serror_rate,
    sum(rej) {over('dst_ip')} / {host} AS {prefix}rerror_rate, sum(rej) {over('service')} / {service} AS {prefix}srv_rerror_rate,
    {both} / {host} AS {prefix}same_srv_rate, ({host} - {both}) / {host} AS {prefix}diff_srv_rate,
    ({service} - {both}) / {service} AS {prefix}srv_diff_host_rate"""


TRAFFIC_WINDOW_FEATURES_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}),
p AS (SELECT conn_id, epoch_us(ts) AS micros, dst_ip, lower(regexp_replace(service, '^\\s+|\\s+$', '', 'g')) AS service,
             CASE WHEN flag IN ('S0', 'S1', 'S2', 'S3') THEN 1 ELSE 0 END AS syn, CASE WHEN flag = 'REJ' THEN 1 ELSE 0 END AS rej,
             row_number() OVER (ORDER BY ts, conn_id) AS place
      FROM c),
m AS (SELECT conn_id, {_measures_sql('', 'micros', 1_999_999)}, {_measures_sql('dst_host_', 'place', 99)} FROM p)
SELECT {', '.join(TRAFFIC_COLUMNS)} FROM m
"""
