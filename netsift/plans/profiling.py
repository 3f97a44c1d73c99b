"""Profiling jobs over the connection log, each with reference SQL describing its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsift.operators import profile
from netsift.sources.tables import connections
from netsift.plans.sql_common import (CONN_LIST_SQL, CONNECTIONS_SQL, FAMILY_SQL, LABEL_KEY_SQL,
                                      NUMERIC_LIST_SQL, TAXONOMY_SQL, nan_sql)
from netsift.schema import FEATURES, NUMERIC, RATES
from netsift.session import fresh_folder
from netsift.sources.tables import dedupe_conn_log, read_table, write_table
from netsift.sources.taxonomy import load_attack_taxonomy

_LK = LABEL_KEY_SQL.format(c="label")


def label_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 label keys by connection count."""
    return profile.label_counts(read_table(spark, folder, "conn_log"), 25)


LABEL_COUNTS_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), g AS (SELECT {_LK} AS label, count(*) AS n FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS INTEGER) AS rank, label, n
FROM g QUALIFY rank <= 25
"""


def label_entropy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shannon entropy of the label keys."""
    return profile.label_entropy(read_table(spark, folder, "conn_log"))


LABEL_ENTROPY_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}),
g AS (SELECT {_LK} AS label, count(*) AS n FROM c GROUP BY 1 HAVING label IS NOT NULL),
t AS (SELECT sum(n) AS total FROM g)
SELECT CAST(coalesce((SELECT total FROM t), 0) AS BIGINT) AS n_labeled,
       CAST((SELECT count(*) FROM g) AS BIGINT) AS n_labels,
       coalesce((SELECT sum(n / total * ln(total / n)) FROM g, t), 0.0) AS entropy
"""


def load_attack_taxonomy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned attack-to-family lookup."""
    return load_attack_taxonomy(read_table(spark, folder, "attack_types"))


LOAD_ATTACK_TAXONOMY_SQL = TAXONOMY_SQL


def attack_family_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connections per attack family."""
    return profile.attack_family_counts(read_table(spark, folder, "conn_log"),
                                        read_table(spark, folder, "attack_types"))


ATTACK_FAMILY_COUNTS_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), tax AS ({TAXONOMY_SQL}),
k AS (SELECT {_LK} AS key FROM c)
SELECT {FAMILY_SQL.format(k='k.key', f='tax.family')} AS family, count(*) AS n
FROM k LEFT JOIN tax ON k.key = tax.attack GROUP BY 1
"""


def hourly_family_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connections per UTC hour and attack family."""
    return profile.hourly_family_mix(read_table(spark, folder, "conn_log"),
                                     read_table(spark, folder, "attack_types"))


HOURLY_FAMILY_MIX_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), tax AS ({TAXONOMY_SQL}),
k AS (SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, {_LK} AS key FROM c)
SELECT hour, {FAMILY_SQL.format(k='k.key', f='tax.family')} AS family, count(*) AS n
FROM k LEFT JOIN tax ON k.key = tax.attack GROUP BY 1, 2
"""


def category_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values, counts and frequency indexes of the categorical columns."""
    return profile.category_vocabulary(read_table(spark, folder, "conn_log"))


CATEGORY_VOCABULARY_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}),
p AS (SELECT 'protocol_type' AS "column", protocol_type AS value FROM c
      UNION ALL SELECT 'service', service FROM c UNION ALL SELECT 'flag', flag FROM c),
g AS (SELECT "column", value, count(*) AS n FROM p GROUP BY 1, 2)
SELECT "column", value, n,
  CASE WHEN value IS NOT NULL THEN CAST(row_number() OVER (
    PARTITION BY "column", value IS NULL ORDER BY n DESC, value ASC) - 1 AS INTEGER) END AS idx
FROM g
"""


def feature_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric feature: null, NaN and zero counts, range, mean and spread."""
    return profile.feature_profile(read_table(spark, folder, "conn_log"))


def _profile_select(i: int, c: str) -> str:
    valid = f"CASE WHEN NOT {nan_sql(c)} THEN {c} END" if c in RATES else f"CAST({c} AS DOUBLE)"
    nans = f"count(*) FILTER (WHERE {nan_sql(c)})" if c in RATES else "0"
    return (f"SELECT {i + 1} AS position, '{c}' AS feature, count(*) AS n, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {nans} AS nans, "
            f"count(*) FILTER (WHERE {c} = 0) AS zeros, CAST(min({valid}) AS DOUBLE) AS min, "
            f"CAST(max({valid}) AS DOUBLE) AS max, avg({valid}) AS mean, "
            f"stddev_samp({valid}) AS stddev, count({valid}) AS valid FROM c")


_PROFILE_ROWS_SQL = " UNION ALL ".join(_profile_select(i, c) for i, c in enumerate(NUMERIC))

FEATURE_PROFILE_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), p AS ({_PROFILE_ROWS_SQL})
SELECT CAST(position AS INTEGER) AS position, feature, CAST(n AS BIGINT) AS n,
       CAST(nulls AS BIGINT) AS nulls, CAST(nans AS BIGINT) AS nans, CAST(zeros AS BIGINT) AS zeros,
       min, max, mean, stddev FROM p
"""


def constant_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features holding a single value."""
    return profile.constant_columns(read_table(spark, folder, "conn_log"))


CONSTANT_COLUMNS_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), p AS ({_PROFILE_ROWS_SQL})
SELECT feature, min AS value, CAST(nulls + nans AS BIGINT) AS nulls FROM p
WHERE valid = 0 OR min = max
"""


def dst_host_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic profile per destination host."""
    return profile.dst_host_traffic(read_table(spark, folder, "conn_log"))


DST_HOST_TRAFFIC_SQL = f"""
WITH c AS ({CONNECTIONS_SQL})
SELECT dst_ip, count(*) AS connections, count(DISTINCT src_ip) AS sources,
       CAST(sum(src_bytes) AS BIGINT) AS src_bytes, CAST(sum(dst_bytes) AS BIGINT) AS dst_bytes,
       count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY dst_ip
"""


def duplicate_feature_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many connections share an identical feature vector."""
    return profile.duplicate_feature_vectors(read_table(spark, folder, "conn_log"))


DUPLICATE_FEATURE_VECTORS_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), g AS (SELECT count(*) AS n FROM c GROUP BY {', '.join(FEATURES)})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS connections, CAST(count(*) AS BIGINT) AS vectors,
       CAST(coalesce(sum(CASE WHEN n >= 2 THEN n ELSE 0 END), 0) AS BIGINT) AS repeated,
       CAST(coalesce(max(n), 0) AS BIGINT) AS largest FROM g
"""


def redelivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered copies per sensor."""
    return profile.redelivery_report(read_table(spark, folder, "conn_log"))


REDELIVERY_REPORT_SQL = """
SELECT sensor, count(*) AS rows, count(DISTINCT conn_id) AS connections,
       count(*) - count(DISTINCT conn_id) AS copies
FROM conn_log GROUP BY sensor
"""


def numeric_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric view of the connection log."""
    return profile.numeric_projection(read_table(spark, folder, "conn_log"))


NUMERIC_PROJECTION_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}) SELECT conn_id, {NUMERIC_LIST_SQL}, label FROM c
"""


def connection_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first five connections by id."""
    return profile.connection_preview(read_table(spark, folder, "conn_log"), 5)


CONNECTION_PREVIEW_SQL = f"""
WITH c AS ({CONNECTIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY conn_id) AS INTEGER) AS rank, {CONN_LIST_SQL}
FROM c QUALIFY rank <= 5
"""


def nth_largest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 100th largest destination byte count."""
    conns = connections(read_table(spark, folder, "conn_log"), ["conn_id", "dst_bytes"])
    return profile.nth_largest(conns, "dst_bytes", 100)


NTH_LARGEST_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), v AS (SELECT dst_bytes FROM c WHERE dst_bytes IS NOT NULL)
SELECT CAST((SELECT count(*) FROM v) AS BIGINT) AS "values",
       (SELECT min(dst_bytes) FROM (SELECT dst_bytes FROM v ORDER BY dst_bytes DESC LIMIT 100)) AS value
"""


def dedupe_conn_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the connection log without re-delivered copies and return the written table.

    Each run writes a new version of the table.
    """
    target = out or fresh_folder(spark, "dedupe_conn_log")
    return write_table(dedupe_conn_log(read_table(spark, folder, "conn_log")), target)


DEDUPE_CONN_LOG_SQL = f"WITH c AS ({CONNECTIONS_SQL}) SELECT {CONN_LIST_SQL} FROM c"
