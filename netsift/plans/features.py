"""Feature-engineering jobs: numeric vectors, scaling, category indexes, one-hot and mixed vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators import features as FE
from netsift.plans.sql_common import CONNECTIONS_SQL, no_missing_sql
from netsift.schema import CATEGORICAL, NUMERIC, RATES
from netsift.session import fresh_folder
from netsift.sources.tables import connections, read_table


def _conns(spark: SparkSession, folder: str, extra: list[str] = ()) -> DataFrame:
    return connections(read_table(spark, folder, "conn_log"),
                       ["conn_id"] + NUMERIC + CATEGORICAL + list(extra))


def kept_connections(conns: DataFrame) -> DataFrame:
    """Connections with no null or NaN numeric feature and no null category."""
    return conns.where(FE.no_missing(conns, NUMERIC, CATEGORICAL))


def stored_connections(spark: SparkSession, folder: str, numeric: list[str] = ()) -> DataFrame:
    """Complete connections with their categories and the given numeric features.

    They are stored, because encoders read them once to learn the categories and again to encode them.
    Whether a connection is complete is found before copies are removed, so that only the columns
    returned are shuffled.
    """
    log = read_table(spark, folder, "conn_log")
    log = log.withColumn("complete", FE.no_missing(log, NUMERIC, CATEGORICAL))
    path = fresh_folder(spark, "complete")
    connections(log, ["conn_id", *numeric, *CATEGORICAL, "complete"]).where("complete").drop("complete").write.parquet(path)
    return spark.read.parquet(path)


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """``conn_id`` and the 38 numeric features as one vector, complete rows only.

    How many connections were left out for a null or NaN value rides along as
    metadata of the ``features`` column (``left_out``).
    """
    counts = assemble_left_out(spark, folder).collect()[0]
    vec = FE.assemble_features(_conns(spark, folder))
    return vec.select("conn_id", F.col("features").alias("features", metadata={
        "features": NUMERIC, "left_out": int(counts["left_out"]),
        "connections": int(counts["connections"])}))


def assemble_left_out(spark: SparkSession, folder: str) -> DataFrame:
    """How many connections the numeric vectors leave out for a null or NaN value."""
    conns = _conns(spark, folder)
    return conns.agg(F.count_if(~FE.no_missing(conns, NUMERIC)).cast("bigint").alias("left_out"),
                     F.count(F.lit(1)).cast("bigint").alias("connections"))


_NO_MISSING_NUM = no_missing_sql(NUMERIC, set(RATES))
_NO_MISSING_ALL = _NO_MISSING_NUM + " AND " + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL)
_NUM_ARRAY = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC) + "]"

ASSEMBLE_FEATURES_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}) SELECT conn_id, {_NUM_ARRAY} AS features FROM c WHERE {_NO_MISSING_NUM}
"""


def scale_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric vectors divided by per-dimension sample deviations; the divisors ride along as
    metadata of the ``scaled`` column."""
    scaled, scales = FE.scale_features(_conns(spark, folder))
    return scaled.select("conn_id", F.col("scaled").alias("scaled", metadata={
        "features": NUMERIC, "scales": scales}))


_SD_SQL = ", ".join(f"stddev_samp(CAST({c} AS DOUBLE)) AS s{i}" for i, c in enumerate(NUMERIC))
_SCALED_ARRAY = "[" + ", ".join(
    f"CASE WHEN sd.s{i} > 0 THEN CAST({c} AS DOUBLE) / sd.s{i} ELSE 0.0 END"
    for i, c in enumerate(NUMERIC)) + "]"

SCALE_FEATURES_SQL = f"""
WITH c AS ({CONNECTIONS_SQL}), k AS (SELECT * FROM c WHERE {_NO_MISSING_NUM}),
sd AS (SELECT {_SD_SQL} FROM k)
SELECT conn_id, {_SCALED_ARRAY} AS scaled FROM k, sd
"""

_VOCAB_SQL = """
v AS (SELECT col, value, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS idx,
             count(*) OVER (PARTITION BY col) AS m
      FROM (SELECT 'protocol_type' AS col, protocol_type AS value, count(*) AS n FROM k GROUP BY 2
            UNION ALL SELECT 'service', service, count(*) FROM k GROUP BY 2
            UNION ALL SELECT 'flag', flag, count(*) FROM k GROUP BY 2) g)"""

_KEPT_SQL = f"c AS ({CONNECTIONS_SQL}), k AS (SELECT * FROM c WHERE {_NO_MISSING_ALL})"

_IDX_JOIN_SQL = """
k JOIN v vp ON vp.col = 'protocol_type' AND vp.value = k.protocol_type
  JOIN v vs ON vs.col = 'service' AND vs.value = k.service
  JOIN v vf ON vf.col = 'flag' AND vf.value = k.flag"""


def string_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indexes of the three categorical columns for complete connections."""
    idx = FE.string_index(kept_connections(_conns(spark, folder)))
    return idx.select("conn_id", *[F.col(f"{c}_idx") for c in CATEGORICAL])


STRING_INDEX_SQL = f"""
WITH {_KEPT_SQL}, {_VOCAB_SQL}
SELECT k.conn_id, CAST(vp.idx AS INTEGER) AS protocol_type_idx, CAST(vs.idx AS INTEGER) AS service_idx,
       CAST(vf.idx AS INTEGER) AS flag_idx
FROM {_IDX_JOIN_SQL}
"""


def one_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-last one-hot block of ``service`` for complete connections."""
    enc = FE.encode_categoricals(stored_connections(spark, folder), ["service"])
    return enc.select("conn_id", "service_vec")


def _block_sql(alias: str) -> str:
    return (f"list_transform(range({alias}.m - 1), lambda i: CASE WHEN i = {alias}.idx "
            "THEN 1.0 ELSE 0.0 END)")


ONE_HOT_SQL = f"""
WITH {_KEPT_SQL}, {_VOCAB_SQL}
SELECT k.conn_id, CAST({_block_sql('vs')} AS DOUBLE[]) AS service_vec
FROM k JOIN v vs ON vs.col = 'service' AND vs.value = k.service
"""


def encode_categoricals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index and drop-last one-hot block for each categorical column."""
    enc = FE.encode_categoricals(stored_connections(spark, folder))
    return enc.select("conn_id", *[F.col(f"{c}_idx") for c in CATEGORICAL],
                      *[F.col(f"{c}_vec") for c in CATEGORICAL])


ENCODE_CATEGORICALS_SQL = f"""
WITH {_KEPT_SQL}, {_VOCAB_SQL}
SELECT k.conn_id, CAST(vp.idx AS INTEGER) AS protocol_type_idx, CAST(vs.idx AS INTEGER) AS service_idx,
       CAST(vf.idx AS INTEGER) AS flag_idx,
       CAST({_block_sql('vp')} AS DOUBLE[]) AS protocol_type_vec,
       CAST({_block_sql('vs')} AS DOUBLE[]) AS service_vec,
       CAST({_block_sql('vf')} AS DOUBLE[]) AS flag_vec
FROM {_IDX_JOIN_SQL}
"""


def fit_mixed_space(spark: SparkSession, folder: str, extra: list[str] = ()):
    """Complete connections (with ``extra`` columns) and the mixed feature layout fitted on them."""
    kept = kept_connections(_conns(spark, folder, extra))
    return kept, FE.fit_feature_space(kept)


def mixed_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled numerics then scaled drop-last one-hot blocks, for complete connections."""
    kept = stored_connections(spark, folder, NUMERIC)
    return FE.fit_feature_space(kept).transform(kept).select("conn_id", "features")


def mixed_feature_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Name and divisor of every dimension of the mixed vector."""
    _, space = fit_mixed_space(spark, folder)
    return space.dimensions(spark).select("position", "name", "scale")


_ONEHOT_SD_SQL = """
osd AS (SELECT v.col, v.value, v.idx, v.m,
               stddev_samp(CASE WHEN (CASE v.col WHEN 'protocol_type' THEN k.protocol_type
                                                 WHEN 'service' THEN k.service ELSE k.flag END) = v.value
                                THEN 1.0 ELSE 0.0 END) AS s
        FROM v, k WHERE v.idx < v.m - 1 GROUP BY 1, 2, 3, 4),
blk AS (SELECT col, list(CASE WHEN s > 0 THEN 1.0 / s ELSE 0.0 END ORDER BY idx) AS inv FROM osd GROUP BY col)"""


def _mixed_block_sql(col: str, alias: str) -> str:
    return (f"coalesce((SELECT list_transform(range(len(inv)), lambda i: CASE WHEN i = {alias}.idx "
            f"THEN inv[i + 1] ELSE 0.0 END) FROM blk WHERE blk.col = '{col}'), CAST([] AS DOUBLE[]))")


MIXED_FEATURES_SQL = f"""
WITH {_KEPT_SQL}, {_VOCAB_SQL}, sd AS (SELECT {_SD_SQL} FROM k), {_ONEHOT_SD_SQL}
SELECT k.conn_id, list_concat({_SCALED_ARRAY}, {_mixed_block_sql('protocol_type', 'vp')},
                              {_mixed_block_sql('service', 'vs')}, {_mixed_block_sql('flag', 'vf')}) AS features
FROM {_IDX_JOIN_SQL}, sd
"""

_NUM_NAMES_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS name, coalesce(CASE WHEN s{i} > 0 THEN s{i} END, 0.0) AS scale FROM sd"
    for i, c in enumerate(NUMERIC))

MIXED_FEATURE_NAMES_SQL = f"""
WITH {_KEPT_SQL}, {_VOCAB_SQL}, sd AS (SELECT {_SD_SQL} FROM k), {_ONEHOT_SD_SQL},
num AS ({_NUM_NAMES_SQL}),
oh AS (SELECT {len(NUMERIC)} + row_number() OVER (
          ORDER BY CASE col WHEN 'protocol_type' THEN 0 WHEN 'service' THEN 1 ELSE 2 END, idx) - 1 AS position,
          col || '=' || value AS name, coalesce(CASE WHEN s > 0 THEN s END, 0.0) AS scale FROM osd)
SELECT CAST(position AS INTEGER) AS position, name, scale FROM num
UNION ALL SELECT CAST(position AS INTEGER), name, scale FROM oh
"""
