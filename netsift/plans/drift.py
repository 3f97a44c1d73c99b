"""Job that compares newly captured traffic with the connection log, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators.drift import feature_drift
from netsift.plans.capture import MERGE_CAPTURE_BATCHES_SQL, merge_capture_batches_job
from netsift.plans.sql_common import CONNECTIONS_SQL, nan_sql
from netsift.schema import CATEGORICAL, FEATURES, NUMERIC
from netsift.sources.tables import connections, read_table


def feature_drift_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Drift of all 41 features between the log and the capture store, to decide when to fit again."""
    log = connections(read_table(spark, folder, "conn_log"), ["conn_id", *FEATURES])
    found = feature_drift(log, merge_capture_batches_job(spark, folder, store), NUMERIC, CATEGORICAL)
    features = spark.createDataFrame(list(enumerate(FEATURES, 1)), "position int, feature string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return features.join(found, "feature", "left").select("position", "feature", count("n_log"), count("n_new"), "drift")


_NUMBERS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
_TEXTS = ", ".join(CATEGORICAL)

FEATURE_DRIFT_SQL = f"""
WITH a AS ({CONNECTIONS_SQL}), b AS ({MERGE_CAPTURE_BATCHES_SQL}),
an AS (UNPIVOT (SELECT {_NUMBERS} FROM a) ON COLUMNS(*) INTO NAME feature VALUE v),
bn AS (UNPIVOT (SELECT {_NUMBERS} FROM b) ON COLUMNS(*) INTO NAME feature VALUE v),
ac AS (UNPIVOT (SELECT {_TEXTS} FROM a) ON COLUMNS(*) INTO NAME feature VALUE v),
bc AS (UNPIVOT (SELECT {_TEXTS} FROM b) ON COLUMNS(*) INTO NAME feature VALUE v),
n AS (SELECT feature, v, sum(l) AS l, sum(w) AS w FROM (SELECT *, 1 AS l, 0 AS w FROM an UNION ALL SELECT *, 0, 1 FROM bn)
      WHERE NOT {nan_sql('v')} GROUP BY 1, 2),
t AS (SELECT feature, v, sum(l) AS l, sum(w) AS w FROM (SELECT *, 1 AS l, 0 AS w FROM ac UNION ALL SELECT *, 0, 1 FROM bc)
      GROUP BY 1, 2),
r AS (SELECT feature, sum(l) OVER o AS cl, sum(w) OVER o AS cw, sum(l) OVER f AS nl, sum(w) OVER f AS nw
      FROM n WINDOW o AS (PARTITION BY feature ORDER BY v), f AS (PARTITION BY feature)),
d AS (SELECT feature, max(nl) AS nl, max(nw) AS nw, max(abs(cl / nullif(nl, 0) - cw / nullif(nw, 0))) AS drift FROM r GROUP BY 1
      UNION ALL
      SELECT feature, max(nl), max(nw), sum(abs(l / nullif(nl, 0) - w / nullif(nw, 0))) / 2
      FROM (SELECT *, sum(l) OVER (PARTITION BY feature) AS nl, sum(w) OVER (PARTITION BY feature) AS nw FROM t) GROUP BY 1)
SELECT CAST(p.position AS INTEGER) AS position, p.feature, CAST(coalesce(nl, 0) AS BIGINT) AS n_log,
       CAST(coalesce(nw, 0) AS BIGINT) AS n_new, drift
FROM (VALUES {', '.join(f"({i}, '{c}')" for i, c in enumerate(FEATURES, 1))}) p(position, feature) LEFT JOIN d USING (feature)
"""
