"""Job that checks the types of captured columns before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netsift.session import fresh_folder
from netsift.sources.capture import FIELDS
from netsift.sources.tables import read_table
from netsift.sources.type_check import check_types, expected_type


def capture_type_check_job(spark: SparkSession, folder: str, aside: str | None = None) -> DataFrame:
    """Inferred and expected type of each of the 42 captured fields, so that format changes show before a load."""
    return check_types(read_table(spark, folder, "capture_lines"), aside or fresh_folder(spark, "wrong_width"))


CAPTURE_TYPE_CHECK_SQL = f"""
WITH p AS (SELECT string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\s+|\\s+$', '', 'g'), ',') AS f FROM capture_lines),
v AS (SELECT x.position, x.name, x.expected, p.f[x.position] AS value
      FROM p, (VALUES {', '.join(f"({i}, '{c}', '{expected_type(c)}')" for i, c in enumerate(FIELDS, 1))}) x(position, name, expected)
      WHERE len(p.f) = {len(FIELDS)} AND p.f[1] <> 'duration'),
c AS (SELECT position, name, expected, count(*) FILTER (WHERE value <> '') AS n,
             count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS whole,
             count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) AS number
      FROM v GROUP BY ALL),
i AS (SELECT *, CASE WHEN 2 * whole > n THEN 'bigint' WHEN 2 * number > n THEN 'double' ELSE 'string' END AS inferred FROM c)
SELECT CAST(position AS INTEGER) AS position, name, expected, n, inferred,
       CASE inferred WHEN 'bigint' THEN n - whole WHEN 'double' THEN n - number ELSE 0 END AS misfits,
       inferred = expected AS matches
FROM i
"""
