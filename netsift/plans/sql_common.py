"""Shared pieces of the reference SQL used to test the jobs (DuckDB dialect, tables as views)."""

from netsift.schema import CONN_COLUMNS, NUMERIC

# One row per conn_id: re-delivered copies are identical, so any one will do.
CONNECTIONS_SQL = (
    "SELECT * FROM conn_log QUALIFY row_number() OVER (PARTITION BY conn_id) = 1"
)

# Label key: trimmed, lower-cased, one trailing dot removed, empty as null.
LABEL_KEY_SQL = (
    "nullif(regexp_replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '\\.$', ''), '')"
)

# Clean taxonomy with 'normal' added.
TAXONOMY_SQL = """
SELECT attack, min(family) AS family FROM (
  SELECT lower(regexp_replace(attack, '^\\s+|\\s+$', '', 'g')) AS attack,
         lower(regexp_replace(family, '^\\s+|\\s+$', '', 'g')) AS family
  FROM attack_types) t
WHERE attack IS NOT NULL AND attack <> ''
GROUP BY attack
UNION ALL
SELECT 'normal', 'normal' WHERE NOT EXISTS (
  SELECT 1 FROM attack_types WHERE lower(regexp_replace(attack, '^\\s+|\\s+$', '', 'g')) = 'normal')
"""

FAMILY_SQL = (
    "CASE WHEN {k} IS NULL THEN 'unlabeled' WHEN {k} = 'normal' THEN 'normal' "
    "WHEN {f} IS NOT NULL THEN {f} ELSE 'unknown' END"
)

NUMERIC_LIST_SQL = ", ".join(NUMERIC)
CONN_LIST_SQL = ", ".join(CONN_COLUMNS)


def nan_sql(c: str) -> str:
    """SQL test for NaN that also holds for NaN payloads read from Parquet."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def no_missing_sql(columns: list[str], doubles: set[str]) -> str:
    """SQL predicate: no null (and for doubles no NaN) among ``columns``."""
    parts = []
    for c in columns:
        parts.append(f"{c} IS NOT NULL" + (f" AND NOT {nan_sql(c)}" if c in doubles else ""))
    return " AND ".join(parts)
