"""Normalising label and category text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def label_key(c: Column | str) -> Column:
    """Canonical label: trimmed, lower-cased, one trailing dot removed; null when empty."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.regexp_replace(F.lower(strip_ws(c)), r"\.$", "")
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def service_key(c: Column | str) -> Column:
    """Canonical service: trimmed and lower-cased; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_ws(c))


def family_of(key: Column, taxonomy_family: Column) -> Column:
    """Attack family of a label key, given the family looked up in the taxonomy.

    ``normal`` is its own family, keys the taxonomy lacks are ``unknown`` and
    missing labels are ``unlabeled``.
    """
    return (
        F.when(key.isNull(), F.lit("unlabeled"))
        .when(key == "normal", F.lit("normal"))
        .when(taxonomy_family.isNotNull(), taxonomy_family)
        .otherwise(F.lit("unknown"))
    )
