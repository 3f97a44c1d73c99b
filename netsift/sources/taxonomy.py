"""The attack taxonomy: attack name to attack family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.functions.labels import family_of, label_key, strip_ws


def load_attack_taxonomy(attack_types: DataFrame) -> DataFrame:
    """Clean ``(attack, family)`` lookup.

    Names and families are trimmed and lower-cased, blank attacks dropped, one row per
    attack (the alphabetically first family when rows disagree), and ``normal`` is
    added as its own family when absent.
    """
    clean = attack_types.select(
        F.lower(strip_ws(F.col("attack"))).alias("attack"),
        F.lower(strip_ws(F.col("family"))).alias("family"),
    ).where(F.col("attack").isNotNull() & (F.col("attack") != ""))
    per_attack = clean.groupBy("attack").agg(F.min("family").alias("family"))
    normal = per_attack.sparkSession.createDataFrame([("normal", "normal")], "attack string, family string")
    missing_normal = normal.join(per_attack, "attack", "left_anti")
    return per_attack.unionByName(missing_normal)


def with_family(df: DataFrame, attack_types: DataFrame, label_col: str = "label",
                out: str = "family") -> DataFrame:
    """Add the attack family of each row's label.

    The lookup is a join against the cleaned taxonomy; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    tax = load_attack_taxonomy(attack_types).select(
        F.col("attack").alias("_attack"), F.col("family").alias("_tax_family"))
    keyed = df.withColumn("_key", label_key(label_col))
    joined = keyed.join(tax, keyed["_key"] == tax["_attack"], "left")
    return joined.withColumn(out, family_of(F.col("_key"), F.col("_tax_family"))).drop(
        "_key", "_attack", "_tax_family")
