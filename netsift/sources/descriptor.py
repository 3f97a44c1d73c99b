"""The schema descriptor: one line of label vocabulary, then ``name: kind.`` per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Descriptor line form: name, colon, kind, final dot, with optional white space around each part.
DESCRIPTOR_LINE = r"^\s*([^:\s](?:[^:]*[^:\s])?)\s*:\s*([A-Za-z]+)\s*\.\s*$"
# Spark types a typed scan gives each kind.
KIND_TYPES = {"continuous": "double", "symbolic": "string", "label": "string"}


def parse_feature_descriptor(feature_spec: DataFrame) -> DataFrame:
    """Ordered columns with kinds and Spark types; a malformed feature line fails the job.

    Rows: ``position`` (1-based), ``name``, ``kind``, ``spark_type``, then one row for
    the label after the last feature.
    """
    ordered = feature_spec.select("line_no", "line").withColumn(
        "_order", F.row_number().over(Window.orderBy("line_no")))
    feats = ordered.where(F.col("_order") > 1)
    m = F.regexp_extract("line", DESCRIPTOR_LINE, 1)
    kind = F.lower(F.regexp_extract("line", DESCRIPTOR_LINE, 2))
    ok = F.col("line").rlike(DESCRIPTOR_LINE) & kind.isin("continuous", "symbolic")
    parsed = feats.select(
        (F.col("_order") - 1).cast("int").alias("position"),
        F.when(ok, m).otherwise(F.raise_error(F.concat(
            F.lit("malformed descriptor line "), F.col("line_no").cast("string"), F.lit(": "),
            F.col("line")))).alias("name"),
        kind.alias("kind"))
    typed = parsed.withColumn("spark_type", F.when(F.col("kind") == "symbolic", "string")
                              .otherwise("double"))
    last = typed.agg(F.coalesce(F.max("position"), F.lit(0)).alias("p"))
    label = last.select((F.col("p") + 1).cast("int").alias("position"), F.lit("label").alias("name"),
                        F.lit("label").alias("kind"), F.lit("string").alias("spark_type"))
    return typed.unionByName(label)


def descriptor_columns(feature_spec: DataFrame) -> list[tuple[str, str]]:
    """(name, kind) for every column in order, label last."""
    rows = parse_feature_descriptor(feature_spec).orderBy("position").collect()
    return [(r["name"], r["kind"]) for r in rows]
