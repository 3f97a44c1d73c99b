"""Types that the columns of captured text really have, against those that a load expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.schema import LABEL, feature_type
from netsift.sources.capture import FIELDS, INTEGER_TEXT, PLAIN_NUMBER, prepared_line


def expected_type(name: str) -> str:
    """Type that a load expects of a field; whole numbers of any size are ``bigint``."""
    kind = "string" if name == LABEL else feature_type(name).simpleString()
    return "bigint" if kind == "int" else kind


def check_types(capture_lines: DataFrame, aside: str) -> DataFrame:
    """One row per field: the type that fits most of its values, and how many don't fit it.

    A type has to fit more than half of a field's non-empty values; the narrowest of ``bigint``,
    ``double`` and ``string`` counts. Empty lines and headers are skipped. Lines with a wrong number
    of fields are written to the folder ``aside``. Unless more than half have the right one, the
    check fails, because names would then stand for the wrong fields.
    """
    spark = capture_lines.sparkSession
    fields = F.split("_line", ",", -1)
    lines = (capture_lines.withColumn("_line", prepared_line(F.col("line"))).withColumn("_fields", fields)
             .where((F.col("_line") != "") & (F.get("_fields", F.lit(0)) != "duration")))
    well_sized = F.size("_fields") == len(FIELDS)
    lines.where(~well_sized).select(*capture_lines.columns).write.mode("errorifexists").parquet(aside)
    value = F.col("value")
    integer = value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
    counts = (lines.where(well_sized).select(F.posexplode("_fields").alias("at", "value")).groupBy("at").agg(
        F.count("*").alias("lines"), F.count_if(value != "").alias("n"), F.count_if(integer).alias("whole"),
        F.count_if(value.rlike(PLAIN_NUMBER)).alias("number")))
    found = {r["at"]: r for r in counts.collect()}
    wrong = spark.read.parquet(aside).count()
    right = found[0]["lines"] if found else 0
    if right <= wrong:
        raise ValueError(f"only {right} of {right + wrong} lines have {len(FIELDS)} fields")
    rows = []
    for at, name in enumerate(FIELDS):
        n, whole, number = (found[at][c] for c in ("n", "whole", "number"))
        inferred, fits = next(((kind, fit) for kind, fit in (("bigint", whole), ("double", number)) if 2 * fit > n),
                              ("string", n))
        rows.append((at + 1, name, expected_type(name), n, inferred, n - fits, inferred == expected_type(name)))
    return spark.createDataFrame(
        rows, "position int, name string, expected string, n bigint, inferred string, misfits bigint, matches boolean")
