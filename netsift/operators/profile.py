"""Profiling the connection log before clustering: labels, families, categories, numerics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.frames import attach_scalars, hour_of, number_rows, rank_top
from netsift.functions.labels import label_key
from netsift.schema import CATEGORICAL, CONN_COLUMNS, FEATURES, NUMERIC
from netsift.sources.tables import connections
from netsift.sources.taxonomy import with_family


def label_counts(conn_log: DataFrame, top: int = 25) -> DataFrame:
    """Connections per label key, most frequent first, ranks 1 to ``top``.

    Counting happens before ranking, so only one row per label reaches the top-n.
    """
    keyed = connections(conn_log, ["conn_id", "label"]).select(label_key("label").alias("label"))
    counts = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_top(counts, [F.desc("n"), F.asc_nulls_last("label")], top)
    return ranked.select("rank", "label", "n")


def entropy_of_counts(counts: DataFrame, n_col: str = "n", by: list[str] | None = None) -> DataFrame:
    """Shannon entropy in nats of grouped counts, per ``by`` group (or overall).

    ``counts`` holds one row per (group, category).  Non-positive counts are ignored.
    Returns ``by`` columns plus ``size`` (sum of counts), ``n_categories`` and ``entropy``.
    """
    by = by or []
    pos = counts.where(F.col(n_col) > 0)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    with_size = pos.withColumn("_size", F.sum(n_col).over(w))
    term = (F.col(n_col) / F.col("_size")) * F.log(F.col("_size") / F.col(n_col))
    agg = with_size.groupBy(*by).agg(
        F.sum(n_col).alias("size"),
        F.count(F.lit(1)).alias("n_categories"),
        F.sum(term).alias("entropy"),
    )
    return agg


def label_entropy(conn_log: DataFrame) -> DataFrame:
    """Entropy of label keys over labeled connections: ``n_labeled``, ``n_labels``, ``entropy``."""
    keyed = connections(conn_log, ["conn_id", "label"]).select(label_key("label").alias("label"))
    counts = keyed.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ent = entropy_of_counts(counts)
    one = conn_log.sparkSession.range(1).select(F.lit(1).alias("_k"))
    out = one.join(ent.withColumn("_k", F.lit(1)), "_k", "left")
    return out.select(
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("n_labeled"),
        F.coalesce(F.col("n_categories"), F.lit(0)).cast("bigint").alias("n_labels"),
        F.coalesce(F.col("entropy"), F.lit(0.0)).alias("entropy"),
    )


def attack_family_counts(conn_log: DataFrame, attack_types: DataFrame) -> DataFrame:
    """Connections per attack family.  Labels are counted first, then mapped, then summed."""
    keyed = connections(conn_log, ["conn_id", "label"])
    per_label = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    fam = with_family(per_label, attack_types)
    return fam.groupBy("family").agg(F.sum("n").cast("bigint").alias("n"))


def hourly_family_mix(conn_log: DataFrame, attack_types: DataFrame) -> DataFrame:
    """Connections per UTC hour (of each row's own ``ts``) and attack family."""
    keyed = connections(conn_log, ["conn_id", "ts", "label"])
    per = keyed.groupBy(hour_of(F.col("ts")).alias("hour"), "label").agg(F.count(F.lit(1)).alias("n"))
    fam = with_family(per, attack_types)
    return fam.groupBy("hour", "family").agg(F.sum("n").cast("bigint").alias("n"))


def category_vocabulary(conn_log: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """Each categorical value (exact text) with its count and frequency index.

    ``idx`` ranks non-null values by count descending, ties by value ascending, from 0;
    the null row, if any, has a null ``idx``.  The three columns are unpivoted so one
    aggregation counts them all.
    """
    conns = connections(conn_log, ["conn_id"] + list(columns))
    pairs = conns.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns
    ])).alias("p")).select("p.column", "p.value")
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = number_rows(counts, ["column"], [F.col("value").isNull(), F.desc("n"), F.asc("value")], "idx")
    return ranked.withColumn("idx", F.when(F.col("value").isNotNull(), F.col("idx").cast("int")))


def _numeric_stats(conn_log: DataFrame, features: list[str]) -> DataFrame:
    """One row per numeric feature with null/NaN/zero counts and min, max, mean, stddev."""
    conns = connections(conn_log, ["conn_id"] + list(features))
    types = dict(conns.dtypes)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(features):
        col = F.col(c)
        is_float = types[c] in ("double", "float")
        valid = F.when(~F.isnan(col), col.cast("double")) if is_float else col.cast("double")
        aggs += [
            F.count_if(col.isNull()).alias(f"_nulls{i}"),
            (F.count_if(F.isnan(col)) if is_float else F.lit(0).cast("bigint")).alias(f"_nans{i}"),
            F.count_if(col == 0).alias(f"_zeros{i}"),
            F.min(valid).alias(f"_min{i}"),
            F.max(valid).alias(f"_max{i}"),
            F.avg(valid).alias(f"_mean{i}"),
            F.stddev_samp(valid).alias(f"_sd{i}"),
            F.count(valid).alias(f"_valid{i}"),
        ]
    wide = conns.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col("_n").alias("n"),
            F.col(f"_nulls{i}").alias("nulls"), F.col(f"_nans{i}").alias("nans"),
            F.col(f"_zeros{i}").alias("zeros"), F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"), F.col(f"_mean{i}").alias("mean"),
            F.col(f"_sd{i}").alias("stddev"), F.col(f"_valid{i}").alias("valid"),
        ) for i, c in enumerate(features)
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def feature_profile(conn_log: DataFrame, features: list[str] = NUMERIC) -> DataFrame:
    """Per numeric feature: counts of nulls, NaN and zeros, and range, mean, sample stddev."""
    stats = _numeric_stats(conn_log, features)
    return stats.select(
        F.col("position").cast("int"), "feature", F.col("n").cast("bigint"),
        F.col("nulls").cast("bigint"), F.col("nans").cast("bigint"), F.col("zeros").cast("bigint"),
        "min", "max", "mean", "stddev",
    )


def constant_columns(conn_log: DataFrame, features: list[str] = NUMERIC) -> DataFrame:
    """Numeric features whose non-null, non-NaN values are all equal (or absent)."""
    stats = _numeric_stats(conn_log, features)
    const = stats.where((F.col("valid") == 0) | (F.col("min") == F.col("max")))
    return const.select(
        "feature", F.col("min").alias("value"),
        (F.col("nulls") + F.col("nans")).cast("bigint").alias("nulls"),
    )


def dst_host_traffic(conn_log: DataFrame) -> DataFrame:
    """Per destination host: connections, distinct sources, byte sums and share of all connections."""
    conns = connections(conn_log, ["conn_id", "dst_ip", "src_ip", "src_bytes", "dst_bytes"])
    per = conns.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("connections"),
        F.countDistinct("src_ip").alias("sources"),
        F.sum("src_bytes").alias("src_bytes"),
        F.sum("dst_bytes").alias("dst_bytes"),
    )
    total = per.agg(F.sum("connections").alias("_total"))
    out = attach_scalars(per, total)
    return out.select(
        "dst_ip", F.col("connections").cast("bigint"), F.col("sources").cast("bigint"),
        F.col("src_bytes").cast("bigint"), F.col("dst_bytes").cast("bigint"),
        (F.col("connections") / F.col("_total")).alias("share"),
    )


def duplicate_feature_vectors(conn_log: DataFrame) -> DataFrame:
    """How many connections share an identical 41-feature vector (nulls and NaN compare equal)."""
    conns = connections(conn_log, ["conn_id"] + FEATURES)
    per_vec = conns.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"))
    out = per_vec.agg(
        F.sum("n").alias("connections"),
        F.count(F.lit(1)).alias("vectors"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("repeated"),
        F.max("n").alias("largest"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["connections", "vectors", "repeated", "largest"]])


def redelivery_report(conn_log: DataFrame) -> DataFrame:
    """Rows, distinct connections and re-delivered copies per sensor (every row counted)."""
    per = conn_log.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("conn_id").alias("connections"))
    return per.select("sensor", F.col("rows").cast("bigint"), F.col("connections").cast("bigint"),
                      (F.col("rows") - F.col("connections")).cast("bigint").alias("copies"))


def numeric_projection(conn_log: DataFrame) -> DataFrame:
    """The numeric view: ``conn_id``, the 38 numeric features in order, and the label as written."""
    return connections(conn_log, ["conn_id"] + NUMERIC + ["label"])


def connection_preview(conn_log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` connections with the lowest ``conn_id``, all columns, ranked 1 to ``n``.

    Only the id column is searched for the lowest ids; the full rows of those few are
    then fetched with a filter that the Parquet scan can use.
    """
    first = [r[0] for r in conn_log.select("conn_id").where("conn_id is not null").distinct().orderBy("conn_id").limit(n).collect()]
    rows = conn_log.where(F.col("conn_id").isin(first)).dropDuplicates(["conn_id"])
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy("conn_id")).cast("int"))
    return ranked.select("rank", *CONN_COLUMNS)


def nth_largest(df: DataFrame, column: str, n: int = 100) -> DataFrame:
    """The ``n``-th largest non-null value of ``column``, duplicates counted.

    The smallest value when fewer than ``n`` exist, null when none.  Runs as a
    per-partition top-``n`` and a merge, not a global sort.  Returns ``values``
    (the non-null count) and ``value``.
    """
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    top = vals.orderBy(F.desc("v")).limit(n).agg(F.min("v").alias("value"))
    count = vals.agg(F.count(F.lit(1)).alias("values"))
    return attach_scalars(count, top).select(F.col("values").cast("bigint"), "value")
