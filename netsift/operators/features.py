"""Feature engineering: numeric vectors, standard-deviation scaling, category indexes, one-hot blocks.

A fitted :class:`FeatureSpace` describes a vector layout: the numeric columns with
their divisors, and a table of every categorical value with its count and index.
Applying it joins that table and projects; fitting it takes two aggregations over the
kept rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.frames import number_rows
from netsift.schema import CATEGORICAL, NUMERIC
from netsift.session import fresh_folder


def no_missing(df: DataFrame, numeric: list[str], categorical: list[str] = ()) -> Column:
    """Predicate: no null or NaN among ``numeric`` and no null among ``categorical``."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in numeric:
        col = F.col(c)
        bad = col.isNull() | F.isnan(col) if types[c] in ("double", "float") else col.isNull()
        cond = cond & ~bad
    for c in categorical:
        cond = cond & F.col(c).isNotNull()
    return cond


def divisor_expr(x: Column, s: float | None) -> Column:
    """``x / s`` as double, or 0 when ``s`` is zero or undefined."""
    if s is None or not (s > 0) or math.isnan(s):
        return F.lit(0.0)
    return x.cast("double") / F.lit(float(s))


def numeric_vector(columns: list[str]) -> Column:
    """The numeric columns, as doubles, in order, as one array."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def sample_stddevs(df: DataFrame, columns: list[str]) -> list[float | None]:
    """Sample standard deviation (n-1 divisor) of each column, in one aggregation."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}")
                   for i, c in enumerate(columns)]).collect()[0]
    return [row[f"_s{i}"] for i in range(len(columns))]


def clean_scale(s: float | None) -> float:
    """The divisor actually used: the deviation, or 0 when it is zero or undefined."""
    if s is None or math.isnan(s) or s <= 0:
        return 0.0
    return float(s)


def vocabulary_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts of each non-null (column, value) pair, from one aggregation over all columns."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns
    ])).alias("p")).select("p.column", "p.value").where(F.col("value").isNotNull())
    return pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def fit_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each column's values with count ``n`` and index ``idx``: count descending, value ascending.

    The table is written and read again, so that Spark knows its size when it joins it.
    """
    ranked = number_rows(vocabulary_counts(df, columns), ["column"], [F.desc("n"), F.asc("value")], "idx").withColumn(
        "idx", F.col("idx").cast("int"))
    path = fresh_folder(df.sparkSession, "vocabulary")
    ranked.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def vocabulary_sizes(vocab: DataFrame, columns: list[str]) -> dict[str, int]:
    """How many values each column has."""
    found = {r["column"]: int(r["m"]) for r in
             vocab.groupBy("column").agg(F.count(F.lit(1)).alias("m")).collect()}
    return {c: found.get(c, 0) for c in columns}


def with_indexes(df: DataFrame, vocab: DataFrame, columns: list[str], extra: list[str] = ()) -> DataFrame:
    """Add ``<col>_idx`` for each column: its value's index, null when unseen or null.

    ``extra`` vocabulary columns are added as ``<col>_<name>``.  The vocabulary, no longer than one
    written-out vector, is sent to every task: a shuffle by category would leave most rows to a few tasks.
    """
    out = df
    for c in columns:
        lookup = vocab.where(F.col("column") == c).select(
            F.col("value").alias(c), *[F.col(e).alias(f"{c}_{e}") for e in ["idx", *extra]])
        out = out.join(F.broadcast(lookup), c, "left")
    return out


def one_hot_block(idx: Column, value: Column, width: int) -> list[Column]:
    """Arrays that make up ``width`` zeros but for ``value`` at position ``idx`` (none when idx is null
    or beyond the block).  They are joined only once, with the rest of the vector, because
    every further copy of a long vector takes time."""
    at = F.coalesce(F.least(idx, F.lit(width)), F.lit(width))
    return [F.array_repeat(F.lit(0.0), at), F.array_repeat(value, (at < width).cast("int")),
            F.array_repeat(F.lit(0.0), F.greatest(F.lit(width - 1) - at, F.lit(0)))]


@dataclass
class FeatureSpace:
    """A fitted vector layout: scaled numerics, then drop-last one-hot blocks per categorical column.

    ``vocab`` holds (column, value, n, idx) and ``sizes`` the number of values per column.
    """

    numeric: list[str]
    numeric_scales: list[float]
    categorical: list[str]
    vocab: DataFrame | None
    sizes: dict[str, int]
    n: int = 0

    def _offsets(self) -> dict[str, int]:
        """Where each column's block starts behind the numeric dimensions."""
        out, at = {}, 0
        for c in self.categorical:
            out[c] = at
            at += max(self.sizes[c] - 1, 0)
        return out

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(max(self.sizes[c] - 1, 0) for c in self.categorical)

    def _scale(self, count: Column) -> Column:
        """Sample deviation of a one-hot dimension whose value was seen ``count`` times."""
        n = float(self.n)
        return F.sqrt(count * (F.lit(n) - count) / n / (n - 1)) if self.n > 1 else F.lit(0.0)

    def dimensions(self, spark: SparkSession) -> DataFrame:
        """One row per dimension: position, name, column, value (null for numerics), scale."""
        rows = [(i, c, c, None, float(s)) for i, (c, s) in enumerate(zip(self.numeric, self.numeric_scales))]
        out = spark.createDataFrame(rows, "position int, name string, column string, value string, scale double")
        for c, at in self._offsets().items():
            used = self.vocab.where((F.col("column") == c) & (F.col("idx") < self.sizes[c] - 1))
            out = out.unionByName(used.select(
                (F.col("idx") + len(self.numeric) + at).cast("int").alias("position"),
                F.concat(F.lit(f"{c}="), "value").alias("name"), "column", "value",
                self._scale(F.col("n")).alias("scale")))
        return out

    def tail(self) -> np.ndarray:
        """The value a row has at each one-hot dimension of its own categories (1 / scale)."""
        out = np.zeros(self.width - len(self.numeric))
        if out.size:
            dims = self.dimensions(self.vocab.sparkSession).where(F.col("value").isNotNull())
            found = dims.select("position", "scale").toArrow()
            scale = found.column("scale").to_numpy()
            at = found.column("position").to_numpy() - len(self.numeric)
            out[at] = np.divide(1.0, scale, out=np.zeros(scale.size), where=scale > 0)
        return out

    def _numerics(self) -> Column:
        return F.array(*[divisor_expr(F.col(c), s) for c, s in zip(self.numeric, self.numeric_scales)])

    def compact(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the scaled numerics, and ``hot``, the one-hot positions that aren't
        zero (counted behind the numerics, -1 for none).  Rows stay short whatever the vocabulary."""
        hot = [F.when(F.col(f"{c}_idx") < self.sizes[c] - 1, F.col(f"{c}_idx") + at).otherwise(-1)
               for c, at in self._offsets().items()]
        out = with_indexes(df, self.vocab, self.categorical)
        return out.withColumn("features", self._numerics()).withColumn(
            "hot", F.array(*hot).cast("array<int>")).drop(*[f"{c}_idx" for c in self.categorical])

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add the scaled vector with every dimension written out."""
        indexed = with_indexes(df, self.vocab, self.categorical, ["n"])
        parts = [self._numerics()]
        for c in self.categorical:
            scale = self._scale(F.col(f"{c}_n"))
            value = F.when(scale > 0, F.lit(1.0) / scale).otherwise(F.lit(0.0))
            parts += one_hot_block(F.col(f"{c}_idx"), value, max(self.sizes[c] - 1, 0))
        return indexed.withColumn(out, F.concat(*parts)).drop(
            *[f"{c}_{e}" for c in self.categorical for e in ("idx", "n")])


def fit_feature_space(kept: DataFrame, numeric: list[str] = NUMERIC,
                      categorical: list[str] = CATEGORICAL) -> FeatureSpace:
    """Fit the layout on rows already free of missing values.

    Numeric divisors are sample standard deviations.  Those of one-hot dimensions follow
    from the vocabulary's counts, so they need no pass of their own.
    """
    stats = kept.agg(F.count(F.lit(1)).alias("_n"), *[
        F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(numeric)]
    ).collect()[0]
    scales = [clean_scale(stats[f"_s{i}"]) for i in range(len(numeric))]
    vocab = fit_vocabulary(kept, categorical) if categorical else None
    sizes = vocabulary_sizes(vocab, categorical) if categorical else {}
    return FeatureSpace(numeric, scales, list(categorical), vocab, sizes, int(stats["_n"]))


def assemble_features(conns: DataFrame, numeric: list[str] = NUMERIC) -> DataFrame:
    """``conn_id`` and the numeric features as one array, for rows with no null or NaN."""
    kept = conns.where(no_missing(conns, numeric))
    return kept.select("conn_id", numeric_vector(numeric).alias("features"))


def scale_features(conns: DataFrame, numeric: list[str] = NUMERIC
                   ) -> tuple[DataFrame, list[float]]:
    """Numeric vectors divided by each dimension's sample deviation (0 where it is 0), uncentred.

    Returns the scaled rows and the divisors, which later scoring must reuse.
    """
    kept = conns.where(no_missing(conns, numeric))
    scales = [clean_scale(s) for s in sample_stddevs(kept, numeric)]
    scaled = kept.select("conn_id", F.array(*[divisor_expr(F.col(c), s)
                                              for c, s in zip(numeric, scales)]).alias("scaled"))
    return scaled, scales


def string_index(kept: DataFrame, columns: list[str] = CATEGORICAL,
                 vocab: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_idx`` to each row: the value's rank by frequency (descending, ties by value)."""
    return with_indexes(kept, vocab or fit_vocabulary(kept, columns), columns)


def encode_categoricals(kept: DataFrame, columns: list[str] = CATEGORICAL,
                        vocab: DataFrame | None = None, drop_last: bool = True) -> DataFrame:
    """Index each categorical column and add its one-hot block ``<col>_vec`` (one dimension
    shorter than the vocabulary when dropping the last)."""
    vocab = vocab or fit_vocabulary(kept, columns)
    out = with_indexes(kept, vocab, columns)
    for c, m in vocabulary_sizes(vocab, columns).items():
        width = max(m - 1 if drop_last else m, 0)
        out = out.withColumn(f"{c}_vec", F.concat(*one_hot_block(F.col(f"{c}_idx"), F.lit(1.0), width)))
    return out
