"""Small DataFrame helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import checkpoint_root


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    The one-row side is broadcast through an equi-join on a constant key, so the
    large side is neither shuffled nor paired with more than one row.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(scalars.limit(1).withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "left").drop("_one")


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    micros = F.unix_micros(ts)
    width = minutes * 60_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def rank_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a total order), numbered from 1.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, never a full sort; the numbering then runs over
    those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, by: list[str], order: list[Column], out: str) -> DataFrame:
    """Number the rows of each ``by`` group from 0 in ``order`` (a total order), as ``out``.

    The rows are sorted by range, so a large group spreads over many tasks.  Each row's
    place in its task is then shifted by the group's rows in earlier tasks.  The sorted
    rows are checkpointed, because both steps must see the same places.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*by, *order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    per_task = placed.groupBy(*by, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select(*by, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                                            - F.col("_first")).alias("_shift"))
    return placed.join(shifts, [*by, "_task"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(out))
