"""How far the values of each feature differ between two sets of connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import checkpoint_root


def _value_counts(df: DataFrame, numeric: list[str], categorical: list[str], side: str) -> DataFrame:
    """How often each value of each feature occurs, without null and NaN."""
    number = lambda name: F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    entry = lambda name, number, text: F.struct(F.lit(name).alias("feature"), number.alias("number"), text.alias("text"))
    values = [entry(c, number(c), F.lit(None).cast("string")) for c in numeric]
    values += [entry(c, F.lit(None).cast("double"), F.col(c)) for c in categorical]
    rows = df.select(F.explode(F.array(*values)).alias("v")).select("v.*").where("number is not null or text is not null")
    count = lambda name: F.lit(int(name == side)).cast("long").alias(name)
    return rows.select("*", count("log"), count("new"))


def feature_drift(log: DataFrame, new: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """``n_log``, ``n_new`` and ``drift`` (0 to 1) of each feature; null and NaN don't count.

    Drift of a number is the greatest difference between the shares of values up to any point
    (Kolmogorov-Smirnov), and that of a category half the sum of the differences between shares.
    Equal values are counted first. Numbers are then sorted by range, so that a feature with very
    many values spreads over many tasks; each task's running counts start from those before it.
    """
    checkpoint_root(log.sparkSession)
    counts = _value_counts(log, numeric, categorical, "log").unionByName(_value_counts(new, numeric, categorical, "new"))
    counts = counts.groupBy("feature", "number", "text").agg(F.sum("log").alias("log"), F.sum("new").alias("new"))
    placed = counts.orderBy("feature", "number", "text").withColumn("task", F.spark_partition_id()).checkpoint()

    per_task = placed.groupBy("feature", "task").agg(F.sum("log").alias("log"), F.sum("new").alias("new"))
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda side: F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before")
    starts = per_task.select("feature", "task", before("log"), before("new"), F.sum("log").over(whole).alias("n_log"),
                             F.sum("new").over(whole).alias("n_new"))

    running = Window.partitionBy("feature", "task").orderBy("number", "text")
    up_to = lambda side: F.sum(side).over(running).alias(f"{side}_running")
    share = lambda count, side: F.try_divide(count, F.col(f"n_{side}"))
    apart: Column = F.abs(share(F.col("log_before") + F.col("log_running"), "log")
                          - share(F.col("new_before") + F.col("new_running"), "new"))
    differ = F.abs(share(F.col("log"), "log") - share(F.col("new"), "new"))
    found = placed.select("*", up_to("log"), up_to("new")).join(starts, ["feature", "task"]).groupBy("feature").agg(
        F.first("n_log").alias("n_log"), F.first("n_new").alias("n_new"),
        F.max(F.when(F.col("text").isNull(), apart)).alias("numbers"),
        (F.sum(F.when(F.col("text").isNotNull(), differ)) / 2).alias("texts"))
    return found.select("feature", "n_log", "n_new", F.coalesce("numbers", "texts").alias("drift"))
