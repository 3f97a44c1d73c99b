"""Short rules that recognise an attack by its symbolic features alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import fresh_folder

#: Features that a rule may test, in the order in which it names them.
SYMBOLIC = ["protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login"]
#: A rule has to hit this share of all labeled connections, and this share of those it matches.
MIN_PER_MILLE = 1
MIN_PERCENT = 95


def _chosen(conditions: Column, choice: Column) -> Column:
    """The conditions whose bits are set in ``choice``, with null in place of the others."""
    return F.transform(conditions, lambda c, at: F.when(
        F.call_function("getbit", choice, at) == 1, c))


def attack_signatures(labeled: DataFrame) -> DataFrame:
    """Rules of one to seven conditions that match hardly anything but one attack.

    ``labeled`` has a ``label`` and the symbolic features of each connection; rows without a label
    are ignored, and a null feature meets no condition. Of rules for the same attack only those
    are kept that have no part which suffices by itself. Connections are counted by their
    features first, so rules are formed from few rows, however large the log is.
    """
    conditions = F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in SYMBOLIC])
    kinds = labeled.where("label is not null").groupBy("label", *SYMBOLIC).agg(F.count("*").alias("n")).select(
        "label", "n", conditions.alias("all"))
    path = fresh_folder(labeled.sparkSession, "feature_counts")
    kinds.write.parquet(path)
    kinds = labeled.sparkSession.read.parquet(path)
    total = kinds.agg(F.sum("n")).first()[0] or 0

    subsets = F.explode(F.sequence(F.lit(1), F.lit(2 ** len(SYMBOLIC) - 1))).alias("choice")
    met = lambda given: F.size(F.array_compact(given))
    rules = (kinds.select("label", "n", "all", subsets).withColumn("rule", _chosen(F.col("all"), F.col("choice")))
             .where(met(F.col("rule")) == F.bit_count("choice"))
             .groupBy("choice", "rule", "label").agg(F.sum("n").alias("hits"))
             .withColumn("matched", F.sum("hits").over(Window.partitionBy("choice", "rule"))))
    good = rules.where((F.col("label") != "normal") & (F.col("hits") * 1000 >= total * MIN_PER_MILLE)
                       & (F.col("hits") * 100 >= F.col("matched") * MIN_PERCENT))
    path = fresh_folder(labeled.sparkSession, "signatures")
    good.write.parquet(path)
    good = labeled.sparkSession.read.parquet(path)

    parts = good.select("label", "rule", F.col("choice").alias("whole"), subsets).where(
        (F.col("choice") != F.col("whole")) & (F.col("choice").bitwiseAND(F.col("whole")) == F.col("choice")))
    sufficient = good.select("label", F.col("rule").alias("part"))
    longer = parts.withColumn("part", _chosen(F.col("rule"), F.col("choice"))).join(sufficient, ["label", "part"]).select(
        "label", "rule").distinct()
    return good.join(longer, ["label", "rule"], "left_anti").select(
        F.array_join("rule", " and ").alias("signature"), F.col("label").alias("attack"), "matched", "hits",
        (F.col("hits") / F.col("matched")).alias("precision"))
