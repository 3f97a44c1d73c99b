"""Attack episodes: traffic of one attack family from one source without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import fresh_folder


def attack_episodes(attacks: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Group connections into episodes per ``src_ip`` and ``family``.

    ``attacks`` has ``src_ip``, ``family``, ``ts``, ``dst_ip`` and ``flagged``. A new episode begins
    after a pause of more than ``pause_minutes``. Connections in one slot of that length always
    belong together, so they are added up first, and only slots are put in order. A source with
    very much traffic thus has few rows to order.
    """
    pause = pause_minutes * 60_000_000
    group = ["src_ip", "family"]
    micros = F.unix_micros("ts")
    path = fresh_folder(attacks.sparkSession, "attack_slots")
    attacks.groupBy(*group, (micros - F.pmod(micros, F.lit(pause))).alias("slot"), "dst_ip").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("connections"),
        F.count_if("flagged").alias("flagged")).write.parquet(path)
    targets = attacks.sparkSession.read.parquet(path)

    in_order = Window.partitionBy(*group).orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = (targets.groupBy(*group, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("began", F.when(waited.isNull() | (waited > pause), F.col("first")))
             .select(*group, "slot", F.last("began", ignorenulls=True).over(in_order).alias("started_at")))
    per_target = targets.join(slots, [*group, "slot"]).groupBy(*group, "started_at", "dst_ip").agg(
        F.max("last").alias("last"), F.sum("connections").alias("connections"), F.sum("flagged").alias("flagged"))
    return per_target.groupBy(*group, "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("connections").alias("connections"), F.count("dst_ip").alias("targets"),
        F.sum("flagged").alias("flagged")).withColumn("detected", F.col("flagged") > 0)
