"""Shards of bounded size by extendible hashing.

Documents lie in buckets by the leading bits of a hash. Only buckets over the byte limit take
another bit, until every bucket fits. A directory, indexed by the bits that all buckets share
at least, says which shard a hash belongs to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 64  # of a hash
#: A directory whose index has at most so many bits is broadcast; a larger one is joined by a shuffle.
BROADCAST_BITS = 14
#: Full shards that one task writes, and that a group of copies fills.
GROUP_SHARDS = 4


def shard_key() -> Column:
    """64 hash bits of a row, from its id and text."""
    return F.xxhash64("doc_id", "text")


def _prefix(key: Column, depth: int | Column) -> Column:
    """The first ``depth`` bits, of which there is at least one."""
    return F.call_function("shiftrightunsigned", key, (F.lit(BITS) - depth).cast("int"))


def build_directory(docs: DataFrame, max_bytes: int) -> tuple[int, int, DataFrame]:
    """Bits of the directory's index, bytes of all texts, and rows of (``slot``, ``buckets``).

    Each of the ``buckets`` under a slot has ``depth`` and ``prefix``; together they cover every
    possible hash. More bits can't split repeated rows. A bucket that is too large with these
    alone says how many ``copies`` fit into a shard, and in how many ``groups`` they are counted.
    Otherwise only a single larger document exceeds ``max_bytes``.
    """
    sizes = docs.select(shard_key().alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")).checkpoint()
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = depth = max(1, (total // max_bytes).bit_length())
    slots = docs.sparkSession.range(1 << first).select(F.col("id").alias("prefix"))
    open_, closed = sizes, []
    while True:
        held = open_.groupBy(_prefix(F.col("key"), depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"), F.count("*").alias("docs"),
            F.min("key").alias("low"), F.max("key").alias("high"))
        large = (F.coalesce("bytes", F.lit(0)) > max_bytes) & (F.col("docs") > 1)
        repeated = large & (F.col("low") == F.col("high"))
        buckets = slots.join(held, "prefix", "left").select(
            "prefix", F.coalesce(large & ~repeated, F.lit(False)).alias("full"),
            F.when(repeated, F.greatest(F.lit(1), F.floor(max_bytes / F.col("largest")))).alias("copies"),
            F.when(repeated, F.ceil(F.col("bytes") / (GROUP_SHARDS * max_bytes))).otherwise(1).alias("groups")).checkpoint()
        closed.append(buckets.where("not full").select(F.lit(depth).alias("depth"), "prefix", "copies", "groups"))
        over = buckets.where("full").select("prefix")
        if over.isEmpty():
            break
        open_ = open_.withColumn("prefix", _prefix(F.col("key"), depth)).join(over, "prefix", "left_semi").select(
            "key", "bytes").checkpoint()
        slots = over.select(F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        depth += 1
    slot = F.call_function("shiftright", F.col("prefix"), (F.col("depth") - first).cast("int"))
    bucket = F.struct("depth", "prefix", "copies", "groups")
    return first, total, reduce(DataFrame.union, closed).groupBy(slot.alias("slot")).agg(F.collect_list(bucket).alias("buckets"))


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``shard`` to every row: a name made of its bucket's depth and prefix, and for copies a group and number.

    Shards hold at most ``max_bytes`` of text in UTF-8, unless a single document has more; null
    texts count as empty. Copies that overfill a bucket are dealt to groups at random and fill
    one shard of their group after the other. A column ``shard`` that ``docs`` has already is
    replaced. All rows of a shard come in one partition, with a few shards to each.
    """
    first, total, directory = build_directory(docs, max_bytes)
    directory = F.broadcast(directory) if first <= BROADCAST_BITS else directory
    keyed = docs.select(F.struct(*docs.columns).alias("row"), shard_key().alias("key")).withColumn("slot", _prefix(F.col("key"), first))
    own = F.get(F.filter("buckets", lambda bucket: _prefix(F.col("key"), bucket["depth"]) == bucket["prefix"]), F.lit(0))
    placed = (keyed.join(directory, "slot").select("row", own.alias("own"))
              .select("row", "own.depth", "own.prefix", "own.copies", F.floor(F.rand(seed=1) * F.col("own.groups")).alias("group"))
              .repartition(1 + total // (GROUP_SHARDS * max_bytes), "depth", "prefix", "group"))
    turn = F.row_number().over(Window.partitionBy("depth", "prefix", "group").orderBy("copies")) - 1
    part = F.concat_ws("-", "group", F.floor(turn / F.col("copies")))
    shard = F.concat_ws("-", F.lit("bucket"), "depth", "prefix", F.when(F.col("copies").isNotNull(), part))
    return placed.select("row.*", shard.alias("_shard")).drop("shard").withColumnRenamed("_shard", "shard")


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Write ``docs`` as a new folder with one subfolder and one file for each shard."""
    (assign_shards(docs, max_bytes).write.partitionBy("shard")
     .option("compression", "zstd").mode("errorifexists").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents with their ``shard``; a filter on it reads only that shard's file."""
    return spark.read.parquet(path)
