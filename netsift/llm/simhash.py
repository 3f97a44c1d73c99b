"""Near-duplicate groups by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ in at most two
bits agree on a whole segment, and differ in at most two bits of the next one. The Golay code
gives every 23-bit word one key or six, such that words within two bits share a key. A whole
segment joined with a key of the next one is therefore a bucket in which both meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.components import connected_components

SEED = 42
MAX_DISTANCE = 2  # the Golay keys are built for this distance
#: First bit and length of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011
#: Buckets up to this size compare their fingerprints in pairs; larger ones link each through
#: the words one bit away, which takes 65 rows a fingerprint however many there are.
PAIRED = 64
SHINGLES_AT_ONCE = 100_000


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a text: a bit is set where over half of the shingles' hashes have it set.

    Words lie between ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        cut = slice(at, at + SHINGLES_AT_ONCE)
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[cut], ends[cut])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprint of each whole text as a long (see :func:`simhash`)."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    return prints(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial; 0 for the 4096 codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << bit - 11, 0)
    return words


def _golay_offsets() -> np.ndarray:
    """For each remainder, the words that lead to the keys' codewords; unused places repeat the first.

    A word within two bits of a codeword has that one key. Any other is three bits from one
    codeword and four from five more, and has all six.
    """
    near: dict[int, list[int]] = {}
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for error, rest in zip(errors.tolist(), _remainder(errors).tolist()):
            own = near.setdefault(rest, [])
            if not own or own[0].bit_count() > 2:
                own.append(error)
    return np.array([near[rest] + near[rest][:1] * (6 - len(near[rest])) for rest in range(2048)], np.int64)


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Six 12-bit keys for each word of up to 23 bits, repeated where it has only one."""
    return (words[:, None] ^ _golay_offsets()[_remainder(words)]) >> 11


def bucket_keys(prints: DataFrame) -> DataFrame:
    """Rows (``key``, ``print``): every bucket that a fingerprint lies in."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy()
            parts = [own >> first & (1 << size) - 1 for first, size in SEGMENTS]
            for k, part in enumerate(parts):
                keys = golay_keys(parts[(k + 1) % len(parts)])
                keys = (part[:, None] << 12 | keys) << 2 | k
                fresh = np.ones(keys.shape, bool)
                fresh[:, 1:] = keys[:, 1:] != keys[:, :1]
                yield pa.record_batch({"key": keys[fresh], "print": np.repeat(own, fresh.sum(axis=1))})

    return prints.select("print").mapInArrow(spread, "key long, print long")


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within two bits of each other.

    Buckets hold distinct fingerprints only, so copies cost nothing here. In large buckets the
    links lead to the smallest fingerprint around a common word: the groups stay the same.
    """
    keyed = bucket_keys(prints)
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, "key")
    small = (shared.where(F.col("size") <= PAIRED).groupBy("key").agg(F.sort_array(F.collect_list("print")).alias("all"))
             .select("all", F.explode("all").alias("a"))
             .select("a", F.explode(F.expr(
                 f"filter(all, b -> b > a and bit_count(a ^ b) <= {MAX_DISTANCE})")).alias("b")))
    flips = F.concat(F.array("print"), F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.col("print").bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit))))
    around = shared.where(F.col("size") > PAIRED).select("print").distinct().select("print", F.explode(flips).alias("word"))
    lowest = around.groupBy("word").agg(F.min("print").alias("a"), F.count("*").alias("size")).where("size > 1")
    large = around.join(lowest, "word").where("a < print").select("a", F.col("print").alias("b"))
    return small.unionByName(large).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Texts link where their fingerprints differ in at most two bits; ``component_id`` is the
    smallest id that can be reached over links. Texts without words have fingerprint 0 and
    link like any other. Rows with a null id take part and never name a group; repeated ids
    are kept. Other columns are not read.
    """
    found = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    prints = found.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(linked_prints(prints))
    rooted = (prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("print", "root").join(first, "root").select("print", "component_id")
    return found.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
