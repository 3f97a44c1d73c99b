"""Benchmark passages in training texts, found by spaced seeds.

A seed is a hash of some of the words in a short window; a fixed mask says which ones count.
Passages with a few exchanged words still agree on some seed. Spark joins the seeds of the
benchmark with those of the texts, and each hit is verified by comparing the item with the text
word by word at that offset. A bitmap of the benchmark's seeds, bounded in size, keeps almost all
other seeds out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.text import Words, slices, words_of

#: Places of a window that count. Any 13 words of which up to two were exchanged agree on one.
MASKS = ((0, 1, 3, 4, 5, 6, 7), (0, 1, 2, 3, 6, 7, 8), (0, 1, 2, 4, 6, 9, 10))
#: Words of an overlap, at least; an item of fewer words has to be there as a whole.
MIN_WORDS = 13
#: Share of equal words in every such stretch.
MIN_EQUAL = 0.8
BETWEEN_WORDS = r"[^\pL\pN]+"
#: The bitmap has this many bits for each benchmark seed, within the limits that follow, and a seed sets some.
BITS_A_SEED, LEAST_BITS, MOST_BITS, SEED_BITS = 64, 1 << 15, 1 << 30, 4

SEEDS = "words array<long>, seeds array<long>, places array<int>"


def _hashes(words: Words) -> np.ndarray:
    """64-bit hash of every word."""
    forms = [xxhash.xxh64_intdigest(form) for form in words.forms.to_pylist()]
    return np.array(forms, np.uint64)[words.codes]


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Seed of the window that begins at each word."""
    size = max(0, len(words) - mask[-1])
    seeds = np.full(size, len(mask) << 16 | sum(1 << k for k in mask), np.uint64)
    for k in mask:
        seeds = (seeds ^ words[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
        seeds ^= seeds >> np.uint64(32)
    return seeds


def masks_for(size: int) -> list[tuple[int, ...]]:
    """Masks for an item of ``size`` words, one of which avoids any changes that ``MIN_EQUAL`` allows.

    The words of a short item are dealt to two more groups than may change; each mask takes two groups.
    """
    if size >= MIN_WORDS:
        return list(MASKS)
    changes = sum(size - k >= MIN_EQUAL * size for k in range(1, size))
    groups = changes + 2
    return [tuple(k for k in range(size) if k % groups in kept) for kept in combinations(range(groups), 2)]


def _bit(seeds: np.ndarray, k: int, size: int) -> np.ndarray:
    """The ``k``-th place of each seed in a bitmap of ``size`` bits, a power of two."""
    return (seeds * np.uint64(2 * k + 1) >> np.uint64(16 + 3 * k)) & np.uint64(size - 1)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def _find_seeds(texts: pa.Array, masks: dict[tuple[int, ...], list[int]], bitmap: np.ndarray | None = None) -> dict[str, pa.Array]:
    """Word hashes of each text, and its seeds with their places.

    Each mask comes with the numbers of words that a text may have, where ``MIN_WORDS`` stands for
    that and more. Given a bitmap, only seeds that it may hold are kept.
    """
    found = words_of(texts, BETWEEN_WORDS)
    words, owner = _hashes(found), np.repeat(np.arange(len(texts)), found.counts)
    size = np.minimum(found.counts, MIN_WORDS)[owner]
    seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for mask, sizes in masks.items():
        own = _seeds(words, mask)
        at = np.flatnonzero((owner[:len(own)] == owner[mask[-1]:]) & np.isin(size[:len(own)], sizes))
        for k in range(SEED_BITS if bitmap is not None else 0):
            bit = _bit(own[at], k, len(bitmap) * 8)
            at = at[bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
        seeds.append(own[at])
        places.append(at)
    seeds, places = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(places, kind="stable")
    seeds, places = seeds[order], places[order]
    counts = np.bincount(owner[places], minlength=len(texts))
    return {"words": _lists(words.view(np.int64), found.counts), "seeds": _lists(seeds.view(np.int64), counts),
            "places": _lists((places - found.starts[owner[places]]).astype(np.int32), counts)}


def index_items(benchmark: DataFrame) -> DataFrame:
    """A row for each distinct benchmark item: a number ``item``, ``item_id``, word hashes, and seeds with places.

    Rows without id or text, and texts without words, are left out.
    """
    masks: dict[tuple[int, ...], list[int]] = {}
    for size in range(1, MIN_WORDS + 1):
        for mask in masks_for(size):
            masks.setdefault(mask, []).append(size)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column("text")):
                yield pa.record_batch({"item_id": batch.column("item_id")[rows], **_find_seeds(batch.column("text")[rows], masks)})

    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    return (rows.mapInArrow(index, f"item_id long, {SEEDS}").where(F.size("words") > 0)
            .withColumn("item", F.monotonically_increasing_id()).checkpoint())


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """A bitmap in which every seed of the items sets its bits; at most ``MOST_BITS``, however many there are."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_A_SEED * seeds.count()).bit_length()))

    @F.arrow_udf("array<long>")
    def bits(seed: pa.Array) -> pa.Array:
        found = np.stack([_bit(seed.to_numpy().view(np.uint64), k, size) for k in range(SEED_BITS)], axis=1)
        return _lists(found.ravel().view(np.int64), np.full(len(found), SEED_BITS))

    block = LEAST_BITS  # bits that Spark's bitmap functions keep in a row
    found = seeds.select(F.explode(bits("seed")).alias("bit")).groupBy(F.floor(F.col("bit") / block).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit") % block).alias("bits"))
    bitmap = np.zeros((size // block, block // 8), np.uint8)
    for row in found.toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _compare(text: pa.Array, item: pa.Array, size: pa.Array) -> pa.Array:
    """Where two equally long stretches of words agree: first word, words, and equal words; null if nowhere.

    ``size`` is the number of words in which ``MIN_EQUAL`` have to be equal.
    """
    counts, size = pc.list_value_length(text).to_numpy().astype(np.int64), size.to_numpy().astype(np.int64)
    total = np.append(0, np.cumsum(text.flatten().to_numpy() == item.flatten().to_numpy()))
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    window = np.flatnonzero(np.arange(len(owner)) + size[owner] <= ends[owner])
    length = size[owner[window]]
    good = window[total[window + length] - total[window] >= MIN_EQUAL * length]
    row, first = np.unique(owner[good], return_index=True)
    begin, last = good[first], good[np.append(first, len(good))[1:] - 1]
    found = np.zeros((3, len(counts)), np.int32)
    found[:, row] = begin - (ends - counts)[row], last + size[row] - begin, total[last + size[row]] - total[begin]
    missing = np.ones(len(counts), bool)
    missing[row] = False
    return pa.StructArray.from_arrays([pa.array(each) for each in found], ["at", "n_words", "n_equal"], mask=pa.array(missing))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item that occurs in a document, with the place and extent of the overlap.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. An overlap is a stretch of at least ``MIN_WORDS`` words, or a whole shorter item, that
    begins and ends with a window in which ``MIN_EQUAL`` of the words agree; case and anything but
    letters and digits are ignored.

    Returns a row for each row of ``docs`` and each ``item_id`` found there, also if several
    benchmark rows share that id: ``doc_id``, ``item_id``, ``doc_word``, ``item_word``, ``n_words`` and
    ``n_equal``. Of several places, the one with most equal words is given, the first among equals.
    Null and empty texts hold nothing.
    """
    items = index_items(benchmark)
    sizes = [row[0] for row in items.select(F.least(F.size("words"), F.lit(MIN_WORDS))).distinct().collect()]
    masks = {mask: list(range(MIN_WORDS + 1)) for size in sizes for mask in masks_for(size)}
    known = docs.sparkSession.sparkContext.broadcast(seed_bitmap(items))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch.column("text")):
                found = _find_seeds(batch.column("text")[rows], masks, known.value)
                every = pa.record_batch({"row": batch.column("row")[rows], "doc_id": batch.column("doc_id")[rows], **found})
                yield every.filter(pc.greater(pc.list_value_length(every.column("seeds")), 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        hits, f"row long, doc_id {kind}, {SEEDS}").checkpoint()

    def each_seed(table: DataFrame, *columns: str | Column) -> DataFrame:
        return table.select(*columns, F.inline(F.arrays_zip("seeds", "places"))).withColumnRenamed("seeds", "seed")

    begin = F.col("place") - F.col("places")
    begins = (each_seed(held, "row").withColumnRenamed("places", "place")
              .join(each_seed(items, "item", F.size("words").alias("size")), "seed")
              .select("row", "item", "size", begin.alias("begin")).distinct())
    # An item may reach over either end of a text; only the words that lie inside are compared.
    first = F.greatest(F.lit(0), -F.col("begin")).alias("first")
    inside = F.least(F.col("size"), F.size("words") - F.col("begin")) - F.col("first")
    laid = (begins.join(held.select("row", "doc_id", "words"), "row").select("*", first)
            .withColumn("n", F.greatest(F.lit(0), inside))
            .select("row", "doc_id", "item", "begin", "first", "n", F.least("size", F.lit(MIN_WORDS)).alias("size"),
                    F.slice("words", F.col("begin") + F.col("first") + 1, F.col("n")).alias("text"))
            .join(items.select("item", "item_id", "words"), "item"))
    compare = F.arrow_udf(_compare, "struct<at int, n_words int, n_equal int>")
    compared = laid.select("row", "doc_id", "item_id", "begin", "first", compare(
        "text", F.slice("words", F.col("first") + 1, F.col("n")), "size").alias("found")).where("found is not null")
    item_word = (F.col("first") + F.col("found.at")).cast("long")
    best = F.min(F.struct((-F.col("found.n_equal")).alias("order"), (item_word + F.col("begin")).alias("doc_word"),
                          item_word.alias("item_word"), F.col("found.n_words").cast("long").alias("n_words"))).alias("best")
    return compared.groupBy("row", "doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.doc_word", "best.item_word", "best.n_words", (-F.col("best.order")).cast("long").alias("n_equal"))
