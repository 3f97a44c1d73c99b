"""How much the sources of each language differ in their words.

Tasks count the words of each document with a translation table, ``bytes.split`` and a
``Counter``, and Spark adds the counts up. Shares of words are then compared in blocks of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.text import slices

#: Lower-cases A-Z and turns every other ASCII character but a-z into a blank.
WORD_BYTES = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower())
#: Text that is split at once, and counted words that a task holds before it passes them on.
SPLIT_BYTES = 1 << 20
WORDS_HELD = 400_000
#: Shares are whole numbers out of this.
SCALE = 1_000_000_000
#: Words times sources in a block of the comparison.
BLOCK_CELLS = 1 << 18


def count_words(text: bytes) -> Counter:
    """How often each word occurs in a whole text."""
    plain, counts, start = text.translate(WORD_BYTES), Counter(), 0
    while start < len(plain):
        stop = plain.find(b" ", start + SPLIT_BYTES)
        stop = len(plain) if stop < 0 else stop
        counts.update(plain[start:stop].split())
        start = stop
    return counts


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and documents with it, by language and source."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            words = pa.array(times.keys(), pa.binary()).cast(pa.string())
            size = len(words)
            yield pa.record_batch({"lang": pa.repeat(lang, size), "source": pa.repeat(source, size), "word": words,
                                   "times": pa.array(times.values(), pa.int64()),
                                   "docs": pa.array([docs[word] for word in times], pa.int64())})
        groups.clear()

    for batch in batches:
        for part in slices(batch.column("text")):
            chosen = batch.slice(part.start, part.stop - part.start)
            texts = chosen.column("text").cast(pa.binary()).to_pylist()
            for key, text in zip(zip(chosen.column("lang").to_pylist(), chosen.column("source").to_pylist()), texts):
                times, docs = groups.setdefault(key, (Counter(), Counter()))
                found = count_words(text)
                times.update(found)
                docs.update(found.keys())
            if sum(len(times) for times, _ in groups.values()) > WORDS_HELD:
                yield from rows()
    yield from rows()


def shares(times: np.ndarray, total: np.ndarray | int, words: int) -> np.ndarray:
    """1 + floor(SCALE * (times + 2) / (total + 2 * words)), exact up to totals of 10**14."""
    size = total + 2 * words
    high, low = 32_000, SCALE // 32_000
    whole, rest = np.divmod(high * (times + 2), size)
    return 1 + low * whole + low * rest // size


def _compare(words: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """Compare the sources of one language by one block of its words.

    ``sources`` holds their names and sizes, ``words`` the sources in which each word occurs.
    """
    words = words.sort_by("word")
    names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
    vocabulary, found = sources["words"][0].as_py(), words["found"].combine_chunks()
    times = np.zeros((len(words), len(names)), np.int64)
    entries = found.flatten()
    times[pc.list_parent_indices(found).to_numpy(), pc.index_in(entries.field("source"), value_set=names).to_numpy()] = (
        entries.field("times").to_numpy())
    share = shares(times, totals, vocabulary)
    usual = shares(times.sum(axis=1), totals.sum(), vocabulary)

    pairs = np.zeros((len(names), len(names)), np.int64)
    for at in range(len(names) - 1):
        own, other = share[:, at, None], share[:, at + 1:]
        pairs[at, at + 1:] = ((own - other) ** 2 // (own + other)).sum(axis=0)
    pairs += pairs.T
    own, other = np.nonzero(~np.eye(len(names), dtype=bool))
    blocks = [(own, "pair", names.take(pa.array(other)), pairs[own, other])]
    for at in range(len(names)):
        typical = np.flatnonzero((times[:, at] > 0) & (share[:, at] > usual))
        value = (share[typical, at] - usual[typical]) ** 2 // (share[typical, at] + usual[typical])
        best = np.argsort(-value, kind="stable")[:top]
        blocks.append((np.full(len(best), at), "term", words["word"].take(pa.array(typical[best])), value[best]))
    return pa.concat_tables(pa.table({
        "lang": pa.repeat(sources["lang"][0].as_py(), len(at)), "source": names.take(pa.array(at)),
        "part": pa.repeat(part, len(at)), "item": item, "value": value}) for at, part, item, value in blocks)


def compare_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the words of every two sources of a language, and list each source's typical words.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any of them counts as an empty
    string. Words are runs of letters a-z and non-ASCII characters, with A-Z in lower case. A
    language's vocabulary is the words that at least ``min_docs`` of its documents hold.

    A word's share in a source is 1 + floor(10^9 (times + 2) / (all times + 2 vocabulary)), and
    two shares p and q differ by floor((p - q)^2 / (p + q)). Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, with the sum of the differences over
      the vocabulary, 0 if that is empty;
    * part ``term``: the ``top`` words with a larger share here than in the whole language, with
      the difference from it.

    Values fall with the rank, and ties go to the smaller item by UTF-8 order. The comparison
    takes time in proportion to words times pairs of sources, spread over blocks of words.
    """
    plain = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = (plain.mapInArrow(_tally, "lang string, source string, word string, times long, docs long")
              .groupBy("lang", "word", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))
    found = F.collect_list(F.struct("source", "times")).alias("found")
    words = (counts.groupBy("lang", "word").agg(F.sum("docs").alias("docs"), found)
             .where(F.col("docs") >= min_docs).drop("docs").checkpoint())

    sizes = words.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = (plain.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
               .join(words.groupBy("lang").agg(F.count("*").alias("words")), "lang", "left")
               .na.fill(0, ["total", "words"]).checkpoint())
    blocks = 1 + words.count() * sources.count() // BLOCK_CELLS
    block = F.pmod(F.xxhash64("word"), F.lit(blocks)).alias("block")
    result = "lang string, source string, part string, item string, value long"
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    partial = (words.select("*", block).groupBy("lang", "block")
               .cogroup(sources.select("*", every_block).groupBy("lang", "block"))
               .applyInArrow(lambda left, right: _compare(left, right, top), result))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (partial.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .select("*", F.row_number().over(best).alias("rank")).where((F.col("part") == "pair") | (F.col("rank") <= top)))
