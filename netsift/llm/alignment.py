"""Aligning the tokens that two tokenizers make of the same text.

Tokens are compared by the bytes that they cover. One state vector holds a place in both token
sequences for every document of a batch, and all places advance together: each step emits one
link per document, and documents that are done leave the vector. Long documents take part in
several stretches, so that no document holds up the others.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from netsift.llm.byte_level import flatten, load_tokenizer
from netsift.llm.text import slices, sum_by_text

#: Tokens of the first tokenizer in a stretch.
STRETCH = 512
#: A pair of ids is one number: the first id shifted by so many bits, plus the second.
ID_BITS = 32
#: Pairs whose counts every task may hold. The counts of all others are joined.
PAIRS_HELD = 1 << 20


class Tokens(NamedTuple):
    """The tokens of some texts: ids, the place behind each token in all their bytes, and tokens per text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def keep(self, texts: np.ndarray) -> Tokens:
        """The tokens of chosen texts only, with places to match."""
        chosen = np.repeat(texts, self.counts)
        return Tokens(self.ids[chosen], np.cumsum(np.diff(self.ends, prepend=0)[chosen]), self.counts[texts])


class Links(NamedTuple):
    """Places of linked tokens, and for each token whether a group ends with it."""

    first: np.ndarray
    second: np.ndarray
    first_cuts: np.ndarray
    second_cuts: np.ndarray


def link_tokens(first: Tokens, second: Tokens) -> Links:
    """Every pair of tokens that share a byte, and the places where both sequences end a token.

    Each text has to have the same bytes in both.
    """
    stretches = -(-first.counts // STRETCH)
    number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    a = np.repeat(np.cumsum(first.counts) - first.counts, stretches) + number * STRETCH
    stop = np.append(a, len(first.ids))[1:]
    b = np.searchsorted(second.ends, np.append(0, first.ends)[a], side="right")
    first_cuts, second_cuts = np.zeros(len(first.ids), bool), np.zeros(len(second.ids), bool)
    links = [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        a_end, b_end = first.ends[a], second.ends[b]
        cut = a_end == b_end
        first_cuts[a[cut]] = second_cuts[b[cut]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return Links(*map(np.concatenate, zip(*links)), first_cuts, second_cuts)


class Aligner:
    """Aligns a byte-level BPE tokenizer (first) with a SentencePiece model (second)."""

    def __init__(self, definition: str, model: bytes):
        self.first, self.second = load_tokenizer(definition), SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(number) for number in range(self.second.get_piece_size())]
        second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else
                        piece.replace("▁", " ").encode() for number, piece in enumerate(pieces)]
        self.token_bytes = [pa.array(each, pa.binary()) for each in (self.first.token_bytes, second_bytes)]
        self.written = pa.array([f"{number}{mark}" for size, marks in ((len(self.first.token_bytes), ",|"), (len(pieces), ",;"))
                                 for number in range(size) for mark in marks])

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of each text behind a blank, and whether both tokenizers keep all its bytes."""
        spaced = [f" {text}" if text else "" for text in texts]
        ids = [flatten(map(self.first.encode, spaced)), flatten(self.second.encode(texts, num_threads=1))]
        plain = list(map(str.encode, spaced))
        same, found = np.array([len(text) > 0 for text in plain], bool), []
        for (numbers, counts), token_bytes in zip(ids, self.token_bytes):
            joined = token_bytes.take(pa.array(numbers))
            ends = pc.binary_length(joined).to_numpy().cumsum(dtype=np.int64)
            data = memoryview(joined.buffers()[2] or b"").cast("B")
            stops = np.append(0, ends)[np.cumsum(counts)].tolist()
            same &= [data[start:stop] == text for start, stop, text in zip([0, *stops], stops, plain)]
            found.append(Tokens(numbers, ends, counts))
        return found[0].keep(same), found[1].keep(same), same

    def write_groups(self, first: Tokens, second: Tokens, links: Links) -> list[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers, group by group."""
        # A token stands behind all tokens of earlier groups; one of the second behind its group's first ones too.
        first_ends, second_ends = np.flatnonzero(links.first_cuts), np.flatnonzero(links.second_cuts)
        first_group = np.cumsum(links.first_cuts) - links.first_cuts
        second_group = np.cumsum(links.second_cuts) - links.second_cuts
        code = np.empty(len(first.ids) + len(second.ids), np.int64)
        code[np.arange(len(first.ids)) + np.append(0, second_ends + 1)[first_group]] = first.ids * 2 + links.first_cuts
        code[np.arange(len(second.ids)) + (first_ends + 1)[second_group]] = (
            (second.ids + len(self.first.token_bytes)) * 2 + links.second_cuts)
        text = self.written.take(pa.array(code))
        offsets = np.frombuffer(text.buffers()[1], np.int32)
        stops = offsets[np.cumsum(first.counts + second.counts)].tolist()
        data = memoryview(text.buffers()[2] or b"")
        return [data[start:stop - 1] for start, stop in zip([0, *stops], stops)]

    def align(self, texts: pa.StringArray, digest: bool) -> pa.Table:
        """A row for each text; see ``align_tokens``."""
        first, second, same = self.tokens(pc.fill_null(texts, "").to_pylist())
        links = link_tokens(first, second)
        rows = np.flatnonzero(same)
        groups = self.write_groups(first, second, links)
        text = np.full(len(same), "", object)
        text[rows] = [hashlib.sha256(each).hexdigest() if digest else str(each, "ascii") for each in groups]

        row = np.repeat(rows, first.counts)[links.first]
        width, height = len(self.first.token_bytes), self.second.get_piece_size()
        found, times = np.unique((row * width + first.ids[links.first]) * height + second.ids[links.second],
                                 return_counts=True)
        one, other = np.divmod(found, height)
        ends = np.append(0, np.cumsum(np.bincount(one // width, minlength=len(same))))

        def by_text(values: np.ndarray) -> np.ndarray:
            total = np.zeros(len(same), np.int64)
            total[rows] = values
            return total

        return pa.table({
            "n_a": by_text(first.counts), "n_b": by_text(second.counts),
            "n_groups": by_text(sum_by_text(links.first_cuts.astype(np.int64), first.counts)),
            "n_links": np.bincount(row, minlength=len(same)), "groups": pa.array(text, pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((one % width << ID_BITS) + other)),
            "times": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int32()))})


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every whole text by a byte-level BPE file with those by a SentencePiece model.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The second tokenizer puts a
    blank before a text, so the first gets it too. Control strings in texts are plain text.

    Returns for each row ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups`` between places
    where both end a token, ``n_links`` between tokens that share a byte, ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` or as the SHA-256 of that, and the distinct ``pairs`` of linked ids
    (``a << 32 | b``) with ``times``, how often each is linked. Null and empty texts, and texts of
    which a tokenizer changes a byte, have no tokens: numbers are 0, ``groups`` and lists empty.
    """
    with open(byte_level_path, encoding="utf-8") as definition, open(piece_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for rows in slices(batch.column("text"), 2_000_000):
                found = aligner.align(batch.column("text")[rows], digest)
                yield from found.add_column(0, "doc_id", batch.column("doc_id")[rows]).to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, times array<int>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair of ids is linked, and whether that is the most for its first id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")).checkpoint()
    first = F.shiftright("pair", ID_BITS).alias("a")
    most = counts.groupBy(first).agg(F.max("docs").alias("most"))
    return counts.withColumn("a", first).join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, pairs_held: int = PAIRS_HELD) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, by how many rows link the same ids.

    ``aligned`` has ``pairs`` and ``times`` and a unique ``row``, and gives the same rows each
    time. ``n_best`` counts the links whose pair is the most frequent for its first id, ties
    included, and ``count_sum`` adds up the frequencies over all links.

    Most links are of a few frequent pairs. Tasks hold the counts of at most ``pairs_held`` pairs,
    down to a frequency that is a power of two; only links of rarer pairs go through a join.
    """
    spark = aligned.sparkSession
    counts = count_pairs(aligned).checkpoint()
    level = F.floor(F.log2("docs")).cast("int")
    rarest, held = 64, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > pairs_held:
            break
        rarest = row.level
    frequent = counts.where(level >= rarest).toArrow().sort_by("pair").combine_chunks()
    known = spark.sparkContext.broadcast([frequent[name].to_numpy() for name in ("pair", "docs", "best")])

    @F.arrow_udf("struct<n_best long, count_sum long, pairs array<long>, times array<int>>")
    def rate(pairs: pa.Array, times: pa.Array) -> pa.Array:
        pair, docs, best = known.value
        wanted, number = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sizes = pc.list_value_length(pairs).to_numpy().astype(np.int64)
        place = np.searchsorted(pair, wanted)
        found = np.append(pair, -1)[place] == wanted
        weight = number * found
        place = place * found if len(pair) else place
        docs, best = (docs, best) if len(pair) else (np.zeros(1, np.int64), np.zeros(1, bool))
        ends = pa.array(np.append(0, np.cumsum(sum_by_text((~found).astype(np.int64), sizes))), pa.int32())
        return pa.StructArray.from_arrays([
            pa.array(sum_by_text(weight * best[place], sizes)), pa.array(sum_by_text(weight * docs[place], sizes)),
            pa.ListArray.from_arrays(ends, pa.array(wanted[~found])),
            pa.ListArray.from_arrays(ends, pa.array(number[~found], pa.int32()))],
            ["n_best", "count_sum", "pairs", "times"])

    rated = aligned.withColumn("rated", rate("pairs", "times"))
    rare = (rated.select("row", F.inline(F.arrays_zip("rated.pairs", "rated.times"))).join(
                counts.where(level < rarest).withColumnRenamed("pair", "pairs"), "pairs")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("rare_best"),
                                F.sum(F.col("times") * F.col("docs")).alias("rare_sum")))
    return rated.join(rare, "row", "left").select(
        *(name for name in aligned.columns), (F.col("rated.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("rated.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))
