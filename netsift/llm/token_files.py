"""Token files: one Parquet row per document with its token ids as a list.

Ids are dictionary-encoded, counts and offsets delta-encoded. Row groups and pages are small
and carry page indexes, so that a reader fetches only the documents and columns it asks for.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netsift.llm.text import slices

#: Layout of the files, for Spark's Parquet writer.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
#: Word forms whose ids a Python worker remembers between batches.
FORMS_KEPT = 400_000
#: Mark of the tokens that end a word, words that are certainly one such unit, and how many share a string.
WORD_END = "</w>"
PLAIN = re.compile(r"[a-zß-öø-ÿ]+").fullmatch
JOINED = 500
#: Stands after each text's words. It is upper case, so no word of a lower-case text equals it.
TEXT_END = "END"


class WordEncoder:
    """Encodes texts by their distinct words, which the tokenizer never joins across a blank."""

    def __init__(self, definition: str, end_id: int):
        self.end_id = end_id
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        ends = {number for token, number in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)}
        self.ends_word = np.isin(np.arange(self.tokenizer.get_vocab_size()), list(ends))
        self.forget()

    def forget(self) -> None:
        self.known = {TEXT_END: 0}
        self.ids = pa.array([[self.end_id]], pa.list_(pa.int32()))

    def _learn(self, forms: list[str]) -> None:
        """Encode new forms. Plain words share long strings, as each ends with a word-end token."""
        plain = [form for form in forms if PLAIN(form)]
        other = [form for form in forms if not PLAIN(form)]
        joined = [" ".join(plain[at:at + JOINED]) for at in range(0, len(plain), JOINED)]
        found = [np.array(each.ids, np.int32) for each in self.tokenizer.encode_batch_fast(
            joined + other, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        words = sum(map(len, found[:len(joined)]))
        ends = np.concatenate([[0], np.flatnonzero(self.ends_word[ids[:words]]) + 1,
                               words + np.cumsum([len(each) for each in found[len(joined):]], dtype=np.int64)])
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))])
        self.known.update(zip(plain + other, range(len(self.known), len(self.ids))))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text and the end id; a null text is empty.

        Blanks before punctuation and lower-case letters change no id, and leave fewer forms.
        """
        lower = pc.ascii_lower(pc.fill_null(texts, ""))
        spaced = pc.replace_substring_regex(lower, r"([a-z])([,.;:!?|]+)(\s|$)", r"\1 \2 ")
        ended = pc.binary_join_element_wise(pc.replace_substring(spaced, "\n", " "), TEXT_END, " ")
        split = pc.split_pattern(ended, " ")
        words = split.flatten().dictionary_encode()
        forms = words.dictionary.to_pylist()
        fresh = [form for form in forms if form not in self.known]
        if len(self.known) + len(fresh) > FORMS_KEPT:
            self.forget()
            fresh = [form for form in forms if form != TEXT_END]
        self._learn(fresh)
        number = np.array([self.known[form] for form in forms], np.int32)
        ids = self.ids.take(pa.array(number[words.indices.to_numpy()]))
        ends = ids.offsets.take(pc.subtract(split.offsets, split.offsets[0]))
        return pa.ListArray.from_arrays(pc.subtract(ends, ends[0]), ids.flatten())


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    return WordEncoder(definition, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every whole text, ordered by ``doc_id``, as a new folder of token files.

    Each row holds ``doc_id``, the file's number ``part``, the ids ``before`` it in that file,
    ``n_tokens`` and ``ids``. Null texts hold the end id only. Rows with equal ids are ordered
    by text, rows without id come first. The tokenizer has to end words at white space and has
    to ignore the case of letters.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(definition.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch.column("text")):
                ids = encoder.encode(batch.column("text")[rows])
                counts = pc.list_value_length(ids).to_numpy().astype(np.int64)
                before = written + np.cumsum(counts) - counts
                written += int(counts.sum())
                yield pa.record_batch({"doc_id": batch.column("doc_id")[rows], "part": np.full(len(ids), part),
                                       "before": before, "n_tokens": counts, "ids": ids})

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(tokens, f"doc_id {kind}, part long, before long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).mode("errorifexists").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``, the number of ids in all documents before.

    Only the columns and, by filters on ``doc_id``, the pages that are used get read. The offsets
    are one row a file, and are broadcast.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offset = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", offset.alias("offset"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of each list of ids, as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
        ends = (np.append(0, np.cumsum(counts)) * 4).tolist()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc(ids)
