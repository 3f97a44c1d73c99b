"""Packing documents into training sequences by harmonic classes.

A sequence has room for ``k`` pieces of up to 1/k of its capacity. Documents are cut into pieces
of such sizes, each class fills its own sequences with its fixed number of pieces, and every task
packs the documents it reads by itself: nothing is sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from netsift.llm.byte_level import flatten, load_tokenizer
from netsift.llm.text import slices

#: Classes of pieces: whole sequences, halves, thirds and so on. Shorter pieces are laid end to end.
CLASSES = 32
#: Share of its place that a piece may leave empty before it is cut.
SLACK = 1 / 64
#: Sequences that one task may number.
TASK_SEQUENCES = 1 << 33


class Cuts(NamedTuple):
    """How the end of a document is cut, by its length: all sizes in a row, and where each length's begin."""

    sizes: np.ndarray
    starts: np.ndarray


def harmonic_cuts(capacity: int, classes: int = CLASSES, slack: float = SLACK) -> Cuts:
    """Cut each length below ``capacity`` into pieces that almost fill a whole number of places.

    A piece that fits ``k`` times and leaves little room stays whole. From any other, the largest
    1/k of the capacity is cut off, and the rest is treated alike.
    """
    sizes, starts = [], [0]
    for rest in range(capacity):
        while rest * classes >= capacity:
            fits = capacity // rest
            size = rest if fits * rest >= (1 - slack) * capacity else capacity // (fits + 1)
            sizes.append(size)
            rest -= size
        if rest:
            sizes.append(rest)
        starts.append(len(sizes))
    return Cuts(np.array(sizes, np.int64), np.array(starts, np.int64))


def _pieces(docs: pa.RecordBatch, ids: np.ndarray, counts: np.ndarray, capacity: int, cuts: Cuts) -> pa.Table:
    """The pieces of some documents, in order."""
    whole, rest = np.divmod(counts, capacity)
    parts = cuts.starts[rest + 1] - cuts.starts[rest]
    numbers = whole + parts
    owner = np.repeat(np.arange(len(counts)), numbers)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(numbers) - numbers, numbers) - whole[owner]
    sizes = np.full(len(owner), capacity)
    sizes[part >= 0] = cuts.sizes[(cuts.starts[rest][owner] + part)[part >= 0]]
    ends = np.cumsum(sizes)
    starts = ends - sizes - (np.cumsum(counts) - counts)[owner]
    return _table(docs.column("doc_id").take(pa.array(owner)), starts, counts[owner], np.append(0, ends), ids)


def _table(doc_id: pa.Array, start: np.ndarray, doc_tokens: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> pa.Table:
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
    return pa.table({"doc_id": doc_id, "start": start, "doc_tokens": doc_tokens, "ids": lists})


def _lay_out(pieces: pa.Table, sequence_ends: np.ndarray, first: int) -> tuple[pa.Table, pa.Table]:
    """Lay pieces end to end into sequences that end at the given places, and cut them there.

    Returns the pieces in sequences, numbered from ``first``, and those behind the last one.
    """
    pieces = pieces.combine_chunks()
    lists = pieces["ids"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy().astype(np.int64))
    stops = np.union1d(ends, sequence_ends)
    starts = np.append(0, stops)[:-1]
    owner = np.searchsorted(ends, starts, side="right")
    moved = starts - np.append(0, ends)[owner]
    cut = _table(pieces["doc_id"].combine_chunks().take(pa.array(owner)), pieces["start"].to_numpy()[owner] + moved,
                 pieces["doc_tokens"].to_numpy()[owner], np.append(0, stops), lists.flatten().to_numpy())
    sequence = np.searchsorted(sequence_ends, starts, side="right")
    placed = int(np.searchsorted(sequence, len(sequence_ends)))
    offset = starts - np.append(0, sequence_ends)[sequence]
    full = (cut[:placed].append_column("sequence_id", pa.array(first + sequence[:placed]))
            .append_column("offset", pa.array(offset[:placed])))
    return full, cut[placed:]


def _last_ends(tokens: int, capacity: int) -> np.ndarray:
    """Ends of the last sequences of a task: full ones, then one for each power of two in the rest."""
    full, rest = divmod(tokens, capacity)
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.cumsum([capacity] * full + powers, dtype=np.int64)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Pack the token ids of all whole texts into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The tokenizer file is a
    byte-level BPE definition. Each document ends with ``end_id``, so a null or empty text is
    that one id. Rows are packed one by one, repeated ids or not.

    Returns a row for each piece: ``doc_id``, ``start`` in its document, ``doc_tokens`` of the
    whole document, ``ids``, ``sequence_id`` and ``offset`` there. The pieces of a sequence follow
    each other without gaps. Pieces left over in a task are laid end to end, and fill sequences
    that are full or as long as a power of two.

    A task holds one slice of its texts and fewer than ``CLASSES`` sequences that are still open.
    Numbers of sequences depend on how Spark splits ``docs``, and are the same when a task is
    repeated; write the result before using it twice.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cuts = load_tokenizer(definition.value), harmonic_cuts(capacity)
        number, open_pieces = TaskContext.get().partitionId() * TASK_SEQUENCES, None
        for batch in batches:
            for rows in slices(batch.column("text")):
                texts = batch.column("text")[rows].to_pylist()
                ids, counts = flatten([*tokenizer.encode(text or ""), end_id] for text in texts)
                pieces = _pieces(batch.slice(rows.start, rows.stop - rows.start), ids, counts, capacity, cuts)
                if open_pieces is not None:
                    pieces = pa.concat_tables([open_pieces, pieces])
                sizes = pc.list_value_length(pieces["ids"]).to_numpy().astype(np.int64)
                fits = capacity // sizes
                kept = []
                for kind in np.unique(np.minimum(fits, CLASSES + 1)).tolist():
                    chosen = np.flatnonzero(fits == kind if kind <= CLASSES else fits > CLASSES)
                    ends = np.cumsum(sizes[chosen])
                    if kind <= CLASSES:
                        ends = ends[kind - 1::kind]
                    else:
                        ends = np.arange(capacity, ends[-1] + 1, capacity)
                    full, rest = _lay_out(pieces.take(pa.array(chosen)), ends, number)
                    number += len(ends)
                    kept.append(rest)
                    yield from full.to_batches()
                open_pieces = pa.concat_tables(kept).combine_chunks()
        if open_pieces is not None and len(open_pieces):
            tokens = pc.sum(pc.list_value_length(open_pieces["ids"])).as_py()
            full, _ = _lay_out(open_pieces, _last_ends(tokens, capacity), number)
            yield from full.to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, doc_tokens long, ids array<int>, sequence_id long, offset long")
