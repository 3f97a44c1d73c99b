"""Byte-level BPE encoding and decoding, as recursive DuckDB queries inside each task.

A text is split by the vocabulary's pattern. The distinct pieces of a batch become rows of
(piece, place, token), one for each byte. A recursive query joins neighbouring tokens with the
merge table and contracts every piece's leftmost pair of minimum rank, until none is left.
Decoding joins ids with their bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from netsift.llm.text import release_memory, slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces contracted in one recursive query, and the rows that it may pile up before it starts anew.
PIECES_AT_ONCE = 15_000
ROWS_HELD = 1_500_000
#: Longer pieces are cut first where no token can reach across.
LONG_PIECE = 64
TOKENS_AT_ONCE = 250_000
#: Memory that the database of one task may take.
DATABASE_MEMORY = "400MB"

CONTRACT = """
with recursive state as (
  select piece, place, token, next, 0 as step, false as done from pieces
  union all
  select s.piece, s.place - (s.place > best.place)::int,
         case when s.place = best.place + 1 then best.merged else s.token end,
         case when s.place = best.place - 1 then best.merged else s.next end,
         s.step + 1, best.piece is null
  from state s left join (
    select piece, (min(pair) & 4294967295)::int as place, (min(pair) >> 32)::int as merged
    from (select state.piece, merges.merged::bigint << 32 | state.place as pair
          from state join merges on merges.pair = state.token::bigint << 32 | state.next
          where not state.done and state.step < $steps)
    group by piece) best on best.piece = s.piece
  where not s.done and s.step < $steps and s.place is distinct from best.place)
select piece, place, token, next, done from state where done or step = $steps
"""
GATHER = "select list(token order by place) as ids from finished group by piece order by piece"
DECODE = """
select text, string_agg(bytes, '' order by place) as bytes from tokens join vocabulary using (id)
group by text order by text
"""


class Vocabulary(NamedTuple):
    """Token bytes with their ranks, and the pairs of tokens that merge into another."""

    ranks: dict[bytes, int]
    merges: pa.Table
    longest: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: base64 of the token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pairs = [(ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
             for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    left, merged = zip(*pairs) if pairs else ((), ())
    merges = pa.table({"pair": pa.array(left, pa.int64()), "merged": pa.array(merged, pa.int32())})
    return Vocabulary(ranks, merges, max(map(len, ranks)))


def default_vocabulary_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Codec:
    """Encodes and decodes batches of texts with one in-memory database, which has to be closed."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall
        self.first = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": DATABASE_MEMORY})
        self.query("create table merges as select * from given", given=vocabulary.merges)
        self.query("create table vocabulary as select * from given", given=pa.table({
            "id": pa.array(vocabulary.ranks.values(), pa.int32()),
            "bytes": [token.decode("latin-1") for token in vocabulary.ranks]}))

    def __enter__(self) -> Codec:
        return self

    def __exit__(self, *failure: object) -> None:
        self.db.close()
        release_memory()

    def query(self, sql: str, params: dict | None = None, **tables: pa.Table) -> pa.Table | None:
        for name, table in tables.items():
            self.db.register(name, table)
        result = self.db.sql(sql, params=params)
        found = result.to_arrow_table() if result is not None else None
        for name in tables:
            self.db.unregister(name)
        return found

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text; a null text is empty."""
        number: dict[str, int] = {}
        codes: list[int] = []
        counts = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            found = self.split(text.as_py() or "")
            counts[row] = len(found)
            codes.extend([number.setdefault(piece, len(number)) for piece in found])
        pieces = [piece.encode() for piece in number]
        each = self._encode_pieces(pieces).take(pa.array(codes, pa.int64()))
        ends = each.offsets.to_numpy()[np.append(0, np.cumsum(counts))] - each.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each.flatten())

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Token ids of each piece. Long pieces are encoded in parts that no token spans."""
        parts, counts = [], np.ones(len(pieces), np.int64)
        for row, piece in enumerate(pieces):
            cut = self._cut(piece) if len(piece) > LONG_PIECE else [piece]
            counts[row] = len(cut)
            parts.extend(cut)
        done = [self._contract(parts[at:at + PIECES_AT_ONCE]) for at in range(0, len(parts), PIECES_AT_ONCE)]
        ids = pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
        ends = np.append(0, ids.offsets.to_numpy()[np.cumsum(counts)]) if len(pieces) else np.zeros(1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten())

    def _cut(self, piece: bytes) -> list[bytes]:
        """Parts of a piece between which no token of the vocabulary occurs in it."""
        ranks, longest, parts, start, reach = self.vocabulary.ranks, self.vocabulary.longest, [], 0, 1
        for at in range(len(piece)):
            if at and at >= reach:
                parts.append(piece[start:at])
                start = at
            reach = max(reach, at + max((n for n in range(min(longest, len(piece) - at), 1, -1)
                                         if piece[at:at + n] in ranks), default=1))
        return [*parts, piece[start:]]

    def _contract(self, pieces: list[bytes]) -> pa.ListArray:
        """Token ids of each piece, none of which is empty."""
        sizes = np.array([len(piece) for piece in pieces])
        token = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        following = np.append(token[1:], -1)
        following[np.cumsum(sizes) - 1] = -1
        open_ = pa.table({"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
                          "place": (np.arange(len(token)) - np.repeat(starts, sizes)).astype(np.int32),
                          "token": token, "next": following.astype(np.int32)})
        finished = []
        while len(open_):
            steps = max(1, ROWS_HELD // len(open_))
            state = self.query(CONTRACT, {"steps": steps}, pieces=open_)
            finished.append(state.filter(state["done"]))
            open_ = state.filter(pa.compute.invert(state["done"])).drop_columns("done")
        ids = self.query(GATHER, finished=pa.concat_tables(finished))["ids"].combine_chunks()
        return ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Bytes of each list of ids; a null or empty list gives none. Unknown ids are an error."""
        counts = pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy().astype(np.int64)
        found = [b""] * len(ids)
        ends = np.cumsum(counts)
        values = ids.flatten()
        begin = 0
        while begin < len(ids):
            before = int(ends[begin] - counts[begin])
            end = max(begin + 1, int(np.searchsorted(ends, before + TOKENS_AT_ONCE, side="right")))
            own = values.slice(before, int(ends[end - 1]) - before)
            rows = self.query(DECODE, tokens=pa.table({
                "text": np.repeat(np.arange(begin, end), counts[begin:end]),
                "place": np.arange(len(own)), "id": own}))
            for text, joined in zip(rows["text"].to_pylist(), rows["bytes"].to_pylist()):
                found[text] = joined.encode("latin-1")
            begin = end
        if not pa.compute.all(pa.compute.is_in(values.unique(), value_set=pa.array(
                self.vocabulary.ranks.values(), pa.int32()))).as_py():
            raise ValueError("ids outside the vocabulary can't be decoded")
        return pa.array(found, pa.binary())


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each whole text as ``array<int>``; special tokens are ordinary text, null is empty.

    A long run of one repeated character takes time with the square of its length.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(shared.value) as codec:
            for texts in batches:
                for part in slices(texts):  # Spark puts the results of all slices in a row
                    yield codec.encode(texts[part])

    return ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Bytes that each array of token ids stands for; null and empty arrays give empty bytes."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(shared.value) as codec:
            for lists in batches:
                yield codec.decode(lists)

    return text(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """A struct of the ``ids`` of each text and of the bytes ``decoded`` from them.

    The same as :func:`encode` followed by :func:`decode`, in one pass through a Python worker.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids array<int>, decoded binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(shared.value) as codec:
            for texts in batches:
                for part in slices(texts):  # Spark puts the results of all slices in a row
                    ids = codec.encode(texts[part])
                    yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])
                    release_memory()

    return both(text)
