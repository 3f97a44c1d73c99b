"""Exact nearest vectors by inner product, as a grid of matrix products.

Queries are packed in blocks and vectors in tiles. Each tile meets each block once: one matrix
product, then a partial selection. The lists of a query are merged as a tree, ``FAN`` tiles or
branches at a time, so no task reads all lists of a query however many tiles there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096
BLOCK = 1024
FAN = 32


def scaled(vector: Column, factor: int) -> Column:
    """Each component x as floor(factor * x); null for a vector with a null, NaN or infinite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _groups(vectors: DataFrame, size: int) -> int:
    """How many groups of about ``size`` rows the vectors need."""
    return max(1, -(-vectors.where("vector is not null").count() // size))


def _packed(vectors: DataFrame, groups: int, name: str) -> DataFrame:
    """Different rows in groups of vectors of equal length: ids and one flat list of components."""
    once = vectors.where("vector is not null").select("vec_id", "vector").distinct()
    return (once.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)).alias(name))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
            .select("width", name, F.col("rows.vec_id").alias(f"{name}_ids"),
                    F.flatten("rows.vector").alias(f"{name}_vectors")))


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row, ties to the smaller id, without its own."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    key = scores * len(ids) + (len(ids) - 1 - rank)
    same = own[:, None] == ids[None, :]
    key[same] = np.iinfo(np.int64).min
    column = np.argpartition(key, -k, axis=1)[:, -k:] if k < len(ids) else np.tile(np.arange(len(ids)), (len(own), 1))
    row = np.repeat(np.arange(len(own)), column.shape[1])
    column = column.ravel()
    kept = ~same[row, column]
    return row[kept], column[kept]


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Both tables have ``vec_id`` and an integer array ``vector``; other columns are not read.
    Null vectors take no part, and only vectors as long as the query are compared. A query
    doesn't find its own id. Ties go to the smaller id. Rows repeated in either table count
    once; an id with several different vectors is a query, and can be found, with each of them.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch.column(name)[pair] for name in batch.schema.names}
                width = row["width"].as_py()
                own, ids = row["block_ids"].values.to_numpy(), row["tile_ids"].values.to_numpy()
                left = row["block_vectors"].values.to_numpy().reshape(len(own), width)
                right = row["tile_vectors"].values.to_numpy().reshape(len(ids), width)
                bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
                if bound < 2**53:  # then doubles hold every sum exactly
                    scores = (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
                else:
                    scores = left @ right.T
                query, found = _best(scores, ids, own, k)
                marks = np.array([xxhash.xxh64_intdigest(vector.tobytes()) for vector in left], np.uint64).view(np.int64)
                yield pa.record_batch({"query_id": own[query], "mark": marks[query], "vec_id": ids[found],
                                       "score": scores[query, found],
                                       "branch": np.full(len(query), row["tile"].as_py(), np.int64)})

    def best(lists: DataFrame, by: list[str]) -> DataFrame:
        best_first = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    tiles = _groups(vectors, TILE)
    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    blocks = _packed(queries, _groups(queries, BLOCK), "block").withColumn("tile", every_tile)
    grid = blocks.join(_packed(vectors, tiles, "tile"), ["width", "tile"])
    found = grid.select("width", "tile", "block_ids", "block_vectors", "tile_ids", "tile_vectors").mapInArrow(
        multiply, "query_id long, mark long, vec_id long, score long, branch long")
    branches = tiles
    while branches > FAN:
        branches = -(-branches // FAN)
        found = best(found.withColumn("branch", F.floor(F.col("branch") / FAN)), ["query_id", "mark", "branch"]).drop("rank")
    return best(found, ["query_id", "mark"]).select("query_id", "rank", "vec_id", "score")
