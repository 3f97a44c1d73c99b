"""K-means from a fixed start (Lloyd's rounds as Spark jobs) and nearest-centroid assignment.

The reproducible fit starts centroid ``c`` at the vector with the ``(c+1)``-th lowest
id, so anyone can recompute it.  Each round is one pass over the stored vectors: tasks
find every vector's exact nearest centroid with numpy (Arrow batches, no per-row
Python) and emit per-cluster counts and vector sums.  Spark adds those, only one row per
cluster and dimension reaches the driver, and the driver moves the centroids.  Several
fits (a sweep over k) share each pass.

Vectors are an array column ``features``.  With categories, ``features`` holds only the
leading values, ``hot`` the positions of the one-hot dimensions that aren't zero, and
the argument ``tail`` the value at each such position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsift.functions.nearest import CELLS, Block, Centroids, ClusterSums, exact_distances, nearest, nearest_positions
from netsift.session import fresh_folder

# Vectors stored in one row, centers that sort them, and vectors among which the centers are chosen.
GROUP = 1024
CENTERS = 1000
SAMPLE = 20_000
GROUPS = "features array<double>, hot array<int>, reach double, n int, packed binary"


@dataclass
class KMeansFit:
    """A fitted set of centroids: ``centroids[c]`` is cluster ``c``; ``rounds`` is rounds run.

    ``cost`` is the cost that the last round found before it moved the centroids, if it was asked for.
    """

    k: int
    centroids: np.ndarray
    rounds: int = 0
    cost: float | None = None


def _lists(batch: pa.RecordBatch, name: str, dtype) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index(name))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype)


def _block(batch: pa.RecordBatch, tail: np.ndarray | None) -> Block:
    return Block(_lists(batch, "features", np.float64),
                 None if tail is None else _lists(batch, "hot", np.int64))


def _vector_columns(tail: np.ndarray | None) -> list[str]:
    return ["features"] if tail is None else ["features", "hot"]


def start_centroids(vectors: DataFrame, k: int, id_col: str = "conn_id",
                    tail: np.ndarray | None = None) -> np.ndarray:
    """The vectors of the ``k`` lowest ids, in id order (fewer if there are fewer vectors)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = vectors.select(id_col, *_vector_columns(tail)).orderBy(id_col).limit(k).collect()
    if not rows:
        raise ValueError("no vectors to cluster")
    block = Block(np.array([r["features"] for r in rows], dtype=np.float64),
                  None if tail is None else np.array([r["hot"] for r in rows], dtype=np.int64))
    return block.full(np.arange(len(rows)), np.zeros(0) if tail is None else tail)


def distinct_vectors(vectors: DataFrame, tail: np.ndarray | None = None) -> DataFrame:
    """The different vectors and how often each occurs, in groups of nearby ones, stored for repeated passes.

    Floods repeat one vector many times, so identical vectors are measured once with a weight.
    Each vector goes to the nearest of up to ``CENTERS`` centers.  A row holds up to ``GROUP`` vectors
    of one center, compressed (``packed``), with the center itself and the largest distance from it
    (``reach``).  So a pass compares a group only with the centroids that may be nearest to one of its
    vectors.  The centers come from a sample of the vectors, but decide only how fast a pass is.

    The groups are written below the session's checkpoint directory: a lost executor's share is
    read again, not computed again.
    """
    spark, columns = vectors.sparkSession, _vector_columns(tail)
    path = fresh_folder(spark, "vectors")
    distinct = vectors.groupBy(*columns).agg(F.count(F.lit(1)).alias("weight")).withColumn(
        "mix", F.xxhash64(*columns)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _grouped(distinct, tail).write.parquet(path)
    finally:
        distinct.unpersist()
    # Dealt out evenly, because every pass waits for its slowest task.
    groups = spark.read.schema(GROUPS).parquet(path)
    tasks = min(2 * spark.sparkContext.defaultParallelism, 1 + groups.count())
    return groups.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def _spread_centers(sample: Block, tail: np.ndarray, number: int) -> np.ndarray:
    """Rows of the sample that lie far apart: each is drawn with a chance in proportion to its
    squared distance from those drawn in earlier steps."""
    rng, chosen = np.random.default_rng(0), np.zeros(1, np.int64)
    for _ in range(3):
        far = nearest(sample, Centroids(sample.full(chosen, tail), tail))[1]
        far[~np.isfinite(far)] = 0.0
        n = min(number // 3, np.count_nonzero(far))
        if n:
            chosen = np.concatenate([chosen, rng.choice(far.size, n, replace=False, p=far / far.sum())])
    return chosen


def _grouped(distinct: DataFrame, tail: np.ndarray | None) -> DataFrame:
    """Groups of nearby vectors (see :func:`distinct_vectors`)."""
    total = distinct.count()
    if not total:
        return distinct.sparkSession.createDataFrame([], GROUPS)
    sample = distinct.where(F.pmod("mix", F.lit(1 + total // SAMPLE)) == 0).toArrow().sort_by("mix")
    sample = _block(sample.combine_chunks().to_batches()[0], tail)
    values = np.zeros(0) if tail is None else tail
    chosen = _spread_centers(sample, values, min(CENTERS, total // GROUP))
    prep = Centroids(sample.full(chosen, values), tail)
    centers, center_hot = sample.x[chosen], sample.combos[sample.code[chosen]]
    # A center with many vectors is dealt to several tasks.
    share = np.bincount(nearest(sample, prep)[0], minlength=chosen.size) / len(sample.x)
    parts = 1 + (share * total / (16 * GROUP)).astype(np.int64)

    def place(batches):
        for b in batches:
            if b.num_rows:
                center, square = nearest(_block(b, tail), prep)
                part = b.column(b.schema.get_field_index("mix")).to_numpy() % parts[center]
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(b.schema.get_field_index(c)) for c in stored), pa.array(center.astype(np.int32)),
                     pa.array(part), pa.array(np.sqrt(square))], names=[*stored, "center", "part", "reach"])

    def pack(batches):
        for b in batches:
            if not b.num_rows:
                continue
            center, part, reach, weight = (b.column(b.schema.get_field_index(c)).to_numpy()
                                           for c in ["center", "part", "reach", "weight"])
            table = [_lists(b, c, np.float64).T for c in stored[:-1]] + [weight.astype(np.float64)[None, :]]
            table = np.concatenate(table)
            new = np.r_[True, (center[1:] != center[:-1]) | (part[1:] != part[:-1])]
            at = np.arange(new.size)
            starts = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % GROUP == 0)
            own = center[starts]
            packed = [pa.compress(np.ascontiguousarray(t), codec="lz4", asbytes=True)
                      for t in np.split(table, starts[1:], axis=1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(centers[own])), pa.array(list(center_hot[own].astype(np.int32)), pa.list_(pa.int32())),
                 pa.array(np.maximum.reduceat(reach, starts)), pa.array(np.diff(np.r_[starts, new.size]).astype(np.int32)),
                 pa.array(packed, pa.binary())], names=["features", "hot", "reach", "n", "packed"])

    stored = [*_vector_columns(tail), "weight"]
    fields = [distinct.schema[c] for c in stored]
    placed = distinct.mapInArrow(place, T.StructType(fields).add("center", "integer").add("part", "long").add("reach", "double"))
    return placed.repartition("center", "part").sortWithinPartitions("center", "part", "reach").mapInArrow(pack, GROUPS)


def weighted_blocks(batches, tail: np.ndarray | None, models: list[Centroids] = ()):
    """The groups of :func:`distinct_vectors` as blocks, each with its vectors' weights and, for each of
    the ``models``, the positions of the distinct centroids that may be nearest to one of them."""
    for b in batches:
        if not b.num_rows:
            continue
        centers = _block(b, tail)
        gaps = [m.gaps(centers) for m in models]
        reach, size = (b.column(b.schema.get_field_index(c)).to_numpy() for c in ["reach", "n"])
        width = centers.x.shape[1]
        for i, packed in enumerate(b.column(b.schema.get_field_index("packed"))):
            rows = width + centers.combos.shape[1] + 1
            flat = pa.decompress(packed.as_buffer(), decompressed_size=int(size[i]) * rows * 8, codec="lz4")
            table = np.frombuffer(flat).reshape(rows, -1)
            block = Block(np.ascontiguousarray(table[:width].T), table[width:-1].T.astype(np.int64))
            yield block, table[-1], [np.flatnonzero(~(g[i] > 2.000001 * reach[i])) for g in gaps]


def round_sums(distinct: DataFrame, fits: dict[int, np.ndarray], tail: np.ndarray | None, costs: bool = False) -> DataFrame:
    """Per (fit, cluster, dim) the weighted sum of that coordinate; dim -1 holds the row count and,
    if ``costs`` are asked for, dim -2 the squared distances.

    Each task emits only sums that aren't zero, and Spark adds them by an ordinary grouped
    sum, so what crosses the shuffle depends on the model, not on the number of vectors.
    """
    models = {f: Centroids(c, tail) for f, c in fits.items()}

    def run(batches):
        sums = {f: ClusterSums(m.k, m.distinct.shape[1], m.tail) for f, m in models.items()}
        cost = {f: np.zeros(m.k) for f, m in models.items()}
        for block, weight, near in weighted_blocks(batches, tail, list(models.values())):
            for (f, m), among in zip(models.items(), near):
                pos = nearest_positions(block, m, among)
                sums[f].add(m.keep[pos], block, weight)
                if costs:
                    dist = exact_distances(block, np.arange(pos.size), m, pos)
                    cost[f] += np.bincount(m.keep[pos], weights=dist * weight, minlength=m.k)
        for f in models:
            cluster, dim, value = sums[f].entries()
            spent = np.flatnonzero(cost[f])
            cluster, value = np.concatenate([cluster, spent]), np.concatenate([value, cost[f][spent]])
            dim = np.concatenate([dim, np.full(spent.size, -2)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(cluster.size, f, np.int32)), pa.array(cluster.astype(np.int32)),
                 pa.array(dim.astype(np.int32)), pa.array(value)], names=["fit", "cluster", "dim", "value"])

    parts = distinct.mapInArrow(run, "fit int, cluster int, dim int, value double")
    return parts.groupBy("fit", "cluster", "dim").agg(F.sum("value").alias("value"))


def fit_fixed_start(vectors: DataFrame, ks: list[int], id_col: str = "conn_id", max_rounds: int = 40,
                    tol: float = 1e-5, tail: np.ndarray | None = None) -> list[KMeansFit]:
    """Fit one k-means per entry of ``ks`` from the lowest-id start, sharing every pass.

    A round assigns each vector to its nearest centroid (squared Euclidean, lowest
    cluster on ties) and moves each centroid to the mean of its vectors; a centroid
    with no vectors stays.  A fit stops after a round in which no centroid moved more
    than ``tol`` (Euclidean), or after ``max_rounds`` rounds.
    """
    start = start_centroids(vectors, max(ks), id_col, tail)
    return fit_from(vectors, [start[:k] for k in ks], max_rounds, tol, tail)


def fit_from(vectors: DataFrame, starts: list[np.ndarray], max_rounds: int = 40, tol: float = 1e-5,
             tail: np.ndarray | None = None) -> list[KMeansFit]:
    """Fit one k-means from each of the given sets of centroids (see :func:`fit_fixed_start`)."""
    distinct = distinct_vectors(vectors, tail)
    try:
        return move_centroids(distinct, starts, max_rounds, tol, tail)
    finally:
        distinct.unpersist()


def move_centroids(distinct: DataFrame, starts: list[np.ndarray], max_rounds: int, tol: float,
                   tail: np.ndarray | None = None, costs: bool = False) -> list[KMeansFit]:
    """The rounds of :func:`fit_from` on the vectors of :func:`distinct_vectors`."""
    fits = [KMeansFit(k=len(start), centroids=np.array(start, dtype=np.float64)) for start in starts]
    active = set(range(len(fits)))
    for _ in range(max_rounds):
        if not active:
            break
        found = round_sums(distinct, {i: fits[i].centroids for i in active}, tail, costs).toArrow()
        fit_ids, clusters, dims, values = (found.column(c).to_numpy()
                                           for c in ["fit", "cluster", "dim", "value"])
        for i in list(active):
            fit = fits[i]
            if costs:
                fit.cost = float(values[(fit_ids == i) & (dims == -2)].sum())
            mine = (fit_ids == i) & (dims > -2)
            table = np.zeros((fit.centroids.shape[0], fit.centroids.shape[1] + 1))
            table[clusters[mine], dims[mine] + 1] = values[mine]
            filled = table[:, 0] > 0
            new = fit.centroids.copy()
            new[filled] = table[filled, 1:] / table[filled, :1]
            moved = float(np.sqrt(((new - fit.centroids) ** 2).sum(axis=1)).max())
            fit.centroids = new
            fit.rounds += 1
            if moved <= tol:
                active.discard(i)
    return fits


def assign(df: DataFrame, centroids: np.ndarray, tail: np.ndarray | None = None) -> DataFrame:
    """Replace the vector columns by ``cluster``, the nearest centroid (lowest on ties), and
    ``score``, its squared distance.  Other columns pass through; rows travel in Arrow batches."""
    prep = Centroids(np.asarray(centroids, dtype=np.float64), tail)
    kept = [f for f in df.schema.fields if f.name not in _vector_columns(tail)]
    schema = T.StructType(kept + [T.StructField("cluster", T.IntegerType()),
                                  T.StructField("score", T.DoubleType())])

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            idx, dist = nearest(_block(b, tail), prep)
            yield pa.RecordBatch.from_arrays(
                [b.column(b.schema.get_field_index(f.name)) for f in kept]
                + [pa.array(idx, pa.int32()), pa.array(dist, pa.float64())], names=schema.names)

    return df.mapInArrow(run, schema)


def distance_parts(df: DataFrame, centroids: np.ndarray, widths: list[int], tail: np.ndarray | None = None) -> DataFrame:
    """Replace the vector columns by ``parts``: each row's squared distance to the centroid of its
    ``cluster``, split into consecutive groups of dimensions of the given ``widths``."""
    width = np.array(widths, dtype=np.int64)
    used = np.flatnonzero(width)
    starts = (np.cumsum(width) - width)[used]
    values = np.zeros(0) if tail is None else tail
    kept = [f for f in df.schema.fields if f.name not in _vector_columns(tail)]
    schema = T.StructType(kept + [T.StructField("parts", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            block, cluster = _block(b, tail), b.column(b.schema.get_field_index("cluster")).to_numpy()
            parts = np.zeros((b.num_rows, width.size))
            for row in np.array_split(np.arange(b.num_rows), 1 + b.num_rows * centroids.shape[1] // CELLS):
                terms = (block.full(row, values) - centroids[cluster[row]]) ** 2
                parts[np.ix_(row, used)] = np.add.reduceat(terms, starts, axis=1)
            ends = pa.array(np.arange(b.num_rows + 1) * width.size, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column(b.schema.get_field_index(f.name)) for f in kept]
                + [pa.ListArray.from_arrays(ends, pa.array(parts.ravel()))], names=schema.names)

    return df.mapInArrow(run, schema)


def label_costs(vectors: DataFrame, fits: list[KMeansFit], tail: np.ndarray | None = None) -> DataFrame:
    """Rows ``n`` and their cost per (fit, cluster, label_key), for several fits in one pass.

    Rows are added up inside the tasks, so no scored row leaves them.
    """
    models = [Centroids(f.centroids, tail) for f in fits]

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            block = _block(b, tail)
            labels = b.column(b.schema.get_field_index("label_key"))
            for i, m in enumerate(models):
                idx, dist = nearest(block, m)
                per = pa.table({"cluster": pa.array(idx, pa.int32()), "label_key": labels,
                                "cost": dist}).group_by(["cluster", "label_key"]).aggregate(
                    [("cost", "count"), ("cost", "sum")])
                out = pa.table({"fit": pa.array(np.full(per.num_rows, i, np.int32)),
                                "cluster": per["cluster"], "label_key": per["label_key"],
                                "n": per["cost_count"], "cost": per["cost_sum"]})
                yield from out.combine_chunks().to_batches()

    parts = vectors.select(*_vector_columns(tail), "label_key").mapInArrow(
        run, "fit int, cluster int, label_key string, n bigint, cost double")
    return parts.groupBy("fit", "cluster", "label_key").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"))


def fit_summary(vectors: DataFrame, fit: KMeansFit, tail: np.ndarray | None = None) -> DataFrame:
    """One row per cluster of a fit: cluster, size, centroid, cost and rounds.

    Size and cost come from assigning every vector to the final centroids; clusters
    left empty by that assignment report size 0 and cost 0.
    """
    scored = assign(vectors.select(*_vector_columns(tail)), fit.centroids, tail)
    per = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("score").alias("cost"))
    cents = vectors.sparkSession.createDataFrame(
        [(i, [float(v) for v in row]) for i, row in enumerate(fit.centroids)],
        "cluster int, centroid array<double>")
    return cents.join(per, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "centroid",
        F.coalesce("cost", F.lit(0.0)).alias("cost"), F.lit(fit.rounds).cast("int").alias("rounds"))
