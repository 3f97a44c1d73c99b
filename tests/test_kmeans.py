"""k-means: the fixed-start fit against a plain numpy Lloyd's loop, and invariants of the ML fits."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.functions.nearest import Block, Centroids, nearest
from netsift.operators import features as FE
from netsift.operators import kmeans
from netsift.operators.kmeans import KMeansFit, assign, fit_fixed_start, fit_summary
from netsift.operators.scoring import rows_over_threshold
from netsift.plans import fitting as FT
from netsift.plans.features import fit_mixed_space
from netsift.session import fresh_folder


def lloyd(x, ids, k, rounds=40, tol=1e-5):
    order = np.argsort(ids, kind="stable")
    c = x[order[:k]].copy()
    done = 0
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        done += 1
        if moved <= tol:
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, d.argmin(axis=1), d.min(axis=1), done


def test_fixed_start_matches_numpy(spark, sf0001):
    vec, _ = FT.scaled_numeric_vectors(spark, sf0001)
    rows = vec.collect()
    x = np.array([r["features"] for r in rows])
    ids = np.array([r["conn_id"] for r in rows])
    c, a, d, done = lloyd(x, ids, 8)
    got = FT.kmeans_fixed_start_job(spark, sf0001)
    got = sorted(got.collect(), key=lambda r: r["cluster"])
    assert got[0]["rounds"] == done
    for r in got:
        assert np.allclose(r["centroid"], c[r["cluster"]], rtol=1e-9, atol=1e-12)
        assert r["size"] == (a == r["cluster"]).sum()
        assert np.isclose(r["cost"], d[a == r["cluster"]].sum(), rtol=1e-9)


def test_small_golden_cases(spark):
    # Two well separated groups; an equidistant point goes to the lowest cluster.
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [100.0, 0.0]), (3, [0.0, 2.0]), (4, [100.0, 2.0])],
                               "conn_id long, features array<double>")
    fit = fit_fixed_start(df, [2])[0]
    assert sorted(map(tuple, fit.centroids.tolist())) == [(0.0, 1.0), (100.0, 1.0)]
    summary = {r["cluster"]: r for r in fit_summary(df, fit).collect()}
    assert sum(r["cost"] for r in summary.values()) == pytest.approx(4.0)
    tie = spark.createDataFrame([([1.0, 0.0],)], "features array<double>")
    got = assign(tie, np.array([[2.0, 0.0], [0.0, 0.0]])).collect()[0]
    assert got["cluster"] == 0 and got["score"] == 1.0
    # Fewer distinct rows than k: every row is a start, duplicates tie to the lowest cluster.
    few = spark.createDataFrame([(i, [float(i % 3)]) for i in range(6)], "conn_id long, features array<double>")
    fits = fit_fixed_start(few, [10])
    assert fits[0].centroids.shape[0] == 6


def test_feature_space_edge_cases(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", 5.0)], "conn_id long, c string, x double")
    space = FE.fit_feature_space(df, ["x"], ["c"])
    assert space.width == 1  # a column with one category contributes no dimension
    df2 = spark.createDataFrame([(1, "b", 1.0), (2, "b", 2.0), (3, "c", 3.0), (4, "a", 3.0),
                                 (5, "d", 3.0), (6, "d", 3.0)], "conn_id long, c string, x double")
    vocab = FE.fit_vocabulary(df2, ["c"])
    assert [r["value"] for r in vocab.orderBy("idx").collect()] == ["b", "d", "a", "c"]
    enc = {r["conn_id"]: r["c_vec"] for r in FE.encode_categoricals(df2, ["c"], vocab).collect()}
    assert enc[1] == [1.0, 0.0, 0.0] and enc[5] == [0.0, 1.0, 0.0] and enc[3] == [0.0, 0.0, 0.0]


def test_category_positions_match_full_vectors(spark, sf0001):
    kept, space = fit_mixed_space(spark, sf0001)
    tail = space.tail()
    rows = space.transform(kept).select("conn_id", "features").collect()
    x, ids = np.array([r["features"] for r in rows]), np.array([r["conn_id"] for r in rows])
    assert x.shape[1] == space.width
    c, a, d, done = lloyd(x, ids, 12)
    compact = space.compact(kept).select("conn_id", "features", "hot")
    fit = fit_fixed_start(compact, [12], tail=tail)[0]
    assert fit.rounds == done and np.allclose(fit.centroids, c, rtol=1e-9, atol=1e-9)
    got = {r["conn_id"]: (r["cluster"], r["score"]) for r in assign(compact, fit.centroids, tail).collect()}
    assert all(got[i][0] == k and np.isclose(got[i][1], v, rtol=1e-7, atol=1e-9) for i, k, v in zip(ids, a, d))


def test_large_vocabulary(spark):
    rows = spark.range(30_000).select(F.col("id").alias("conn_id"), F.col("id").cast("double").alias("x"),
                                      F.concat(F.lit("v"), F.col("id") % 20_000).alias("c"))
    space = FE.fit_feature_space(rows, ["x"], ["c"])
    assert space.width == 20_000
    vocab = space.vocab.orderBy("idx").collect()
    assert [r["idx"] for r in vocab] == list(range(20_000))
    assert [(-r["n"], r["value"]) for r in vocab] == sorted((-r["n"], r["value"]) for r in vocab)
    assert fit_fixed_start(space.compact(rows), [2], max_rounds=2, tail=space.tail())[0].rounds == 2


def test_saved_detector_scores_as_before(spark, sf0001):
    path, scores = FT.fit_detector_fixed_start(spark, sf0001, k=8)
    again = FT.score_with_exported_detector_job(spark, sf0001, path).collect()
    assert {(r["conn_id"], r["cluster"], r["score"]) for r in again} == {tuple(r) for r in scores.collect()}
    assert sum(r["flagged"] for r in again) >= 100


def test_exported_detector_is_used_without_another_fit(spark, sf0001, monkeypatch):
    log = fresh_folder(spark, "log")
    described = FT.export_detector_model_job(spark, sf0001, k=5, log=log)
    assert described.where("value is null").count() == 38
    FT.export_detector_model_job(spark, sf0001, k=6, log=log)
    monkeypatch.setattr(FT, "fit_detector_fixed_start", None)
    rows = FT.score_with_exported_detector_job(spark, sf0001, log=log).collect()
    assert {r["cluster"] for r in rows} <= set(range(6)) and sum(r["flagged"] for r in rows) >= 100
    with pytest.raises(TypeError):  # tables without a saved detector need a fit
        FT.score_with_exported_detector_job(spark, sf0001 + "/", log=log)


def test_flagged_rows_are_fetched_without_shuffling_the_log(spark):
    log = spark.range(1000).select(F.col("id").alias("conn_id"), F.col("id").cast("string").alias("note"))
    log = log.union(log.where("conn_id > 990"))
    scores = log.distinct().select("conn_id", F.lit(0).alias("cluster"), F.floor(F.col("conn_id") / 2).alias("score"))
    found = rows_over_threshold(log, scores, 3)
    assert sorted(tuple(r)[:2] for r in found.collect()) == [(n, str(n)) for n in range(996, 1000)]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().toString()


def test_small_sweep_matches_numpy(spark, sf0001):
    rows = FT.scaled_numeric_vectors(spark, sf0001)[0].collect()
    x, ids = np.array([r["features"] for r in rows]), np.array([r["conn_id"] for r in rows])
    got = FT.sweep_scaled_fixed_start_small_job(spark, sf0001).collect()
    assert [r["k"] for r in got] == list(range(2, 9))
    for r in got:
        _, _, d, done = lloyd(x, ids, r["k"])
        assert (r["n"], r["rounds"]) == (len(ids), done) and np.isclose(r["total_cost"], d.sum(), rtol=1e-7)


def test_detect_returns_at_least_n(spark, sf0001):
    rows = FT.detect_anomalies_fixed_start_job(spark, sf0001, k=8, n=100).collect()
    assert len(rows) >= 100
    assert len({r["conn_id"] for r in rows}) == len(rows)


def test_sweep_measures_by_hand(spark):
    rows = spark.createDataFrame([([0.0], "a"), ([2.0], "b"), ([9.0], "a"), ([11.0], "a"), ([10.0], None)],
                                 "features array<double>, label_key string")
    fits = [KMeansFit(2, np.array([[1.0], [10.0]])), KMeansFit(1, np.array([[0.0]]))]
    two, one = FT.sweep_measures(rows, fits)
    assert (two["n"], two["total_cost"], two["mean_cost"]) == (5, 4.0, 0.8)
    # Half of the labeled rows lie in the cluster that mixes a and b evenly.
    assert two["weighted_entropy"] == pytest.approx(np.log(2) / 2)
    assert one["total_cost"] == 4 + 81 + 121 + 100
    assert one["weighted_entropy"] == pytest.approx(-(0.75 * np.log(0.75) + 0.25 * np.log(0.25)))


def test_centroids_hold_only_categories_that_occur():
    tail = np.full(50_000, 2.0)
    cents = np.zeros((20, 3 + tail.size))
    cents[:, :3] = np.arange(60).reshape(20, 3)
    cents[np.arange(20), 3 + np.arange(20) * 7] = 2.0
    prep = Centroids(cents, tail)
    assert len(pickle.dumps(prep)) < 2 * tail.nbytes
    hot = np.array([[7], [-1], [49_999]])
    block = Block(np.array([[3.0, 4.0, 5.0], [0.0, 1.0, 2.0], [6.0, 7.0, 8.0]]), hot)
    idx, dist = nearest(block, prep)
    assert idx.tolist() == [1, 0, 2] and dist.tolist() == [0.0, 4.0, 8.0]


def test_groups_are_compared_with_near_centroids_only(spark):
    # Made-up vectors in four heaps, each with two of the eight centroids.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 3)) + 100.0 * np.eye(4, 3)[np.arange(6000) % 4]
    df = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    groups = kmeans.distinct_vectors(df).toArrow().to_batches()
    model = Centroids(x[:8])
    rows, compared = 0, 0
    for block, weight, (near,) in kmeans.weighted_blocks(groups, None, [model]):
        assert np.array_equal(nearest(block, model, near)[0], nearest(block, model)[0])
        rows, compared = rows + weight.sum(), compared + near.size * len(weight)
    assert rows == 6000 and compared <= 3 * rows
