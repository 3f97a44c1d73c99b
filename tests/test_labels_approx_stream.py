import pytest
from pyspark.sql import functions as F

from netsift.plans import approx as A
from netsift.plans import labels as L
from netsift.plans import saved_model as S
from netsift.sources.tables import read_table
from netsift.streaming import jobs as J
from tests.compare import assert_same, duck, rows_of_duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_label_corrections_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(L.apply_label_corrections_job(spark, folder), duck(folder), L.APPLY_LABEL_CORRECTIONS_SQL)


def test_distinct_sources_within_bounds(spark, sf001):
    got = {r["dst_ip"]: (r["n"], r["sources_est"]) for r in A.approx_distinct_sources_per_dst_job(spark, sf001).collect()}
    _, exact = rows_of_duck(duck(sf001), "WITH c AS (SELECT DISTINCT conn_id, dst_ip, src_ip FROM conn_log) "
                                         "SELECT dst_ip, count(*), count(DISTINCT src_ip) FROM c GROUP BY 1")
    good = 0
    for dst, n, t in exact:
        gn, est = got[dst]
        assert gn == n and 1 <= est <= n
        good += abs(est - t) <= 0.05 * t + 1
    assert good >= 0.95 * len(exact) and len(got) == len(exact)


def test_feature_quantiles_within_rank_bounds(spark, sf001):
    import numpy as np

    df = A.approx_feature_quantiles_job(spark, sf001)
    con = duck(sf001)
    for r in df.collect():
        _, vals = rows_of_duck(con, f"SELECT CAST({r['feature']} AS DOUBLE) FROM (SELECT DISTINCT conn_id, "
                                    f"{r['feature']} FROM conn_log) WHERE {r['feature']} IS NOT NULL")
        v = np.sort(np.array([x[0] for x in vals if x[0] != "NaN"], dtype=float))
        assert r["n"] == len(v)
        for q, est in ((0.5, r["p50"]), (0.99, r["p99"])):
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert lo <= hi and min(abs(k - q * len(v)) for k in (lo, hi, min(max(q * len(v), lo), hi))) <= 0.001 * len(v) + 1


def test_approx_threshold_bounds(spark, sf001):
    exact = [r["score"] for r in S.anomaly_scores_job(spark, sf001).collect()]
    got = A.approx_anomaly_threshold_job(spark, sf001).collect()
    n = len(exact)
    s = got[0]["threshold"]
    ties = sum(1 for x in exact if x == s)
    assert min(100, n) <= len(got) <= 100 + 0.0001 * n + ties
    assert sum(1 for x in exact if x > s) <= len(got)


def test_heavy_sources_exact_counts(spark, sf001):
    assert_same(A.approx_heavy_sources_job(spark, sf001), duck(sf001), A.APPROX_HEAVY_SOURCES_SQL)


def test_stream_window_counts_equal_batch(spark, sf001, tmp_path):
    got = J.stream_window_counts(spark, sf001, str(tmp_path / "w"))
    assert_same(got, duck(sf001), J.STREAM_WINDOW_COUNTS_SQL)
    again = J.stream_window_counts(spark, sf001, str(tmp_path / "w"))
    assert again.count() == got.count()


def test_stream_top3_and_dedupe(spark, sf001, tmp_path):
    top = J.stream_host_top3(spark, sf001, str(tmp_path / "t"))
    assert_same(top, duck(sf001), J.STREAM_HOST_TOP3_SQL)
    clean = J.stream_dedupe_connections(spark, sf001, str(tmp_path / "d"))
    assert clean.count() == clean.select("conn_id").distinct().count() == 18000


def test_stream_scoring_equals_batch(spark, sf001, tmp_path):
    got = J.stream_score_connections(spark, sf001, str(tmp_path / "s"))
    assert_same(got, duck(sf001), S.STREAM_SCORE_CONNECTIONS_SQL)
    counts = J.stream_anomaly_counts_by_window(spark, sf001, str(tmp_path / "a"))
    assert_same(counts, duck(sf001), S.STREAM_ANOMALY_COUNTS_BY_WINDOW_SQL)


def test_streams_keep_their_first_model(spark, sf0001, tmp_path):
    folder = tmp_path / "tables"
    for name in ("detector_models", "detector_centroids"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    log = read_table(spark, sf0001, "conn_log")
    log.where("ts < '2026-11-06'").write.parquet(f"{folder}/conn_log.parquet")
    J.stream_score_connections(spark, str(folder), str(tmp_path / "s"))
    # A newer model becomes active, one that flags everything.
    read_table(spark, sf0001, "detector_models").where("status = 'active'").withColumns(
        {"threshold": F.lit(0.0), "created_at": F.current_timestamp()}).write.mode("append").parquet(
            f"{folder}/detector_models.parquet")
    log.where("ts >= '2026-11-06'").write.mode("append").parquet(f"{folder}/conn_log.parquet")
    got = J.stream_score_connections(spark, str(folder), str(tmp_path / "s"))
    assert_same(got, duck(sf0001), S.STREAM_SCORE_CONNECTIONS_SQL)
