"""Connections that break the usual correlations between features."""

import numpy as np
import pytest

from netsift.operators.correlation import correlation_scores, fit_usual_traffic
from netsift.plans.correlation import detect_correlation_breaks_job
from netsift.schema import NUMERIC
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_breaks_match_a_plain_decomposition(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = np.array(duck(folder).execute(f"SELECT conn_id, {', '.join(NUMERIC)} FROM conn_log "
                                         "QUALIFY row_number() OVER (PARTITION BY conn_id) = 1").fetchall(), dtype=object)
    x = rows[:, 1:].astype(np.float64)
    whole = ~np.isnan(x).any(axis=1)
    ids, x = rows[whole, 0], x[whole]
    deviation = x.std(axis=0, ddof=1)
    x = np.divide(x, deviation, out=np.zeros_like(x), where=deviation > 0)
    x -= x.mean(axis=0)
    _, size, directions = np.linalg.svd(x, full_matrices=False)
    kept = int(np.searchsorted(np.cumsum(size ** 2) / (size ** 2).sum(), 0.95)) + 1
    score = ((x - x @ directions[:kept].T @ directions[:kept]) ** 2).sum(axis=1)
    least = np.sort(score)[-100:][0]
    found = {r["conn_id"]: r for r in detect_correlation_breaks_job(spark, folder).collect()}
    assert set(found) == set(ids[score > least - 1e-9]) and {r["components"] for r in found.values()} == {kept}
    assert all(found[i]["score"] == pytest.approx(s) for i, s in zip(ids, score) if i in found)


def test_a_break_between_two_equal_features(spark):
    rows = [(i, [float(i), float(i)]) for i in range(100)] + [(100, [50.0, 54.0])]
    vectors = spark.createDataFrame(rows, "conn_id long, features array<double>")
    usual = fit_usual_traffic(vectors)
    scores = {r["conn_id"]: r["score"] for r in correlation_scores(vectors, usual).collect()}
    assert len(usual.components) == 1 and max(scores, key=scores.get) == 100 and scores[100] > 7 > 1 > scores[99]
    assert fit_usual_traffic(vectors.limit(0)) is None
    same = vectors.where("conn_id = 3")
    alone = fit_usual_traffic(same)
    assert len(alone.components) == 0 and correlation_scores(same, alone).first()["score"] == 0
