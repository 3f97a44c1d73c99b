"""Explaining flagged connections, and fitting a saved detector again."""

import numpy as np
import pytest
from netsift.operators.refresh import refresh_model
from netsift.operators.scoring import SavedModel
from netsift.plans.fitting import fit_detector_fixed_start


def plain_refresh(x, start, rounds=40, tol=1e-5):
    """Lloyd's rounds over all vectors at once."""
    near = lambda c: ((x[:, None] - c[None]) ** 2).sum(axis=2)
    cents = start.copy()
    for _ in range(rounds):
        own = near(cents).argmin(axis=1)
        new = np.array([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(cents)])
        moved, cents = np.sqrt(((new - cents) ** 2).sum(axis=1)).max(), new
        if moved <= tol:
            break
    return cents, near(cents)


def test_refresh_without_traffic(spark):
    model = SavedModel(1, "small", ["count"], [2.0], 1.0, "active", [3, 5], np.array([[0.0], [4.0]]))
    empty = spark.createDataFrame([(None,)], "count long")
    assert [tuple(r) for r in refresh_model(empty, model).collect()] == [
        (3, 0, 0.0, [0.0], 0.0, None), (5, 0, 0.0, [4.0], 0.0, None)]
    few = refresh_model(spark.createDataFrame([(0,), (2,), (None,)], "count long"), model).collect()
    assert [tuple(r) for r in few] == [(3, 2, 0.5, [0.5], 0.5, 0.25), (5, 0, 0.0, [4.0], 0.0, 0.25)]
