"""Attack episodes, and drift between logged and newly captured traffic."""

from datetime import datetime, timedelta

import pytest

from netsift.operators.drift import feature_drift
from netsift.operators.episodes import attack_episodes
from netsift.plans.drift import FEATURE_DRIFT_SQL, feature_drift_job
from netsift.plans.episodes import ATTACK_EPISODES_SQL, attack_episodes_job
from tests.compare import assert_same, duck


def test_an_episode_ends_after_a_longer_pause(spark):
    start = datetime(2026, 11, 2, 10, 17)
    at = lambda minutes, micros=0: start + timedelta(minutes=minutes, microseconds=micros)
    rows = [("a", "recon", at(0), "x", None), ("a", "recon", at(30), "y", True), ("a", "recon", at(60, 1), "x", False),
            ("a", "recon", at(61), "x", None), ("a", "flood", at(5), "x", None), ("b", "recon", at(5), "x", True)]
    found = attack_episodes(spark.createDataFrame(rows, "src_ip string, family string, ts timestamp, dst_ip string, flagged boolean"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "flood", at(5), at(5), 1, 1, 0, False), ("a", "recon", at(0), at(30), 2, 2, 1, True),
        ("a", "recon", at(60, 1), at(61), 2, 1, 0, False), ("b", "recon", at(5), at(5), 1, 1, 1, True)]


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_episodes_match_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    assert_same(attack_episodes_job(spark, folder), duck(folder), ATTACK_EPISODES_SQL)


def test_drift_of_small_tables(spark):
    nan = float("nan")
    log = spark.createDataFrame([(1.0, "a", 1.0), (2.0, "a", None), (3.0, "", nan), (4.0, None, 2.0)], "x double, c string, y double")
    new = spark.createDataFrame([(3.0, "a", None), (4.0, "b", nan)], "x double, c string, y double")
    found = {row.feature: tuple(row)[1:] for row in feature_drift(log, new, ["x", "y"], ["c"]).collect()}
    assert found == {"x": (4, 2, 0.5), "y": (2, 0, None), "c": (3, 2, pytest.approx(0.5))}
    assert {row.drift for row in feature_drift(log, log.union(log), ["x", "y"], ["c"]).collect()} == {0.0}
    assert feature_drift(log.limit(0), new.limit(0), ["x"], ["c"]).count() == 0


def test_drift_matches_sql(spark, sf001):
    assert_same(feature_drift_job(spark, sf001), duck(sf001), FEATURE_DRIFT_SQL)
