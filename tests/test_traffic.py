"""Traffic features counted over the last two seconds and the last 100 connections."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from netsift.operators import traffic
from netsift.operators.traffic import count_recent, traffic_features
from netsift.plans.traffic import TRAFFIC_WINDOW_FEATURES_SQL, traffic_window_features_job
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_traffic_features_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(traffic_window_features_job(spark, folder), duck(folder), TRAFFIC_WINDOW_FEATURES_SQL)


def test_two_seconds_end_exactly(spark):
    start = datetime(2026, 11, 2, 10)
    at = lambda micros: start + timedelta(microseconds=micros)
    rows = [(1, at(0), "a", "http", "S0"), (2, at(1_999_999), "a", " HTTP", "REJ"), (3, at(2_000_000), "a", None, None),
            (4, at(2_000_000), "b", "http", "SF")]
    found = {r.conn_id: r for r in traffic_features(spark.createDataFrame(
        rows, "conn_id long, ts timestamp, dst_ip string, service string, flag string")).collect()}
    assert [found[i]["count"] for i in (1, 2, 3, 4)] == [1, 2, 2, 1]
    assert [found[i]["srv_count"] for i in (1, 2, 3, 4)] == [1, 2, 1, 2]
    assert (found[2].serror_rate, found[2].rerror_rate, found[3].rerror_rate, found[3].same_srv_rate) == (0.5, 0.5, 0.5, 0.5)
    assert (found[4].srv_diff_host_rate, found[3].dst_host_count, found[4].dst_host_srv_count) == (0.5, 3, 3)


def test_counts_do_not_depend_on_the_stretch(spark):
    """A flood on one host, with many connections at the same place, against a count of all pairs."""
    dice = Random(5)
    rows = [(i, dice.randrange(60), dice.choice("aaab"), dice.choice(["x", "y", None]), dice.randrange(2), 0) for i in range(300)]
    conns = spark.createDataFrame(rows, "conn_id long, at long, dst_ip string, service string, syn_error int, rejected int")
    expected = {}
    for i, at, host, service, *_ in rows:
        recent = [r for r in rows if at - 7 < r[1] <= at]
        expected[i] = (sum(r[2] == host for r in recent), sum(r[4] for r in recent if r[2] == host),
                       sum(r[3] == service for r in recent), sum(r[2:4] == (host, service) for r in recent))
    for stretch in (7, 10, 1000):
        found = count_recent(conns, "at", 7, stretch).collect()
        assert {r.conn_id: (r.host_n, r.host_s, r.service_n, r.both_n) for r in found} == expected and len(found) == 300


def test_no_connections(spark):
    empty = spark.createDataFrame([], "conn_id long, ts timestamp, dst_ip string, service string, flag string")
    assert traffic_features(empty).count() == 0


def test_tasks_grow_in_number_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(traffic, "CONNECTIONS_PER_TASK", 10)
    conns = spark.range(200).select(
        F.col("id").alias("conn_id"), F.timestamp_seconds("id").alias("ts"), F.lit("h").alias("dst_ip"),
        F.lit("http").alias("service"), F.lit("SF").alias("flag"))
    assert traffic_features(conns).rdd.getNumPartitions() == 21
