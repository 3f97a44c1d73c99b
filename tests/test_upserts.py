"""Stored tables that take changes by key: labels and time windows."""

from datetime import datetime
from netsift.operators.labels import (IDS_PER_PART, add_corrections, add_logged_labels, apply_corrections, current_labels,
                                      label_history, latest_corrections)
from netsift.plans import labels as L
from tests.compare import assert_same, duck


def at(minute):
    return datetime(2026, 11, 2, 10, minute)


def tables(spark):
    logged = spark.createDataFrame(
        [(1, "Normal."), (1, "Normal."), (2, None), (3, "smurf."), (IDS_PER_PART + 4, "back.")], "conn_id long, label string")
    updates = spark.createDataFrame(
        [(1, 1, "smurf.", at(5)), (2, 1, "SMURF", at(7)), (3, 1, "normal", at(7)), (4, 2, " ", at(1)), (5, 99, "back", at(1)),
         (6, 3, "smurf", at(2)), (7, IDS_PER_PART + 4, "neptune.", at(3)), (8, 1, "back", at(1))],
        "update_id long, conn_id long, label string, updated_at timestamp")
    return logged, updates


def test_label_store_takes_changes_in_any_order(spark, tmp_path):
    logged, updates = tables(spark)
    expected = sorted(map(tuple, apply_corrections(logged.distinct(), latest_corrections(updates)).collect()))
    late, early = updates.where("update_id > 4"), updates.where("update_id <= 4")
    steps = {"corrections": late, "more": early, "connections": logged}
    for name, order in {"a": ["corrections", "connections", "more", "more"], "b": ["connections", "more", "corrections"]}.items():
        for step in order:
            add = add_logged_labels if step == "connections" else add_corrections
            add(steps[step], str(tmp_path / name))
        assert sorted(map(tuple, current_labels(spark, str(tmp_path / name)).collect())) == expected


def test_label_history(spark):
    found = label_history(*tables(spark)).orderBy("conn_id", "version").collect()
    assert [tuple(row) for row in found] == [
        (1, 1, "normal", None, at(1)), (1, 2, "back", at(1), at(5)), (1, 3, "smurf", at(5), at(7)), (1, 4, "normal", at(7), None),
        (2, 1, None, None, None), (3, 1, "smurf", None, None),
        (IDS_PER_PART + 4, 1, "back", None, at(3)), (IDS_PER_PART + 4, 2, "neptune", at(3), None)]


def test_label_history_matches_sql_and_ends_with_the_current_label(spark, sf001):
    history = L.label_history_job(spark, sf001)
    assert_same(history, duck(sf001), L.LABEL_HISTORY_SQL)
    last = history.where("valid_to is null").select("conn_id", "label")
    current = L.apply_label_corrections_job(spark, sf001).select("conn_id", "label")
    assert last.exceptAll(current).count() == 0 and current.exceptAll(last).count() == 0
