"""Jobs that write tables leave the same table when run again on the same target."""
from netsift.plans import labels as L
from netsift.plans import profiling as P
from tests.compare import rows_of_spark


def _rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_dedupe_rerun_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    first = _rows(P.dedupe_conn_log_job(spark, sf0001, out))
    second = _rows(P.dedupe_conn_log_job(spark, sf0001, out))
    assert first == second and len(first) == len({r[0] for r in first})


def test_label_store_rerun_is_idempotent(spark, sf0001, tmp_path):
    out = str(tmp_path / "labels")
    first = _rows(L.apply_label_corrections_job(spark, sf0001, out))
    assert first == _rows(L.apply_label_corrections_job(spark, sf0001, out))


def test_reruns_keep_earlier_versions(spark, sf0001, tmp_path):
    import os

    out = str(tmp_path / "clean2")
    P.dedupe_conn_log_job(spark, sf0001, out)
    P.dedupe_conn_log_job(spark, sf0001, out)
    versions = [d for d in os.listdir(out) if d.startswith("v=")]
    assert len(versions) == 2
