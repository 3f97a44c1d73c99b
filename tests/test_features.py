import pytest

from netsift.plans import features as FP
from tests.compare import assert_same, duck

CASES = [
    (FP.assemble_features_job, FP.ASSEMBLE_FEATURES_SQL),
    (FP.scale_features_job, FP.SCALE_FEATURES_SQL),
    (FP.string_index_job, FP.STRING_INDEX_SQL),
    (FP.one_hot_job, FP.ONE_HOT_SQL),
    (FP.encode_categoricals_job, FP.ENCODE_CATEGORICALS_SQL),
    (FP.mixed_features_job, FP.MIXED_FEATURES_SQL),
    (FP.mixed_feature_names_job, FP.MIXED_FEATURE_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_scale_keeps_divisors(spark, sf0001):
    df = FP.scale_features_job(spark, sf0001)
    meta = df.schema["scaled"].metadata
    assert len(meta["scales"]) == 38 and len(meta["features"]) == 38


def test_assemble_reports_left_out(spark, sf0001):
    from netsift.plans.features import assemble_left_out

    df = FP.assemble_features_job(spark, sf0001)
    meta = df.schema["features"].metadata
    assert meta["left_out"] == meta["connections"] - df.count()
    assert assemble_left_out(spark, sf0001).collect()[0]["left_out"] == meta["left_out"] > 0


def test_rows_are_not_shuffled_by_category(spark, sf0001, capsys):
    """Most connections share one protocol, so such a shuffle would leave them to a single task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        FP.mixed_features_job(spark, sf0001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_one_hot_removes_copies_once(spark, sf0001, capsys):
    FP.one_hot_job(spark, sf0001).explain()
    assert "Window" not in capsys.readouterr().out


def test_encoding_removes_copies_once(spark, sf0001, capsys):
    FP.encode_categoricals_job(spark, sf0001).explain()
    assert "Window" not in capsys.readouterr().out
