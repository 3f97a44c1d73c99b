import pytest

from netsift.plans import profiling as P
from netsift.operators.profile import connection_preview
from netsift.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (P.label_counts_job, P.LABEL_COUNTS_SQL),
    (P.label_entropy_job, P.LABEL_ENTROPY_SQL),
    (P.load_attack_taxonomy_job, P.LOAD_ATTACK_TAXONOMY_SQL),
    (P.attack_family_counts_job, P.ATTACK_FAMILY_COUNTS_SQL),
    (P.hourly_family_mix_job, P.HOURLY_FAMILY_MIX_SQL),
    (P.category_vocabulary_job, P.CATEGORY_VOCABULARY_SQL),
    (P.feature_profile_job, P.FEATURE_PROFILE_SQL),
    (P.constant_columns_job, P.CONSTANT_COLUMNS_SQL),
    (P.dst_host_traffic_job, P.DST_HOST_TRAFFIC_SQL),
    (P.duplicate_feature_vectors_job, P.DUPLICATE_FEATURE_VECTORS_SQL),
    (P.redelivery_report_job, P.REDELIVERY_REPORT_SQL),
    (P.numeric_projection_job, P.NUMERIC_PROJECTION_SQL),
    (P.connection_preview_job, P.CONNECTION_PREVIEW_SQL),
    (P.nth_largest_job, P.NTH_LARGEST_SQL),
    (P.dedupe_conn_log_job, P.DEDUPE_CONN_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiling_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_preview_skips_null_ids_and_copies(spark, sf0001):
    row = read_table(spark, sf0001, "conn_log").limit(1)
    ids = spark.createDataFrame([(k,) for k in [None, *[1] * 20, 2, 3, 4, 5, 6]], "conn_id long")
    log = row.drop("conn_id").crossJoin(ids)
    assert sorted((r.rank, r.conn_id) for r in connection_preview(log).collect()) == [(k, k) for k in range(1, 6)]
